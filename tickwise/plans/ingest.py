"""Payload ingest: landed API responses to typed extracts, rejects and coverage reports.

The ingest writes what it produces: the classified payloads once (so the
JSON is parsed once however many outputs are derived), then the typed
extract and the quarantine from them.  Reads of the written tables cut the
lineage, so a lost executor re-reads Parquet instead of re-parsing JSON.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickwise.operators.current import latest_per_key
from tickwise.plans import equities
from tickwise.session import work_dir
from tickwise.sources import payloads as pl
from tickwise.sources import csv_extracts, tables

log = logging.getLogger(__name__)

PRICE_INGEST_COLUMNS = ["payload_id", "symbol", "date", "open", "high", "low", "close", "volume"]
INDICATOR_INGEST_COLUMNS = ["payload_id", "series_id", "indicator_name", "date", "value"]


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest wrote its outputs and how many rows each received."""
    extract_path: str
    rejects_path: str
    rows_written: int
    payloads_rejected: int


def _classify_and_write(spark: SparkSession, classified: DataFrame, rows: DataFrame, id_col: str,
                        name_col: str, out_dir: str) -> IngestResult:
    classified_path = f"{out_dir}/classified"
    classified.drop("payload").write.mode("errorifexists").parquet(classified_path)
    stored = spark.read.parquet(classified_path)
    extract_path, rejects_path = f"{out_dir}/extract", f"{out_dir}/rejects"
    rows(stored).write.mode("errorifexists").parquet(extract_path)
    pl.payload_rejects(stored, id_col, name_col).write.mode("errorifexists").parquet(rejects_path)
    written = spark.read.parquet(extract_path).count()
    rejected = spark.read.parquet(rejects_path).count()
    log.info("ingest wrote %d rows to %s and quarantined %d payloads in %s",
             written, extract_path, rejected, rejects_path)
    return IngestResult(extract_path, rejects_path, written, rejected)


def ingest_price_payloads(spark: SparkSession, payloads: DataFrame, out_dir: str) -> IngestResult:
    """Parse price payloads once; write the typed bar extract and the quarantine under ``out_dir``."""
    return _classify_and_write(spark, pl.classify_price_payloads(payloads), pl.price_bars,
                               "payload_id", "symbol", out_dir)


def ingest_indicator_payloads(spark: SparkSession, payloads: DataFrame, catalogue: DataFrame,
                              out_dir: str) -> IngestResult:
    """Parse indicator payloads once; write named observations of known series and the quarantine."""
    return _classify_and_write(spark, pl.classify_indicator_payloads(payloads),
                               lambda c: pl.indicator_observations(c, catalogue),
                               "payload_id", "series_id", out_dir)


def latest_payload_bars(bars: DataFrame) -> DataFrame:
    """One payload bar per (symbol, date): from the latest request (requested_at, then payload_id)."""
    return latest_per_key(bars, ["symbol", "date"], ["requested_at", "payload_id"])


# ---------------------------------------------------------------- jobs

def price_payload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars from good price payloads (first 30 entries each); rejects quarantined."""
    result = ingest_price_payloads(spark, tables.price_payloads(spark, data_dir), work_dir(spark, "price_ingest"))
    return spark.read.parquet(result.extract_path).select(*PRICE_INGEST_COLUMNS)


def strict_numeric_cast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars of the price payloads, extracted to CSV and loaded with casts that stop on any bad field."""
    path = f"{work_dir(spark, 'strict_load')}/prices"
    csv_extracts.write_csv_extract(price_payload_ingest_job(spark, data_dir), path)
    texts = T.StructType([T.StructField(name, T.StringType()) for name in PRICE_INGEST_COLUMNS])
    return pl.strict_price_bars(csv_extracts.read_csv_extract(spark, path, texts))


def price_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price payloads that yield no bars, with the reason."""
    classified = pl.classify_price_payloads(tables.price_payloads(spark, data_dir))
    return pl.payload_rejects(classified, "payload_id", "symbol")


def indicator_payload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named observations from good indicator payloads of catalogued series."""
    result = ingest_indicator_payloads(spark, tables.indicator_payloads(spark, data_dir),
                                       tables.series_catalogue(spark, data_dir),
                                       work_dir(spark, "indicator_ingest"))
    return spark.read.parquet(result.extract_path).select(*INDICATOR_INGEST_COLUMNS)


def indicator_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator payloads that are malformed, lack observations or carry bad values."""
    classified = pl.classify_indicator_payloads(tables.indicator_payloads(spark, data_dir))
    return pl.payload_rejects(classified, "payload_id", "series_id")


def payload_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested symbol: payloads, rejected payloads and the dates the good ones cover."""
    classified = pl.classify_price_payloads(tables.price_payloads(spark, data_dir)).drop("payload")
    requests = classified.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.col("reason")).alias("rejected"))
    covered = pl.price_bars(classified).groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("distinct_dates"))
    return (requests.join(covered, "symbol", "left")
            .select("symbol", "payloads", "rejected", "first_date", "last_date",
                    F.coalesce(F.col("distinct_dates"), F.lit(0)).alias("distinct_dates")))


#: Closes closer than this are the same price (half a unit in the 4th decimal).
CLOSE_TOLERANCE = 0.00005


def reconcile(payload_bars: DataFrame, current: DataFrame) -> DataFrame:
    """Every (symbol, date) where the payload side and the current bars disagree."""
    p = latest_payload_bars(payload_bars).select(
        "symbol", "date", F.col("close").alias("payload_close"), F.col("volume").alias("payload_volume"),
        F.lit(True).alias("_in_payload"))
    t = current.select("symbol", "date", F.col("close").alias("table_close"),
                       F.col("volume").alias("table_volume"), F.lit(True).alias("_in_table"))
    both = p.join(t, ["symbol", "date"], "full_outer")
    pc, tc, pv, tv = F.col("payload_close"), F.col("table_close"), F.col("payload_volume"), F.col("table_volume")
    close_differs = (pc.isNull() != tc.isNull()) | (F.abs(pc - tc) > F.lit(CLOSE_TOLERANCE))
    volume_differs = ~pv.eqNullSafe(tv)
    status = (F.when(F.col("_in_table").isNull(), F.lit("payload_only"))
              .when(F.col("_in_payload").isNull(), F.lit("table_only"))
              .when(F.coalesce(close_differs, F.lit(False)) | volume_differs, F.lit("mismatch")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("symbol", "date", "status", "payload_close", "table_close"))


def payload_extract_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between bars delivered in payloads and the current bars table."""
    classified = pl.classify_price_payloads(tables.price_payloads(spark, data_dir))
    return reconcile(pl.price_bars(classified), equities.current_bars_from(spark, data_dir, ["close", "volume"]))


def uncatalogued_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series fetched or extracted but missing from the catalogue, with where they appear."""
    extracted = tables.macro_indicators(spark, data_dir).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("extract_rows"))
    fetched = tables.indicator_payloads(spark, data_dir).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("payloads"))
    known = tables.series_catalogue(spark, data_dir).select("series_id")
    return (extracted.join(fetched, "series_id", "full_outer")
            .where(F.col("series_id").isNotNull())
            .join(known, "series_id", "left_anti")
            .select("series_id", F.coalesce("extract_rows", F.lit(0)).alias("extract_rows"),
                    F.coalesce("payloads", F.lit(0)).alias("payloads")))
