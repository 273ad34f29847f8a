"""Streams over landed extract rows: hourly arrival counts and late-bar alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickwise.functions.numeric import utc_hour_start
from tickwise.plans.audits import LATE_AFTER_DAYS, lateness_days
from tickwise.session import ensure_checkpoint_dir, work_dir
from tickwise.sources.keyed_table import read_or_empty
from tickwise.streaming.common import run_available, stream_table, write_batch_partition

LATE_ALERT_SCHEMA = "symbol string, date date, extract_id bigint, lateness_days bigint"


def _hour():
    return utc_hour_start("extracted_at").alias("window_start")


def record_arrivals(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's partial counts: rows per hour and the distinct (hour, extract) and
    (hour, symbol) pairs it saw.  Distinct counts stay exact across batches because the pairs, not
    per-batch counts, are kept; each batch's partials sit in its own partition (exactly once).
    """
    batch = batch.select("symbol", "extract_id", "extracted_at", _hour()).persist()
    try:
        write_batch_partition(batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows")),
                              f"{root}/rows", batch_id)
        write_batch_partition(batch.select("window_start", "extract_id").distinct(), f"{root}/extracts", batch_id)
        write_batch_partition(batch.where(F.col("symbol").isNotNull()).select("window_start", "symbol").distinct(),
                              f"{root}/symbols", batch_id)
    finally:
        batch.unpersist()


def hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Combine the partials of every batch into one row per hour of arrival."""
    def partial(name: str, ddl: str) -> DataFrame:
        return read_or_empty(spark, f"{root}/{name}", T.StructType.fromDDL(f"window_start timestamp, {ddl}, batch_id bigint"))

    rows = partial("rows", "rows bigint").groupBy("window_start").agg(F.sum("rows").alias("rows"))
    extracts = (partial("extracts", "extract_id bigint").groupBy("window_start")
                .agg(F.count_distinct("extract_id").alias("extracts")))
    symbols = (partial("symbols", "symbol string").groupBy("window_start")
               .agg(F.count_distinct("symbol").alias("symbols")))
    return (rows.join(extracts, "window_start", "left").join(symbols, "window_start", "left")
            .select("window_start", F.col("rows").cast("bigint"), F.coalesce("extracts", F.lit(0)).alias("extracts"),
                    F.coalesce("symbols", F.lit(0)).alias("symbols")))


def stream_extract_arrivals_hourly(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    writer = source.writeStream.foreachBatch(lambda df, batch_id: record_arrivals(df, root, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return hourly_arrivals(spark, root)


def late_bar_alerts(rows: DataFrame) -> DataFrame:
    """A stateless filter: every row with a date that landed more than 10 days after its month ended."""
    return (rows.where(F.col("date").isNotNull()).withColumn("lateness_days", lateness_days())
            .where(F.col("lateness_days") > LATE_AFTER_DAYS)
            .select("symbol", "date", "extract_id", "lateness_days"))


def stream_late_bar_alerts(spark: SparkSession, source: DataFrame, root: str) -> str:
    """Append late-bar alerts to Spark's exactly-once Parquet file sink; returns its path."""
    sink = f"{root}/alerts"
    writer = late_bar_alerts(source).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, f"{root}/checkpoint")
    return sink


# ---------------------------------------------------------------- jobs

def stream_extract_arrivals_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: rows, distinct extracts and distinct symbols, from a stream."""
    ensure_checkpoint_dir(spark)
    return stream_extract_arrivals_hourly(spark, stream_table(spark, data_dir, "equity_prices"),
                                          work_dir(spark, "stream_arrivals"))


def stream_late_bar_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert per landed bar arriving more than 10 days after its month ends, from a stream."""
    ensure_checkpoint_dir(spark)
    path = stream_late_bar_alerts(spark, stream_table(spark, data_dir, "equity_prices"),
                                  work_dir(spark, "stream_late_bars"))
    return spark.read.schema(LATE_ALERT_SCHEMA).parquet(path)
