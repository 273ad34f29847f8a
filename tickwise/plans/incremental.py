"""Resumable payload ingest: process landed payloads in time-ordered batches, exactly once.

A batch holds the payloads of one period of ``requested_at`` that no earlier
batch has processed, so payloads that land late form a batch of their own.
Each batch's bars and rejects are written to the batch's own partition, and
only then are its payload ids recorded.  A run stopped at any point and started
again takes up every unrecorded payload and rewrites a half-written batch in
place, so every payload's rows appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickwise.functions.numeric import utc_date
from tickwise.plans.ingest import PRICE_INGEST_COLUMNS
from tickwise.session import work_dir
from tickwise.sources import payloads as pl
from tickwise.sources import tables
from tickwise.sources.keyed_table import read_if_exists, read_or_empty

BATCH_COLUMN = "batch"
BAR_SCHEMA = ("payload_id bigint, symbol string, date date, open double, high double, low double, "
              "close double, volume bigint")
REJECT_SCHEMA = "payload_id bigint, symbol string, reason string"


class ResumablePriceIngest:
    """Incremental price-payload ingest whose progress lives under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, period: str = "year"):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.period = period

    @property
    def bars_path(self) -> str:
        return f"{self.state_dir}/bars"

    @property
    def rejects_path(self) -> str:
        return f"{self.state_dir}/rejects"

    @property
    def progress_path(self) -> str:
        return f"{self.state_dir}/progress"

    def pending(self, payloads: DataFrame) -> DataFrame:
        """The payloads that no recorded batch holds."""
        schema = T.StructType.fromDDL(f"payload_id bigint, {BATCH_COLUMN} string")
        done = read_or_empty(self.spark, self.progress_path, schema)
        return payloads.join(done.select("payload_id"), "payload_id", "left_anti")

    def _recorded(self) -> list[str]:
        progress = read_if_exists(self.spark, self.progress_path)
        return [] if progress is None else [str(r[0]) for r in progress.select(BATCH_COLUMN).distinct().collect()]

    def _write_batch(self, df: DataFrame, path: str, batch: str) -> None:
        (df.withColumn(BATCH_COLUMN, F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(path))

    def run(self, payloads: DataFrame, max_batches: int | None = None) -> int:
        """Process pending payloads in time order, in ``max_batches`` batches at most; returns how many ran."""
        # One row per period: bounded by the calendar.
        period = F.trunc(utc_date("requested_at"), self.period)
        bounds = (self.pending(payloads).groupBy(period.alias("start"))
                  .agg(F.unix_micros(F.min("requested_at")).alias("first"), F.unix_micros(F.max("requested_at")).alias("last"))
                  .orderBy("start").limit(max_batches if max_batches is not None else 1 << 30).collect())
        recorded = self._recorded()
        for row in bounds:
            batch = f"{row['start']}_{sum(name.startswith(str(row['start'])) for name in recorded)}"
            within = F.col("requested_at").between(F.timestamp_micros(F.lit(row["first"])), F.timestamp_micros(F.lit(row["last"])))
            classified = pl.classify_price_payloads(self.pending(payloads.where(within))).drop("payload").checkpoint(eager=True)
            self._write_batch(pl.price_bars(classified).select(*PRICE_INGEST_COLUMNS), self.bars_path, batch)
            self._write_batch(pl.payload_rejects(classified, "payload_id", "symbol"), self.rejects_path, batch)
            self._write_batch(classified.select("payload_id"), self.progress_path, batch)
        return len(bounds)

    def bars(self) -> DataFrame:
        schema = T.StructType.fromDDL(f"{BAR_SCHEMA}, {BATCH_COLUMN} string")
        return read_or_empty(self.spark, self.bars_path, schema).select(*PRICE_INGEST_COLUMNS)

    def rejects(self) -> DataFrame:
        schema = T.StructType.fromDDL(f"{REJECT_SCHEMA}, {BATCH_COLUMN} string")
        return read_or_empty(self.spark, self.rejects_path, schema).select("payload_id", "symbol", "reason")


def payload_resume_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price payloads batch by batch from saved progress; returns every ingested bar."""
    job = ResumablePriceIngest(spark, work_dir(spark, "payload_resume"))
    job.run(tables.price_payloads(spark, data_dir))
    return job.bars()
