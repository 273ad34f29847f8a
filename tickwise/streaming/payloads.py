"""Stream over landed price payloads: flatten as they land, quarantine bad ones, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.ingest import PRICE_INGEST_COLUMNS
from tickwise.session import ensure_checkpoint_dir, work_dir
from tickwise.sources import payloads as pl
from tickwise.streaming.common import run_available, stream_table, write_batch_partition

BAR_SCHEMA = ("payload_id bigint, symbol string, date date, open double, high double, low double, "
              "close double, volume bigint")
REJECT_SCHEMA = "payload_id bigint, symbol string, reason string"


def ingest_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Parse one micro-batch once; append its bars and rejects to their batch partitions."""
    classified = pl.classify_price_payloads(batch).drop("payload").persist()
    try:
        write_batch_partition(pl.price_bars(classified).select(*PRICE_INGEST_COLUMNS), f"{root}/bars", batch_id)
        write_batch_partition(pl.payload_rejects(classified, "payload_id", "symbol"), f"{root}/rejects", batch_id)
    finally:
        classified.unpersist()


def stream_payload_ingest(spark: SparkSession, source: DataFrame, root: str) -> tuple[str, str]:
    """Flatten price payloads as they land; returns the bar and reject sink paths."""
    writer = source.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, root, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return f"{root}/bars", f"{root}/rejects"


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a batch-partitioned sink with its explicit schema (empty when nothing was written)."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")


def stream_payload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of price payloads flattened as a stream (rejects in their own sink)."""
    ensure_checkpoint_dir(spark)
    bars, _ = stream_payload_ingest(spark, stream_table(spark, data_dir, "price_payloads"),
                                    work_dir(spark, "stream_payloads"))
    return read_sink(spark, bars, BAR_SCHEMA).select(*PRICE_INGEST_COLUMNS)
