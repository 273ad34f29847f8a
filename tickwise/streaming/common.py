"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickwise.schemas import TABLE_SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed table ``name`` under ``data_dir`` as a stream of its Parquet files.

    The table may be one file, several files whose names start with its name,
    or a folder of parts.  What lands later is picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything available now, in as many micro-batches as it takes, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing that partition only.

    A batch replayed after a restart has the same id and overwrites its own
    rows, so the sink holds every batch's rows exactly once.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
