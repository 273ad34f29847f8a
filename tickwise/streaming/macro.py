"""Streams over indicator releases: the latest value per indicator and revision alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tickwise.plans import macro
from tickwise.schemas import MACRO_INDICATORS
from tickwise.session import ensure_checkpoint_dir, work_dir
from tickwise.sources import versions
from tickwise.sources.keyed_table import upsert_latest
from tickwise.streaming.common import run_available, stream_table, write_batch_partition

SUMMARY_SCHEMA = "indicator_name string, latest_value double, latest_date date"
ALERT_SCHEMA = "series_id string, date date, old_value double, new_value double, extract_id bigint"
#: The release last seen of each observation.
SEEN_SCHEMA = T.StructType([field for field in MACRO_INDICATORS.fields
                            if field.name in ("series_id", "date", "value", "extract_id", "extracted_at")])


def refresh_macro_latest(spark: SparkSession, batch: DataFrame, observations_path: str, summary_path: str,
                         batch_id: int) -> None:
    """Merge a batch of releases into current observations, then write the summary as of this batch.

    Each batch's summary lands in its own partition; the newest partition is
    the current summary, and a replayed batch rewrites only its own.
    """
    upsert_latest(spark, batch, observations_path, ["series_id", "date"], ["extracted_at", "extract_id"],
                  F.year("date"))
    current = versions.read_parts(spark, observations_path, MACRO_INDICATORS)
    write_batch_partition(macro.macro_summary(current), summary_path, batch_id)


def latest_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The summary written by the newest batch."""
    summaries = spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id bigint").parquet(summary_path)
    newest = summaries.agg(F.max("batch_id")).scalar()
    return summaries.where(F.col("batch_id") == newest).drop("batch_id")


def stream_macro_latest(spark: SparkSession, source: DataFrame, root: str) -> str:
    """Keep each indicator's latest value current as releases stream in; returns the summary's path."""
    observations, summary = f"{root}/current_observations", f"{root}/macro_summary"
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: refresh_macro_latest(spark, df, observations, summary, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return summary


def _observation_year():
    return F.coalesce(F.year("date"), F.lit(0)).cast("string")


def record_revisions(spark: SparkSession, batch: DataFrame, seen_path: str, alerts_path: str, batch_id: int) -> None:
    """Write the alerts of a micro-batch: its releases that change an already seen observation's value (NULLs compare equal).

    The value last seen per (series_id, date) is kept in a table divided by year.
    Within a micro-batch a key's rows are taken in release order (extracted_at,
    then extract_id).  Alerts go to the batch's own folder before the table moves
    on, so a batch replayed after a restart either finds the table as it was or
    has nothing left to do.
    """
    stored, applied = versions.current_folders(spark, seen_path)
    if applied > batch_id:
        return
    value = F.when(~F.isnan("value"), F.col("value")).alias("value")
    releases = batch.select("series_id", "date", value, "extract_id", "extracted_at", F.lit(False).alias("seen"))
    if stored:
        # Years are bounded by the calendar, not by the data.
        years = [row[0] for row in releases.select(_observation_year()).distinct().collect()]
        releases = releases.unionByName(versions.read_parts(spark, seen_path, SEEN_SCHEMA, years).withColumn("seen", F.lit(True)))
    in_order = Window.partitionBy("series_id", "date").orderBy(F.desc("seen"), "extracted_at", "extract_id", "value")
    judged = releases.withColumns({"old": F.lag(F.struct("value")).over(in_order),
                                   "newer": F.lead("extract_id").over(in_order).isNotNull()})
    (judged.where(~F.col("seen") & F.col("old").isNotNull() & ~F.col("old.value").eqNullSafe(F.col("value")))
     .select("series_id", "date", F.col("old.value").alias("old_value"), F.col("value").alias("new_value"), "extract_id")
     .write.mode("overwrite").parquet(f"{alerts_path}/{batch_id}"))
    versions.replace_parts(spark, judged.where(~F.col("newer")).select(*SEEN_SCHEMA.fieldNames())
                           .withColumn(versions.PART, _observation_year()), seen_path, batch_id + 1)


def stream_indicator_revision_alerts(spark: SparkSession, source: DataFrame, root: str) -> str:
    """Write revision alerts exactly once, a folder of Parquet files per micro-batch; returns the path of them all."""
    seen, alerts = f"{root}/seen", f"{root}/alerts"
    writer = source.writeStream.foreachBatch(lambda df, batch_id: record_revisions(spark, df, seen, alerts, batch_id))
    run_available(writer, f"{root}/checkpoint")
    return f"{alerts}/*"


# ---------------------------------------------------------------- jobs

def stream_macro_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator's latest value, maintained from releases read as a stream."""
    ensure_checkpoint_dir(spark)
    path = stream_macro_latest(spark, stream_table(spark, data_dir, "macro_indicators"),
                               work_dir(spark, "stream_macro"))
    return latest_summary(spark, path)


def stream_indicator_revision_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for releases that change a published observation, from releases read as a stream."""
    ensure_checkpoint_dir(spark)
    path = stream_indicator_revision_alerts(spark, stream_table(spark, data_dir, "macro_indicators"),
                                            work_dir(spark, "stream_revisions"))
    return spark.read.schema(ALERT_SCHEMA).parquet(path)
