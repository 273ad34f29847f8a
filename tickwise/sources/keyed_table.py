"""A Parquet table kept current by key: upsert of a batch of deliveries.

The table is divided by a coarse expression (for bars, the month of the bar
date).  An upsert reads only the parts its batch touches, merges them with the
batch by latest delivery per key, and replaces them at once (see ``versions``):
a run that stops halfway leaves the table as it was.  Merging is idempotent, so
a batch that is applied again leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, types as T

from tickwise.operators.current import latest_per_key
from tickwise.sources import versions
from tickwise.sources.versions import read_if_exists


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly partitioned) table with its schema; empty when nothing was ever written there.

    A partitioned write of no rows leaves no data files, so the schema is
    always given rather than inferred.
    """
    found = read_if_exists(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def upsert_latest(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                  order: Sequence[str], part: Column) -> None:
    """Merge ``updates`` into the keyed table at ``path``, latest ``order`` winning per key.

    ``part`` says which part of the table a key belongs to.  Read the table with
    ``versions.read_parts``.
    """
    batch = latest_per_key(updates, keys, order)
    if versions.current_folders(spark, path)[0]:
        batch = batch.persist()
        # Parts are bounded by the layout (months, buckets), not by the data.
        touched = [row[0] for row in batch.select(part.cast("string")).distinct().collect()]
        stored = versions.read_parts(spark, path, updates.schema, touched)
        versions.replace_parts(spark, latest_per_key(stored.unionByName(batch), keys, order)
                               .withColumn(versions.PART, part.cast("string")), path)
        batch.unpersist()
    else:
        versions.replace_parts(spark, batch.withColumn(versions.PART, part.cast("string")), path)
