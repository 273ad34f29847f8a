"""Folders whose contents are replaced at once, by any process, without deleting anything.

New contents go to a new folder under ``data``.  Only once they are complete, an
entry under ``entries`` points to them; it is one small file, so it is there or
not.  Readers follow the newest entry of each part.  A write that stops halfway
is never seen, a read that has begun keeps its files, and what was replaced stays
until someone with a view of all readers removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

ENTRY_SCHEMA = "part string, number bigint, folder string"
#: Column, and part of the folder names, that says which part a row belongs to.
PART = "part"
#: The part of a folder that is only ever replaced as a whole.
WHOLE = "whole"


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet files at ``path``, or None when nothing was ever written there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def current_folders(spark: SparkSession, path: str) -> tuple[dict[str, str], int]:
    """The newest folder of each part, and the number of the newest entry (0 if there is none).

    There are as many parts as the layout has, whatever the amount of data.
    """
    entries = read_if_exists(spark, f"{path}/entries", ENTRY_SCHEMA)
    if entries is None:
        return {}, 0
    newest = entries.groupBy("part").agg(F.max(F.struct("number", "folder")).alias("newest")).collect()
    return ({row.part: f"{path}/data/{row.newest.folder}" for row in newest}, max((row.newest.number for row in newest), default=0))


def replace(spark: SparkSession, path: str, write: Callable[[str], None], number: int | None = None) -> str:
    """Let ``write`` fill a new folder, then make it the contents of ``path``; returns the new folder."""
    if number is None:
        number = current_folders(spark, path)[1] + 1
    folder = uuid.uuid4().hex
    write(f"{path}/data/{folder}")
    _point(spark.range(0, 1, 1, 1).select(F.lit(WHOLE).alias(PART)), path, number, folder)
    return f"{path}/data/{folder}"


def current(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the contents of ``path``, if it was ever written by ``replace``."""
    return current_folders(spark, path)[0].get(WHOLE)


def replace_parts(spark: SparkSession, rows: DataFrame, path: str, number: int | None = None) -> None:
    """Replace those parts of a Parquet table that ``rows`` has rows of, as named in its column ``part`` (string)."""
    if number is None:
        number = current_folders(spark, path)[1] + 1
    folder = uuid.uuid4().hex
    # One task writes a part, or a few if it is large, so files do not multiply with the number of tasks.
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/data/{folder}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/data/{folder}").select(PART).distinct()
    _point(written, path, number, folder)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of a table written by ``replace_parts``; of ``parts`` only, if given.  Empty if it has none."""
    folders = current_folders(spark, path)[0]
    paths = [f"{folder}/{PART}={part}" for part, folder in folders.items() if parts is None or part in set(parts)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _point(parts: DataFrame, path: str, number: int, folder: str) -> None:
    (parts.select(F.col(PART), F.lit(number).cast("bigint").alias("number"), F.lit(folder).alias("folder"))
     .coalesce(1).write.mode("append").parquet(f"{path}/entries"))
