"""Raw tables and published views.

A raw table is a catalog table over a Parquet folder.  A refresh writes the
whole new input to a fresh folder first and only then points the table at it
(``ALTER TABLE ... SET LOCATION``), so a load whose input fails to read or
parse raises before the table changes: readers keep the previous contents.
Each table refreshes on its own; two tables are not one transaction.

Views are session views over the current tables.  A view over a DataFrame
keeps the file listing it was built with, so views are registered again
after every refresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def refresh_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Replace the contents of table ``name`` with ``df``; returns the new data folder.

    The input is written in full to ``root/name/<new id>`` before the table
    is switched to it.  When the new input keeps the table's schema the
    switch is a single ``ALTER TABLE ... SET LOCATION``; a new schema
    re-creates the table entry over the new folder (the table is external,
    so no data is removed either way).
    """
    location = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    written = spark.read.parquet(location).schema
    if table_exists(spark, name) and spark.table(name).schema == written:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    elif table_exists(spark, name):
        # The successor exists in full before the old entry goes.
        successor = f"{name}_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {successor} USING parquet LOCATION '{location}'")
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {successor} RENAME TO {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return location


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table with the row count a SQL count over its name returns."""
    out = None
    for name in names:
        rows = spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}")
        out = rows if out is None else out.unionByName(rows)
    return out


def register_views(datasets: dict[str, DataFrame]) -> None:
    """Register each dataset as a session view under its name (no data is read)."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)


def publish_views(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """Register each dataset as a session view under its name; report each view's row count.

    The counts are a lazy DataFrame: they are computed only when it is read.
    """
    register_views(datasets)
    out = None
    for name in datasets:
        rows = spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
        out = rows if out is None else out.unionByName(rows)
    return out.select("view_name", F.col("row_count").cast("bigint"))
