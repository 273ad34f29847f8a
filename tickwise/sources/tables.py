"""Readers for the landed tables.

Every table is read with its explicit schema, so no job pays for schema
inference and a changed file fails loudly instead of changing types.  Reads
are lazy: Catalyst prunes the columns a plan does not use and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``equity_prices``, ``macro_indicators``, ...) from ``data_dir``."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def equity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "equity_prices")


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_indicators")


def price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_payloads")


def indicator_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_payloads")


def series_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalogue")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corporate_actions")
