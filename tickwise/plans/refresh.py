"""Load and publish jobs: CSV extracts, raw tables, current tables, views and the full refresh.

The full refresh chains every stage from landed payloads to the executive
summary.  Each stage writes its own output before the next one starts, so a
failure in a later stage leaves the earlier outputs in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.operators.current import latest_per_key
from tickwise.plans import audits, equities, ingest, macro, summary
from tickwise.schemas import BAR_COLUMNS, EQUITY_PRICES, MACRO_INDICATORS
from tickwise.session import work_dir
from tickwise.sources import csv_extracts, keyed_table, tables, versions, warehouse

log = logging.getLogger(__name__)

RAW_TABLES = {"raw_prices": "equity_prices", "raw_indicators": "macro_indicators"}


def csv_extract_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all extract rows as a CSV folder (replacing the previous extract) and read it back."""
    path = f"{work_dir(spark, 'csv_extract')}/equity_prices"
    prices = tables.equity_prices(spark, data_dir)
    csv_extracts.write_csv_extract(prices, path)
    return csv_extracts.read_csv_extract(spark, path, EQUITY_PRICES)


def csv_load_inferred_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bar columns to CSV, then load that CSV with detected, widened types."""
    path = f"{work_dir(spark, 'csv_load')}/prices"
    csv_extracts.write_csv_extract(tables.equity_prices(spark, data_dir).select(*BAR_COLUMNS), path)
    loaded = csv_extracts.load_csv_inferred(spark, path)
    return loaded.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in EQUITY_PRICES.fields if f.name in BAR_COLUMNS])


def raw_table_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw price and indicator tables with the landed extracts; report their row counts."""
    root = work_dir(spark, "raw_tables")
    for table, source in RAW_TABLES.items():
        warehouse.refresh_table(spark, tables.read_table(spark, data_dir, source), table, root)
    return warehouse.table_row_counts(spark, list(RAW_TABLES))


def current_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every extract into a current bars table keyed by (symbol, date) and return the table.

    The table is divided by bar month; re-applying the same extracts, or
    applying them in another order, leaves it unchanged.
    """
    path = f"{work_dir(spark, 'current_bars')}/bars"
    keyed = tables.equity_prices(spark, data_dir).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    keyed_table.upsert_latest(spark, keyed, path, equities.BAR_KEY, equities.DELIVERY_ORDER + equities.TIE_BREAK,
                              F.trunc("date", "month"))
    return versions.read_parts(spark, path, EQUITY_PRICES)


def current_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every release into a current observations table keyed by (series_id, date)."""
    path = f"{work_dir(spark, 'current_observations')}/observations"
    keyed_table.upsert_latest(spark, tables.macro_indicators(spark, data_dir), path,
                              ["series_id", "date"], ["extracted_at", "extract_id"],
                              F.year("date"))
    return versions.read_parts(spark, path, MACRO_INDICATORS)


def result_datasets(prices: DataFrame, observations: DataFrame) -> dict[str, DataFrame]:
    """The eight published datasets over current bars and current observations."""
    returns = equities.equity_returns(prices)
    return {
        "prices": prices,
        "indicators": observations,
        "equity_returns": returns,
        "macro_signals": macro.macro_signals(observations),
        "portfolio_performance": equities.portfolio_performance(returns),
        "risk_metrics": equities.risk_metrics(returns),
        "macro_summary": macro.macro_summary(observations),
        "executive_summary": summary.executive_summary(returns, observations),
    }


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight datasets as SQL views and report each one's row count."""
    prices = equities.current_bars_from(spark, data_dir)
    observations = macro.current_observations_from(spark, data_dir)
    return warehouse.publish_views(spark, result_datasets(prices, observations))


def end_to_end_refresh(spark: SparkSession, price_payloads: DataFrame, indicator_payloads: DataFrame,
                       catalogue: DataFrame, root: str) -> DataFrame:
    """Payloads to the executive summary: ingest, extracts, raw tables, checks, views and marts.

    Bars come from the latest request per (symbol, date); observations from
    the latest request per (indicator name, date).  Rejects and not-null
    results are written as side outputs under ``root``.
    """
    prices_run = ingest.ingest_price_payloads(spark, price_payloads, f"{root}/ingest/prices")
    indicators_run = ingest.ingest_indicator_payloads(spark, indicator_payloads, catalogue,
                                                      f"{root}/ingest/indicators")
    log.info("ingested %d bars (%d payloads rejected), %d observations (%d payloads rejected)",
             prices_run.rows_written, prices_run.payloads_rejected,
             indicators_run.rows_written, indicators_run.payloads_rejected)

    bar_extract = spark.read.parquet(prices_run.extract_path)
    obs_extract = spark.read.parquet(indicators_run.extract_path)
    csv_extracts.write_csv_extract(bar_extract, f"{root}/extracts/prices")
    csv_extracts.write_csv_extract(obs_extract, f"{root}/extracts/indicators")

    warehouse.refresh_table(spark, csv_extracts.read_csv_extract(spark, f"{root}/extracts/prices", bar_extract.schema),
                            "ingested_prices", f"{root}/tables")
    warehouse.refresh_table(spark, csv_extracts.read_csv_extract(spark, f"{root}/extracts/indicators",
                                                                 obs_extract.schema),
                            "ingested_indicators", f"{root}/tables")
    raw_prices, raw_indicators = spark.table("ingested_prices"), spark.table("ingested_indicators")

    checks = audits.not_null_checks({"equity_prices": raw_prices, "macro_indicators": raw_indicators})
    checks.write.mode("errorifexists").parquet(f"{root}/checks/not_null")

    bars = latest_per_key(raw_prices, ["symbol", "date"], ["requested_at", "payload_id"])
    observations = latest_per_key(raw_indicators, ["indicator_name", "date"], ["requested_at", "payload_id"])
    warehouse.register_views(result_datasets(bars, observations))

    spark.table("executive_summary").write.mode("errorifexists").parquet(f"{root}/marts/executive_summary")
    return spark.read.parquet(f"{root}/marts/executive_summary")


def end_to_end_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from landed payloads to the executive summary."""
    return end_to_end_refresh(spark, tables.price_payloads(spark, data_dir),
                              tables.indicator_payloads(spark, data_dir),
                              tables.series_catalogue(spark, data_dir), work_dir(spark, "end_to_end"))
