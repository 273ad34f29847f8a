"""Macro datasets: current observations, signals, the latest values and their pivot.

Indicator series are small next to bars (one row per period), but every
operator still partitions by the series or indicator key, so the work spreads
with the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.labels import economic_health_signal, trend_direction
from tickwise.functions.numeric import r4, safe_pct_change
from tickwise.operators.current import latest_per_key
from tickwise.operators.series import latest_n, ordered, recency_rank_within, rolling_mean6_r4
from tickwise.schemas import HEADLINE_INDICATORS, OBSERVATION_COLUMNS, PAYLOAD_ENTRY_LIMIT
from tickwise.sources import tables

OBSERVATION_KEY = ["series_id", "date"]
RELEASE_ORDER = ["extracted_at", "extract_id"]

MACRO_SIGNAL_COLUMNS = [
    "series_id", "indicator_name", "date", "value", "previous_value", "absolute_change",
    "pct_change", "rolling_3p_avg", "rolling_6p_avg", "recency_rank", "trend_direction",
    "economic_health_signal",
]


def current_observations(indicators: DataFrame) -> DataFrame:
    """One observation per (series_id, date): the latest release (extracted_at, then extract_id)."""
    return latest_per_key(indicators.select(*OBSERVATION_COLUMNS), OBSERVATION_KEY, RELEASE_ORDER)


def macro_signals(observations: DataFrame) -> DataFrame:
    """Previous value, change, percent change, 3- and 6-period means, rank and labels.

    Series are indicator-name groups (a NULL name is one group) ordered by
    date, ties by series id.  Labels read the rounded change, so a move that
    rounds to zero is STABLE.
    """
    w = ordered("indicator_name", ["date", "series_id"])
    prev = F.lag("value").over(w)
    value = F.col("value")
    out = (observations
           .withColumn("previous_value", prev)
           .withColumn("absolute_change", r4(value - F.col("previous_value")))
           .withColumn("pct_change", r4(safe_pct_change(value, F.col("previous_value"))))
           .withColumn("rolling_3p_avg", rolling_mean6_r4(value, w, 3))
           .withColumn("rolling_6p_avg", rolling_mean6_r4(value, w, 6))
           .withColumn("recency_rank", recency_rank_within(w))
           .withColumn("trend_direction", trend_direction("absolute_change"))
           .withColumn("economic_health_signal",
                       economic_health_signal("indicator_name", "absolute_change")))
    return out.select(*MACRO_SIGNAL_COLUMNS)


def macro_summary(observations: DataFrame) -> DataFrame:
    """Per indicator name, the newest observation's value (even NULL) and date; ties by greatest series id."""
    newest = F.max(F.struct("date", "series_id", "value"))
    return (observations.groupBy("indicator_name").agg(newest.alias("_n"))
            .select("indicator_name", F.col("_n.value").alias("latest_value"),
                    F.col("_n.date").alias("latest_date")))


def indicator_pivot(summary: DataFrame) -> DataFrame:
    """Exactly one row holding the latest value of each headline indicator.

    A global aggregate has no grouping key, so it yields one row even over no
    input; names compare exactly and other names are ignored.
    """
    return summary.agg(*[
        F.max(F.when(F.col("indicator_name") == name, F.col("latest_value"))).alias(name)
        for name in HEADLINE_INDICATORS
    ])


def series_latest_n(observations: DataFrame, n: int = PAYLOAD_ENTRY_LIMIT) -> DataFrame:
    """The ``n`` newest observations of each series with their recency rank."""
    return (latest_n(observations, "series_id", "date", n)
            .select("series_id", "indicator_name", "date", "value", "recency_rank"))


def catalogue_name_lookup(indicators: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Keep rows of catalogued series and take the catalogue's indicator name.

    The catalogue has one row per series; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    names = catalogue.select("series_id", F.col("indicator_name").alias("_catalogue_name"))
    return (indicators.join(names, "series_id", "inner")
            .select("series_id", F.col("_catalogue_name").alias("indicator_name"),
                    "date", "value", "extract_id", "extracted_at"))


# ---------------------------------------------------------------- jobs

def current_observations_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_observations(tables.macro_indicators(spark, data_dir))


def macro_signals_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_signals(current_observations_from(spark, data_dir))


def macro_summary_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_summary(current_observations_from(spark, data_dir))


def macro_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current observation with change, means, rank, trend and health labels."""
    return macro_signals_from(spark, data_dir)


def macro_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator's newest observation: its value and date."""
    return macro_summary_from(spark, data_dir)


def indicator_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the latest value of each of the four headline indicators."""
    return indicator_pivot(macro_summary_from(spark, data_dir))


def series_latest_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 30 current observations of each series."""
    return series_latest_n(current_observations_from(spark, data_dir))


def catalogue_name_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows of catalogued series, named by the catalogue."""
    return catalogue_name_lookup(tables.macro_indicators(spark, data_dir),
                                 tables.series_catalogue(spark, data_dir))
