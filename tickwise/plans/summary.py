"""The executive summary: per-symbol performance beside the latest headline indicators.

Performance and volatility come from one per-symbol aggregate (they share
their filter and key).  The four indicator values form exactly one row; they
are attached as a scalar subquery, which Spark evaluates once and inlines as
a constant into the per-symbol projection, so no join and no shuffle is
needed to put them beside every symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.plans import equities, macro
from tickwise.schemas import HEADLINE_INDICATORS

SUMMARY_COLUMNS = [
    "symbol", "trading_days", "avg_daily_return_pct", "best_daily_return_pct",
    "worst_daily_return_pct", "volatility", *HEADLINE_INDICATORS,
]


def attach_indicator_snapshot(df: DataFrame, pivot: DataFrame) -> DataFrame:
    """Add the headline indicator columns of the one-row ``pivot`` to every row of ``df``."""
    snapshot = pivot.select(F.struct(*HEADLINE_INDICATORS).alias("s")).scalar()
    return df.select("*", *[snapshot.getField(name).alias(name) for name in HEADLINE_INDICATORS])


def executive_summary(returns: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per symbol with returns: performance, volatility and the four latest indicators."""
    stats = equities.performance_and_risk(returns).select(
        "symbol",
        F.col("n").alias("trading_days"),
        F.col("mean").alias("avg_daily_return_pct"),
        F.col("best").alias("best_daily_return_pct"),
        F.col("worst").alias("worst_daily_return_pct"),
        "volatility",
    )
    pivot = macro.indicator_pivot(macro.macro_summary(observations))
    return attach_indicator_snapshot(stats, pivot).select(*SUMMARY_COLUMNS)


def performance_risk_join(performance: DataFrame, risk: DataFrame) -> DataFrame:
    """Performance rows with the volatility of the same symbol (left join on symbol)."""
    return performance.join(risk.select("symbol", "volatility"), "symbol", "left")


def executive_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol: performance, volatility and the latest headline indicators."""
    return executive_summary(equities.daily_returns_from(spark, data_dir),
                             macro.current_observations_from(spark, data_dir))
