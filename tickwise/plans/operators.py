"""Single-operator views of the published datasets.

Each function exposes one derived measure (a lag, a return, a rolling
statistic, a label, a join) as its own result keyed like its dataset, so an
operator can be run, timed and checked on its own.  Catalyst prunes the
windows a projection does not use, so each runs only the work it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions import numeric
from tickwise.plans import equities, macro, summary
from tickwise.schemas import CURRENT_BAR_COLUMNS
from tickwise.sources import tables


def _equity(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return equities.equity_returns_from(spark, data_dir).select("symbol", "date", column)


def _macro(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return macro.macro_signals_from(spark, data_dir).select("series_id", "indicator_name", "date", column)


def previous_close(spark, data_dir):
    """Close of each symbol's preceding bar."""
    return _equity(spark, data_dir, "previous_close")


def daily_return_pct(spark, data_dir):
    """Close-to-close return in percent, 4 places."""
    return _equity(spark, data_dir, "daily_return_pct")


def rolling_7d_avg_return_pct(spark, data_dir):
    """Exact mean of the last 7 bars' returns."""
    return _equity(spark, data_dir, "rolling_7d_avg_return_pct")


def rolling_30d_avg_return_pct(spark, data_dir):
    """Exact mean of the last 30 bars' returns."""
    return _equity(spark, data_dir, "rolling_30d_avg_return_pct")


def rolling_30d_volatility(spark, data_dir):
    """Sample standard deviation of the last 30 bars' returns."""
    return _equity(spark, data_dir, "rolling_30d_volatility")


def rolling_7d_high(spark, data_dir):
    """Highest high of the last 7 bars."""
    return _equity(spark, data_dir, "rolling_7d_high")


def rolling_7d_low(spark, data_dir):
    """Lowest low of the last 7 bars."""
    return _equity(spark, data_dir, "rolling_7d_low")


def rolling_30d_avg_volume(spark, data_dir):
    """Mean volume of the last 30 bars, whole."""
    return _equity(spark, data_dir, "rolling_30d_avg_volume")


def cumulative_return_pct(spark, data_dir):
    """Percent change of close from the symbol's first bar."""
    return _equity(spark, data_dir, "cumulative_return_pct")


def price_recency_rank(spark, data_dir):
    """Bars numbered from the newest per symbol."""
    return _equity(spark, data_dir, "recency_rank")


def previous_value(spark, data_dir):
    """Value of each indicator's preceding observation."""
    return _macro(spark, data_dir, "previous_value")


def absolute_change(spark, data_dir):
    """Value minus previous value, 4 places."""
    return _macro(spark, data_dir, "absolute_change")


def pct_change(spark, data_dir):
    """Percent change from the previous value, 4 places."""
    return _macro(spark, data_dir, "pct_change")


def rolling_3p_avg(spark, data_dir):
    """Exact mean of the last 3 observations."""
    return _macro(spark, data_dir, "rolling_3p_avg")


def rolling_6p_avg(spark, data_dir):
    """Exact mean of the last 6 observations."""
    return _macro(spark, data_dir, "rolling_6p_avg")


def indicator_recency_rank(spark, data_dir):
    """Observations numbered from the newest per indicator."""
    return _macro(spark, data_dir, "recency_rank")


def trend_direction(spark, data_dir):
    """Sign label of each rounded change."""
    return _macro(spark, data_dir, "trend_direction")


def economic_health_signal(spark, data_dir):
    """Good-or-bad label of each change, per indicator."""
    return _macro(spark, data_dir, "economic_health_signal")


def safe_pct_change(spark, data_dir):
    """Unrounded close-to-close percent change; NULL for a zero or missing base."""
    returns = equities.daily_returns_from(spark, data_dir)
    return returns.select("symbol", "date", "close", "previous_close",
                          numeric.safe_pct_change(F.col("close"), F.col("previous_close")).alias("pct_change"))


def round_measure(spark, data_dir):
    """The percent change rounded half away from zero to 4 places."""
    return safe_pct_change(spark, data_dir).withColumn("pct_change_r4", numeric.r4(F.col("pct_change")))


def staging_prices(spark, data_dir):
    """Every landed price extract row, unchanged (repeats kept)."""
    return tables.equity_prices(spark, data_dir).select(*CURRENT_BAR_COLUMNS)


def staging_indicators(spark, data_dir):
    """Every landed indicator release row, unchanged (repeats kept)."""
    return tables.macro_indicators(spark, data_dir)


def performance_risk_join(spark, data_dir):
    """Portfolio performance with each symbol's volatility from the risk metrics."""
    returns = equities.daily_returns_from(spark, data_dir)
    return summary.performance_risk_join(equities.portfolio_performance(returns), equities.risk_metrics(returns))


def indicator_snapshot_attach(spark, data_dir):
    """Portfolio performance with the one-row headline indicator snapshot beside every symbol."""
    pivot = macro.indicator_pivot(macro.macro_summary_from(spark, data_dir))
    return summary.attach_indicator_snapshot(equities.portfolio_performance_job(spark, data_dir), pivot)
