"""Equity datasets: current bars, returns and the per-symbol marts.

Plan shape (one job reading ``equity_prices``)::

    scan (symbol, date, prices, volume, extract stamps; NULL keys filtered in the scan)
      -> hash aggregate by (symbol, date): latest delivery per bar (map-side combine)
      -> shuffle by symbol -> sort by date -> one window pass for W1..W9
      -> second sort (date descending) for the recency rank
      -> per-symbol aggregates reuse the symbol partitioning (no further shuffle)

A symbol's partition holds at most one row per trading day, so its size is
bounded by the calendar however many times a bar was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.numeric import (
    exact_mean_r4, mean_r4, r4, safe_pct_change, units4,
)
from tickwise.operators.current import latest_per_key
from tickwise.operators.series import (
    ordered, recency_rank_within, rolling_mean_r4, rolling_stddev_r4, running, spread, trailing,
)
from tickwise.schemas import CURRENT_BAR_COLUMNS
from tickwise.sources import tables

BAR_KEY = ["symbol", "date"]
DELIVERY_ORDER = ["extracted_at", "extract_id"]
#: How two deliveries of one bar with equal stamps but different values are
#: ordered: by these columns, greatest first.  Every job resolves such ties
#: the same way, and a job carrying only some bar values carries the prefix
#: of this order up to the last value it needs, so jobs agree on the values
#: they share.
TIE_BREAK = ["close", "volume", "open", "high", "low"]

EQUITY_RETURN_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume", "previous_close",
    "daily_return_pct", "rolling_7d_avg_return_pct", "rolling_30d_avg_return_pct",
    "rolling_30d_volatility", "rolling_7d_high", "rolling_7d_low", "rolling_30d_avg_volume",
    "cumulative_return_pct", "recency_rank",
]


def current_bars(prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One bar per (symbol, date) from the latest delivery (greatest extracted_at, then extract_id).

    Rows with a NULL symbol or date cannot be placed and are left out; NULL
    prices and volumes of the chosen row are kept.  ``columns`` limits the
    bar values carried through the merge (default: all of them), so a job
    that needs only closes reads only closes from storage.
    """
    wanted = TIE_BREAK if columns is None else TIE_BREAK[:max([TIE_BREAK.index(c) + 1 for c in columns], default=0)]
    keyed = (prices.select(*[c for c in CURRENT_BAR_COLUMNS if c in BAR_KEY + DELIVERY_ORDER + wanted])
             .where(F.col("symbol").isNotNull() & F.col("date").isNotNull()))
    return latest_per_key(keyed, BAR_KEY, DELIVERY_ORDER + wanted)


def with_daily_returns(bars: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Add ``previous_close`` and the 4-place ``daily_return_pct``."""
    w = ordered(key, order)
    prev = F.lag("close").over(w)
    return (spread(bars, key).withColumn("previous_close", prev)
            .withColumn("daily_return_pct", r4(safe_pct_change(F.col("close"), F.col("previous_close")))))


def equity_returns(bars: DataFrame) -> DataFrame:
    """Returns, rolling 7- and 30-bar statistics, cumulative return and recency rank per bar.

    Windows count bars (not days) and include the current bar; partial
    windows still give values and NULLs are skipped.  Means of returns are
    exact means of the 4-place returns.
    """
    w = ordered("symbol", "date")
    ret = F.col("daily_return_pct")
    first_close = F.first("close", ignorenulls=False).over(running(w))
    out = (with_daily_returns(bars)
           .withColumn("rolling_7d_avg_return_pct", rolling_mean_r4(ret, w, 7))
           .withColumn("rolling_30d_avg_return_pct", rolling_mean_r4(ret, w, 30))
           .withColumn("rolling_30d_volatility", rolling_stddev_r4(ret, w, 30))
           .withColumn("rolling_7d_high", F.max("high").over(trailing(w, 7)))
           .withColumn("rolling_7d_low", F.min("low").over(trailing(w, 7)))
           .withColumn("rolling_30d_avg_volume",
                       F.round(F.sum("volume").over(trailing(w, 30)).cast("double")
                               / F.nullif(F.count("volume").over(trailing(w, 30)), F.lit(0)), 0) + F.lit(0.0))
           .withColumn("cumulative_return_pct", r4(safe_pct_change(F.col("close"), first_close)))
           .withColumn("recency_rank", recency_rank_within(w)))
    return out.select(*EQUITY_RETURN_COLUMNS)


def valid_returns(returns: DataFrame) -> DataFrame:
    """Rows that have a daily return."""
    return returns.where(F.col("daily_return_pct").isNotNull())


def performance_and_risk(returns: DataFrame) -> DataFrame:
    """Per symbol, every return statistic of the marts in one aggregate.

    ``portfolio_performance`` and ``risk_metrics`` share their filter and key,
    so computing both from one pass scans and windows the bars once.
    """
    ret = F.col("daily_return_pct")
    return (valid_returns(returns).groupBy("symbol").agg(
        F.count(ret).alias("n"),
        F.sum(units4(ret)).alias("_units"),
        F.min(ret).alias("worst"),
        F.max(ret).alias("best"),
        F.stddev_samp(ret).alias("_sd"),
    ).select("symbol", "n", exact_mean_r4(F.col("_units"), F.col("n")).alias("mean"),
             "worst", "best", r4(F.col("_sd")).alias("volatility")))


def portfolio_performance(returns: DataFrame) -> DataFrame:
    """Per symbol with at least one return: count, exact mean (r4), worst and best return."""
    ret = F.col("daily_return_pct")
    return (valid_returns(returns).groupBy("symbol").agg(
        F.count(ret).alias("trading_days"),
        mean_r4(ret).alias("avg_daily_return_pct"),
        F.min(ret).alias("worst_daily_return_pct"),
        F.max(ret).alias("best_daily_return_pct"),
    ))


def risk_metrics(returns: DataFrame) -> DataFrame:
    """Per symbol: count, exact mean, sample volatility (not annualised) and signed extremes."""
    ret = F.col("daily_return_pct")
    return (valid_returns(returns).groupBy("symbol").agg(
        F.count(ret).alias("observations"),
        mean_r4(ret).alias("avg_return"),
        r4(F.stddev_samp(ret)).alias("volatility"),
        F.min(ret).alias("max_loss"),
        F.max(ret).alias("max_gain"),
    ))


#: Trading days in a year, the usual convention for annualising daily figures.
TRADING_DAYS_PER_YEAR = 252


def annualised_risk(returns: DataFrame, days: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per symbol with at least two returns: annualised mean return, volatility and their ratio.

    Daily figures scale by ``days`` (mean) and its square root (volatility);
    the ratio is the annualised mean over the annualised volatility, with no
    risk-free rate, and NULL when the volatility is zero.  Unrounded.
    """
    ret = F.col("daily_return_pct")
    stats = valid_returns(returns).groupBy("symbol").agg(
        F.count(ret).alias("observations"), F.avg(ret).alias("_mean"), F.stddev_samp(ret).alias("_sd"))
    mean = F.col("_mean") * F.lit(float(days))
    vol = F.col("_sd") * F.lit(float(days) ** 0.5)
    return (stats.where(F.col("observations") >= 2)
            .select("symbol", "observations", mean.alias("annual_return_pct"), vol.alias("annual_volatility_pct"),
                    F.when(F.col("_sd") > 0, mean / vol).alias("return_to_risk")))


def latest_bar_per_symbol(returns: DataFrame) -> DataFrame:
    """Each symbol's newest bar with its latest daily and cumulative return."""
    return (returns.where(F.col("recency_rank") == 1)
            .select("symbol", "date", "close", "daily_return_pct", "cumulative_return_pct"))


# ---------------------------------------------------------------- jobs

def current_bars_from(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_bars(tables.equity_prices(spark, data_dir), columns)


def daily_returns_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars reduced to closes, with previous close and daily return.

    The reports that read only returns use this path: the merge carries one
    value column, so the scan reads five of the nine landed columns.
    """
    return with_daily_returns(current_bars_from(spark, data_dir, ["close"]))


def equity_returns_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity_returns(current_bars_from(spark, data_dir))


def equity_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current bar with returns, rolling statistics, cumulative return and recency rank."""
    return equity_returns_from(spark, data_dir)


def portfolio_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol count, mean, worst and best daily return from current bars."""
    return portfolio_performance(daily_returns_from(spark, data_dir))


def risk_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol count, mean, sample volatility and signed extreme daily returns."""
    return risk_metrics(daily_returns_from(spark, data_dir))


def annualised_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol annualised mean return, volatility and return-to-risk ratio."""
    return annualised_risk(daily_returns_from(spark, data_dir))


def latest_bar_per_symbol_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest current bar with its daily and cumulative return."""
    return latest_bar_per_symbol(equity_returns_from(spark, data_dir))


def valid_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equity returns rows that carry a daily return."""
    return valid_returns(equity_returns_from(spark, data_dir))
