"""The executive summary as it stood at the end of every month.

Two time axes meet here: when a bar happened and when it landed.  Deliveries are
first reduced to the last one of each month per bar.  A symbol's months are then
replayed in one task, each adding what landed in it, so the input is read once
however many months there are.  What a task holds is bounded by the calendar:
trading days times the months in which one was delivered again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickwise.functions.numeric import utc_date
from tickwise.operators.current import latest_per_key
from tickwise.plans import equities, macro
from tickwise.plans.summary import SUMMARY_COLUMNS
from tickwise.schemas import HEADLINE_INDICATORS, OBSERVATION_COLUMNS
from tickwise.sources import tables

STATISTICS = SUMMARY_COLUMNS[1:6]


def month_number(date: Column) -> Column:
    """Months since the year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def executive_summary_history(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per month and symbol: the executive summary from what had landed before the month's end.

    Months run from the first to the last in which bars landed.  Rows that land
    later never change an earlier month.
    """
    landed = month_number(utc_date("extracted_at")).alias("landed")
    first, last = prices.agg(F.min(landed), F.max(landed)).first()
    delivered = (prices.where("symbol is not null and date is not null")
                 .groupBy("symbol", F.unix_date("date").alias("day"), landed)
                 .agg(F.max(F.struct(*equities.DELIVERY_ORDER, "close"))["close"].alias("close")))
    kinds = ["bigint", *["double"] * 4]
    stood = delivered.groupBy("symbol").applyInPandas(
        _replayed(last), "month int, symbol string, " + ", ".join(f"{n} {k}" for n, k in zip(STATISTICS, kinds)))
    known = _headlines(indicators, first, last)
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    # A missing volatility crosses from pandas as NaN.
    volatility = F.when(~F.isnan("volatility"), F.col("volatility"))
    # One row per month, so the headlines stay small however much lands; the far longer history need not move to them.
    return (stood.withColumn("volatility", volatility).join(F.broadcast(known), "month", "left").withColumn("month", month)
            .select("month", *SUMMARY_COLUMNS))


def _headlines(indicators: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """For each month, the values that ``indicator_pivot`` would give from what had landed by its end."""
    landed = month_number(utc_date("extracted_at"))
    versions = latest_per_key(indicators.select(*OBSERVATION_COLUMNS, landed.alias("landed")),
                              [*macro.OBSERVATION_KEY, "landed"], macro.RELEASE_ORDER)
    replaced = F.lead("landed").over(Window.partitionBy(*macro.OBSERVATION_KEY).orderBy("landed")) - 1
    start, end = F.greatest("landed", F.lit(first)), F.least(replaced, F.lit(last))
    valid = versions.withColumns({"start": start, "end": end}).where(F.col("indicator_name").isin(HEADLINE_INDICATORS) & (start <= F.col("end")))
    newest = (valid.withColumn("month", F.explode(F.sequence("start", "end"))).groupBy("month", "indicator_name")
              .agg(F.max(F.struct("date", "series_id", "value"))["value"].alias("value")))
    return newest.groupBy("month").agg(*[F.max(F.when(F.col("indicator_name") == name, F.col("value"))).alias(name)
                                         for name in HEADLINE_INDICATORS])


def _whole(x: np.ndarray) -> np.ndarray:
    """Rounded to whole numbers, halves away from zero."""
    cut = np.trunc(x)
    return cut + np.sign(x) * (np.abs(x - cut) >= 0.5)


def _statistics(closes: np.ndarray) -> tuple | None:
    """What the summary says of a symbol with these closes, or None without any return."""
    before, now = closes[:-1], closes[1:]
    usable = ~np.isnan(before) & ~np.isnan(now) & (before != 0)
    units = _whole((now[usable] - before[usable]) / before[usable] * 100 * 10_000)
    if not len(units):
        return None
    returns = units / 10_000 + 0.0
    deviation = _whole(returns.std(ddof=1) * 10_000) / 10_000 if len(units) > 1 else np.nan
    return len(units), _whole(units.sum() / len(units)) / 10_000 + 0.0, returns.max(), returns.min(), deviation


def _replayed(last: int):
    def replay(symbol: pd.DataFrame) -> pd.DataFrame:
        days, place = np.unique(symbol["day"].to_numpy(), return_inverse=True)
        closes, known = np.full(len(days), np.nan), np.zeros(len(days), dtype=bool)
        landed, delivered = symbol["landed"].to_numpy(), symbol["close"].to_numpy(dtype=float)
        rows, found = [], None
        for month in range(landed.min(), last + 1):
            new = landed == month
            if new.any():
                closes[place[new]], known[place[new]] = delivered[new], True
                found = _statistics(closes[known])
            if found:
                rows.append((month, symbol["symbol"].iloc[0], *found))
        return pd.DataFrame(rows, columns=["month", "symbol", *STATISTICS])

    return replay


def executive_summary_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary at the end of every month in which bars landed."""
    return executive_summary_history(tables.equity_prices(spark, data_dir), tables.macro_indicators(spark, data_dir))
