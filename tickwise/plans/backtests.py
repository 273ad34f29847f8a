"""Backtests of trading rules on current bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.operators.series import ordered, running
from tickwise.plans import equities
from tickwise.schemas import MARKET_INDEX_SYMBOL

#: Fewest eligible symbols of a month that is reported; winners and losers are a tenth each.
LEAST_SYMBOLS = 10


def momentum_backtest(bars: DataFrame, index_symbol: str = MARKET_INDEX_SYMBOL) -> DataFrame:
    """Per month: the mean returns of the past year's strongest and weakest tenth of all symbols.

    Symbols are ranked by their growth from 13 to 2 months before.  They need a
    close in those months and in the last one.  One that has no close in the
    month itself returns 0, so delisted symbols stay in.  ``winners_level``
    compounds the winners' returns from 100.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("n")
    closes = (bars.where((F.col("close") > 0) & (F.col("symbol") != index_symbol))
              .groupBy("symbol", month).agg(F.max_by("close", "date").alias("close")))
    by_month = ordered("symbol", "n")

    def close_after(months: int):
        return F.max("close").over(by_month.rangeBetween(months, months))

    # Each row stands for the month after it, in which the symbols ranked by then are held.
    last = bars.agg(F.max(F.year("date") * 12 + F.month("date") - 1)).scalar()
    held = (closes.select("symbol", (F.col("n") + 1).alias("n"), (close_after(-1) / close_after(-12) - 1).alias("score"),
                          F.coalesce((close_after(1) / F.col("close") - 1) * 100, F.lit(0.0)).alias("return_pct"))
            .where(F.col("score").isNotNull() & (F.col("n") <= last)))

    # A month holds one row per symbol at most.
    tenth = F.ceil(F.count("*").over(Window.partitionBy("n")) / 10)
    ranked = held.select("n", "return_pct", tenth.alias("tenth"),
                         F.row_number().over(Window.partitionBy("n").orderBy(F.desc("score"), "symbol")).alias("best"),
                         F.row_number().over(Window.partitionBy("n").orderBy("score", "symbol")).alias("worst"))
    months = ranked.groupBy("n").agg(
        F.count("*").alias("eligible"),
        F.avg(F.when(F.col("best") <= F.col("tenth"), F.col("return_pct"))).alias("winners_return_pct"),
        F.avg(F.when(F.col("worst") <= F.col("tenth"), F.col("return_pct"))).alias("losers_return_pct"))
    # The result has one row per month, so one task compounds it.
    level = F.product(1 + F.col("winners_return_pct") / 100).over(running(Window.orderBy("n"))) * 100
    return (months.where(F.col("eligible") >= LEAST_SYMBOLS)
            .select(F.make_date(F.floor(F.col("n") / 12).cast("int"), (F.col("n") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                    "eligible", "winners_return_pct", "losers_return_pct",
                    (F.col("winners_return_pct") - F.col("losers_return_pct")).alias("spread_pct"),
                    level.alias("winners_level")))


# ---------------------------------------------------------------- jobs

def momentum_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of the strongest and weakest tenth of all symbols by last year's growth."""
    return momentum_backtest(equities.current_bars_from(spark, data_dir, ["close"]))
