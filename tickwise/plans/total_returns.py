"""Returns that include splits and dividends, and closes adjusted for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.operators.series import spread
from tickwise.plans import equities
from tickwise.sources import tables


def valid_actions(actions: DataFrame) -> DataFrame:
    """The latest announcement of each (symbol, ex_date, kind), if its value is positive."""
    latest = F.max(F.struct("announced_at", "action_id", "value"))["value"].alias("value")
    return actions.groupBy("symbol", "ex_date", "kind").agg(latest).where("value > 0")


def total_return_history(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Per bar with a positive close: its splits and dividends, its total return and its adjusted close.

    An action counts on the symbol's first bar on or after its ex-date, and not
    at all on the symbol's first bar.  ``dividend`` is paid on the shares held
    before the splits of that bar.  ``adjusted_close`` equals ``close`` on the
    newest bar and shrinks backwards by the total returns since.

    Bars and actions are laid side by side per symbol, newest first, so one
    shuffle serves the matching, the returns and the adjustment.
    """
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = (bars.where("close > 0").select("symbol", "date", "close", no_text.alias("kind"), no_number.alias("value"))
            .union(valid_actions(actions).select("symbol", "ex_date", no_number, "kind", "value")))
    rows = spread(rows, "symbol")
    # A bar stands before the actions of its own day, so each action follows the bar that it counts on.
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("close").isNull())
    bar_date = F.last(F.when(F.col("close").isNotNull(), F.col("date")), ignorenulls=True).over(newest_first)
    days = (rows.withColumn("bar_date", bar_date).where("bar_date is not null").groupBy("symbol", "bar_date")
            .agg(F.max("close").alias("close"),
                 F.product(F.when(F.col("kind") == "split", F.col("value"))).alias("splits"),
                 F.sum(F.when(F.col("kind") == "dividend", F.col("value"))).alias("dividends"))
            .withColumnRenamed("bar_date", "date"))

    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    days = days.withColumn("previous", F.lead("close").over(newest_first))
    has_previous = F.col("previous").isNotNull()
    days = (days.withColumn("split_factor", F.when(has_previous & F.col("splits").isNotNull(), F.col("splits")).otherwise(1.0))
            .withColumn("dividend", F.when(has_previous & F.col("dividends").isNotNull(), F.col("dividends")).otherwise(0.0))
            .withColumn("growth", (F.col("close") * F.col("split_factor") + F.col("dividend")) / F.col("previous")))
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    adjusted = F.last("newest").over(newest_first) / F.coalesce(F.product("growth").over(newer), F.lit(1.0))
    return (days.withColumn("newest", F.first("close").over(newest_first))
            .select("symbol", "date", "close", "split_factor", "dividend",
                    ((F.col("growth") - 1) * 100).alias("total_return_pct"), adjusted.alias("adjusted_close")))


# ---------------------------------------------------------------- jobs

def total_return_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current bar with its total return and a close that is comparable over the symbol's history."""
    return total_return_history(equities.current_bars_from(spark, data_dir, ["close"]),
                                tables.corporate_actions(spark, data_dir))
