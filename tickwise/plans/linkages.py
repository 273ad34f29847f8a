"""How returns and indicator series move with the headline indicators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickwise.functions.numeric import correlation
from tickwise.operators.series import ordered
from tickwise.plans import indicators as indicator_plans, macro
from tickwise.plans.history import month_number
from tickwise.schemas import HEADLINE_INDICATORS
from tickwise.sources import tables

#: Fewest months that exposures are fitted on.
LEAST_MONTHS = 36
#: Quarters by which a series may lead, and fewest pairs of changes that are compared.
MOST_QUARTERS, LEAST_PAIRS = 8, 20
#: Spreads and differences below this are rounding noise.
NOISE = 1e-9


def symbol_macro_exposures(bars: DataFrame) -> DataFrame:
    """Per symbol, the least-squares fit of its monthly returns on the changes of all headline indicators together.

    ``bars`` are those of ``bars_with_macro_asof``.  A month is represented by its
    last bar with a positive close, and by the indicator values known then; it
    counts if the calendar month before has one too and no factor is NULL.
    Symbols need ``LEAST_MONTHS`` such months.  An indicator that changed by the
    same amount in all of them has a NULL coefficient and no part in the fit, and
    ``r2`` is NULL if the returns never vary.
    """
    ends = (bars.where("close > 0").groupBy("symbol", month_number(F.col("date")).alias("month"))
            .agg(F.max(F.struct("date", "close", *HEADLINE_INDICATORS)).alias("now")))
    w = ordered("symbol", "month")
    pairs = (ends.withColumns({"before": F.lag("now").over(w), "gap": F.col("month") - F.lag("month").over(w)}).where("gap = 1")
             .select("symbol", ((F.col("now.close") / F.col("before.close") - 1) * 100).alias("change"),
                     *[(F.col(f"now.{name}") - F.col(f"before.{name}")).alias(name) for name in HEADLINE_INDICATORS])
             .dropna(subset=HEADLINE_INDICATORS))
    names = ["intercept", *HEADLINE_INDICATORS, "r2"]
    # A symbol has one row per month.
    fitted = pairs.groupBy("symbol").applyInPandas(_exposures, "symbol string, months bigint, " + ", ".join(f"{name} double" for name in names))
    return fitted.select("symbol", "months", *[F.when(~F.isnan(name), F.col(name)).alias(name) for name in names])


def _exposures(months: pd.DataFrame) -> pd.DataFrame:
    factors, change = months[HEADLINE_INDICATORS].to_numpy(), months["change"].to_numpy()
    if len(months) < LEAST_MONTHS:
        return pd.DataFrame(columns=["symbol", "months", "intercept", *HEADLINE_INDICATORS, "r2"])
    varies = np.ptp(factors, axis=0) > NOISE
    x, y = factors[:, varies] - factors[:, varies].mean(axis=0), change - change.mean()
    slopes = np.full(len(varies), np.nan)
    slopes[varies] = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ slopes[varies]
    r2 = 1 - left @ left / (y @ y) if np.ptp(change) > NOISE else np.nan
    intercept = change.mean() - factors[:, varies].mean(axis=0) @ slopes[varies]
    return pd.DataFrame([(months["symbol"].iloc[0], len(months), intercept, *slopes, r2)],
                        columns=["symbol", "months", "intercept", *HEADLINE_INDICATORS, "r2"])


def _quarterly_changes(observations: DataFrame, key: str, newest: Column) -> DataFrame:
    """The change of each ``key``'s last value in a quarter from that of the quarter before."""
    quarter = (F.year("date") * 4 + F.quarter("date")).alias("quarter")
    values = observations.where(F.col("value").isNotNull()).groupBy(key, quarter).agg(F.max(newest)["value"].alias("value"))
    w = ordered(key, "quarter")
    return (values.withColumns({"change": F.col("value") - F.lag("value").over(w), "gap": F.col("quarter") - F.lag("quarter").over(w)})
            .where("gap = 1").select(key, "quarter", "change"))


def indicator_lead_lag(observations: DataFrame) -> DataFrame:
    """Per series and headline indicator, the lead of 0 to 8 quarters at which their changes correlate most.

    A series is not compared with a headline whose name it carries itself.  Leads
    with fewer than ``LEAST_PAIRS`` quarters in common, or with a side that never
    varies, drop out.  Of equal correlations the shortest lead counts.
    """
    series = _quarterly_changes(observations, "series_id", F.struct("date", "value"))
    named = observations.where(F.col("indicator_name").isin(HEADLINE_INDICATORS))
    # One row per headline, quarter and lead: bounded by the calendar.
    heads = (_quarterly_changes(named, "indicator_name", F.struct("date", "series_id", "value"))
             .withColumn("lead_quarters", F.explode(F.sequence(F.lit(0), F.lit(MOST_QUARTERS))))
             .select(F.col("indicator_name").alias("headline"), "lead_quarters", (F.col("quarter") - F.col("lead_quarters")).alias("quarter"),
                     F.col("change").alias("headline_change")))

    def spread(name: str) -> Column:
        return F.max(name) - F.min(name)

    compared = (series.join(heads, "quarter").groupBy("series_id", "headline", "lead_quarters")
                .agg(F.count("*").alias("pairs"), correlation("change", "headline_change").alias("correlation"),
                     F.least(spread("change"), spread("headline_change")).alias("spread"))
                .where((F.col("pairs") >= LEAST_PAIRS) & (F.col("spread") > NOISE)))
    own = named.select("series_id", F.col("indicator_name").alias("headline")).distinct()
    strength = F.struct(F.round(F.abs("correlation"), 12), -F.col("lead_quarters"))
    best = F.max_by(F.struct("lead_quarters", "correlation", "pairs"), strength)
    return (compared.join(own, ["series_id", "headline"], "left_anti").groupBy("series_id", "headline")
            .agg(best.alias("best")).select("series_id", "headline", "best.*"))


# ---------------------------------------------------------------- jobs

def symbol_macro_exposures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's sensitivity to changes of the headline indicators, as known at the time."""
    return symbol_macro_exposures(indicator_plans.bars_with_macro_asof_job(spark, data_dir))


def indicator_lead_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many quarters each indicator series leads the headline indicators."""
    return indicator_lead_lag(macro.current_observations_from(spark, data_dir))
