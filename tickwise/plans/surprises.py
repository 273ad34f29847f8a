"""Surprises in indicator releases, and how the market moves around them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.functions.numeric import utc_date
from tickwise.plans import analytics, equities
from tickwise.schemas import HEADLINE_INDICATORS
from tickwise.sources import tables

#: Fewest pairs of successive values that a forecast is fitted on.
LEAST_PAIRS = 3
#: A smaller surprise is rounding noise and counts as none.
NO_SURPRISE = 0.000001
#: Trading days before and after a release that a study covers.
DAYS_AROUND = 5


def indicator_surprise(indicators: DataFrame) -> DataFrame:
    """Per observation: its first released value, and how far this is from a forecast made just before.

    The forecast continues the least-squares line of each value on the one
    before it, as the series stood when the observation was first released:
    earlier dates only, each in its latest release by then.  It is NULL with
    fewer than ``LEAST_PAIRS`` pairs, or if their earlier values are all equal.

    Each series is gone through once in the order of its releases, in one task;
    its length is bounded by the calendar and the number of its releases.
    """
    return first_releases(indicators).drop("last_known", "known_before")


def first_releases(indicators: DataFrame) -> DataFrame:
    """``indicator_surprise`` with the two newest values that were known before each release."""
    rows = indicators.where(F.col("series_id").isNotNull() & F.col("date").isNotNull()).select(
        "series_id", "indicator_name", F.unix_date("date").alias("day"), F.unix_micros("extracted_at").alias("released"),
        "extract_id", "value")
    found = rows.groupBy("series_id").applyInPandas(
        _surprises, "series_id string, indicator_name string, day int, released bigint, first_value double, forecast double, "
        "last_known double, known_before double")
    first, forecast, *known = (F.when(~F.isnan(name), F.col(name)).alias(name)
                               for name in ("first_value", "forecast", "last_known", "known_before"))
    surprise = first - forecast
    return found.select("series_id", "indicator_name", F.date_from_unix_date("day").alias("date"),
                        F.timestamp_micros("released").alias("released_at"), first, forecast,
                        F.when(F.abs(surprise) < NO_SURPRISE, 0.0).otherwise(surprise).alias("surprise"), *known)


def _surprises(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["released", "extract_id"], kind="stable")
    places = np.unique(series["day"].to_numpy(), return_inverse=True)[1]
    released, values = series["released"].to_numpy(), series["value"].to_numpy(dtype=float)
    latest, known = np.full(len(series), np.nan), np.zeros(len(series), dtype=bool)
    first = ~series["day"].duplicated().to_numpy()
    forecasts, newest, done = [], np.full((first.sum(), 2), np.nan), 0
    for row in np.flatnonzero(first):
        while released[done] < released[row]:
            latest[places[done]], known[places[done]] = values[done], True
            done += 1
        before = latest[: places[row]][known[: places[row]]]
        values_known = before[~np.isnan(before)][-2:][::-1]
        newest[len(forecasts), : len(values_known)] = values_known
        forecasts.append(_next_value(before))
    found = series.loc[first, ["series_id", "indicator_name", "day", "released"]]
    return found.assign(first_value=values[first], forecast=forecasts, last_known=newest[:, 0], known_before=newest[:, 1])


def _next_value(values: np.ndarray) -> float:
    """What follows ``values`` on the line of each value on the one before; NaN if there is no such line."""
    both = ~np.isnan(values[:-1]) & ~np.isnan(values[1:])
    x, y = values[:-1][both], values[1:][both]
    if len(x) < LEAST_PAIRS or x.min() == x.max():
        return np.nan
    from_mean = x - x.mean()
    slope = from_mean @ (y - y.mean()) / (from_mean @ from_mean)
    return y.mean() + slope * (values[~np.isnan(values)][-1] - x.mean())


def release_event_study(surprises: DataFrame, breadth: DataFrame, days_around: int = DAYS_AROUND) -> DataFrame:
    """Mean market return on each trading day around headline releases above, below or in line with the forecast.

    Day 0 is the first trading day on or after the release.  Releases without
    all days around them are left out.  ``t_stat`` is NULL for a single release
    and when all returns are equal.
    """
    # One row per trading day, so one task numbers them.
    in_order = Window.orderBy("date")
    days = breadth.select("date", "mean_return_pct", F.row_number().over(in_order).alias("n"), F.lag("date").over(in_order).alias("before"))
    # Each calendar day leads to the next trading day.
    day_zero = days.select(F.explode(F.sequence(F.date_add(F.coalesce("before", F.date_sub("date", 1)), 1), F.col("date"))).alias("day"), "n")
    direction = F.when(F.col("surprise") > 0, "above").when(F.col("surprise") < 0, "below").otherwise("in_line")
    events = (surprises.where(F.col("indicator_name").isin(HEADLINE_INDICATORS) & F.col("surprise").isNotNull())
              .select("indicator_name", direction.alias("direction"), utc_date("released_at").alias("day"))
              .join(day_zero, "day").where((F.col("n") > days_around) & (F.col("n") <= days.agg(F.count("*")).scalar() - days_around)))
    offsets = F.explode(F.sequence(F.lit(-days_around), F.lit(days_around)))
    moves = (events.withColumn("day_offset", offsets).withColumn("n", F.col("n") + F.col("day_offset"))
             .join(days.select("n", "mean_return_pct"), "n"))
    spread = F.nullif(F.stddev_samp("mean_return_pct"), F.lit(0.0))
    return moves.groupBy("indicator_name", "direction", "day_offset").agg(
        F.count("*").alias("events"), F.avg("mean_return_pct").alias("mean_return_pct"),
        (F.avg("mean_return_pct") / (spread / F.sqrt(F.count("*")))).alias("t_stat"))


# ---------------------------------------------------------------- jobs

def indicator_surprise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's first released value against the forecast from what was known before."""
    return indicator_surprise(tables.macro_indicators(spark, data_dir))


def release_event_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market returns around headline releases that came in above, below or in line with the forecast."""
    breadth = analytics.daily_market_breadth(equities.daily_returns_from(spark, data_dir))
    return release_event_study(indicator_surprise_job(spark, data_dir), breadth)
