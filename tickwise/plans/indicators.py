"""Indicator analytics and release audits: revisions, release lags, year-over-year
changes, trend transitions, AR(1) fits, daily forward fill and the macro
values known on each trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.functions.numeric import correlation, safe_pct_change, utc_date
from tickwise.operators.series import ordered
from tickwise.plans import equities, macro
from tickwise.schemas import HEADLINE_INDICATORS
from tickwise.sources import tables


def indicator_revisions(indicators: DataFrame) -> DataFrame:
    """Observations released at least twice with different values: first, current and the revision."""
    agg = indicators.groupBy("series_id", "date").agg(
        F.count_distinct("extract_id").alias("releases"),
        F.count_distinct(F.struct("value")).alias("_values"),
        F.min(F.struct("extracted_at", "extract_id", "value")).alias("_first"),
        F.max(F.struct("extracted_at", "extract_id", "indicator_name", "value")).alias("_current"))
    first, current = F.col("_first.value"), F.col("_current.value")
    return (agg.where((F.col("releases") >= 2) & (F.col("_values") >= 2))
            .select("series_id", "date", first.alias("first_value"), current.alias("current_value"),
                    "releases", (current - first).alias("revision")))


def indicator_release_lag(indicators: DataFrame) -> DataFrame:
    """Per series: observations and the min, max and mean whole days from period start to first release."""
    first = indicators.groupBy("series_id", "date").agg(F.min("extracted_at").alias("_first_release"))
    lag = first.withColumn("_lag", F.datediff(utc_date("_first_release"), F.col("date")).cast("bigint"))
    return lag.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("_lag").alias("min_lag_days"), F.max("_lag").alias("max_lag_days"),
        F.avg("_lag").alias("mean_lag_days"))


def indicator_release_calendar(indicators: DataFrame) -> DataFrame:
    """Per series: release days, the median gap between them and the expected next release day.

    A release day is a UTC day on which the series first published at least
    one observation.  The next release is expected one median gap after the
    latest release day (NULL with a single release day).
    """
    first = indicators.groupBy("series_id", "date").agg(utc_date(F.min("extracted_at")).alias("_day"))
    days = first.select("series_id", "_day").distinct()
    gaps = days.withColumn("_gap", F.datediff("_day", F.lag("_day").over(ordered("series_id", "_day"))))
    # The exact median buffers a group's gaps; a series has at most one
    # release day per calendar day, so the buffer is bounded by the calendar.
    stats = gaps.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("release_days"),
        F.max("_day").alias("last_release_date"),
        F.median("_gap").alias("median_gap_days"))
    return stats.withColumn(
        "next_expected_date",
        F.when(F.col("median_gap_days").isNotNull(),
               F.date_add("last_release_date", F.round("median_gap_days").cast("int"))))


def macro_year_over_year(observations: DataFrame) -> DataFrame:
    """Percent change of each observation against the same period one year earlier.

    The base has the same month and day a year earlier.  A series is weekly when
    more than half of the gaps between its neighbouring dates are 7 days; its
    base is 364 days earlier (same weekday).
    """
    gap = F.datediff("date", F.lag("date").over(ordered("series_id", "date")))
    weekly = F.avg((F.col("_gap") == 7).cast("int")).over(Window.partitionBy("series_id")) > 0.5
    year_ago = F.add_months("date", -12)
    rows = observations.select("series_id", "date", "value").withColumn("_gap", gap).withColumn(
        "_base_date", F.when(weekly, F.date_sub("date", 364))
        .when(F.dayofmonth(year_ago) == F.dayofmonth("date"), year_ago))
    base = observations.select("series_id", F.col("date").alias("_base_date"), F.col("value").alias("base_value"))
    return (rows.join(base, ["series_id", "_base_date"], "inner")
            .select("series_id", "date", "value", "base_value",
                    safe_pct_change(F.col("value"), F.col("base_value")).alias("yoy_pct")))


def trend_transition_counts(signals: DataFrame) -> DataFrame:
    """Per indicator: how often each trend label is followed by each label."""
    nxt = F.lead("trend_direction").over(ordered("indicator_name", ["date", "series_id"]))
    pairs = signals.select("indicator_name", F.col("trend_direction").alias("from_trend"),
                           nxt.alias("to_trend"))
    return (pairs.where(F.col("to_trend").isNotNull())
            .groupBy("indicator_name", "from_trend", "to_trend").agg(F.count(F.lit(1)).alias("transitions")))


def indicator_ar1_fit(signals: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per indicator: least-squares fit of value on previous value and a one-step forecast."""
    x, y = F.col("previous_value"), F.col("value")
    pairs = signals.where(x.isNotNull() & y.isNotNull())
    fit = pairs.groupBy("indicator_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(x, y).alias("_cov"), F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"), correlation(x, y).alias("_r"))
    newest = (signals.where(y.isNotNull()).groupBy("indicator_name")
              .agg(F.max(F.struct("date", "series_id", "value")).getField("value").alias("_last"))
              .withColumnRenamed("indicator_name", "_name"))
    slope = F.when(F.col("_vx") != 0, F.col("_cov") / F.col("_vx"))
    intercept = F.col("_my") - F.col("slope") * F.col("_mx")
    r2 = F.when((F.col("_vx") != 0) & (F.col("_vy") != 0), F.col("_r") * F.col("_r"))
    # A NULL name is one indicator group, so the newest value joins null-safely.
    fitted = fit.where(F.col("pairs") >= min_pairs)
    return (fitted.join(newest, fitted["indicator_name"].eqNullSafe(newest["_name"]), "left")
            .withColumn("slope", slope).withColumn("intercept", intercept)
            .select("indicator_name", "pairs", "slope", "intercept", r2.alias("r2"),
                    (F.col("intercept") + F.col("slope") * F.col("_last")).alias("next_forecast")))


def _carry_forward(points: DataFrame, key: str, day: str, until=None) -> DataFrame:
    """Expand (key, day, payload...) points to one row per calendar day, each day
    carrying the latest point on or before it.  A point covers the days up to
    the next point; the last point covers up to ``until`` (or only its day).
    Points must be unique per (key, day).
    """
    nxt = F.lead(day).over(ordered(key, day))
    last = F.col(day) if until is None else F.greatest(F.col(day), until)
    end = F.coalesce(F.date_sub(nxt, 1), last)
    return points.withColumn("_end", end).withColumn("day", F.explode(F.sequence(F.col(day), F.col("_end")))).drop("_end")


def macro_daily_forward_fill(observations: DataFrame) -> DataFrame:
    """Each headline indicator as a daily series from its first to its last observation."""
    head = observations.where(F.col("indicator_name").isin(HEADLINE_INDICATORS) & F.col("value").isNotNull())
    # One point per (indicator, date): the greatest series id wins a tie, as in the summary.
    points = (head.groupBy("indicator_name", "date")
              .agg(F.max(F.struct("series_id", "value")).getField("value").alias("value"))
              .withColumn("as_of_date", F.col("date")))
    return _carry_forward(points, "indicator_name", "date").select("indicator_name", "day", "value", "as_of_date")


def macro_known_daily(indicators: DataFrame, until) -> DataFrame:
    """Per calendar day, the headline indicator values known by the end of that day (one row per day).

    For each name, the known value at a moment is the release row with the
    latest observation date among rows released by then, the latest release
    of that date winning: a running maximum in release order.  Days without a
    release carry the previous day's knowledge.  The result holds one row per
    calendar day, bounded by the calendar, not by the data.
    """
    head = indicators.where(F.col("indicator_name").isin(HEADLINE_INDICATORS))
    state = F.struct("date", "extracted_at", "extract_id", "value")
    released = (head.withColumn("day", utc_date("extracted_at"))
                .groupBy("indicator_name", "day").agg(F.max(state).alias("_best")))
    known = released.withColumn(
        "_known", F.max("_best").over(ordered("indicator_name", "day").rowsBetween(Window.unboundedPreceding, 0)))
    daily = _carry_forward(known.select("indicator_name", F.col("day").alias("_from"), "_known"),
                           "indicator_name", "_from", until)
    return (daily.groupBy("day").pivot("indicator_name", HEADLINE_INDICATORS)
            .agg(F.first(F.col("_known.value")))
            .select("day", *HEADLINE_INDICATORS))


def bars_with_macro_asof(bars: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every current bar with the headline indicator values known at the close of its day.

    The known values form one row per calendar day; Spark broadcasts them while
    their measured size allows.
    """
    last_bar_day = bars.agg(F.max("date")).scalar()
    known = macro_known_daily(indicators, last_bar_day).withColumnRenamed("day", "date")
    return (bars.select("symbol", "date", "close").join(known, "date", "left")
            .select("symbol", "date", "close", *HEADLINE_INDICATORS))


# ---------------------------------------------------------------- jobs

def indicator_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose value changed between releases."""
    return indicator_revisions(tables.macro_indicators(spark, data_dir))


def indicator_release_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: days from period start to first release."""
    return indicator_release_lag(tables.macro_indicators(spark, data_dir))


def indicator_release_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: release days, median gap and the expected next release day."""
    return indicator_release_calendar(tables.macro_indicators(spark, data_dir))


def macro_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year percent change of every current observation."""
    return macro_year_over_year(macro.current_observations_from(spark, data_dir))


def trend_transition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator: counts of trend label transitions."""
    return trend_transition_counts(macro.macro_signals_from(spark, data_dir))


def indicator_ar1_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator: AR(1) least-squares fit and next-period forecast."""
    return indicator_ar1_fit(macro.macro_signals_from(spark, data_dir))


def macro_daily_forward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators as daily series carrying the latest observation forward."""
    return macro_daily_forward_fill(macro.current_observations_from(spark, data_dir))


def bars_with_macro_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current bar with the headline values known at its close."""
    return bars_with_macro_asof(equities.current_bars_from(spark, data_dir, ["close"]),
                                tables.macro_indicators(spark, data_dir))
