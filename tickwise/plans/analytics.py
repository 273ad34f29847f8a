"""Market analytics over equity returns: breadth, movers, index betas,
correlations, drawdowns, monthly returns, alerts and approximate quantiles.

All reports start from ``equity_returns`` (current bars only).  Per-symbol
statistics partition by symbol; per-day statistics partition by date.  The
index series (one row per trading day) is the only side ever attached to
every symbol; its size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.functions.numeric import correlation, finite, mean_r4, units4
from tickwise.operators.series import ordered, preceding, running
from tickwise.plans import equities
from tickwise.schemas import MARKET_INDEX_SYMBOL
from tickwise.sources import tables

#: Decay of the exponentially weighted variance (the RiskMetrics daily value).
EWMA_DECAY = 0.94
#: Bars that are weighted against one another directly.
EWMA_BLOCK = 256
#: Quantiles reported per symbol; the 1st and 5th serve as historical value at risk.
RETURN_QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}
#: Accuracy of the approximate percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _returns(df: DataFrame) -> DataFrame:
    return df.where(F.col("daily_return_pct").isNotNull()).select("symbol", "date", "daily_return_pct")


def daily_market_breadth(returns: DataFrame) -> DataFrame:
    """Per date: symbols with a return, advancers, decliners, unchanged and the exact mean return (r4)."""
    r = F.col("daily_return_pct")
    return (_returns(returns).groupBy("date").agg(
        F.count(r).alias("symbols"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
        mean_r4(r).alias("mean_return_pct")))


def top_daily_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the ``k`` biggest gainers and losers by return; ties by symbol.

    Each side is a row-number filter; Spark keeps only the top ``k`` rows per
    date on each task before the shuffle (window group limit).
    """
    base = _returns(returns)
    r = F.col("daily_return_pct")

    def side(name: str, order) -> DataFrame:
        w = F.row_number().over(Window.partitionBy("date").orderBy(order, F.col("symbol")))
        return (base.withColumn("rank", w).where(F.col("rank") <= k)
                .select("date", F.lit(name).alias("side"), F.col("rank").cast("bigint").alias("rank"),
                        "symbol", "daily_return_pct"))

    return side("gainer", r.desc()).unionByName(side("loser", r.asc()))


def index_returns(returns: DataFrame, index_symbol: str = MARKET_INDEX_SYMBOL) -> DataFrame:
    """The index's returns: one row per trading day, so bounded by the calendar."""
    return (_returns(returns).where(F.col("symbol") == index_symbol)
            .select("date", F.col("daily_return_pct").alias("index_return")))


def paired_with_index(returns: DataFrame, index_symbol: str = MARKET_INDEX_SYMBOL) -> DataFrame:
    """Each other symbol's returns beside the index return of the same date.

    The index side holds one row per trading day; Spark broadcasts it while its
    measured size allows.
    """
    idx = index_returns(returns, index_symbol)
    return (_returns(returns).where(F.col("symbol") != index_symbol)
            .join(idx, "date", "inner"))


def _null_if_flat(value, *variances):
    cond = None
    for v in variances:
        flat = v.isNull() | (v == 0)
        cond = flat if cond is None else cond | flat
    return F.when(~cond, value)


def beta_to_index(returns: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Per symbol with at least ``min_pairs`` shared dates: beta and correlation against the index."""
    r, m = F.col("daily_return_pct"), F.col("index_return")
    stats = paired_with_index(returns).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(r, m).alias("_cov"),
        F.var_samp(m).alias("_vm"),
        F.var_samp(r).alias("_vr"),
        correlation(r, m).alias("_corr"))
    return (stats.where(F.col("pairs") >= min_pairs).select(
        "symbol", "pairs",
        _null_if_flat(F.col("_cov") / F.col("_vm"), F.col("_vm")).alias("beta"),
        _null_if_flat(F.col("_corr"), F.col("_vm"), F.col("_vr")).alias("correlation")))


def _with_rolling_moments(pairs: DataFrame, rows: int) -> DataFrame:
    """Add ``n`` and, times n squared, the covariance and variances of both returns over the last ``rows`` shared dates.

    Each is a difference of two running totals, so a bar costs the same whatever
    the number of rows.  Totals are of whole 4-place units and exact, so nothing
    is lost in the difference.  They are NaN while a return is not finite.
    """
    by_date = ordered("symbol", "date")
    whole = {name: F.coalesce(units4(column), F.lit(0)).cast("decimal(19,0)")
             for name, column in (("r", "daily_return_pct"), ("m", "index_return"))}
    terms = {"r": whole["r"], "m": whole["m"], "rm": whole["r"] * whole["m"], "rr": whole["r"] * whole["r"],
             "mm": whole["m"] * whole["m"], "odd": F.when(finite("daily_return_pct") & finite("index_return"), 0).otherwise(1)}
    totals = pairs.withColumns({f"_{name}": F.sum(term).over(running(by_date)) for name, term in terms.items()}
                               | {"_row": F.row_number().over(by_date)})
    sums = totals.select("symbol", "date", F.least("_row", F.lit(rows)).cast("bigint").alias("n"),
                         *[(F.col(f"_{name}") - F.coalesce(F.lag(f"_{name}", rows).over(by_date), F.lit(0))).alias(f"_{name}")
                           for name in terms])

    def moment(product: str, x: str, y: str):
        exact = F.col("n") * F.col(product) - F.col(x) * F.col(y)
        return F.when(F.col("_odd") > 0, float("nan")).otherwise(exact.cast("double"))

    return sums.select("symbol", "date", "n", moment("_rm", "_r", "_m").alias("covariance"),
                       moment("_rr", "_r", "_r").alias("variance"), moment("_mm", "_m", "_m").alias("index_variance"))


def rolling_correlation_to_index(returns: DataFrame, rows: int = 30, min_rows: int = 10) -> DataFrame:
    """Per symbol and shared date: correlation with the index over the last ``rows`` shared dates."""
    correlated = F.col("covariance") / F.nullif(F.sqrt("variance") * F.sqrt("index_variance"), F.lit(0.0))
    return (_with_rolling_moments(paired_with_index(returns), rows)
            .select("symbol", "date", F.when(F.col("n") >= min_rows, correlated).alias("correlation")))


def rolling_beta_to_index(returns: DataFrame, rows: int = 60, min_rows: int = 20) -> DataFrame:
    """Per symbol and shared date: beta against the index over the last ``rows`` shared dates.

    Beta is NULL while there are fewer than ``min_rows`` dates, and when the
    index's returns are all equal.
    """
    beta = F.col("covariance") / F.nullif(F.col("index_variance"), F.lit(0.0))
    return (_with_rolling_moments(paired_with_index(returns), rows)
            .select("symbol", "date", F.col("n").alias("pairs"), F.when(F.col("n") >= min_rows, beta).alias("beta")))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per symbol: the deepest fall of close below its running peak, with peak and trough dates."""
    return _deepest_drawdown(bars).drop("_peak_close")


def _deepest_drawdown(bars: DataFrame) -> DataFrame:
    w = ordered("symbol", "date")
    positive = bars.where(F.col("close").isNotNull() & (F.col("close") > 0)).select("symbol", "date", "close")
    # Running peak with the earliest date it was reached: max of (close, -day number).
    peak = F.max(F.struct(F.col("close").alias("c"), (-F.unix_date("date")).alias("d"))).over(running(w))
    dd = positive.withColumn("_peak", peak).withColumn(
        "_dd", (F.col("close") / F.col("_peak.c") - F.lit(1.0)) * F.lit(100.0))
    worst = dd.groupBy("symbol").agg(F.min(F.struct(
        F.col("_dd").alias("dd"), F.col("date").alias("trough"), (-F.col("_peak.d")).alias("peak_day"),
        F.col("_peak.c").alias("peak_close"))).alias("_w"))
    return worst.select(
        "symbol",
        (F.col("_w.dd") + F.lit(0.0)).alias("max_drawdown_pct"),
        F.when(F.col("_w.dd") < 0, F.date_from_unix_date(F.col("_w.peak_day").cast("int"))).alias("peak_date"),
        F.col("_w.trough").alias("trough_date"),
        F.col("_w.peak_close").alias("_peak_close"))


def drawdown_recovery(bars: DataFrame) -> DataFrame:
    """Per symbol's deepest drawdown: when (and after how many bars) the close first regained the peak.

    ``recovery_date`` is the first bar after the trough whose close is at or
    above the peak close; NULL while not recovered and for a symbol that never
    fell.  ``recovery_bars`` counts bars from the trough to the recovery.
    """
    worst = _deepest_drawdown(bars)
    positive = bars.where(F.col("close").isNotNull() & (F.col("close") > 0)).select("symbol", "date", "close")
    after = (positive.join(worst.select("symbol", "trough_date", "_peak_close"), "symbol")
             .where(F.col("date") > F.col("trough_date")))
    recovered = after.groupBy("symbol").agg(
        F.min(F.when(F.col("close") >= F.col("_peak_close"), F.col("date"))).alias("recovery_date"))
    counted = (after.join(recovered, "symbol")
               .groupBy("symbol").agg(F.count_if(F.col("date") <= F.col("recovery_date")).alias("_bars")))
    return (worst.join(recovered, "symbol", "left").join(counted, "symbol", "left")
            .select("symbol", "max_drawdown_pct", "peak_date", "trough_date",
                    F.when(F.col("max_drawdown_pct") < 0, F.col("recovery_date")).alias("recovery_date"),
                    F.when((F.col("max_drawdown_pct") < 0) & F.col("recovery_date").isNotNull(),
                           F.col("_bars")).alias("recovery_bars")))


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Per symbol and calendar month: first and last close, bars and the month's return."""
    b = bars.where(F.col("close").isNotNull()).withColumn("month", F.trunc("date", "month"))
    agg = b.groupBy("symbol", "month").agg(
        F.min(F.struct("date", "close")).alias("_first"),
        F.max(F.struct("date", "close")).alias("_last"),
        F.count(F.lit(1)).alias("bars"))
    first, last = F.col("_first.close"), F.col("_last.close")
    return agg.select("symbol", "month", first.alias("first_close"), last.alias("last_close"), "bars",
                      ((last - first) / F.nullif(first, F.lit(0.0)) * F.lit(100.0)).alias("month_return_pct"))


def volume_spikes(bars: DataFrame, rows: int = 30, multiple: float = 3.0) -> DataFrame:
    """Bars whose volume is at least ``multiple`` times the mean of the previous ``rows`` bars."""
    frame = preceding(ordered("symbol", "date"), rows)
    prior = F.sum("volume").over(frame).cast("double") / F.nullif(F.count("volume").over(frame), F.lit(0))
    v = F.col("volume")
    return (bars.select("symbol", "date", "volume").withColumn("prior_avg_volume", prior)
            .where(v.isNotNull() & (F.col("prior_avg_volume") > 0) & (v >= F.lit(multiple) * F.col("prior_avg_volume")))
            .withColumn("ratio", v / F.col("prior_avg_volume")))


def return_zscore_alerts(returns: DataFrame, rows: int = 30, min_rows: int = 10,
                         threshold: float = 4.0) -> DataFrame:
    """Bars whose return lies more than ``threshold`` deviations from the previous ``rows`` returns' mean."""
    frame = preceding(ordered("symbol", "date"), rows)
    r = F.col("daily_return_pct")
    scored = (returns.select("symbol", "date", "daily_return_pct")
              .withColumn("_n", F.count(r).over(frame))
              .withColumn("_m", F.avg(r).over(frame))
              .withColumn("_s", F.stddev_samp(r).over(frame))
              .withColumn("zscore", (r - F.col("_m")) / F.col("_s")))
    return (scored.where((F.col("_n") >= min_rows) & (F.col("_s") > 0) & (F.abs("zscore") > threshold))
            .select("symbol", "date", "daily_return_pct", "zscore"))




def ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Exponentially weighted volatility of daily returns, recursive through each symbol's history.

    v1 = r1^2, then v_t = decay * v_(t-1) + (1 - decay) * r_t^2 in date order;
    the result is sqrt(v) in percent units.  Weights over a long history would
    leave the range of a double, so they are summed in blocks of bars: each bar
    adds its own block so far to what the full blocks before it have left.
    """
    by_date = ordered("symbol", "date")
    place = F.col("n") % EWMA_BLOCK
    weight = F.when(F.col("n") == 0, 1.0).otherwise(1.0 - decay) * F.pow(F.lit(decay), -place)
    in_block = F.sum(F.col("daily_return_pct") * F.col("daily_return_pct") * weight).over(running(ordered(["symbol", "block"], "date")))
    rows = (_returns(returns).withColumn("n", F.row_number().over(by_date) - 1)
            .withColumn("block", F.floor(F.col("n") / EWMA_BLOCK))
            .withColumn("in_block", in_block * F.pow(F.lit(decay), place)))
    ends = F.collect_list(F.when(place == EWMA_BLOCK - 1, F.col("in_block"))).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    left = F.aggregate(ends, F.lit(0.0), lambda total, end: total * decay ** EWMA_BLOCK + end)
    variance = F.col("in_block") + left * F.pow(F.lit(decay), place + 1)
    return rows.select("symbol", "date", F.sqrt(variance).alias("ewma_volatility"))


def approx_return_quantiles(returns: DataFrame) -> DataFrame:
    """Per symbol: exact count and approximate 1st, 5th, 50th, 95th and 99th return percentiles."""
    r = F.col("daily_return_pct")
    q = F.percentile_approx(r, list(RETURN_QUANTILES.values()), PERCENTILE_ACCURACY)
    agg = _returns(returns).groupBy("symbol").agg(F.count(r).alias("n"), q.alias("_q"))
    return agg.select("symbol", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)])


def approx_cross_section_median(returns: DataFrame) -> DataFrame:
    """Per trading day: exact count and approximate median of the day's returns across symbols."""
    r = F.col("daily_return_pct")
    return _returns(returns).groupBy("date").agg(
        F.count(r).alias("n"), F.percentile_approx(r, 0.5, PERCENTILE_ACCURACY).alias("median_return_pct"))


def approx_distinct_symbols_monthly(prices: DataFrame) -> DataFrame:
    """Per calendar month of landed rows: exact row count and approximate distinct symbols."""
    keyed = prices.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    return (keyed.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", DISTINCT_RSD).alias("symbols")))


# ---------------------------------------------------------------- jobs

def daily_market_breadth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day: advancers, decliners, unchanged and the mean daily return."""
    return daily_market_breadth(equities.daily_returns_from(spark, data_dir))


def top_daily_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day: the five biggest gainers and losers."""
    return top_daily_movers(equities.daily_returns_from(spark, data_dir))


def beta_to_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: beta and correlation against the broad index."""
    return beta_to_index(equities.daily_returns_from(spark, data_dir))


def rolling_correlation_to_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar: correlation with the index over the last 30 shared dates."""
    return rolling_correlation_to_index(equities.daily_returns_from(spark, data_dir))


def max_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: largest percent fall from a running peak, with peak and trough dates."""
    return max_drawdown(equities.current_bars_from(spark, data_dir, ["close"]))


def drawdown_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: deepest drawdown and when its close first regained the peak."""
    return drawdown_recovery(equities.current_bars_from(spark, data_dir, ["close"]))


def monthly_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month: first-to-last close return."""
    return monthly_returns(equities.current_bars_from(spark, data_dir, ["close"]))


def volume_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with volume at least three times the previous 30 bars' mean."""
    return volume_spikes(equities.current_bars_from(spark, data_dir, ["volume"]))


def return_zscore_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose return is more than four deviations from the previous 30 returns' mean."""
    return return_zscore_alerts(equities.daily_returns_from(spark, data_dir))


def ewma_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar: exponentially weighted volatility with decay 0.94."""
    return ewma_volatility(equities.daily_returns_from(spark, data_dir))


def approx_return_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: approximate return percentiles (historical value at risk)."""
    return approx_return_quantiles(equities.daily_returns_from(spark, data_dir))


def approx_cross_section_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day: approximate median return across symbols."""
    return approx_cross_section_median(equities.daily_returns_from(spark, data_dir))


def approx_distinct_symbols_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: landed rows and the approximate number of distinct symbols."""
    return approx_distinct_symbols_monthly(tables.equity_prices(spark, data_dir))


def rolling_beta_to_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's beta against the index over its last 60 shared dates, per bar."""
    return rolling_beta_to_index(equities.daily_returns_from(spark, data_dir))
