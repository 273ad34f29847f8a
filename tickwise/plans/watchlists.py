"""Watchlist jobs: parsed lists, their bars, their performance and pair correlations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.numeric import UNITS_4, units4
from tickwise.operators.series import ordered, running, spread
from tickwise.operators.watchlist import select_symbols, watchlist_select, watchlist_symbols
from tickwise.plans import equities
from tickwise.sources import tables


def watchlist_performance(selection: DataFrame, performance: DataFrame) -> DataFrame:
    """Per watchlist with a valid symbol: symbols, matched, mean of mean returns and the best symbol."""
    members = selection.where(F.col("valid")).select("watchlist_id", "symbol").distinct()
    joined = members.join(performance.select("symbol", "avg_daily_return_pct"), "symbol", "left")
    r = F.col("avg_daily_return_pct")
    # Best: the highest mean return, ties to the alphabetically smallest
    # symbol, i.e. the least (-return, symbol).
    best = F.min(F.when(r.isNotNull(), F.struct((-r).alias("neg"), F.col("symbol").alias("s")))).getField("s")
    return joined.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(r).alias("matched"),
        F.avg(r).alias("mean_avg_return_pct"),
        best.alias("best_symbol"))


def watchlist_daily_index(selection: DataFrame, returns: DataFrame) -> DataFrame:
    """Per watchlist and trading day: the mean return of its symbols, and the index level this compounds to from 100."""
    members = selection.where(F.col("valid")).select("watchlist_id", "symbol").distinct()
    # A symbol on every list has a row for each list and day, too many to be grouped in the task that joins them.
    joined = returns.where(F.col("daily_return_pct").isNotNull()).join(members, "symbol")
    # Whole units add up to the same in any order; values that are not finite have none.
    units = units4("daily_return_pct")
    mean = (F.when(F.count(units) == F.count(F.lit(1)), F.sum(units) / (F.count(units) * F.lit(float(UNITS_4))))
            .otherwise(F.avg("daily_return_pct")))
    days = (spread(joined.select("watchlist_id", "date", "daily_return_pct"), "watchlist_id", "date").groupBy("watchlist_id", "date")
            .agg(F.count(F.lit(1)).alias("symbols"), mean.alias("mean_return_pct")))
    growth = F.product(1 + F.col("mean_return_pct") / 100).over(running(ordered("watchlist_id", "date")))
    return days.withColumn("index_level", growth * 100)


#: Most pairs of symbols that are formed together.  Members of a longer list are
#: split into hash buckets, and every two buckets meet on their own.
PAIRS_PER_TASK = 250_000
MEMBERS_PER_BUCKET = 500


def meeting_members(selection: DataFrame, members_per_bucket: int = MEMBERS_PER_BUCKET) -> DataFrame:
    """Valid members of each watchlist, once for every two buckets (``low``, ``high``) of the list that they meet in.

    A list is split into ``ceil(size / members_per_bucket)`` buckets by a hash of
    the symbol, ``bucket``, so a meeting stays small however long the list is.
    """
    members = selection.where(F.col("valid")).select("watchlist_id", "symbol").distinct()
    sizes = members.groupBy("watchlist_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(members_per_bucket)).cast("int").alias("_buckets"))
    return (members.join(sizes, "watchlist_id")
            .withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.col("_buckets")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
            .select("watchlist_id", F.least("bucket", "_other").alias("low"), F.greatest("bucket", "_other").alias("high"),
                    "bucket", "symbol"))


def watchlist_pairs(selection: DataFrame, members_per_bucket: int = MEMBERS_PER_BUCKET) -> DataFrame:
    """Distinct unordered symbol pairs (symbol_a < symbol_b) that share at least one valid watchlist."""
    members = meeting_members(selection, members_per_bucket)
    meeting = ["watchlist_id", "low", "high"]
    a = members.select(*meeting, F.col("bucket").alias("_a"), F.col("symbol").alias("symbol_a"))
    b = members.select(*meeting, F.col("bucket").alias("_b"), F.col("symbol").alias("symbol_b"))
    pairs = a.join(b, meeting).where((F.col("symbol_a") < F.col("symbol_b"))
                                     & ((F.col("low") == F.col("high")) | (F.col("_a") != F.col("_b"))))
    return pairs.select("symbol_a", "symbol_b").distinct()


def _correlate(x: np.ndarray, y: np.ndarray) -> float | None:
    """Correlation of two series over the same dates; None when one never varies."""
    if x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    return float((x @ y) / np.sqrt((x @ x) * (y @ y)))


def _meeting_correlations(members: pa.Table) -> pa.Table:
    """Shared dates and correlation of the pairs of one meeting, by products of its (symbol, date) matrices."""
    symbols = np.array(members["symbol"].to_pylist(), dtype=object)
    buckets = members["bucket"].to_numpy()
    days = [np.asarray(row.values) for row in members["days"].combine_chunks()]
    all_days = np.unique(np.concatenate(days))
    known, values = np.zeros((2, len(symbols), len(all_days)))
    for row, (own, returns) in enumerate(zip(days, members["returns"].combine_chunks())):
        places = np.searchsorted(all_days, own)
        known[row, places], values[row, places] = 1.0, np.asarray(returns.values)
    # Correlation does not change when a series is shifted, and small numbers lose less.
    with np.errstate(all="ignore"):
        centred = (values - values.sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True)) * known
        squares = centred ** 2
        n, covariance = known @ known.T, centred @ centred.T
        total, square = centred @ known.T, squares @ known.T
        variance = square - total ** 2 / n
        correlation = (covariance - total * total.T / n) / np.sqrt(variance * variance.T)
        # Where little varies on the shared dates, or a value is not finite, a pair is looked at by itself.
        exact = ~((variance > 1e-6 * square) & (variance.T > 1e-6 * square.T))
    across = (buckets[:, None] != buckets[None, :]) | (len(set(buckets.tolist())) == 1)
    a, b = np.nonzero((symbols[:, None] < symbols[None, :]) & across & (n > 0))
    found = correlation[a, b].astype(object)
    for place in np.nonzero(exact[a, b])[0]:
        both = (known[a[place]] > 0) & (known[b[place]] > 0)
        with np.errstate(all="ignore"):
            found[place] = _correlate(values[a[place]][both], values[b[place]][both])
    return pa.table({"symbol_a": pa.array(symbols[a], pa.string()), "symbol_b": pa.array(symbols[b], pa.string()),
                     "pairs": pa.array(n[a, b].astype("int64")), "correlation": pa.array(found.tolist(), pa.float64())})


def watchlist_pair_correlations(selection: DataFrame, returns: DataFrame, min_pairs: int = 20,
                                pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Per unordered pair of symbols sharing a watchlist: shared return dates and their correlation.

    Each symbol's returns, one per date, move as one row to the meetings of its
    watchlists, where all pairs are formed in place.  So what moves grows with
    the members of the lists, not with their pairs and dates.
    """
    series = (returns.where(F.col("daily_return_pct").isNotNull()).groupBy("symbol")
              .agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return_pct")).alias("_series"))
              .select("symbol", F.col("_series.day").alias("days"), F.col("_series.daily_return_pct").alias("returns")))
    pairs = (meeting_members(selection, max(1, math.isqrt(pairs_per_task))).join(series, "symbol")
             .groupBy("watchlist_id", "low", "high")
             .applyInArrow(_meeting_correlations, "symbol_a string, symbol_b string, pairs bigint, correlation double"))
    # A pair on several lists was found on each.
    return (pairs.where(F.col("pairs") >= min_pairs).groupBy("symbol_a", "symbol_b")
            .agg(F.max("pairs").alias("pairs"), F.max("correlation").alias("correlation")))


# ---------------------------------------------------------------- jobs

def watchlist_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watchlist's clean, distinct symbols (default list for empty text)."""
    return watchlist_select(tables.watchlists(spark, data_dir))


def watchlist_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of every symbol on at least one valid watchlist, each bar once."""
    symbols = watchlist_symbols(watchlist_select(tables.watchlists(spark, data_dir)))
    return select_symbols(equities.current_bars_from(spark, data_dir), symbols)


def watchlist_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist: symbols with returns and the average and best of their mean returns."""
    return watchlist_performance(watchlist_select(tables.watchlists(spark, data_dir)),
                                 equities.portfolio_performance_job(spark, data_dir))


def watchlist_pair_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of every pair of symbols sharing a watchlist."""
    return watchlist_pair_correlations(watchlist_select(tables.watchlists(spark, data_dir)),
                                       equities.daily_returns_from(spark, data_dir))


def watchlist_daily_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An equal-weighted index of each watchlist's symbols, per trading day."""
    return watchlist_daily_index(watchlist_select(tables.watchlists(spark, data_dir)),
                                 equities.daily_returns_from(spark, data_dir))
