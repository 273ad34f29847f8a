"""Window building blocks for per-series statistics.

A series is one key (a symbol, an indicator) ordered by date.  All frames
count rows, not days.  Every window is partitioned by the series key, so a
task holds whole series; after the current-row merge a series has at most
one row per date, which bounds a partition by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from tickwise.functions.numeric import exact_mean6_r4, exact_mean_r4, r4, units4, units6


def ordered(keys: Sequence[str] | str, order: Sequence[str] | str, descending: bool = False) -> WindowSpec:
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    cols = [F.col(c).desc() for c in order] if descending else [F.col(c) for c in order]
    return Window.partitionBy(*keys).orderBy(*cols)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` into as many parts as the session's shuffles have.

    Rows of a series compress so well that parts which Spark merges by their
    size in bytes hold millions of rows, and sorts and windows keep all of
    them in memory.  Parts of a fixed number are not merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """The last ``rows`` rows, current row included."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def preceding(w: WindowSpec, rows: int) -> WindowSpec:
    """The ``rows`` rows before the current one, current row excluded."""
    return w.rowsBetween(-rows, -1)


def running(w: WindowSpec) -> WindowSpec:
    """From the first row of the series to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_mean_r4(x: Column, w: WindowSpec, rows: int) -> Column:
    """Exact mean of the 4-place values in the trailing frame, r4; NULLs skipped."""
    frame = trailing(w, rows)
    return exact_mean_r4(F.sum(units4(x)).over(frame), F.count(units4(x)).over(frame))


def rolling_mean6_r4(x: Column, w: WindowSpec, rows: int) -> Column:
    """Exact mean of values with up to 10 decimals in the trailing frame, r4."""
    frame = trailing(w, rows)
    return exact_mean6_r4(F.sum(units6(x)).over(frame), F.count(units6(x)).over(frame))


def rolling_stddev_r4(x: Column, w: WindowSpec, rows: int) -> Column:
    """Sample standard deviation over the trailing frame, r4; NULL below 2 values."""
    return r4(F.stddev_samp(x).over(trailing(w, rows)))


def recency_rank(keys, order) -> Column:
    """1 for the newest row of each series (its own descending sort)."""
    return F.row_number().over(ordered(keys, order, descending=True)).cast("bigint")


def recency_rank_within(w: WindowSpec) -> Column:
    """1 for the newest row of each series, computed in the ascending window ``w``.

    Equal to numbering rows from the newest when the order is unique within a
    series: the series' row count minus the row's position, plus one.  It
    shares the ascending window's sort, so no second (descending) sort runs.
    """
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (F.count(F.lit(1)).over(whole) - F.row_number().over(w) + F.lit(1)).cast("bigint")


def latest_n(df: DataFrame, keys, order, n: int, rank_col: str = "recency_rank") -> DataFrame:
    """The ``n`` newest rows per series with their recency rank.

    The rank filter lets Spark cut each series to ``n`` rows before the
    shuffle (a window group limit), so only ``n`` rows per key move.
    """
    return df.withColumn(rank_col, recency_rank(keys, order)).where(F.col(rank_col) <= n)
