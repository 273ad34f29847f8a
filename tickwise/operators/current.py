"""Latest-row-per-key merge: the core of every "current" table.

Extracts accumulate: the same bar or observation is delivered again by
repeated loads, corrections and revisions.  The current table keeps, per key,
the row of the latest delivery.  It is a hash-partitioned aggregation (one
``max`` over a struct whose leading fields are the ordering columns), so
Spark combines rows map-side before the shuffle: a key delivered many times
(the market index sits on every watchlist) collapses to one row per task
before it moves, and no key can hold more than one row after the merge.
The result does not depend on the order or batching of the input, and
merging the same rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest.

    With ``descending=True`` the row with the least ``order`` columns wins
    (the first delivery instead of the latest).  Remaining columns take part
    in the comparison after ``order`` so that exact ties resolve the same way
    on every run.  The output keeps the input's column order.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.min(packed) if descending else F.max(packed)
    merged = df.groupBy(*keys).agg(pick.alias("_row"))
    return merged.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c)
                           for c in df.columns])
