"""Property tests: the latest-delivery merge is a pure function of the set of deliveries.

Deliveries below are generated: made-up symbols, dates, stamps and prices.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tickwise.plans import equities
from tickwise.schemas import EQUITY_PRICES

DAY0 = dt.date(2024, 1, 1)
TS0 = dt.datetime(2024, 2, 1)

delivery = st.tuples(
    st.sampled_from(["AAA", "BBB", None]),            # symbol, sometimes missing
    st.integers(0, 3).map(lambda d: DAY0 + dt.timedelta(days=d)),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])),   # close, sometimes missing
    st.integers(0, 2),                                  # extract id
    st.integers(0, 2).map(lambda h: TS0 + dt.timedelta(hours=h)),
)


def brute_force(rows):
    best = {}
    order = ["close", "volume", "open", "high", "low"]
    for r in rows:
        if r["symbol"] is None or r["date"] is None:
            continue
        key = (r["symbol"], r["date"])
        # Greatest stamps, then the canonical value order; a missing value ranks lowest.
        rank = (r["extracted_at"], r["extract_id"]) + tuple((v is not None, v) for v in (r[c] for c in order))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((k[0], k[1], v[1]["close"], v[1]["extract_id"]) for k, v in best.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery, min_size=0, max_size=25), st.integers(1, 5))
def test_merge_is_order_free_idempotent_and_matches_brute_force(spark, deliveries, partitions):
    rows = [dict(symbol=s, date=d, open=c, high=c, low=c, close=c, volume=10, extract_id=e, extracted_at=t)
            for s, d, c, e, t in deliveries]
    df = spark.createDataFrame([tuple(r[f] for f in EQUITY_PRICES.fieldNames()) for r in rows], EQUITY_PRICES)
    merged = equities.current_bars(df)
    shuffled = equities.current_bars(df.repartition(partitions).orderBy(F.rand(partitions)))
    twice = equities.current_bars(merged.unionByName(df))
    got = sorted((r.symbol, r.date, r.close, r.extract_id) for r in merged.collect())
    assert got == brute_force(rows)
    assert sorted(tuple(r) for r in shuffled.collect()) == sorted(tuple(r) for r in merged.collect())
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in merged.collect())


def exact_mean_r4(units):
    from fractions import Fraction
    if not units:
        return None
    mean = Fraction(sum(units), len(units))          # in 1/10000 units
    whole = int(abs(mean) + Fraction(1, 2))          # half away from zero
    return (whole if mean >= 0 else -whole) / 10000


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-2_000_000, 2_000_000), min_size=0, max_size=40))
def test_exact_mean_rounds_half_away_from_zero(spark, units):
    from tickwise.functions.numeric import mean_r4
    df = spark.createDataFrame([(u / 10000,) for u in units] + [(None,)], "x double")
    got = df.agg(mean_r4("x")).first()[0]
    assert got == exact_mean_r4(units)
