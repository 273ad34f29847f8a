"""Small hand-built inputs with hand-worked expected results.

Symbols, series and numbers below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.plans import equities, macro, summary
from tickwise.schemas import EQUITY_PRICES, MACRO_INDICATORS

D = dt.date
TS = dt.datetime(2024, 6, 1, 12, 0, 0)


def bars_df(spark, rows):
    full = [(s, d, o, h, lo, c, v, 1, TS) for s, d, o, h, lo, c, v in rows]
    return spark.createDataFrame(full, EQUITY_PRICES)


PRICE_ROWS = [
    ("AAA", D(2024, 1, 2), 99.0, 101.0, 98.0, 100.0, 1000),
    ("AAA", D(2024, 1, 3), 100.0, 112.0, 100.0, 110.0, 2001),
    ("AAA", D(2024, 1, 5), 110.0, 111.0, 97.0, 99.0, 3000),
    ("AAA", D(2024, 1, 8), 99.0, 100.0, 98.5, 99.0, 4000),
    ("ONE", D(2024, 1, 2), 5.0, 5.0, 5.0, 5.0, 10),
    ("ZER", D(2024, 1, 2), 0.0, 0.0, 0.0, 0.0, 10),
    ("ZER", D(2024, 1, 3), 4.0, 4.0, 4.0, 4.0, 10),
    ("ZER", D(2024, 1, 4), 5.0, 5.0, 5.0, 5.0, 10),
]

# symbol, date: return, 7-bar mean, 30-bar volatility, 7-bar high, 7-bar low, mean volume, cumulative, rank
EXPECTED_RETURNS = {
    ("AAA", D(2024, 1, 2)): (None, None, None, 101.0, 98.0, 1000.0, 0.0, 4),
    ("AAA", D(2024, 1, 3)): (10.0, 10.0, None, 112.0, 98.0, 1501.0, 10.0, 3),
    ("AAA", D(2024, 1, 5)): (-10.0, 0.0, 14.1421, 112.0, 97.0, 2000.0, -1.0, 2),
    ("AAA", D(2024, 1, 8)): (0.0, 0.0, 10.0, 112.0, 97.0, 2500.0, -1.0, 1),
    ("ONE", D(2024, 1, 2)): (None, None, None, 5.0, 5.0, 10.0, 0.0, 1),
    ("ZER", D(2024, 1, 2)): (None, None, None, 0.0, 0.0, 10.0, None, 3),
    ("ZER", D(2024, 1, 3)): (None, None, None, 4.0, 0.0, 10.0, None, 2),
    ("ZER", D(2024, 1, 4)): (25.0, 25.0, None, 5.0, 0.0, 10.0, None, 1),
}


def test_equity_returns_edge_cases(spark):
    got = equities.equity_returns(equities.current_bars(bars_df(spark, PRICE_ROWS))).collect()
    assert len(got) == len(PRICE_ROWS)
    for r in got:
        exp = EXPECTED_RETURNS[(r.symbol, r.date)]
        assert (r.daily_return_pct, r.rolling_7d_avg_return_pct, r.rolling_30d_volatility, r.rolling_7d_high,
                r.rolling_7d_low, r.rolling_30d_avg_volume, r.cumulative_return_pct, r.recency_rank) == exp
        assert r.rolling_30d_avg_return_pct == exp[1]


def test_risk_metrics_edge_cases(spark):
    returns = equities.equity_returns(equities.current_bars(bars_df(spark, PRICE_ROWS)))
    got = {r.symbol: tuple(r)[1:] for r in equities.risk_metrics(returns).collect()}
    assert got == {"AAA": (3, 0.0, 10.0, -10.0, 10.0), "ZER": (1, 25.0, None, 25.0, 25.0)}
    perf = {r.symbol: tuple(r)[1:] for r in equities.portfolio_performance(returns).collect()}
    assert perf == {"AAA": (3, 0.0, -10.0, 10.0), "ZER": (1, 25.0, 25.0, 25.0)}


def test_windows_drop_old_rows(spark):
    rows = [("BIG", D(2024, 1, 1) + dt.timedelta(days=i), 10.0, 500.0 if i == 0 else 11.0, 9.0, 10.0,
             1_000_000 if i == 0 else 10) for i in range(32)]
    got = {r.date: r for r in equities.equity_returns(equities.current_bars(bars_df(spark, rows))).collect()}
    days = sorted(got)
    assert got[days[6]].rolling_7d_high == 500.0 and got[days[7]].rolling_7d_high == 11.0
    assert got[days[29]].rolling_30d_avg_volume == round((1_000_000 + 29 * 10) / 30)
    assert got[days[30]].rolling_30d_avg_volume == 10.0


def test_latest_delivery_wins_and_repeats_count_once(spark):
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = [("AAA", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5, 7, early),
            ("AAA", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5, 7, early),
            ("AAA", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 6, 9, late),
            ("AAA", D(2024, 1, 2), 3.0, 3.0, 3.0, 3.0, 8, 8, late),
            (None, D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 1, early)]
    got = equities.current_bars(spark.createDataFrame(rows, EQUITY_PRICES)).collect()
    assert [(r.symbol, r.close, r.extract_id) for r in got] == [("AAA", 2.0, 9)]


OBS_ROWS = [
    ("S1", "inflation_cpi", D(2024, 1, 1), 300.0), ("S1", "inflation_cpi", D(2024, 2, 1), 303.0),
    ("S1", "inflation_cpi", D(2024, 4, 1), 303.0), ("S1", "inflation_cpi", D(2024, 5, 1), 301.0),
    ("S2", "unemployment_rate", D(2024, 1, 1), 4.0), ("S2", "unemployment_rate", D(2024, 2, 1), 4.2),
    ("S2", "unemployment_rate", D(2024, 3, 1), 4.20004),
    ("S3", "gdp", D(2023, 7, 1), 1000.0), ("S3", "gdp", D(2023, 10, 1), 1010.0), ("S3", "gdp", D(2024, 1, 1), 1010.0),
    ("S4", "fed_funds_rate", D(2024, 1, 1), 0.0), ("S4", "fed_funds_rate", D(2024, 2, 1), 0.25),
    ("S5", "other", D(2024, 1, 1), 1.0), ("S5", "other", D(2024, 2, 1), 2.0),
]

# change, percent change, 3-period mean, 6-period mean, trend, health
EXPECTED_SIGNALS = [
    (None, None, 300.0, 300.0, "UNKNOWN", "UNKNOWN"), (3.0, 1.0, 301.5, 301.5, "INCREASING", "DETERIORATING"),
    (0.0, 0.0, 302.0, 302.0, "STABLE", "IMPROVING"), (-2.0, -0.6601, 302.3333, 301.75, "DECREASING", "IMPROVING"),
    (None, None, 4.0, 4.0, "UNKNOWN", "UNKNOWN"), (0.2, 5.0, 4.1, 4.1, "INCREASING", "DETERIORATING"),
    (0.0, 0.001, 4.1333, 4.1333, "STABLE", "IMPROVING"),
    (None, None, 1000.0, 1000.0, "UNKNOWN", "UNKNOWN"), (10.0, 1.0, 1005.0, 1005.0, "INCREASING", "IMPROVING"),
    (0.0, 0.0, 1006.6667, 1006.6667, "STABLE", "DETERIORATING"),
    (None, None, 0.0, 0.0, "UNKNOWN", "NEUTRAL"), (0.25, None, 0.125, 0.125, "INCREASING", "NEUTRAL"),
    (None, None, 1.0, 1.0, "UNKNOWN", "UNKNOWN"), (1.0, 100.0, 1.5, 1.5, "INCREASING", "UNKNOWN"),
]


def obs_df(spark, rows):
    return spark.createDataFrame([(s, n, d, v, 1, TS) for s, n, d, v in rows], MACRO_INDICATORS)


def test_macro_signals_edge_cases(spark):
    got = {(r.series_id, r.date): r for r in macro.macro_signals(obs_df(spark, OBS_ROWS)).collect()}
    for (s, _n, d, _v), exp in zip(OBS_ROWS, EXPECTED_SIGNALS):
        r = got[(s, d)]
        assert (r.absolute_change, r.pct_change, r.rolling_3p_avg, r.rolling_6p_avg, r.trend_direction,
                r.economic_health_signal) == exp, (s, d)


def test_executive_summary_edge_cases(spark):
    returns = equities.equity_returns(equities.current_bars(bars_df(spark, PRICE_ROWS)))
    got = {r.symbol: r for r in summary.executive_summary(returns, obs_df(spark, OBS_ROWS)).collect()}
    assert sorted(got) == ["AAA", "ZER"]
    for r in got.values():
        assert (r.inflation_cpi, r.fed_funds_rate, r.unemployment_rate, r.gdp) == (301.0, 0.25, 4.20004, 1010.0)
    assert got["AAA"].volatility == 10.0 and got["ZER"].volatility is None


def test_executive_summary_without_indicators_keeps_rows(spark):
    returns = equities.equity_returns(equities.current_bars(bars_df(spark, PRICE_ROWS)))
    empty = spark.createDataFrame([], MACRO_INDICATORS)
    rows = summary.executive_summary(returns, empty).collect()
    assert len(rows) == 2 and all(r.gdp is None and r.inflation_cpi is None for r in rows)
    assert macro.indicator_pivot(macro.macro_summary(empty)).count() == 1


def test_latest_value_may_be_null(spark):
    rows = OBS_ROWS + [("S3", "gdp", D(2024, 4, 1), None)]
    summ = {r.indicator_name: r for r in macro.macro_summary(obs_df(spark, rows)).collect()}
    assert summ["gdp"].latest_value is None and summ["gdp"].latest_date == D(2024, 4, 1)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    base = bars_df(spark, PRICE_ROWS)
    a = equities.equity_returns(equities.current_bars(base))
    b = equities.equity_returns(equities.current_bars(base.repartition(partitions).orderBy(F.rand(3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
