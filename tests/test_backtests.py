"""Total returns and backtests on small made-up prices, against hand-worked and brute-force results."""

import datetime as dt
import math

import pytest

from tickwise.plans import backtests, total_returns

BARS = "symbol string, date date, close double"
ACTIONS = "action_id long, symbol string, ex_date date, kind string, value double, announced_at timestamp"


def day(n):
    return dt.date(2024, 1, n)


def test_total_returns_by_hand(spark):
    bars = spark.createDataFrame([
        ("AAA", day(2), 100.0), ("AAA", day(3), 50.0), ("AAA", day(8), 51.0), ("BBB", day(2), 10.0), ("BBB", day(3), None)], BARS)
    then, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    actions = spark.createDataFrame([
        (1, "AAA", day(2), "split", 9.0, then),      # on the first bar
        (2, "AAA", day(3), "split", 7.0, then),      # announced anew below
        (3, "AAA", day(3), "split", 2.0, later),
        (4, "AAA", day(3), "dividend", 1.0, then),
        (5, "AAA", day(5), "dividend", 0.5, then),   # a day without a bar
        (6, "AAA", day(6), "dividend", 0.25, then),  # falls on the same bar
        (7, "AAA", day(7), "dividend", None, then),
        (8, "AAA", day(9), "split", 3.0, then),      # after the last bar
        (9, "CCC", day(3), "split", 3.0, then)], ACTIONS)
    got = {(r.symbol, r.date): r for r in total_returns.total_return_history(bars, actions).collect()}
    assert set(got) == {("AAA", day(2)), ("AAA", day(3)), ("AAA", day(8)), ("BBB", day(2))}
    first, second, third = (got["AAA", day(n)] for n in (2, 3, 8))
    assert (first.split_factor, first.dividend, first.total_return_pct) == (1, 0, None)
    assert (second.split_factor, second.dividend) == (2, 1)
    assert second.total_return_pct == pytest.approx(1.0)
    assert (third.split_factor, third.dividend, third.adjusted_close) == (1, 0.75, 51)
    assert third.total_return_pct == pytest.approx(3.5)
    assert second.adjusted_close == pytest.approx(51 / 1.035)
    assert first.adjusted_close == pytest.approx(51 / 1.035 / 1.01)


def test_momentum_against_brute_force(spark):
    # Symbol s trades in 20 months, but one is delisted after 15 and one lacks a month.
    closes = {(f"S{s:02}", n): 50 + 30 * math.sin(s * 1.7 + n * (0.2 + s / 40)) for s in range(23) for n in range(20)
              if not (s == 3 and n > 14) and not (s == 5 and n == 8)}
    rows = [(symbol, dt.date(2022 + n // 12, n % 12 + 1, d), close * scale)
            for (symbol, n), close in closes.items() for d, scale in ((5, 2.0), (20, 1.0))]
    rows.append(("XMKT", dt.date(2023, 8, 20), 1.0))
    expected, level = {}, 100.0
    for m in range(13, 20):
        scores = {s: closes[s, m - 2] / closes[s, m - 13] - 1 for s in {s for s, _ in closes}
                  if all((s, m - back) in closes for back in (1, 2, 13))}
        moves = {s: (closes[s, m] / closes[s, m - 1] - 1) * 100 if (s, m) in closes else 0.0 for s in scores}
        k = -(-len(scores) // 10)
        ranked = sorted(scores, key=lambda s: (-scores[s], s))
        worst = sorted(scores, key=lambda s: (scores[s], s))
        winners, losers = (sum(moves[s] for s in part[:k]) / k for part in (ranked, worst))
        level *= 1 + winners / 100
        expected[dt.date(2022 + m // 12, m % 12 + 1, 1)] = (len(scores), winners, losers, winners - losers, level)
    got = {r.month: tuple(r)[1:] for r in backtests.momentum_backtest(spark.createDataFrame(rows, BARS)).collect()}
    assert set(got) == set(expected)
    for month, values in expected.items():
        assert got[month] == pytest.approx(values)
