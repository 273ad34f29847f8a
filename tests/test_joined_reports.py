"""Reports that lay two sources side by side, on small made-up rows."""

import datetime as dt

from tickwise.plans import ingest, summary


def test_payloads_and_current_bars_that_disagree(spark):
    old, new = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    days = [dt.date(2024, 1, n) for n in range(1, 8)]
    payload = spark.createDataFrame([
        (1, old, "AAA", days[0], 9.0, 5), (2, new, "AAA", days[0], 10.0, 5),  # the later request agrees
        (1, old, "AAA", days[1], 10.0, 5),
        (1, old, "AAA", days[2], 10.0, 5),
        (1, old, "AAA", days[3], 10.00001, 5),
        (1, old, "AAA", days[4], None, 5),
        (1, old, "AAA", days[5], 10.0, 5)],
        "payload_id long, requested_at timestamp, symbol string, date date, close double, volume long")
    current = spark.createDataFrame([
        ("AAA", days[0], 10.0, 5), ("AAA", days[1], 10.1, 5), ("AAA", days[2], 10.0, None), ("AAA", days[3], 10.0, 5),
        ("AAA", days[4], 10.0, 5), ("AAA", days[6], 10.0, 5)], "symbol string, date date, close double, volume long")
    got = {r.date: (r.status, r.payload_close, r.table_close) for r in ingest.reconcile(payload, current).collect()}
    assert got == {days[1]: ("mismatch", 10.0, 10.1), days[2]: ("mismatch", 10.0, 10.0), days[4]: ("mismatch", None, 10.0),
                   days[5]: ("payload_only", 10.0, None), days[6]: ("table_only", None, 10.0)}


def test_performance_keeps_symbols_without_risk(spark):
    performance = spark.createDataFrame([("AAA", 3), ("BBB", 1)], "symbol string, trading_days long")
    risk = spark.createDataFrame([("AAA", 1.5, 0.1), ("CCC", 2.5, 0.2)], "symbol string, volatility double, avg_return double")
    got = summary.performance_risk_join(performance, risk)
    assert got.columns == ["symbol", "trading_days", "volatility"]
    assert sorted(map(tuple, got.collect())) == [("AAA", 3, 1.5), ("BBB", 1, None)]
