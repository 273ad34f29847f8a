"""Column expressions: rounding, percent change, strict parsing and labels."""

import pytest
from pyspark.sql import functions as F

from tickwise.functions import labels, numeric


def one(spark, expr, schema="x double", rows=None):
    df = spark.createDataFrame(rows or [(None,)], schema)
    return [r[0] for r in df.select(expr.alias("y")).collect()]


def test_r4_rounds_half_away_from_zero_and_clears_negative_zero(spark):
    rows = [(1.00005,), (-1.00005,), (2.5e-5,), (-0.00004,), (12.34564999,), (None,)]
    got = one(spark, numeric.r4("x"), rows=rows)
    assert got[0] == 1.0001 and got[1] == -1.0001 and got[2] == 0.0
    assert got[3] == 0.0 and str(got[3]) == "0.0"
    assert got[4] == 12.3456 and got[5] is None


def test_safe_pct_change_null_for_zero_or_missing_base(spark):
    rows = [(110.0, 100.0), (1.0, 0.0), (None, 1.0), (1.0, None), (-1.0, -2.0)]
    got = one(spark, numeric.safe_pct_change("x", "b"), "x double, b double", rows)
    assert got[0] == pytest.approx(10.0) and got[1] is None and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(-50.0)


def test_exact_mean_of_four_place_values(spark):
    # 0.0001 and 0.0002: mean 0.00015 is a half and rounds away from zero.
    df = spark.createDataFrame([(0.0001,), (0.0002,), (None,)], "x double")
    assert df.agg(numeric.mean_r4("x")).first()[0] == 0.0002
    neg = spark.createDataFrame([(-0.0001,), (-0.0002,)], "x double")
    assert neg.agg(numeric.mean_r4("x")).first()[0] == -0.0002


def test_parse_decimal_accepts_only_plain_finite_decimals(spark):
    texts = ["22.04", "-1.5", "7", ".5", "n/a", "", "1,234.50", "NaN", "1e5", " 3", None, "Infinity"]
    got = one(spark, numeric.parse_decimal("t"), "t string", [(t,) for t in texts])
    assert got[:4] == [22.04, -1.5, 7.0, 0.5]
    assert all(v is None for v in got[4:])


def test_parse_whole_and_iso_date(spark):
    got = one(spark, numeric.parse_whole("t"), "t string", [("1000",), ("1.5",), ("abc",), (None,)])
    assert got == [1000, None, None, None]
    dates = one(spark, numeric.parse_iso_date("t"), "t string", [("2024-01-02",), ("2024-02-30",), ("2024/01/02",)])
    assert str(dates[0]) == "2024-01-02" and dates[1] is None and dates[2] is None


@pytest.mark.parametrize("text", ["1.5", "abc", None])
def test_strict_long_stops_the_job(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception):
        df.select(numeric.strict_long("t", "volume")).collect()


def test_strict_double_passes_good_text(spark):
    assert one(spark, numeric.strict_double("t", "close"), "t string", [("99.5",)]) == [99.5]


def test_trend_and_health_truth_table(spark):
    names = ["inflation_cpi", "unemployment_rate", "gdp", "fed_funds_rate", "other"]
    changes = [1.0, 0.0, -1.0, None]
    rows = [(n, c) for n in names for c in changes]
    df = spark.createDataFrame(rows, "n string, c double")
    got = df.select("n", "c", labels.trend_direction("c").alias("t"),
                    labels.economic_health_signal("n", "c").alias("h")).collect()
    trend = {1.0: "INCREASING", 0.0: "STABLE", -1.0: "DECREASING", None: "UNKNOWN"}
    health = {
        "inflation_cpi": ["DETERIORATING", "IMPROVING", "IMPROVING", "UNKNOWN"],
        "unemployment_rate": ["DETERIORATING", "IMPROVING", "IMPROVING", "UNKNOWN"],
        "gdp": ["IMPROVING", "DETERIORATING", "DETERIORATING", "UNKNOWN"],
        "fed_funds_rate": ["NEUTRAL"] * 4,
        "other": ["UNKNOWN"] * 4,
    }
    for r in got:
        assert r.t == trend[r.c]
        assert r.h == health[r.n][changes.index(r.c)]


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704153600 * 10**6 + 1,)], "us long").select(F.timestamp_micros("us").alias("ts"))
        assert str(df.select(numeric.utc_date("ts")).first()[0]) == "2024-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_hour_start_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # 2024-01-02 10:45:00.5 UTC
        df = spark.createDataFrame([(1704192300 * 10**6 + 500_000,)], "us long").select(
            F.timestamp_micros("us").alias("ts"))
        got = df.select(F.unix_micros(numeric.utc_hour_start("ts"))).first()[0]
        assert got == 1704189600 * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
