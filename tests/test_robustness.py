"""Inputs that once dropped rows or stopped a job: folders, late payloads, flat series and odd texts."""

import datetime as dt

import pytest

from tests.oracle import sf_dir
from tickwise.plans import analytics, indicators, ingest, macro
from tickwise.plans.incremental import ResumablePriceIngest
from tickwise.session import work_dir
from tickwise.sources import csv_extracts, payloads as pl, tables, warehouse
from tickwise.streaming.arrivals import stream_late_bar_alerts_job
from tickwise.streaming.bars import stream_bar_upsert_job
from tickwise.streaming.payloads import stream_payload_ingest_job


@pytest.fixture(scope="module")
def folder_tables(spark):
    """Landed tables as folders of part files."""
    root = work_dir(spark, "test_folders")
    for name in ("equity_prices", "price_payloads"):
        tables.read_table(spark, sf_dir("sf0.001"), name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [stream_bar_upsert_job, stream_late_bar_alerts_job, stream_payload_ingest_job])
def test_streams_read_folder_tables(spark, folder_tables, job):
    expected = job(spark, sf_dir("sf0.001")).count()
    assert expected > 0 and job(spark, folder_tables).count() == expected


def test_payloads_that_land_late_in_a_finished_period_are_ingested(spark):
    source = tables.price_payloads(spark, sf_dir("sf0.001"))
    state = work_dir(spark, "test_late_payloads")
    ResumablePriceIngest(spark, state).run(source.where("payload_id % 3 <> 0"))
    late = ResumablePriceIngest(spark, state)
    assert late.run(source) > 0 and late.run(source) == 0
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(late.bars()) == rows(ingest.price_payload_ingest_job(spark, sf_dir("sf0.001")))


def test_series_that_never_change_have_no_correlation(spark):
    # Made-up returns: FLAT never moves.
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]
    rows = [(s, d, r) for i, d in enumerate(days) for s, r in (("XMKT", float(i % 5)), ("FLAT", 0.0), ("SAME", float(i % 5)))]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return_pct double")
    found = {r.symbol: r.correlation for r in analytics.beta_to_index(returns).collect()}
    assert found["FLAT"] is None and found["SAME"] == pytest.approx(1)
    assert analytics.rolling_correlation_to_index(returns).where("symbol = 'FLAT' and correlation is not null").count() == 0
    signals = spark.createDataFrame([("flat", "F", d, 2.0, 2.0) for d in days],
                                    "indicator_name string, series_id string, date date, value double, previous_value double")
    assert indicators.indicator_ar1_fit(signals).first()["r2"] is None


GOOD_ENTRY = '{"1. open":"1","2. high":"1","3. low":"1","4. close":"%s","5. volume":"1"}'


@pytest.mark.parametrize("payload, reason", [
    ("", "malformed_json"),
    ('{"Time Series (Daily)": {}} trailing', "malformed_json"),
    ("{'Time Series (Daily)': {}}", "malformed_json"),
    ("[1]", "malformed_json"),
    ('{"Time Series (Daily)": "text"}', "missing_key"),
    ('{"Information": "x"}', "missing_key"),
    ('{"Time Series (Daily)": {"2024-01-02": ' + GOOD_ENTRY % "n/a" + "}}", "bad_value"),
    ('{"Time Series (Daily)": {"2024-01-02": ' + GOOD_ENTRY % "2" + "}}", None),
])
def test_price_payload_reasons(spark, payload, reason):
    rows = spark.createDataFrame([(1, "A", payload)], "payload_id bigint, symbol string, payload string")
    assert pl.classify_price_payloads(rows).first()["reason"] == reason


def test_repeated_date_key_is_one_entry_with_its_last_value(spark):
    text = '{"Time Series (Daily)": {"2024-01-03": %s, "2024-01-02": %s, "2024-01-03": %s}}' % tuple(GOOD_ENTRY % x for x in (1, 2, 3))
    rows = spark.createDataFrame([(1, "A", text)], "payload_id bigint, symbol string, payload string")
    assert [(str(b.date), b.close) for b in pl.classify_price_payloads(rows).first()["bars"]] == [("2024-01-03", 3.0), ("2024-01-02", 2.0)]


def test_observations_of_the_wrong_kind_are_a_bad_value(spark):
    rows = spark.createDataFrame([(1, "S", '{"observations":[1,2]}'), (2, "S", '{"error_code":1}')],
                                 "payload_id bigint, series_id string, payload string")
    assert [r.reason for r in pl.classify_indicator_payloads(rows).orderBy("payload_id").collect()] == ["bad_value", "missing_key"]


def test_large_indicator_values_keep_their_mean(spark):
    rows = [("gdp", "G", dt.date(2024, m, 1), 2.1e13) for m in (1, 4, 7)]
    frame = spark.createDataFrame(rows, "indicator_name string, series_id string, date date, value double")
    assert {r.rolling_3p_avg for r in macro.macro_signals(frame).collect()} == {2.1e13}


def test_monthly_series_with_one_odd_date_stays_monthly(spark):
    dates = [dt.date(y, m, 1) for y in (2022, 2023) for m in range(1, 13)] + [dt.date(2023, 5, 16)]
    frame = spark.createDataFrame([("S", d, 1.0) for d in dates], "series_id string, date date, value double")
    assert indicators.macro_year_over_year(frame).count() == 12


def test_csv_extract_keeps_every_text(spark):
    rows = [(1, ""), (2, None), (3, "  padded "), (4, 'line\nbreak, "quoted"'), (5, "back\\slash")]
    frame, path = spark.createDataFrame(rows, "id bigint, text string"), f"{work_dir(spark, 'test_csv_text')}/rows"
    csv_extracts.write_csv_extract(frame, path)
    assert sorted(map(tuple, csv_extracts.read_csv_extract(spark, path, frame.schema).collect())) == rows


def test_table_takes_new_columns(spark):
    root = work_dir(spark, "test_new_columns")
    warehouse.refresh_table(spark, spark.range(3), "changing_table", root)
    warehouse.refresh_table(spark, spark.range(2).selectExpr("id", "id as twice"), "changing_table", root)
    assert spark.table("changing_table").columns == ["id", "twice"] and spark.table("changing_table").count() == 2
