"""CSV extracts, raw-table refresh, keyed upserts and views."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.oracle import sf_dir
from tickwise.plans import equities, refresh
from tickwise.schemas import EQUITY_PRICES
from tickwise.session import work_dir
from tickwise.sources import csv_extracts, keyed_table, tables, versions, warehouse


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_is_exact_and_idempotent(spark):
    data = sf_dir("odd")
    prices = tables.equity_prices(spark, data)
    path = f"{work_dir(spark, 'test_csv')}/x"
    csv_extracts.write_csv_extract(prices, path)
    csv_extracts.write_csv_extract(prices, path)
    back = csv_extracts.read_csv_extract(spark, path, EQUITY_PRICES)
    assert back.count() == prices.count() and same(back, prices)


def test_empty_extract_keeps_header(spark, tmp_path):
    path = f"{work_dir(spark, 'test_csv_empty')}/x"
    csv_extracts.write_csv_extract(spark.createDataFrame([], EQUITY_PRICES), path)
    text = spark.read.text(csv_extracts.extract_folder(spark, path)).collect()
    assert [r.value for r in text] == [",".join(EQUITY_PRICES.fieldNames())]


def test_inferred_load_types_and_missing_path(spark):
    df = refresh.csv_load_inferred_job(spark, sf_dir("sf0.001"))
    assert df.schema.simpleString() == ("struct<symbol:string,date:date,open:double,high:double,low:double,"
                                        "close:double,volume:bigint>")
    expected = tables.equity_prices(spark, sf_dir("sf0.001")).select("symbol", "date", "open", "high", "low",
                                                                      "close", "volume")
    assert same(df, expected)
    with pytest.raises(Exception):
        csv_extracts.load_csv_inferred(spark, f"{work_dir(spark, 'test_missing')}/nothing").count()


def test_failed_refresh_keeps_previous_table(spark):
    root = work_dir(spark, "test_refresh")
    prices = tables.equity_prices(spark, sf_dir("sf0.001"))
    warehouse.refresh_table(spark, prices.limit(8), "test_raw_prices", root)
    warehouse.refresh_table(spark, prices.limit(3), "test_raw_prices", root)
    assert spark.table("test_raw_prices").count() == 3
    bad = f"{root}/bad_csv"
    # Bar columns only: the explicit schema's later columns fail to parse.
    csv_extracts.write_csv_extract(spark.createDataFrame([("x", "not a date")], "symbol string, date string"), bad)
    broken = csv_extracts.read_csv_extract(spark, bad, spark.createDataFrame([], "symbol string, date date").schema)
    with pytest.raises(Exception):
        warehouse.refresh_table(spark, broken, "test_raw_prices", root)
    assert spark.table("test_raw_prices").count() == 3


def test_keyed_upsert_is_idempotent_and_order_free(spark):
    prices = tables.equity_prices(spark, sf_dir("sf0.001")).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    path = f"{work_dir(spark, 'test_upsert')}/bars"
    cut = F.lit("2022-01-01").cast("timestamp")
    late, early = prices.where(F.col("extracted_at") >= cut), prices.where(F.col("extracted_at") < cut)
    for part in (late, early, late):
        keyed_table.upsert_latest(spark, part, path, ["symbol", "date"], ["extracted_at", "extract_id"],
                                  F.trunc("date", "month"))
    got = versions.read_parts(spark, path, EQUITY_PRICES)
    assert same(got, equities.current_bars(prices))


def test_views_report_row_counts(spark):
    counts = {r.view_name: r.row_count for r in refresh.publish_views_job(spark, sf_dir("sf0.001")).collect()}
    assert set(counts) == {"prices", "indicators", "equity_returns", "macro_signals", "portfolio_performance",
                           "risk_metrics", "macro_summary", "executive_summary"}
    assert counts["prices"] == counts["equity_returns"] == spark.sql("SELECT count(*) FROM prices").first()[0]


def test_detected_types_keep_every_text(spark):
    # Symbols made of digits only, as some exchanges use them.
    path = f"{work_dir(spark, 'test_detect')}/x"
    rows = [("007", "12", "1.5", "2020-01-31", None, "x"), ("010", "-3", "2.0", "2021-02-28", None, ""), (None, None, None, None, None, "1")]
    names = ["symbol", "whole", "part", "day", "none", "mixed"]
    csv_extracts.write_csv_extract(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), path)
    loaded = csv_extracts.load_csv_inferred(spark, path)
    assert [kind for _, kind in loaded.dtypes] == ["string", "bigint", "double", "date", "string", "string"]
    assert {row.symbol for row in loaded.collect()} == {"007", "010", None}


def test_a_second_process_replaces_the_extract_of_the_first(spark, tmp_path):
    path = f"{tmp_path}/extract"
    first, second = spark.range(3).selectExpr("id"), spark.range(10, 12).selectExpr("id")
    csv_extracts.write_csv_extract(first, path)
    script = f"""
from tickwise.session import build_session
from tickwise.sources import csv_extracts
spark = build_session(master="local[1]", shuffle_partitions=1)
old = csv_extracts.read_csv_extract(spark, {path!r}, spark.range(0).schema)
assert old.count() == 3
csv_extracts.write_csv_extract(spark.range(10, 12), {path!r})
spark.stop()
"""
    subprocess.run([sys.executable, "-c", script], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert same(csv_extracts.read_csv_extract(spark, path, first.schema), second)


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/extract"
    csv_extracts.write_csv_extract(spark.range(3), path)
    with pytest.raises(Exception):
        csv_extracts.write_csv_extract(spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) as id"), path)
    assert csv_extracts.read_csv_extract(spark, path, spark.range(0).schema).count() == 3


def test_long_extracts_are_written_as_several_files(spark):
    path = f"{work_dir(spark, 'test_csv')}/long"
    csv_extracts.write_csv_extract(spark.range(0, 1_200_000, 1, 1), path)
    assert len(csv_extracts.read_csv_extract(spark, path, spark.range(1).schema).inputFiles()) == 3


def test_every_written_value_is_recognised_as_its_type(spark):
    rows = spark.sql("""select * from values
        (-9223372036854775808, double('NaN'), date'9999-12-31', timestamp'1999-12-31 23:59:59.999999'),
        (0, double('-Infinity'), date'0001-01-01', timestamp'2024-02-29 00:00:00'),
        (7, 4.9E-324D, date'2024-02-29', timestamp'2024-02-29 12:00:00.5'), (null, -1.5E300D, null, null) as t(whole, number, day, moment)""")
    path = f"{work_dir(spark, 'test_csv')}/types"
    csv_extracts.write_csv_extract(rows, path)
    loaded = csv_extracts.load_csv_inferred(spark, path)
    assert [kind for _, kind in loaded.dtypes] == ["bigint", "double", "date", "timestamp"] and same(loaded, rows)


def test_words_are_never_converted_to_numbers_or_dates(spark, monkeypatch):
    """A conversion that fails costs far more than a look at the text."""
    tried = []
    monkeypatch.setattr(type(F.col("x")), "try_cast", lambda text, kind: tried.append(kind) or F.raise_error(F.lit("tried")).cast(kind))
    path = f"{work_dir(spark, 'test_csv')}/words"
    csv_extracts.write_csv_extract(spark.createDataFrame([("word",), ("12 May",)], "text string"), path)
    assert csv_extracts.load_csv_inferred(spark, path).dtypes == [("text", "string")] and tried
