"""Watchlist extracts against a plain version, and runs that replace one another."""

import pandas as pd
import pytest

from tests.oracle import sf_dir
from tickwise.plans import extracts
from tickwise.session import work_dir
from tickwise.sources import tables


def test_a_run_replaces_the_extracts_before_it_and_reports_what_is_missing(spark):
    # Responses and lists made up for the test.
    def answer(*days):
        bars = ", ".join(f'"{day}": {{"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "3"}}' for day in days)
        return f'{{"Time Series (Daily)": {{{bars}}}}}'

    lists = spark.createDataFrame([(1, "aa, AA,bb"), (2, "BB,cc"), (3, " , ")], "watchlist_id bigint, tickers string")
    rows = [(1, "AA", 1, answer("2024-01-02")), (2, "AA", 5, answer("2024-01-03", "2024-01-02")), (3, "BB", 1, answer("2024-01-02")),
            (4, "BB", 2, '{"Information": "later"}')]
    payloads = spark.createDataFrame(rows, "payload_id bigint, symbol string, at int, payload string").selectExpr(
        "payload_id", "symbol", "timestamp_seconds(at) as requested_at", "payload")
    path = work_dir(spark, "test_watchlist_extracts")
    extracts.write_watchlist_extracts(lists, payloads, path)
    assert {(r.watchlist_id, r.symbol, str(r.date), r.payload_id) for r in extracts.read_watchlist_extracts(spark, path).collect()} == {
        (1, "AA", "2024-01-02", 2), (1, "AA", "2024-01-03", 2)}
    assert {tuple(r) for r in extracts.tickers_without_data(spark, path).collect()} == {
        (1, "BB", "missing_key"), (2, "BB", "missing_key"), (2, "CC", "no_response"), (3, None, "no_valid_symbol")}
    extracts.write_watchlist_extracts(lists.where("watchlist_id = 2"), payloads.where("payload_id = 3"), path)
    assert [(r.watchlist_id, r.payload_id) for r in extracts.read_watchlist_extracts(spark, path).collect()] == [(2, 3)]
    assert extracts.tickers_without_data(spark, path).count() == 1


def test_united_batches_keep_every_row(spark):
    prices = tables.equity_prices(spark, sf_dir("odd"))
    united = extracts.extract_union_job(spark, sf_dir("odd"))
    assert united.exceptAll(prices).count() == 0 and prices.exceptAll(united).count() == 0
