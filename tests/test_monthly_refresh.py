"""Monthly runs against a plain replay, with stops between and within runs."""

import pandas as pd
import pytest
from pyspark.sql import SparkSession, functions as F

from tests.oracle import sf_dir
from tickwise.plans import equities, monthly_refresh
from tickwise.plans.monthly_refresh import VALUES, MonthlyRefresh
from tickwise.session import work_dir
from tickwise.sources import csv_extracts, tables
from tickwise.schemas import EQUITY_PRICES


@pytest.fixture(scope="module")
def prices(spark):
    """Six months of landed rows, with late, restated and repeated ones; months 3 and 4 are one year apart."""
    rows = tables.equity_prices(spark, sf_dir("odd"))
    return rows.where("extracted_at >= '2021-03-01' and extracted_at < '2021-06-01' or extracted_at >= '2022-05-01' and extracted_at < '2022-08-01'")


def replayed(prices):
    rows = prices.toPandas()
    rows["run"] = rows["extracted_at"].dt.to_period("M")
    current, log = {}, []
    for run, landed in rows.groupby("run"):
        before = dict(current)
        keyed = landed.dropna(subset=["symbol", "date"]).fillna({name: float("-inf") for name in VALUES})
        for row in keyed.sort_values(["extracted_at", "extract_id", *equities.TIE_BREAK]).itertuples():
            current[row.symbol, row.date] = tuple(getattr(row, name) for name in VALUES)
        changed = sum(before[key] != current[key] for key in before)
        log.append((str(run.start_time.date()), landed["extract_id"].nunique(), len(landed), len(current) - len(before), changed, len(current)))
    return log


def logged(refresh):
    return [(str(row[0]), *row[1:]) for row in refresh.log().orderBy("run_month").collect()]


def test_stopped_runs_go_on_from_their_state(spark, prices, monkeypatch):
    state, wanted = work_dir(spark, "test_monthly_refresh"), replayed(prices)
    assert len(wanted) == 6 and any(row[4] for row in wanted)
    assert MonthlyRefresh(spark, state).run(prices, max_runs=2) == 2
    assert logged(MonthlyRefresh(spark, state)) == wanted[:2]
    calls, plain = [], SparkSession.range

    def stopping(self, *args):
        # The log entry of a run is the second thing written this way.
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return plain(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "range", stopping)
        with pytest.raises(RuntimeError):
            MonthlyRefresh(spark, state).run(prices)
    refresh = MonthlyRefresh(spark, state)
    assert logged(refresh) == wanted[:2]
    assert refresh.run(prices) == 4 and refresh.run(prices) == 0
    assert logged(refresh) == wanted
    bars, plain_bars = refresh.bars(), equities.current_bars(prices)
    assert bars.exceptAll(plain_bars).count() == 0 and plain_bars.exceptAll(bars).count() == 0
    last = csv_extracts.read_csv_extract(spark, f"{state}/extract", EQUITY_PRICES)
    assert last.exceptAll(prices.where(F.col("extracted_at") >= "2022-07-01")).count() == 0 and last.count() == wanted[-1][2]


def test_nothing_landed_gives_an_empty_log(spark, prices):
    refresh = MonthlyRefresh(spark, work_dir(spark, "test_monthly_refresh"))
    assert refresh.run(prices.where("false")) == 0 and refresh.log().count() == 0 and refresh.bars().count() == 0


def test_a_large_month_is_kept_in_files_that_several_tasks_read(spark, prices, monkeypatch):
    monkeypatch.setattr(monthly_refresh, "FILE_ROWS", 50)
    state, month = work_dir(spark, "test_monthly_refresh"), prices.where("extracted_at < '2021-04-01'")
    refresh = MonthlyRefresh(spark, state)
    assert refresh.run(month) == 1 and logged(refresh) == replayed(month)
    for path in ("landed/*/run_month=*", "bars/*"):
        files = spark.read.parquet(f"{state}/{path}").groupBy(F.input_file_name()).count().collect()
        assert len(files) > 1 and max(row["count"] for row in files) <= 50


def test_waiting_months_are_merged_in_one_pass(spark, prices, monkeypatch):
    merges, plain = [], equities.current_bars
    monkeypatch.setattr(equities, "current_bars", lambda *args: merges.append(args) or plain(*args))
    refresh = MonthlyRefresh(spark, work_dir(spark, "test_monthly_refresh"))
    assert refresh.run(prices) == 6 and len(merges) == 1
    assert logged(refresh) == replayed(prices)


def test_a_month_without_symbols_is_logged_and_adds_no_bars(spark, prices):
    nameless = F.when(F.col("extracted_at") >= "2021-04-01", F.col("symbol"))
    landed = prices.where("extracted_at < '2021-06-01'").withColumn("symbol", nameless)
    refresh = MonthlyRefresh(spark, work_dir(spark, "test_monthly_refresh"))
    assert refresh.run(landed, max_runs=1) == 1 and refresh.bars().count() == 0
    assert refresh.run(landed) == 2
    assert logged(refresh) == replayed(landed) and logged(refresh)[0][3:] == (0, 0, 0)
    assert refresh.bars().exceptAll(equities.current_bars(landed)).count() == 0
