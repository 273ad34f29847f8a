"""Physical-plan properties that keep the jobs cheap at scale."""

import contextlib
import io
import re

import pytest

from tests.oracle import sf_dir
from tickwise.plans import analytics, audits, equities, history, indicators, macro, summary, total_returns, watchlists


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [summary.executive_summary_job, equities.equity_returns_job,
                                 macro.macro_signals_job, analytics.top_daily_movers_job,
                                 audits.trading_gaps_job, indicators.bars_with_macro_asof_job])
def test_core_plans_stay_in_the_jvm_without_cross_joins(spark, data, job):
    plan = plan_of(job(spark, data))
    assert not any(node in plan for node in PYTHON_NODES + CROSS_NODES)


def test_summary_reads_only_needed_columns_and_attaches_a_subquery(spark, data):
    plan = plan_of(summary.executive_summary_job(spark, data))
    prices = [s for s in read_schemas(plan) if "extract_id" in s and "symbol" in s]
    assert prices and all("open" not in s and "high" not in s and "volume" not in s for s in prices)
    assert "Subquery" in plan and "Join" not in plan


def test_equity_returns_shuffles_twice_and_sorts_once_for_windows(spark, data):
    plan = plan_of(equities.equity_returns_job(spark, data))
    physical = plan.split("\n\n")[0]
    assert physical.count("Exchange") == 2
    assert physical.count("Window") >= 1 and "DESC" not in plan.split("(1) Scan")[0]


def test_per_symbol_aggregate_reuses_window_partitioning(spark, data):
    physical = plan_of(equities.portfolio_performance_job(spark, data)).split("\n\n")[0]
    assert physical.count("Exchange") == 2


def test_movers_limit_each_day_before_the_shuffle(spark, data):
    physical = plan_of(analytics.top_daily_movers_job(spark, data)).split("\n\n")[0]
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit", physical)


@pytest.mark.parametrize("job", [analytics.beta_to_index_job, audits.trading_gaps_job,
                                 indicators.bars_with_macro_asof_job])
def test_calendar_bounded_sides_are_broadcast(spark, data, job):
    assert "BroadcastExchange" in plan_of(job(spark, data))


def test_past_summaries_do_not_move_to_the_headlines_of_their_month(spark, data):
    # Tables are too large to be broadcast by their estimated size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        physical = plan_of(history.executive_summary_history_job(spark, data)).split("\n\n")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    after_replay = physical.split("FlatMapGroupsInPandas")[0]
    assert "BroadcastHashJoin" in after_replay and "Exchange" not in after_replay


def test_scans_push_key_filters(spark, data):
    plan = plan_of(equities.portfolio_performance_job(spark, data))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(date)]" in plan


@pytest.mark.parametrize("job", [total_returns.total_return_history_job, analytics.ewma_volatility_job,
                                 audits.repeated_extract_rows_job])
def test_memory_of_a_task_is_not_left_to_the_size_of_compressed_rows(spark, data, job):
    assert "REPARTITION_BY_NUM" in plan_of(job(spark, data))


def test_returns_move_to_their_watchlists_before_they_are_grouped(spark):
    selection = spark.createDataFrame([(1, "AAAAA", True), (2, "AAAAA", True)], "watchlist_id bigint, symbol string, valid boolean")
    returns = spark.createDataFrame([("AAAAA", None, 1.5)], "symbol string, date date, daily_return_pct double")
    plan = plan_of(watchlists.watchlist_daily_index(selection, returns))
    assert re.search(r"hashpartitioning\(watchlist_id[^,]*, date[^,]*, \d+\), REPARTITION_BY_NUM", plan)


def test_mean_return_of_a_watchlist_does_not_depend_on_the_order_of_its_symbols(spark):
    values = [0.1, 0.2, 0.3, 1.1, 2.2, 3.3, 0.7, 0.0577]
    selection = spark.createDataFrame([(1, f"S{i}", True) for i in range(8)], "watchlist_id bigint, symbol string, valid boolean")
    for day in (values, values[::-1]):
        returns = spark.createDataFrame([(f"S{i}", value) for i, value in enumerate(day)], "symbol string, daily_return_pct double")
        found = watchlists.watchlist_daily_index(selection, returns.selectExpr("symbol", "date'2024-01-02' as date", "daily_return_pct")).first()
        assert found.mean_return_pct == 79577 / 80000
