"""Past summaries against the summary of what had landed by then."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, sf_dir
from tickwise.plans import equities, history, macro, summary
from tickwise.sources import tables


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_each_month_is_the_summary_of_what_had_landed(spark, sf):
    prices, indicators = tables.equity_prices(spark, sf_dir(sf)), tables.macro_indicators(spark, sf_dir(sf))
    found = history.executive_summary_history(prices, indicators).cache()
    months = sorted(row.month for row in found.select("month").distinct().collect())
    assert len(months) > 90
    for month in (months[3], months[40], months[-1]):
        end = F.add_months(F.lit(month), 1).cast("timestamp")
        landed = equities.with_daily_returns(equities.current_bars(prices.where(F.col("extracted_at") < end), ["close"]))
        known = macro.current_observations(indicators.where(F.col("extracted_at") < end))
        assert_same_rows(found.where(F.col("month") == month).drop("month"), summary.executive_summary(landed, known).toPandas())


def test_no_bars_have_no_history(spark):
    prices, indicators = tables.equity_prices(spark, sf_dir("odd")), tables.macro_indicators(spark, sf_dir("odd"))
    assert history.executive_summary_history(prices.where("false"), indicators).count() == 0
    assert history.executive_summary_history(prices, indicators.where("false")).where("gdp is not null").count() == 0
