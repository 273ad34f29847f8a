"""Exposures and leads against plain versions in pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.oracle import sf_dir
from tickwise.plans import indicators, linkages, macro
from tickwise.schemas import HEADLINE_INDICATORS


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_exposures_match_a_plain_fit(spark, sf):
    bars = indicators.bars_with_macro_asof_job(spark, sf_dir(sf)).where("close > 0").toPandas().sort_values("date")
    bars["month"] = pd.to_datetime(bars["date"]).dt.to_period("M").astype("int64")
    found = linkages.symbol_macro_exposures_job(spark, sf_dir(sf)).toPandas().set_index("symbol")
    wanted = 0
    for symbol, own in bars.groupby("symbol"):
        ends = own.groupby("month").last() if own[HEADLINE_INDICATORS].notna().all(axis=None) else own.drop_duplicates("month", keep="last").set_index("month")
        before = ends.reindex(ends.index - 1).set_index(ends.index)
        table = (ends[HEADLINE_INDICATORS] - before[HEADLINE_INDICATORS].astype(float)).assign(y=(ends["close"] / before["close"] - 1) * 100).dropna()
        if len(table) < 36:
            continue
        wanted += 1
        factors = [name for name in HEADLINE_INDICATORS if table[name].max() - table[name].min() > 1e-9]
        x = np.column_stack([np.ones(len(table)), table[factors]])
        fit = np.linalg.lstsq(x, table["y"], rcond=None)[0]
        row = found.loc[symbol]
        assert row["months"] == len(table)
        assert row[["intercept", *factors]].to_numpy(dtype=float) == pytest.approx(fit, rel=1e-5, abs=1e-7)
        assert row["r2"] == pytest.approx(1 - ((table["y"] - x @ fit) ** 2).sum() / ((table["y"] - table["y"].mean()) ** 2).sum(), abs=1e-8)
    assert wanted == len(found) > 5


def test_an_indicator_that_never_moves_drops_out(spark):
    # Bars made up for the test: returns follow unemployment alone, and gdp is constant.
    rows, close = [], 100.0
    for i in range(40):
        unemployment = 5 + (i * 7 % 11) / 10
        close = close * (1 + (unemployment - (rows[-1][5] if rows else unemployment)) / 100)
        rows.append(("S", f"{2000 + i // 12}-{i % 12 + 1:02d}-15", close, float(i * i % 13), float(i * 5 % 7), unemployment, 3.0))
    frame = spark.createDataFrame(rows, "symbol string, day string, close double, " + ", ".join(f"{n} double" for n in HEADLINE_INDICATORS))
    row = linkages.symbol_macro_exposures(frame.selectExpr("*", "cast(day as date) as date")).first()
    assert row.months == 39 and row.gdp is None and row.r2 == pytest.approx(1)
    assert (row.unemployment_rate, row.inflation_cpi, row.intercept) == pytest.approx((1, 0, 0), abs=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_leads_match_a_plain_search(spark, sf):
    observations = macro.current_observations_from(spark, sf_dir(sf)).toPandas()
    observations["quarter"] = pd.to_datetime(observations["date"]).dt.to_period("Q").astype("int64")
    known = observations.dropna(subset=["value"]).sort_values(["date", "series_id"])

    def changes(rows):
        last = rows.groupby("quarter")["value"].last()
        return (last - last.reindex(last.index - 1).set_axis(last.index)).dropna()

    found = {(r.series_id, r.headline): r for r in linkages.indicator_lead_lag_job(spark, sf_dir(sf)).collect()}
    wanted = 0
    for series, own in known.groupby("series_id"):
        names = set(observations.loc[observations["series_id"] == series, "indicator_name"])
        for headline in HEADLINE_INDICATORS:
            if headline in names:
                continue
            a, b = changes(own), changes(known[known["indicator_name"] == headline])
            best = None
            for lead in range(9):
                both = pd.concat([a, b.set_axis(b.index - lead)], axis=1, join="inner")
                if len(both) >= 20 and (both.max() - both.min()).min() > 1e-9:
                    r = np.corrcoef(both.to_numpy().T)[0, 1]
                    if best is None or abs(r) > abs(best[1]) + 1e-12:
                        best = lead, r, len(both)
            if best:
                wanted += 1
                row = found[series, headline]
                assert (row.lead_quarters, row.pairs) == (best[0], best[2]) and row.correlation == pytest.approx(best[1], abs=1e-9)
    assert wanted == len(found) > 0


def test_of_equal_correlations_the_shortest_lead_counts(spark):
    # A headline that repeats itself every four quarters, and a series that runs two quarters ahead of it.
    cycle = [0.0, 1.0, 3.0, 1.5]
    rows = [(name, label, f"{1990 + i // 4}-{i % 4 * 3 + 1:02d}-01", cycle[(i + ahead) % 4])
            for name, label, ahead in (("G", "gdp", 0), ("S", "other", 2)) for i in range(60)]
    frame = spark.createDataFrame(rows, "series_id string, indicator_name string, day string, value double").selectExpr("*", "cast(day as date) as date")
    (row,) = linkages.indicator_lead_lag(frame).collect()
    assert (row.series_id, row.headline, row.lead_quarters) == ("S", "gdp", 2) and row.correlation == pytest.approx(1)
