"""Release surprises against a brute-force version, and the event study on made-up returns."""

import datetime as dt
import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest

from tests.oracle import sf_dir
from tickwise.plans import surprises


def brute_force(rows):
    """Per (series, date): first value and forecast, looking at all rows anew for each observation."""
    found = {}
    for series, own in rows.groupby("series_id"):
        own = [tuple(r) for r in own[["date", "extracted_at", "extract_id", "value"]].itertuples(index=False)]
        for date in {r[0] for r in own}:
            _, released, _, first = min((r for r in own if r[0] == date), key=lambda r: r[1:3])
            known = {}
            for r in sorted((r for r in own if r[0] < date and r[1] < released), key=lambda r: r[1:3]):
                known[r[0]] = r[3]
            values = [known[d] for d in sorted(known)]
            pairs = [(a, b) for a, b in zip(values, values[1:]) if not math.isnan(a) and not math.isnan(b)]
            forecast = None
            if len(pairs) >= 3 and len({a for a, _ in pairs}) > 1:
                x, y = np.array(pairs).T
                slope, intercept = np.polyfit(x, y, 1)
                forecast = intercept + slope * [v for v in values if not math.isnan(v)][-1]
            found[series, date] = (None if math.isnan(first) else first, forecast)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_surprises_against_brute_force(spark, name):
    rows = pd.read_parquet(os.path.join(sf_dir(name), "macro_indicators.parquet"))
    chosen = sorted(rows["series_id"].unique())[:12]
    expected = brute_force(rows[rows["series_id"].isin(chosen)])
    table = spark.read.parquet(os.path.join(sf_dir(name), "macro_indicators.parquet"))
    got = {(r.series_id, r.date): r for r in surprises.indicator_surprise(table.where(table.series_id.isin(chosen))).collect()}
    assert set(got) == set(expected)
    for key, (first, forecast) in expected.items():
        assert got[key].first_value == first
        assert got[key].forecast == (None if forecast is None else pytest.approx(forecast, rel=1e-6, abs=1e-6))
        if first is None or forecast is None:
            assert got[key].surprise is None
        else:
            assert got[key].surprise == pytest.approx(first - forecast, rel=1e-6, abs=1e-5)


def test_event_study(spark):
    # Trading days are every other day; returns are made up.
    days = [dt.date(2024, 1, 1) + dt.timedelta(2 * n) for n in range(20)]
    moves = [0.1 * n * n for n in range(20)]
    breadth = spark.createDataFrame(list(zip(days, moves)), "date date, mean_return_pct double")

    def released(place, after=0):
        return dt.datetime.combine(days[place], dt.time(12)) + dt.timedelta(after)

    events = spark.createDataFrame([
        ("gdp", released(7), 0.5), ("gdp", released(9, after=1), 1.5), ("gdp", released(8), -1.0),
        ("gdp", released(4), 0.5), ("gdp", released(15), 0.5), ("gdp", released(8), None), ("other", released(8), 1.0)],
        "indicator_name string, released_at timestamp, surprise double")
    got = {(r.direction, r.day_offset): r for r in surprises.release_event_study(events, breadth).collect()}
    assert set(got) == {(side, offset) for side in ("above", "below") for offset in range(-5, 6)}
    for offset in range(-5, 6):
        both = [moves[7 + offset], moves[10 + offset]]
        above, below = got["above", offset], got["below", offset]
        assert (above.events, below.events, below.t_stat) == (2, 1, None)
        assert above.mean_return_pct == pytest.approx(sum(both) / 2)
        assert above.t_stat == pytest.approx(sum(both) / 2 / (statistics.stdev(both) / math.sqrt(2)))
        assert below.mean_return_pct == pytest.approx(moves[8 + offset])
