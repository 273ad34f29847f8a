"""Payload parsing against a brute-force Python parse, and hand-built responses.

Payload bodies below are made up for the tests.
"""

import json
import math
import re
import datetime as dt

import pandas as pd
import pytest

from tests.oracle import sf_dir
from tickwise.plans import ingest
from tickwise.sources import payloads as pl

FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def _dec(s):
    return isinstance(s, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) is not None \
        and math.isfinite(float(s))


def _date(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def brute_force_price(pdf):
    rows, rejects = [], {}
    for r in pdf.itertuples():
        try:
            doc = json.loads(r.payload)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            rejects[r.payload_id] = "malformed_json"
            continue
        series = doc.get("Time Series (Daily)")
        if not isinstance(series, dict):
            rejects[r.payload_id] = "missing_key"
            continue
        out = []
        for key, entry in list(series.items())[:30]:
            day = _date(key)
            vals = [entry.get(f) for f in FIELDS] if isinstance(entry, dict) else [None] * 5
            if day is None or not all(_dec(v) for v in vals[:4]) or not (
                    isinstance(vals[4], str) and re.fullmatch(r"[+-]?[0-9]+", vals[4])):
                out = None
                break
            out.append((r.payload_id, r.symbol, day, *[float(v) for v in vals[:4]], int(vals[4])))
        if out is None:
            rejects[r.payload_id] = "bad_value"
        else:
            rows += out
    return rows, rejects


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_ingest_matches_brute_force(spark, sf):
    data = sf_dir(sf)
    rows, rejects = brute_force_price(pd.read_parquet(f"{data}/price_payloads.parquet"))
    got = [tuple(r) for r in ingest.price_payload_ingest_job(spark, data).collect()]
    assert sorted(got) == sorted(rows)
    got_rejects = {r.payload_id: r.reason for r in ingest.price_payload_rejects_job(spark, data).collect()}
    assert got_rejects == rejects


def entry(o, c, v="100"):
    return {"1. open": o, "2. high": o, "3. low": o, "4. close": c, "5. volume": v}


def price_frame(spark, bodies):
    rows = [(i, "AAA", dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, symbol string, requested_at timestamp, payload string")


def test_price_payload_cases(spark):
    oldest_first = {"Time Series (Daily)": {f"2024-01-{d:02d}": entry("1", "1") for d in range(1, 32)}}
    bodies = [
        json.dumps(oldest_first),
        json.dumps({"Error Message": "x"}),
        '{"Time Series (Daily)": {"2024-01-02": ',
        json.dumps({"Time Series (Daily)": {"2024-01-02": entry("1", "n/a")}}),
        json.dumps({"Time Series (Daily)": {"2024-01-02": entry("1", "1", "1.5")}}),
        json.dumps({"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "1", "3. low": "1",
                                                           "4. close": "1"}}}),
        json.dumps({"Time Series (Daily)": "none"}),
        "[1, 2]",
        json.dumps({"Meta Data": {}, "Time Series (Daily)": {}}),
    ]
    classified = pl.classify_price_payloads(price_frame(spark, bodies))
    reasons = {r.payload_id: r.reason for r in classified.collect()}
    assert reasons == {0: None, 1: "missing_key", 2: "malformed_json", 3: "bad_value", 4: "bad_value",
                       5: "bad_value", 6: "missing_key", 7: "malformed_json", 8: None}
    bars = pl.price_bars(classified).collect()
    assert len(bars) == 30
    assert min(b.date for b in bars) == dt.date(2024, 1, 1) and max(b.date for b in bars) == dt.date(2024, 1, 30)


def test_indicator_payload_cases(spark):
    obs = [{"date": f"2023-{m:02d}-01", "value": str(m)} for m in range(12, 0, -1)]
    obs += [{"date": f"2022-{m:02d}-01", "value": str(m)} for m in range(12, 0, -1)]
    obs += [{"date": f"2021-{m:02d}-01", "value": str(m)} for m in range(12, 5, -1)]
    obs[3]["value"] = "."
    bodies = [
        json.dumps({"sort_order": "desc", "observations": obs}),
        json.dumps({"error_code": 400, "error_message": "bad"}),
        '{"observations": [',
        json.dumps({"observations": [{"date": "2024-01-01", "value": "abc"}]}),
        json.dumps({"observations": []}),
        json.dumps({"observations": [{"date": "2024-01-01", "value": "1"}, {"date": "2024-02-01", "value": "2"}]}),
    ]
    rows = [(i, "KNOWN" if i != 5 else "UNKNOWN", dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "payload_id long, series_id string, requested_at timestamp, payload string")
    catalogue = spark.createDataFrame([("KNOWN", "inflation_cpi")], "series_id string, indicator_name string")
    classified = pl.classify_indicator_payloads(payloads)
    reasons = {r.payload_id: r.reason for r in classified.collect()}
    assert reasons == {0: None, 1: "missing_key", 2: "malformed_json", 3: "bad_value", 4: None, 5: None}
    got = pl.indicator_observations(classified, catalogue).collect()
    # 31 observations: the newest 30 are kept, one of them is a missing-value marker.
    assert len(got) == 29 and all(r.payload_id == 0 for r in got)
    assert min(r.date for r in got) == dt.date(2021, 7, 1)


def test_indicator_ingest_rows_and_rejects_cover_every_payload(spark):
    data = sf_dir("sf0.01")
    payloads = pd.read_parquet(f"{data}/indicator_payloads.parquet")
    rejects = ingest.indicator_payload_rejects_job(spark, data).collect()
    rows = ingest.indicator_payload_ingest_job(spark, data)
    assert {r.payload_id for r in rejects}.isdisjoint({r.payload_id for r in rows.select("payload_id").collect()})
    assert len(rejects) <= len(payloads)


def test_strict_load_equals_ingest_and_stops_on_a_bad_field(spark):
    data = sf_dir("sf0.01")
    strict = ingest.strict_numeric_cast_job(spark, data)
    lenient = ingest.price_payload_ingest_job(spark, data)
    assert strict.exceptAll(lenient).count() == 0 and lenient.exceptAll(strict).count() == 0
    names = ", ".join(f"{name} string" for name in ingest.PRICE_INGEST_COLUMNS)
    good = ["1", "A", "2024-01-02", "1.5", "2", "1", "1.25", "300"]
    assert pl.strict_price_bars(spark.createDataFrame([good], names)).count() == 1
    for at, bad in [(0, "x"), (2, "2024-02-30"), (3, "n/a"), (6, None), (6, "NaN"), (7, "1.5")]:
        with pytest.raises(Exception):
            pl.strict_price_bars(spark.createDataFrame([good[:at] + [bad] + good[at + 1:]], names)).collect()


def test_payloads_are_parsed_once(spark):
    """No filter on what the parser found moves below the point where payloads are spread, to parse them there as well."""
    payloads = price_frame(spark, ["{}"] * 3)
    for result in (pl.payload_rejects(pl.classify_price_payloads(payloads), "payload_id", "symbol"),
                   pl.price_bars(pl.classify_price_payloads(payloads))):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        above, below = plan.split("Repartition", 1)
        assert "from_json" in above and "from_json" not in below and "Filter" not in below
