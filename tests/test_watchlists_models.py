"""Watchlist parsing cases, the full refresh and the learned views.

Watchlist texts and tickers below are made up for the tests.
"""

import datetime as dt
import json
import os

import pandas as pd

from tests.oracle import sf_dir
from tests.test_payloads import brute_force_price
from tickwise.plans import ingest, refresh


def lists(spark, texts):
    rows = [(i, f"list {i}", t, dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "watchlist_id long, name string, tickers string, created_at timestamp")


def test_brute_force_indicator_ingest(spark):
    data = sf_dir("sf0.01")
    pdf = pd.read_parquet(os.path.join(data, "indicator_payloads.parquet"))
    catalogue = dict(pd.read_parquet(os.path.join(data, "series_catalogue.parquet"))[["series_id", "indicator_name"]]
                     .itertuples(index=False, name=None))
    rows, rejects = [], {}
    for r in pdf.itertuples():
        try:
            doc = json.loads(r.payload)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            rejects[r.payload_id] = "malformed_json"
            continue
        obs = doc.get("observations")
        if not isinstance(obs, list):
            rejects[r.payload_id] = "missing_key"
            continue
        order = sorted(range(len(obs)), key=lambda i: (obs[i].get("date") or "", -i), reverse=True)
        kept = [obs[i] for i in order[:30] if obs[i].get("value") != "."]
        out = []
        for o in kept:
            try:
                day = dt.date.fromisoformat(o["date"])
                value = float(o["value"])
                assert o["value"].strip() == o["value"] and value == value and abs(value) != float("inf")
            except Exception:
                out = None
                break
            out.append((day, value))
        if out is None:
            rejects[r.payload_id] = "bad_value"
        elif r.series_id in catalogue:
            rows += [(r.payload_id, r.series_id, catalogue[r.series_id], d, v) for d, v in out]
    got = [tuple(x) for x in ingest.indicator_payload_ingest_job(spark, data).collect()]
    assert sorted(got) == sorted(rows)
    assert {x.payload_id: x.reason for x in ingest.indicator_payload_rejects_job(spark, data).collect()} == rejects


def test_end_to_end_refresh_equals_summary_of_payload_bars(spark):
    data = sf_dir("sf0.01")
    pdf = pd.read_parquet(os.path.join(data, "price_payloads.parquet"))
    bars, _ = brute_force_price(pdf)
    frame = pd.DataFrame(bars, columns=["payload_id", "symbol", "date", "open", "high", "low", "close", "volume"])
    frame = frame.merge(pdf[["payload_id", "requested_at"]], on="payload_id")
    latest = (frame.sort_values(["requested_at", "payload_id"]).groupby(["symbol", "date"]).tail(1)
              .sort_values(["symbol", "date"]))
    returns = {}
    for sym, g in latest.groupby("symbol"):
        c = g.close.to_numpy()
        rs = [round((c[i] - c[i - 1]) / c[i - 1] * 100 * 10000) / 10000 for i in range(1, len(c)) if c[i - 1] != 0]
        if rs:
            returns[sym] = (len(rs), max(rs), min(rs))
    got = {r.symbol: (r.trading_days, r.best_daily_return_pct, r.worst_daily_return_pct)
           for r in refresh.end_to_end_refresh_job(spark, data).collect()}
    assert got == returns
