"""Analytics checked against brute-force pandas over returns computed by DuckDB."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.oracle import duckdb_frame, sf_dir
from tickwise.plans import analytics, equities, equities_sql, indicators, macro_sql, watchlists

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_name(request):
    return request.param


@pytest.fixture(scope="module")
def returns_pd(data_name):
    df = duckdb_frame(sf_dir(data_name), equities_sql.EQUITY_RETURNS_SQL)
    df["date"] = pd.to_datetime(df["date"]).dt.date
    return df.sort_values(["symbol", "date"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def daily(spark, data_name):
    df = equities.daily_returns_from(spark, sf_dir(data_name)).cache()
    yield df
    df.unpersist()


def close(a, b, tol=1e-7):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def valid(returns_pd):
    return returns_pd[returns_pd["daily_return_pct"].notna()][["symbol", "date", "daily_return_pct"]]


def test_beta_to_index(daily, returns_pd):
    r = valid(returns_pd)
    idx = r[r.symbol == "XMKT"][["date", "daily_return_pct"]].rename(columns={"daily_return_pct": "m"})
    pairs = r[r.symbol != "XMKT"].merge(idx, on="date")
    expected = {}
    for sym, g in pairs.groupby("symbol"):
        if len(g) < 20:
            continue
        vm, vr = g.m.var(ddof=1), g.daily_return_pct.var(ddof=1)
        beta = g.daily_return_pct.cov(g.m) / vm if vm != 0 else None
        corr = g.daily_return_pct.corr(g.m) if vm != 0 and vr != 0 else None
        expected[sym] = (len(g), beta, corr)
    got = {row.symbol: (row.pairs, row.beta, row.correlation) for row in analytics.beta_to_index(daily).collect()}
    assert set(got) == set(expected)
    for sym, (n, beta, corr) in expected.items():
        assert got[sym][0] == n and close(got[sym][1], beta) and close(got[sym][2], corr)


def test_rolling_correlation_to_index(daily, returns_pd):
    r = valid(returns_pd)
    idx = r[r.symbol == "XMKT"][["date", "daily_return_pct"]].rename(columns={"daily_return_pct": "m"})
    pairs = r[r.symbol != "XMKT"].merge(idx, on="date").sort_values(["symbol", "date"])
    got = {(row.symbol, row.date): row.correlation
           for row in analytics.rolling_correlation_to_index(daily).collect()}
    assert len(got) == len(pairs)
    for sym, g in pairs.groupby("symbol"):
        x, y = g.daily_return_pct.to_numpy(), g.m.to_numpy()
        for i, d in enumerate(g.date):
            lo = max(0, i - 29)
            wx, wy = x[lo:i + 1], y[lo:i + 1]
            exp = None
            if len(wx) >= 10 and np.var(wx) > 0 and np.var(wy) > 0:
                exp = float(np.corrcoef(wx, wy)[0, 1])
            assert close(got[(sym, d)], exp, 1e-6), (sym, d)


def test_return_zscore_alerts(daily, returns_pd):
    expected = set()
    for sym, g in returns_pd.groupby("symbol"):
        r = g.daily_return_pct.to_numpy(dtype=float)
        for i in range(len(r)):
            prev = r[max(0, i - 30):i]
            prev = prev[~np.isnan(prev)]
            if len(prev) < 10 or np.isnan(r[i]):
                continue
            s = prev.std(ddof=1)
            if s > 0 and abs((r[i] - prev.mean()) / s) > 4:
                expected.add((sym, g.date.iloc[i]))
    got = {(row.symbol, row.date) for row in analytics.return_zscore_alerts(daily).collect()}
    assert got == expected


def test_ewma_volatility(daily, returns_pd):
    expected = {}
    for sym, g in valid(returns_pd).groupby("symbol"):
        v = None
        for d, r in zip(g.date, g.daily_return_pct):
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            expected[(sym, d)] = math.sqrt(v)
    got = {(row.symbol, row.date): row.ewma_volatility for row in analytics.ewma_volatility(daily).collect()}
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k], 1e-9) for k in expected)


def _rank_ok(values, value, p, n):
    values = np.sort(values)
    lo = np.searchsorted(values, value, "left") + 1
    hi = np.searchsorted(values, value, "right")
    target = math.ceil(p * n)
    return lo <= hi and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_return_quantiles_rank_error(daily, returns_pd):
    groups = {s: g.daily_return_pct.to_numpy() for s, g in valid(returns_pd).groupby("symbol")}
    rows = analytics.approx_return_quantiles(daily).collect()
    assert {r.symbol for r in rows} == set(groups)
    for row in rows:
        vals = groups[row.symbol]
        assert row.n == len(vals)
        for name, p in analytics.RETURN_QUANTILES.items():
            assert _rank_ok(vals, getattr(row, name), p, len(vals)), (row.symbol, name)


def test_approx_cross_section_median(daily, returns_pd):
    groups = {d: g.daily_return_pct.to_numpy() for d, g in valid(returns_pd).groupby("date")}
    rows = analytics.approx_cross_section_median(daily).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert row.n == len(groups[row.date]) and _rank_ok(groups[row.date], row.median_return_pct, 0.5, row.n)


def test_approx_distinct_symbols_monthly(spark, data_name):
    raw = pd.read_parquet(os.path.join(sf_dir(data_name), "equity_prices.parquet"))
    raw = raw[raw.symbol.notna() & raw.date.notna()]
    raw["month"] = pd.to_datetime(raw.date).dt.to_period("M").dt.start_time.dt.date
    exp = raw.groupby("month").agg(rows=("symbol", "size"), symbols=("symbol", "nunique"))
    from tickwise.sources import tables
    got = analytics.approx_distinct_symbols_monthly(tables.equity_prices(spark, sf_dir(data_name))).collect()
    assert len(got) == len(exp)
    for row in got:
        e = exp.loc[row.month]
        assert row.rows == e.rows and abs(row.symbols - e.symbols) <= 0.05 * e.symbols


@pytest.fixture(scope="module")
def observations_pd(data_name):
    df = duckdb_frame(sf_dir(data_name), macro_sql.CURRENT_OBSERVATIONS_SQL)
    df["date"] = pd.to_datetime(df["date"]).dt.date
    return df


def test_macro_year_over_year(spark, data_name, observations_pd):
    from tickwise.plans import macro
    obs = observations_pd
    weekly = obs.groupby("series_id").date.apply(lambda s: any(d.day != 1 for d in s))
    lookup = {(r.series_id, r.date): r.value for r in obs.itertuples()}
    expected = {}
    for r in obs.itertuples():
        if weekly[r.series_id]:
            base_date = r.date - pd.Timedelta(days=364)
            base_date = base_date.date() if hasattr(base_date, "date") else base_date
        else:
            base_date = (pd.Timestamp(r.date) - pd.DateOffset(years=1)).date()
        if (r.series_id, base_date) in lookup:
            base = lookup[(r.series_id, base_date)]
            v = None if pd.isna(r.value) else r.value
            b = None if pd.isna(base) else base
            expected[(r.series_id, r.date)] = None if v is None or b is None or b == 0 else (v - b) / b * 100
    got = {(x.series_id, x.date): x.yoy_pct
           for x in indicators.macro_year_over_year(macro.current_observations_from(spark, sf_dir(data_name))).collect()}
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k]) for k in expected)


def test_macro_daily_forward_fill(spark, data_name, observations_pd):
    from tickwise.plans import macro
    obs = observations_pd[observations_pd.indicator_name.isin(["inflation_cpi", "fed_funds_rate",
                                                               "unemployment_rate", "gdp"])
                          & observations_pd.value.notna()]
    expected = {}
    for name, g in obs.sort_values(["date", "series_id"]).groupby("indicator_name"):
        last = g.groupby("date").tail(1).set_index("date")
        days = pd.date_range(min(last.index), max(last.index), freq="D").date
        current = None
        for d in days:
            if d in last.index:
                current = (last.loc[d, "value"], d)
            expected[(name, d)] = current
    got = {(r.indicator_name, r.day): (r.value, r.as_of_date)
           for r in indicators.macro_daily_forward_fill(macro.current_observations_from(spark, sf_dir(data_name))).collect()}
    assert got == expected


def test_bars_with_macro_asof(spark, data_name):
    raw = pd.read_parquet(os.path.join(sf_dir(data_name), "macro_indicators.parquet"))
    raw["extracted_at"] = raw["extracted_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    bars = equities.current_bars_from(spark, sf_dir(data_name), ["close"]).select("symbol", "date").toPandas()
    days = sorted(set(bars.date))
    expected = {}
    for name in ["inflation_cpi", "fed_funds_rate", "unemployment_rate", "gdp"]:
        rel = raw[raw.indicator_name == name].sort_values("extracted_at")
        best, i, known = None, 0, {}
        rows = list(rel.itertuples())
        for d in days:
            end = pd.Timestamp(d) + pd.Timedelta(days=1)
            while i < len(rows) and rows[i].extracted_at < end:
                r = rows[i]
                cand = (r.date, r.extracted_at, r.extract_id)
                if best is None or cand > best[0]:
                    best = (cand, None if pd.isna(r.value) else r.value)
                i += 1
            known[d] = None if best is None else best[1]
        expected[name] = known
    got = indicators.bars_with_macro_asof(equities.current_bars_from(spark, sf_dir(data_name), ["close"]),
                                          spark.read.parquet(os.path.join(sf_dir(data_name), "macro_indicators.parquet")))
    rows = got.collect()
    assert len(rows) == len(bars)
    for r in rows:
        for name in expected:
            assert close(getattr(r, name), expected[name][r.date]), (r.symbol, r.date, name)


def test_indicator_ar1_fit(spark, data_name):
    from tickwise.plans import macro
    signals = macro.macro_signals_from(spark, sf_dir(data_name))
    sig = signals.toPandas()
    got = {r.indicator_name: r for r in indicators.indicator_ar1_fit(signals).collect()}
    pairs = sig[sig.previous_value.notna() & sig.value.notna()]
    for name, g in pairs.groupby("indicator_name", dropna=False):
        if len(g) < 3:
            assert (None if pd.isna(name) else name) not in got
            continue
        key = None if pd.isna(name) else name
        row = got[key]
        slope, intercept = np.polyfit(g.previous_value, g.value, 1)
        assert row.pairs == len(g) and close(row.slope, slope, 1e-6) and close(row.intercept, intercept, 1e-5)
        same_name = sig.indicator_name.isna() if key is None else sig.indicator_name == name
        last = sig[same_name & sig.value.notna()].sort_values(["date", "series_id"]).value.iloc[-1]
        assert close(row.next_forecast, intercept + slope * last, 1e-5)


def test_annualised_risk(daily, returns_pd):
    got = {r.symbol: r for r in equities.annualised_risk(daily).collect()}
    expected = {s: g.daily_return_pct for s, g in valid(returns_pd).groupby("symbol") if len(g) >= 2}
    assert set(got) == set(expected)
    for sym, r in expected.items():
        row = got[sym]
        assert row.observations == len(r)
        assert close(row.annual_return_pct, r.mean() * 252) and close(row.annual_volatility_pct, r.std(ddof=1) * 252 ** 0.5)
        sd = r.std(ddof=1)
        assert close(row.return_to_risk, (r.mean() * 252) / (sd * 252 ** 0.5) if sd > 0 else None, 1e-6)


def test_drawdown_recovery(spark, data_name):
    bars = equities.current_bars_from(spark, sf_dir(data_name), ["close"])
    pdf = bars.select("symbol", "date", "close").toPandas()
    pdf = pdf[pdf.close.notna() & (pdf.close > 0)].sort_values(["symbol", "date"])
    expected = {}
    for sym, g in pdf.groupby("symbol"):
        closes, dates = g.close.to_numpy(), list(g.date)
        peak, peak_i, best = -1.0, 0, (0.0, 0, None)
        for i, c in enumerate(closes):
            if c > peak:
                peak, peak_i = c, i
            dd = (c / peak - 1) * 100
            if dd < best[0]:
                best = (dd, i, peak_i)
        if best[2] is None:
            expected[sym] = (None, None)
            continue
        trough, peak_close = best[1], closes[best[2]]
        rec = next((j for j in range(trough + 1, len(closes)) if closes[j] >= peak_close), None)
        expected[sym] = (None, None) if rec is None else (dates[rec], rec - trough)
    got = {r.symbol: (r.recovery_date, r.recovery_bars) for r in analytics.drawdown_recovery(bars).collect()}
    assert got == expected


def test_indicator_release_calendar(spark, data_name):
    raw = pd.read_parquet(os.path.join(sf_dir(data_name), "macro_indicators.parquet"))
    raw["day"] = raw["extracted_at"].dt.tz_convert("UTC").dt.date
    first = raw.groupby(["series_id", "date"]).day.min().reset_index()
    expected = {}
    for sid, g in first.groupby("series_id"):
        days = sorted(set(g.day))
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        med = float(np.median(gaps)) if gaps else None
        nxt = None if med is None else days[-1] + pd.Timedelta(days=int(math.floor(med + 0.5)))
        expected[sid] = (len(days), days[-1], med, nxt if nxt is None else nxt.date() if hasattr(nxt, "date") else nxt)
    from tickwise.sources import tables
    got = {r.series_id: (r.release_days, r.last_release_date, r.median_gap_days, r.next_expected_date)
           for r in indicators.indicator_release_calendar(tables.macro_indicators(spark, sf_dir(data_name))).collect()}
    assert got.keys() == expected.keys()
    for sid, e in expected.items():
        g = got[sid]
        assert g[0] == e[0] and g[1] == e[1] and close(g[2], e[2]) and g[3] == e[3], sid


def test_rolling_beta_to_index(daily, returns_pd):
    r = valid(returns_pd)
    idx = r[r.symbol == "XMKT"][["date", "daily_return_pct"]].rename(columns={"daily_return_pct": "m"})
    expected = {}
    for symbol, group in r[r.symbol != "XMKT"].merge(idx, on="date").groupby("symbol"):
        group = group.sort_values("date")
        x, y = group["m"].to_numpy(), group["daily_return_pct"].to_numpy()
        for i, date in enumerate(group["date"]):
            mx, my = x[max(0, i - 59) : i + 1], y[max(0, i - 59) : i + 1]
            beta = np.cov(my, mx)[0, 1] / np.var(mx, ddof=1) if len(mx) >= 20 and mx.min() < mx.max() else None
            expected[symbol, date] = (len(mx), beta)
    got = {(g.symbol, g.date): (g.pairs, g.beta) for g in analytics.rolling_beta_to_index(daily).collect()}
    assert set(got) == set(expected)
    assert all(got[k][0] == v[0] and close(got[k][1], v[1]) for k, v in expected.items())


def test_watchlist_daily_index(spark, daily, returns_pd, data_name):
    selection = watchlists.watchlist_select(watchlists.tables.watchlists(spark, sf_dir(data_name)))
    members = selection.where("valid").toPandas()[["watchlist_id", "symbol"]].drop_duplicates()
    members = members[members.watchlist_id.isin(sorted(members.watchlist_id.unique())[:20])]
    days = valid(returns_pd).merge(members, on="symbol").groupby(["watchlist_id", "date"])["daily_return_pct"].agg(symbols="count", mean="mean")
    days["level"] = (1 + days["mean"] / 100).groupby(level=0).cumprod() * 100
    chosen = selection.where(selection.watchlist_id.isin(members.watchlist_id.unique().tolist()))
    got = {(g.watchlist_id, g.date): g for g in watchlists.watchlist_daily_index(chosen, daily).collect()}
    assert set(got) == set(days.index)
    for key, row in zip(days.index, days.itertuples()):
        g = got[key]
        assert g.symbols == row.symbols
        assert close(g.mean_return_pct, row.mean, 1e-9) and close(g.index_level, row.level)


def test_rolling_beta_to_index_has_no_sliding_window(daily):
    """A frame that slides is added up again for every bar."""
    assert "RowFrame, -59, currentrow" not in analytics.rolling_beta_to_index(daily)._jdf.queryExecution().optimizedPlan().toString()


def test_rolling_correlation_to_index_has_no_sliding_window(daily):
    """A frame that slides is added up again for every bar."""
    assert "RowFrame, -29, currentrow" not in analytics.rolling_correlation_to_index(daily)._jdf.queryExecution().optimizedPlan().toString()
