"""Streams over several landed files, stopped and restarted from their checkpoints."""

import datetime
import glob
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.oracle import sf_dir
from tickwise.plans import equities, ingest, macro
from tickwise.session import work_dir
from tickwise.streaming import arrivals, bars, common, macro as macro_streams, payloads
from tickwise.plans.incremental import ResumablePriceIngest
from tickwise.sources import tables, versions


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Landing:
    """A landing folder that receives one table's rows in parts, oldest deliveries first."""

    def __init__(self, source_dir, name, parts):
        table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        order = "requested_at" if "requested_at" in table.column_names else "extracted_at"
        self.table = table.sort_by(order)
        self.name = name
        self.size = -(-table.num_rows // parts)
        self.parts = parts
        self.landed = 0
        self.folder = tempfile.mkdtemp(prefix="tickwise-landing-")

    def land(self, count=None):
        """Write the next ``count`` parts (all remaining by default) into the folder."""
        stop = self.parts if count is None else min(self.parts, self.landed + count)
        for i in range(self.landed, stop):
            pq.write_table(self.table.slice(i * self.size, self.size),
                           os.path.join(self.folder, f"{self.name}_{i:03d}.parquet"))
        self.landed = stop
        return self.folder


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_bar_upsert_stream_restarts_to_current_bars(spark, sf):
    data = sf_dir(sf)
    landing = Landing(data, "equity_prices", 4)
    root = work_dir(spark, "test_stream_bars")
    folder = landing.land(2)
    bars.stream_bar_upsert(spark, common.stream_table(spark, folder, "equity_prices", 1), root)
    landing.land()
    table = bars.stream_bar_upsert(spark, common.stream_table(spark, folder, "equity_prices", 1), root)
    got = versions.read_parts(spark, table, tables.TABLE_SCHEMAS["equity_prices"])
    assert same(got.select(*equities.current_bars_from(spark, data).columns), equities.current_bars_from(spark, data))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_equity_returns_stream_revises_rows(spark, sf):
    data = sf_dir(sf)
    folder = Landing(data, "equity_prices", 6).land()
    path = bars.stream_equity_returns(spark, common.stream_table(spark, folder, "equity_prices", 1),
                                      work_dir(spark, "test_stream_returns"), buckets=4)
    assert same(bars.read_equity_returns(spark, path), equities.equity_returns_from(spark, data))


def test_revised_returns_are_written_once(spark):
    rows = [("AAAAA", datetime.date(2024, 1, day), 1.0, 1.0, 1.0, float(day), 5, 1, datetime.datetime(2024, 2, 1)) for day in (2, 3)]
    root, checkpoints = work_dir(spark, "test_written_once"), spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = glob.glob(f"{checkpoints}/rdd-*")
    bars.refresh_returns(spark, spark.createDataFrame(rows, tables.TABLE_SCHEMAS["equity_prices"]), f"{root}/bars", f"{root}/returns")
    assert glob.glob(f"{checkpoints}/rdd-*") == before
    assert [row.daily_return_pct for row in bars.read_equity_returns(spark, f"{root}/returns").orderBy("date").collect()] == [None, 50.0]


def test_returns_read_a_batch_once_for_the_bars_and_once_for_its_symbols(spark):
    """Also when a late bar revises a symbol that ended before others of its bucket."""
    def rows(symbol, year, days, landed):
        return [(symbol, datetime.date(year, 1, day), 1.0, 1.0, 1.0, float(day), 5, landed, datetime.datetime(2024, 2, landed)) for day in days]

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema, root = tables.TABLE_SCHEMAS["equity_prices"], work_dir(spark, "test_batch_reads")
    first = rows("ENDED", 2020, (2, 6), 1) + rows("GOING", 2020, (2, 3), 1) + rows("GOING", 2023, (4, 5), 1)
    late = rows("ENDED", 2020, (3,), 2) + [(None, *row[1:]) for row in rows("", 2020, (4,), 2)]
    for batch in (first, late):
        before = read.value
        bars.refresh_returns(spark, spark.createDataFrame(batch, schema).mapInArrow(counted, schema), f"{root}/bars", f"{root}/returns", 1)
        assert read.value - before == 2 * len(batch)
    wanted = equities.equity_returns(equities.current_bars(spark.createDataFrame(first + late, schema)))
    assert wanted.count() == 7 and same(bars.read_equity_returns(spark, f"{root}/returns"), wanted)


def test_macro_latest_stream(spark):
    data = sf_dir("sf0.001")
    folder = Landing(data, "macro_indicators", 3).land()
    path = macro_streams.stream_macro_latest(spark, common.stream_table(spark, folder, "macro_indicators", 1),
                                             work_dir(spark, "test_stream_macro"))
    assert same(macro_streams.latest_summary(spark, path), macro.macro_summary_from(spark, data))


def brute_force_revisions(pdf):
    alerts, last = [], {}
    for r in pdf.sort_values(["extracted_at", "extract_id"], kind="stable").itertuples():
        key = (r.series_id, r.date)
        value = None if pd.isna(r.value) else float(r.value)
        if key in last and last[key] != value:
            alerts.append((r.series_id, r.date, last[key], value, int(r.extract_id)))
        last[key] = value
    return sorted(alerts, key=str)


def test_revision_alerts_match_brute_force(spark):
    data = sf_dir("sf0.01")
    folder = Landing(data, "macro_indicators", 3).land()
    path = macro_streams.stream_indicator_revision_alerts(
        spark, common.stream_table(spark, folder, "macro_indicators", 1), work_dir(spark, "test_revisions"))
    got = sorted([tuple(r) for r in spark.read.schema(macro_streams.ALERT_SCHEMA).parquet(path).collect()], key=str)
    expected = brute_force_revisions(pd.read_parquet(os.path.join(data, "macro_indicators.parquet")))
    assert got == expected


def test_a_replayed_batch_of_releases_keeps_its_alerts(spark):
    root = work_dir(spark, "test_revisions")
    schema = "series_id string, date date, value double, extract_id bigint, extracted_at timestamp"

    def take(batch_id, *releases):
        rows = [("S", datetime.date(2020, 1, 1), value, number, datetime.datetime(2020, 2, number)) for value, number in releases]
        macro_streams.record_revisions(spark, spark.createDataFrame(rows, schema), f"{root}/seen", f"{root}/alerts", batch_id)

    take(0, (1.0, 1), (None, 2))
    for _ in range(2):
        take(1, (None, 3), (2.0, 4))
    take(2, (2.0, 5))
    got = spark.read.schema(macro_streams.ALERT_SCHEMA).parquet(f"{root}/alerts/*")
    assert sorted((r.extract_id, r.old_value, r.new_value) for r in got.collect()) == [(2, 1.0, None), (4, None, 2.0)]


def test_revision_alerts_call_no_python_per_observation(spark, monkeypatch):
    """A function call for each observation takes hours over millions of them."""
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", None)
    data = sf_dir("sf0.001")
    alerts = macro_streams.stream_indicator_revision_alerts_job(spark, data)
    assert alerts.count() == len(brute_force_revisions(pd.read_parquet(os.path.join(data, "macro_indicators.parquet"))))


def test_payload_stream_exactly_once(spark):
    data = sf_dir("odd")
    landing = Landing(data, "price_payloads", 3)
    root = work_dir(spark, "test_stream_payloads")
    folder = landing.land(1)
    payloads.stream_payload_ingest(spark, common.stream_table(spark, folder, "price_payloads", 1), root)
    landing.land()
    bars_path, rejects_path = payloads.stream_payload_ingest(
        spark, common.stream_table(spark, folder, "price_payloads", 1), root)
    got = payloads.read_sink(spark, bars_path, payloads.BAR_SCHEMA)
    assert same(got, ingest.price_payload_ingest_job(spark, data))
    rejects = payloads.read_sink(spark, rejects_path, payloads.REJECT_SCHEMA)
    assert same(rejects, ingest.price_payload_rejects_job(spark, data))


def test_hourly_arrivals_and_late_alerts(spark):
    data = sf_dir("sf0.001")
    folder = Landing(data, "equity_prices", 2).land()
    hourly = arrivals.stream_extract_arrivals_hourly(spark, common.stream_table(spark, folder, "equity_prices", 1),
                                                     work_dir(spark, "test_hourly"))
    pdf = pd.read_parquet(os.path.join(data, "equity_prices.parquet"))
    pdf["hour"] = pdf["extracted_at"].dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    exp = pdf.groupby("hour").agg(rows=("extract_id", "size"), extracts=("extract_id", "nunique"),
                                  symbols=("symbol", "nunique"))
    got = hourly.toPandas().set_index("window_start").sort_index()
    assert len(got) == len(exp)
    assert (got["rows"].to_numpy() == exp["rows"].to_numpy()).all()
    assert (got["extracts"].to_numpy() == exp["extracts"].to_numpy()).all()
    assert (got["symbols"].to_numpy() == exp["symbols"].to_numpy()).all()
    alerts = arrivals.stream_late_bar_alerts(spark, common.stream_table(spark, folder, "equity_prices", 1),
                                             work_dir(spark, "test_late"))
    late = spark.read.schema(arrivals.LATE_ALERT_SCHEMA).parquet(alerts)
    batch = arrivals.late_bar_alerts(tables.equity_prices(spark, data))
    assert same(late, batch)


def test_resumable_ingest_after_stop(spark):
    data = sf_dir("sf0.01")
    state = work_dir(spark, "test_resume")
    source = tables.price_payloads(spark, data)
    assert ResumablePriceIngest(spark, state, period="year").run(source, max_batches=3) == 3
    resumed = ResumablePriceIngest(spark, state, period="year")
    assert resumed.run(source) > 0
    assert resumed.run(source) == 0
    assert same(resumed.bars(), ingest.price_payload_ingest_job(spark, data))
    assert same(resumed.rejects(), ingest.price_payload_rejects_job(spark, data))
