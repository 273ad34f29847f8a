"""Every kind of job over landed tables that hold no rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.oracle import TABLES, sf_dir
from tickwise.plans import (
    audits, macro, refresh, watchlists,
)
from tickwise.streaming import bars


@pytest.fixture(scope="module")
def empty_dir():
    folder = tempfile.mkdtemp(prefix="tickwise-empty-")
    for table in TABLES:
        source = pq.read_table(os.path.join(sf_dir("sf0.001"), f"{table}.parquet"))
        pq.write_table(source.slice(0, 0), os.path.join(folder, f"{table}.parquet"))
    return folder


def test_fixed_shape_reports(spark, empty_dir):
    assert macro.indicator_pivot_job(spark, empty_dir).count() == 1
    counts = {r.table_name: r.row_count for r in audits.load_row_counts_job(spark, empty_dir).collect()}
    assert set(counts.values()) == {0} and len(counts) == 4
    checks = audits.source_not_null_checks_job(spark, empty_dir).collect()
    assert len(checks) == 6 and all(r.passed for r in checks)
    assert {r.row_count for r in refresh.publish_views_job(spark, empty_dir).collect()} == {0}
