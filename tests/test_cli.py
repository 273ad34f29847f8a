"""The command-line runner finds jobs by name and writes their result."""

import os
import tempfile

import pandas as pd
import pytest

from tests.oracle import sf_dir
from tickwise import __main__ as cli
from tickwise.plans import summary


def test_find_job_by_name():
    assert cli.find_job("executive_summary") is summary.executive_summary_job
    with pytest.raises(SystemExit):
        cli.find_job("no_such_report")


def test_run_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tickwise-cli-"), "summary")
    cli.main(["executive_summary", sf_dir("sf0.001"), out, "--master", "local[2]"])
    assert len(pd.read_parquet(out)) == summary.executive_summary_job(spark, sf_dir("sf0.001")).count()
