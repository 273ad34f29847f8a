"""Run one job from the command line and write its result as Parquet.

    spark-submit tickwise/__main__.py executive_summary /data/landing /data/marts/executive_summary
    python -m tickwise equity_returns /data/landing /tmp/equity_returns --master local[8]

The job name is the name of a ``*_job`` function in ``tickwise.plans`` or
``tickwise.streaming`` without its suffix.  The output folder must not exist.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

from tickwise.session import build_session

JOB_PACKAGES = ["tickwise.plans", "tickwise.streaming"]


def find_job(name: str):
    """The ``<name>_job`` function of the first module in the job packages that defines one."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            job = getattr(module, f"{name}_job", None)
            if callable(job):
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. executive_summary")
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(master=args.master) if args.master else build_session_from_submit()
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


def build_session_from_submit():
    """A session configured by spark-submit (master and resources come from the submit command)."""
    from pyspark.sql import SparkSession

    from tickwise.session import RECOMMENDED_CONF, ensure_checkpoint_dir
    builder = SparkSession.builder.appName("tickwise")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


if __name__ == "__main__":
    main(sys.argv[1:])
