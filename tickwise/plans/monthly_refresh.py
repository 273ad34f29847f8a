"""Current bars kept up to date in monthly runs, with a log of what each run changed.

Everything lives in a state folder, from which any later process goes on:

- ``extract``: all rows that landed in the run's month, in place of the run before
- ``bars/<id>/run_month=<month>``: the bars that a run added or delivered anew, one folder per run
- ``log``: one row per run, which also names the run's folder of bars

The bars of all months that wait are merged in one pass; then each month's run
puts its extract in place and is logged, in time order.

A run counts once its row is in the log.  That row is a single small file and is
written last, so a run that stops before is simply done again, from the same
state and with the same result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tickwise.functions.numeric import utc_date
from tickwise.operators.current import latest_per_key
from tickwise.operators.series import ordered, spread
from tickwise.plans import equities
from tickwise.schemas import EQUITY_PRICES
from tickwise.session import work_dir
from tickwise.sources import csv_extracts, tables, versions

LOG_SCHEMA = ("run_month date, extracts bigint, rows_landed bigint, bars_added bigint, bars_changed bigint, "
              "first_date date, last_date date, folder string")
LOG_COLUMNS = ["run_month", "extracts", "rows_landed", "bars_added", "bars_changed", "bars_total"]
VALUES = ["open", "high", "low", "close", "volume"]
#: Rows in a file.  One task reads a file of Parquet, so a large month needs several to be read by all cores.
FILE_ROWS = 200_000
#: The folder column of landed rows and of bars.
RUN_MONTH = T.StructField("run_month", T.DateType())


class MonthlyRefresh:
    """The runs whose state is in ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _entries(self) -> DataFrame:
        found = versions.read_if_exists(self.spark, f"{self.state_dir}/log", LOG_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], LOG_SCHEMA)

    def log(self) -> DataFrame:
        """One row per run: extracts and rows that landed, bars added and changed, and all bars afterwards."""
        # One row per month, so one task adds them up.
        total = F.sum("bars_added").over(Window.orderBy("run_month"))
        return self._entries().withColumn("bars_total", total).select(*LOG_COLUMNS)

    def bars(self) -> DataFrame:
        """The current bars after the last run."""
        return equities.current_bars(self._bars([row.folder for row in self._entries().select("folder").collect() if row.folder]))

    def _bars(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.state_dir}/bars/{folder}" for folder in folders]
        return self.spark.read.schema(EQUITY_PRICES).parquet(*paths) if paths else self.spark.createDataFrame([], EQUITY_PRICES)

    def run(self, prices: DataFrame, max_runs: int | None = None) -> int:
        """Do a run for every month after the last logged one in which rows landed; returns how many were done.

        A month should be over before its run, as later rows of it are not taken up.
        """
        # The log and the months are bounded by the calendar.
        done = self._entries().collect()
        month = F.trunc(utc_date("extracted_at"), "month")
        waiting = prices.withColumn("run_month", month)
        if done:
            waiting = waiting.where(F.col("run_month") > F.lit(max(row.run_month for row in done)))
        # Dealt out by month once, so that no run reads more than its own rows.
        staged = f"{self.state_dir}/landed/{uuid.uuid4().hex}"
        waiting.hint("rebalance", "run_month").write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("run_month").parquet(staged)
        landed = self.spark.read.schema(T.StructType([*EQUITY_PRICES.fields, RUN_MONTH])).parquet(staged)
        date = F.when(F.col("symbol").isNotNull(), F.col("date"))
        months = (landed.groupBy("run_month")
                  .agg(F.count_distinct("extract_id").alias("extracts"), F.count("*").alias("rows_landed"),
                       F.min(date).alias("first_date"), F.max(date).alias("last_date")).orderBy("run_month").collect())[:max_runs]
        if not months:
            return 0
        merged = self._merge(landed.where(F.col("run_month") <= F.lit(months[-1].run_month)), months, done)
        # Counted in what was written, so that a task that ran twice counts once.
        counts = {row.run_month: row for row in self.spark.read
                  .schema(T.StructType([*T.StructType.fromDDL("added boolean, changed boolean"), RUN_MONTH]))
                  .parquet(f"{self.state_dir}/bars/{merged}").groupBy("run_month")
                  .agg(F.count_if("added").alias("bars_added"), F.count_if("changed").alias("bars_changed")).collect()}
        for number, facts in enumerate(months, len(done) + 1):
            part = f"run_month={facts.run_month}"
            found = counts.get(facts.run_month)
            # A month without any symbol and date has no bars, and so no folder of them.
            self._finish(f"{staged}/{part}", number, facts.asDict() | (
                found.asDict() | {"folder": f"{merged}/{part}"} if found else {"bars_added": 0, "bars_changed": 0, "folder": None}))
        return len(months)

    def _merge(self, landed: DataFrame, months: list[T.Row], done: list[T.Row]) -> str:
        """Write the bars that each of ``months`` adds or delivers anew, by month; returns their folder.

        All months are merged at once: what a month finds is the bar's last
        delivery in an earlier one of them, or else in the runs that are ``done``.
        """
        first = min((row.first_date for row in months if row.first_date), default=None)
        last = max((row.last_date for row in months if row.last_date), default=None)
        # Only runs that delivered bars of these dates can hold the same bars.
        near = [row.folder for row in done if first and row.first_date and row.first_date <= last and row.last_date >= first]
        before = equities.current_bars(self._bars(near).where(F.col("date").between(F.lit(first), F.lit(last)))).select(
            *equities.BAR_KEY, F.struct(*VALUES).alias("before"))
        keyed = landed.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        # One shuffle by bar serves the merge, the look at earlier months and the join.
        new = latest_per_key(spread(keyed, *equities.BAR_KEY), [*equities.BAR_KEY, "run_month"],
                             equities.DELIVERY_ORDER + equities.TIE_BREAK)
        earlier = F.lag(F.struct(*VALUES)).over(ordered(equities.BAR_KEY, "run_month"))
        new = (new.withColumn("earlier", earlier).join(before, equities.BAR_KEY, "left")
               .withColumn("before", F.coalesce("earlier", "before")))
        same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"before.{name}")) for name in VALUES])
        folder = uuid.uuid4().hex
        (new.withColumns({"added": F.col("before").isNull(), "changed": F.col("before").isNotNull() & ~same})
         .drop("earlier", "before").hint("rebalance", "run_month")
         .write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("run_month").parquet(f"{self.state_dir}/bars/{folder}"))
        return folder

    def _finish(self, landed_path: str, number: int, entry: dict) -> None:
        """Put the month's extract in place of the last one, then log the run."""
        landed = self.spark.read.schema(EQUITY_PRICES).parquet(landed_path)
        versions.replace(self.spark, f"{self.state_dir}/extract",
                         lambda folder: landed.write.options(**csv_extracts.CSV_OPTIONS).csv(folder), number)
        (self.spark.range(0, 1, 1, 1).select(*[F.lit(entry[field.name]).cast(field.dataType).alias(field.name)
                                               for field in T.StructType.fromDDL(LOG_SCHEMA)])
         .write.mode("append").parquet(f"{self.state_dir}/log"))


def monthly_refresh_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of refreshing the current bars month by month."""
    refresh = MonthlyRefresh(spark, work_dir(spark, "monthly_refresh"))
    refresh.run(tables.equity_prices(spark, data_dir))
    return refresh.log()
