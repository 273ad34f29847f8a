"""Streams over price extract rows: the current bars table and maintained equity returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickwise.operators.series import recency_rank
from tickwise.plans import equities
from tickwise.schemas import EQUITY_PRICES
from tickwise.session import ensure_checkpoint_dir, work_dir
from tickwise.sources import versions
from tickwise.sources.keyed_table import upsert_latest
from tickwise.streaming.common import run_available, stream_table

BAR_KEY = ["symbol", "date"]
DELIVERY_ORDER = equities.DELIVERY_ORDER + equities.TIE_BREAK
#: Symbol buckets of the maintained bar and return tables.  Both are
#: partitioned by (bucket, year), so a micro-batch rewrites only the partitions
#: of the symbols it touches, from each one's earliest delivered year onward.
#: Raise it with the number of symbols.
SYMBOL_BUCKETS = 256

#: The maintained returns as stored: all but the recency rank, as doubles where they are no bar values.
STORED_RETURNS = T.StructType([next((field for field in EQUITY_PRICES.fields if field.name == name), T.StructField(name, T.DoubleType()))
                               for name in equities.EQUITY_RETURN_COLUMNS if name != "recency_rank"])


def _keyed(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def symbol_bucket(buckets: int = SYMBOL_BUCKETS):
    """Stable hash bucket of a symbol."""
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def upsert_bars(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge a batch of extract rows into the current bars table (divided by bar month)."""
    upsert_latest(spark, _keyed(batch), table_path, BAR_KEY, DELIVERY_ORDER, F.trunc("date", "month"))


def stream_bar_upsert(spark: SparkSession, source: DataFrame, root: str) -> str:
    """Keep a current bars table up to date from a stream of extract rows; returns its path.

    Late and restated rows are merged like any other: the latest delivery per
    (symbol, date) wins whatever the arrival order.
    """
    table = f"{root}/current_bars"
    writer = source.writeStream.foreachBatch(lambda df, _id: upsert_bars(spark, df, table))
    run_available(writer, f"{root}/checkpoint")
    return table


def bucket_year(buckets: int = SYMBOL_BUCKETS):
    """Partition of a bar in the maintained tables: its symbol bucket and its year, as one number."""
    return (symbol_bucket(buckets) * F.lit(10_000) + F.year("date")).cast("int")


def refresh_returns(spark: SparkSession, batch: DataFrame, bars_path: str, returns_path: str,
                    buckets: int = SYMBOL_BUCKETS) -> None:
    """Merge a batch of extract rows into the bars table and revise the returns it changes.

    A delivery for symbol S dated D changes only S's rows dated D or later:
    returns and windows look backwards, and the first close (the base of the
    cumulative return) changes only when D is S's first date, in which case
    every row is dated D or later anyway.  So for each touched symbol the rows
    from the year of its earliest delivered date onward are recomputed from
    its full history, and only its bucket's partitions from the earliest such
    year onward are rewritten; rows of other symbols in those partitions are
    carried over unchanged.  The recency rank, which every new bar changes, is not stored
    but derived when the table is read.
    """
    keyed = _keyed(batch)
    upsert_latest(spark, keyed, bars_path, BAR_KEY, DELIVERY_ORDER, bucket_year(buckets))
    # One row per touched symbol.  Kept, as each use would read the whole batch again.
    since = keyed.groupBy("symbol").agg(F.year(F.min("date")).alias("_from_year")).persist()
    # Touched buckets are bounded by the bucket count; choosing parts by them
    # limits the history scan to those buckets.
    first_years = {row.bucket: row.year for row in since.groupBy(symbol_bucket(buckets).alias("bucket"))
                   .agg(F.min("_from_year").alias("year")).collect()}
    if first_years:
        stored = [part for part in versions.current_folders(spark, bars_path)[0] if int(part) // 10_000 in first_years]
        history = versions.read_parts(spark, bars_path, EQUITY_PRICES, stored).join(since, "symbol", "left_semi")
        stale = F.year("date") >= F.col("_from_year")
        revised = equities.equity_returns(history).drop("recency_rank").join(since, "symbol").where(stale).drop("_from_year")
        # The names of the parts tell which ones can hold revised rows, without a look at the bars.
        parts = [part for part in stored if int(part) % 10_000 >= first_years[int(part) // 10_000]]
        kept = (versions.read_parts(spark, returns_path, STORED_RETURNS, parts).join(since, "symbol", "left")
                .where(F.col("_from_year").isNull() | ~stale).drop("_from_year"))
        rows = revised.unionByName(kept).withColumn("part", bucket_year(buckets).cast("string"))
        versions.replace_parts(spark, rows, returns_path)
    since.unpersist()


def stream_equity_returns(spark: SparkSession, source: DataFrame, root: str, buckets: int = SYMBOL_BUCKETS) -> str:
    """Maintain equity returns for bars arriving as a stream; returns the result table's path.

    Read the result with :func:`read_equity_returns`, which adds the recency rank.
    """
    bars_path, returns_path = f"{root}/bars", f"{root}/equity_returns"
    writer = source.writeStream.foreachBatch(
        lambda df, _id: refresh_returns(spark, df, bars_path, returns_path, buckets))
    run_available(writer, f"{root}/checkpoint")
    return returns_path


def read_equity_returns(spark: SparkSession, returns_path: str) -> DataFrame:
    """The maintained returns with the recency rank derived from each symbol's current bars."""
    return (versions.read_parts(spark, returns_path, STORED_RETURNS).withColumn("recency_rank", recency_rank("symbol", "date"))
            .select(*equities.EQUITY_RETURN_COLUMNS))


STREAM_RETURN_COLUMNS = ["symbol", "date", "close", "daily_return_pct", "rolling_7d_avg_return_pct",
                         "rolling_30d_avg_return_pct", "rolling_30d_volatility", "cumulative_return_pct",
                         "recency_rank"]


# ---------------------------------------------------------------- jobs

def stream_bar_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars maintained from the extract rows read as a stream."""
    ensure_checkpoint_dir(spark)
    table = stream_bar_upsert(spark, stream_table(spark, data_dir, "equity_prices"), work_dir(spark, "stream_bars"))
    return versions.read_parts(spark, table, EQUITY_PRICES)


def stream_equity_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity returns maintained from the extract rows read as a stream."""
    ensure_checkpoint_dir(spark)
    path = stream_equity_returns(spark, stream_table(spark, data_dir, "equity_prices"),
                                 work_dir(spark, "stream_returns"))
    return read_equity_returns(spark, path).select(*STREAM_RETURN_COLUMNS)
