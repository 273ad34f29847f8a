"""Extracts: the newest bars of each watchlist, and several extract batches united into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickwise.functions.numeric import utc_date
from tickwise.operators.watchlist import watchlist_select
from tickwise.schemas import BAR_COLUMNS, EQUITY_PRICES
from tickwise.session import ensure_checkpoint_dir, work_dir
from tickwise.sources import csv_extracts, payloads as pl, tables, versions

#: As stored: the list an extract belongs to is in its folder's name, so it comes last.
WATCHLIST_EXTRACT = T.StructType([T.StructField("payload_id", T.LongType()), *[field for field in EQUITY_PRICES if field.name in BAR_COLUMNS],
                                  T.StructField("watchlist_id", T.LongType())])
WATCHLIST_COLUMNS = ["watchlist_id", "symbol", "date", "payload_id", "open", "high", "low", "close", "volume"]
WITHOUT_DATA = "watchlist_id bigint, symbol string, reason string"


def newest_responses(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """The latest price response of each of the ``symbols`` (``requested_at``, then ``payload_id``), parsed."""
    newest = (payloads.join(symbols, "symbol", "left_semi").groupBy("symbol")
              .agg(F.max(F.struct("requested_at", "payload_id")).alias("newest")))
    # Only ids are compared; texts move once, for the responses that count.
    chosen = payloads.join(newest.select("newest.payload_id"), "payload_id", "left_semi")
    return pl.classify_price_payloads(chosen).select("symbol", "payload_id", "reason", "bars")


def write_watchlist_extracts(watchlists: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write one CSV extract per watchlist, with the newest response of each of its tickers, in place of the earlier ones.

    A ticker whose newest response is bad, or that has none, brings no rows; an
    older response never stands in for it.  Such tickers are listed in a report
    beside the extracts, with the reason, and so are lists without a valid symbol.
    Extracts and report are complete before they replace those of the run before.
    """
    spark = watchlists.sparkSession
    ensure_checkpoint_dir(spark)
    members = watchlist_select(watchlists).distinct()
    # Written first, so that the join below can split a ticker that is on very many lists.
    responses = newest_responses(payloads, members.where("valid").select("symbol").distinct()).checkpoint()
    joined = members.join(responses, "symbol", "left").select("watchlist_id", "symbol", "valid", "payload_id", "reason", "bars")
    bars = joined.select("watchlist_id", "symbol", "payload_id", F.inline(F.when(F.col("reason").isNull(), F.col("bars"))))
    reason = (F.when(~F.col("valid"), "no_valid_symbol").when(F.col("payload_id").isNull(), "no_response")
              .otherwise(F.col("reason")))
    extract = bars.select(*WATCHLIST_EXTRACT.fieldNames()).hint("rebalance", "watchlist_id")
    versions.replace(spark, f"{path}/extracts", lambda folder: extract.write.options(**csv_extracts.CSV_OPTIONS)
                     .partitionBy("watchlist_id").csv(folder))
    versions.replace(spark, f"{path}/without_data", lambda folder: joined.select("watchlist_id", "symbol", reason.alias("reason"))
                     .where("reason is not null").write.parquet(folder))


def read_watchlist_extracts(spark: SparkSession, path: str) -> DataFrame:
    """The current extracts of all watchlists."""
    return csv_extracts.read_csv_extract(spark, f"{path}/extracts", WATCHLIST_EXTRACT).select(*WATCHLIST_COLUMNS)


def tickers_without_data(spark: SparkSession, path: str) -> DataFrame:
    """What brought no rows to the current extracts: ``no_response``, ``no_valid_symbol`` or why a response is bad."""
    return spark.read.schema(WITHOUT_DATA).parquet(versions.current(spark, f"{path}/without_data"))


# ---------------------------------------------------------------- jobs

def watchlist_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist's extract from the newest price response of each of its tickers."""
    path = work_dir(spark, "watchlist_extracts")
    write_watchlist_extracts(tables.watchlists(spark, data_dir), tables.price_payloads(spark, data_dir), path)
    return read_watchlist_extracts(spark, path)


def extract_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price extracts of every year, written as a batch each and united with all their repeated rows."""
    root, prices = work_dir(spark, "extract_union"), tables.equity_prices(spark, data_dir)
    landed = F.year(utc_date("extracted_at"))
    paths = []
    for (year,) in prices.select(landed).distinct().orderBy(landed).collect():
        paths.append(f"{root}/{year}")
        csv_extracts.write_csv_extract(prices.where(landed.eqNullSafe(F.lit(year))), paths[-1])
    return csv_extracts.read_csv_extract(spark, paths, EQUITY_PRICES) if paths else prices
