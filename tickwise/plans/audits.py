"""Data-quality and delivery audits of the landed extracts.

These jobs read the raw extract rows (before any merge) and report what the
merge hides: restated and repeated deliveries, late extracts, failed rules,
NULL counts and gaps in the trading calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.functions.numeric import utc_date
from tickwise.operators.series import ordered, spread
from tickwise.plans import equities
from tickwise.plans.equities import TIE_BREAK
from tickwise.session import work_dir
from tickwise.schemas import CURRENT_BAR_COLUMNS
from tickwise.sources import tables

BAR_VALUES = ["open", "high", "low", "close", "volume"]

#: Quality rules for a landed bar, in the order they are checked; a row is
#: labelled with the first rule it fails.
BAR_RULES = [
    ("null_key", lambda: F.col("symbol").isNull() | F.col("date").isNull()),
    ("null_price", lambda: F.col("open").isNull() | F.col("high").isNull()
     | F.col("low").isNull() | F.col("close").isNull()),
    ("non_positive_price", lambda: (F.col("open") <= 0) | (F.col("high") <= 0)
     | (F.col("low") <= 0) | (F.col("close") <= 0)),
    ("high_below_low", lambda: F.col("high") < F.col("low")),
    ("outside_range", lambda: (F.col("open") > F.col("high")) | (F.col("open") < F.col("low"))
     | (F.col("close") > F.col("high")) | (F.col("close") < F.col("low"))),
    ("null_volume", lambda: F.col("volume").isNull()),
    ("negative_volume", lambda: F.col("volume") < 0),
]

#: Days after the end of a bar's month beyond which its delivery is late.
LATE_AFTER_DAYS = 10


def first_failed_rule():
    expr = None
    for name, rule in BAR_RULES:
        expr = F.when(rule(), F.lit(name)) if expr is None else expr.when(rule(), F.lit(name))
    return expr


def label_bars(prices: DataFrame) -> DataFrame:
    """Every extract row with ``rule``: its first failed quality rule, NULL when it passes."""
    return prices.select(*CURRENT_BAR_COLUMNS).withColumn("rule", first_failed_rule())


def split_quarantine(spark: SparkSession, prices: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write usable bars and quarantined rows (with their rule) to two tables under ``out_dir``."""
    labelled_path = f"{out_dir}/labelled"
    label_bars(prices).write.mode("errorifexists").parquet(labelled_path)
    labelled = spark.read.parquet(labelled_path)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    labelled.where(F.col("rule").isNull()).drop("rule").write.mode("errorifexists").parquet(clean_path)
    labelled.where(F.col("rule").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path


def bar_restatements(prices: DataFrame) -> DataFrame:
    """Bars delivered with at least two different value tuples: first and current close and volume."""
    keyed = prices.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    agg = keyed.groupBy("symbol", "date").agg(
        F.count_distinct(F.struct(*BAR_VALUES)).alias("versions"),
        F.min(F.struct("extracted_at", "extract_id", "close", "volume", "open", "high", "low")).alias("_first"),
        F.max(F.struct("extracted_at", "extract_id", *TIE_BREAK)).alias("_current"))
    return agg.where(F.col("versions") >= 2).select(
        "symbol", "date",
        F.col("_first.close").alias("first_close"), F.col("_current.close").alias("current_close"),
        F.col("_first.volume").alias("first_volume"), F.col("_current.volume").alias("current_volume"),
        "versions")


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Per extract: extra copies of rows identical in every column (NULLs equal)."""
    # Hardly a row repeats, so grouping before rows have moved would only fill memory.  Fractions are left out of the
    # deal, as some that are equal differ in their bits.
    dealt = spread(df, *[name for name, kind in df.dtypes if kind not in ("float", "double")])
    groups = dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return (groups.groupBy("extract_id").agg(F.sum(F.col("_copies") - 1).alias("repeated_rows"))
            .select(F.lit(table_name).alias("table_name"), "extract_id", "repeated_rows"))


def lateness_days():
    """Whole days from the end of the bar's month to the UTC date its extract landed."""
    return F.datediff(utc_date("extracted_at"), F.last_day("date")).cast("bigint")


def late_extract_rows(prices: DataFrame) -> DataFrame:
    """Per extract with a late row: late rows, the largest lateness and the extract's first bar date."""
    dated = prices.where(F.col("date").isNotNull()).withColumn("_late", lateness_days())
    agg = dated.groupBy("extract_id").agg(
        F.count_if(F.col("_late") > LATE_AFTER_DAYS).alias("late_rows"),
        F.max("_late").alias("max_lateness_days"),
        F.min("date").alias("first_bar_date"))
    return agg.where(F.col("late_rows") > 0)


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct dates of the current bars: at most one row per calendar day."""
    return bars.select("date").distinct()


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Per symbol, the trading days inside its own span without a current bar.

    Each bar is paired with the symbol's next bar; the calendar days strictly
    between them are generated and kept when they are trading days.  The
    candidate days per symbol are bounded by its span; no range or cross join
    is needed.
    """
    nxt = F.lead("date").over(ordered("symbol", "date"))
    steps = (bars.select("symbol", "date").withColumn("_next", nxt)
             .where(F.col("_next").isNotNull() & (F.datediff("_next", "date") > 1)))
    candidates = steps.select("symbol", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"))
    return candidates.join(trading_days(bars), "date", "left_semi").select("symbol", "date")


def listing_spans(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last bar date, bar count, missing trading days and NULL closes."""
    spans = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"), F.count_if(F.col("close").isNull()).alias("null_closes"))
    gaps = trading_gaps(bars).groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"))
    return (spans.join(gaps, "symbol", "left")
            .select("symbol", "first_date", "last_date", "bars",
                    F.coalesce("missing_days", F.lit(0)).alias("missing_days"), "null_closes"))


#: The six source not-null tests: (table, column).
NOT_NULL_TESTS = [
    ("equity_prices", "symbol"), ("equity_prices", "date"), ("equity_prices", "close"),
    ("macro_indicators", "indicator_name"), ("macro_indicators", "date"), ("macro_indicators", "value"),
]


def not_null_checks(frames: dict[str, DataFrame], tests=NOT_NULL_TESTS) -> DataFrame:
    """Per (table, column): rows where the column is NULL, and whether the test passed.

    One aggregate per table counts every tested column in a single scan; no
    row is removed.
    """
    out = None
    for table in dict.fromkeys(t for t, _ in tests):
        cols = [c for t, c in tests if t == table]
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.expr("stack({}, {})".format(
            len(cols), ", ".join(f"'{c}', `{c}`" for c in cols))).alias("column_name", "failures")
        rows = counts.select(F.lit(table).alias("table_name"), stack)
        out = rows if out is None else out.unionByName(rows)
    return out.withColumn("passed", F.col("failures") == 0)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its total row count (NULLs and repeats count)."""
    out = None
    for name, df in frames.items():
        rows = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- jobs

def bar_quality_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that fail a quality rule, labelled with the first rule; clean rows go to their own table."""
    _, quarantine = split_quarantine(spark, tables.equity_prices(spark, data_dir), work_dir(spark, "bar_quality"))
    return spark.read.parquet(quarantine)


def bar_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered more than once with different values."""
    return bar_restatements(tables.equity_prices(spark, data_dir))


def repeated_extract_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than once, identical in every column, per table and extract."""
    return (repeated_rows(tables.equity_prices(spark, data_dir), "equity_prices")
            .unionByName(repeated_rows(tables.macro_indicators(spark, data_dir), "macro_indicators")))


def late_extract_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, bars landing more than 10 days after the end of their month."""
    return late_extract_rows(tables.equity_prices(spark, data_dir))


def trading_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, trading days missing inside its span of current bars."""
    return trading_gaps(equities.current_bars_from(spark, data_dir, []))


def listing_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: span, bars, missing trading days and NULL closes."""
    return listing_spans(equities.current_bars_from(spark, data_dir, ["close"]))


def source_not_null_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six source not-null tests with failure counts."""
    return not_null_checks({"equity_prices": tables.equity_prices(spark, data_dir),
                            "macro_indicators": tables.macro_indicators(spark, data_dir)})


def load_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each extract and payload table."""
    return row_counts({name: tables.read_table(spark, data_dir, name) for name in
                       ["equity_prices", "macro_indicators", "price_payloads", "indicator_payloads"]})
