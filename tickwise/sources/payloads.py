"""Parsers for landed API responses: price payloads and indicator payloads.

Each response is one JSON text.  Parsing runs on the executors with built-in
JSON and higher-order array functions, one pass per payload: the text is
decoded once into a map of raw entries, and only the kept entries (at most
``limit`` per payload) are decoded further.  A payload either yields typed
rows or lands in quarantine with the first reason that applies:

* ``malformed_json`` -- the text is not a JSON object (truncated, not JSON,
  or a JSON value of another kind);
* ``missing_key``    -- the data key is absent or does not hold the expected
  kind of value (error bodies);
* ``bad_value``      -- a kept entry has a date or number that does not parse.

One bad response never stops a batch.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickwise.functions.numeric import (
    parse_decimal, parse_iso_date, parse_whole, strict_date, strict_double, strict_long,
)
from tickwise.schemas import (
    MISSING_VALUE_MARKER, OBSERVATIONS_KEY, PAYLOAD_ENTRY_LIMIT, PRICE_FIELDS, PRICE_SERIES_KEY,
)

#: Field that receives the text of a response the parser could not read into
#: the schema (broken JSON, not an object, or a key of the wrong kind).
CORRUPT_FIELD = "_unreadable"
STRICT_JSON = {"allowSingleQuotes": "false"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT_JSON}

#: The price response as far as the parser reads it: the daily series object,
#: each entry kept as raw JSON text (document order is preserved).
PRICE_RESPONSE_SCHEMA = T.StructType([
    T.StructField(PRICE_SERIES_KEY, T.MapType(T.StringType(), T.StringType())),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])
PRICE_ENTRY_SCHEMA = T.MapType(T.StringType(), T.StringType())

#: The indicator response as far as the parser reads it.
INDICATOR_RESPONSE_SCHEMA = T.StructType([
    T.StructField(OBSERVATIONS_KEY, T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

PRICE_BAR_FIELDS = ["date", "open", "high", "low", "close", "volume"]


def spread_for_parsing(payloads: DataFrame) -> DataFrame:
    """Deal payloads out by id before the costly parsing.

    Responses differ in length by a factor of 50, and a landed file may come as a
    single split.  Parsing takes much longer than moving the text.  The number of
    tasks is fixed, as Spark would otherwise merge them by the size of the text.
    """
    return payloads.repartition(int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")), "payload_id")


def _any_null(item: Column, fields) -> Column:
    return reduce(operator.or_, [item.getField(f).isNull() for f in fields])


def _reason(payload: Column, parsed: Column, data: Column, bad: Column, unreadable_entries: Column) -> Column:
    """First failing reason of a parsed response; NULL for a good one.

    The decoder stops at the end of the first JSON value, so the text must also
    be one value in all: as the only item of an array it has length 1.  A
    response the decoder flagged as unreadable is looked at again, to tell text
    that is not a JSON object (malformed) from an object whose data key holds
    entries of the wrong kind (``unreadable_entries``, a bad value) or no
    entries at all (missing key).
    """
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))
    unreadable = parsed.isNull() | parsed.getField(CORRUPT_FIELD).isNotNull()
    no_object = F.from_json(payload, PRICE_ENTRY_SCHEMA, STRICT_JSON).isNull()
    return (F.when(~one_value | (unreadable & no_object), F.lit("malformed_json"))
            .when(unreadable & unreadable_entries, F.lit("bad_value"))
            .when(data.isNull(), F.lit("missing_key"))
            .when(bad, F.lit("bad_value")))


def first_entries(series: Column, limit: int) -> Column:
    """The first ``limit`` entries of a map in document order; a repeated key stands first, with its last value."""
    keys, entries = F.array_distinct(F.map_keys(series)), F.map_entries(series)

    def last(key: Column) -> Column:
        return F.element_at(F.filter(entries, lambda entry: entry.getField("key") == key), -1)

    return (F.when(F.size(keys) < F.size(entries), F.transform(F.slice(keys, 1, limit), last))
            .otherwise(F.slice(entries, 1, limit)))


def classify_price_payloads(payloads: DataFrame, limit: int = PAYLOAD_ENTRY_LIMIT) -> DataFrame:
    """Add ``reason`` (NULL for a good payload) and ``bars``, the typed first ``limit`` entries.

    Entries are taken in document order without sorting, so an oldest-first
    response keeps its oldest entries.
    """
    payload = F.col("payload")

    def typed(entry: Column) -> Column:
        fields = F.from_json(entry.getField("value"), PRICE_ENTRY_SCHEMA)
        return F.struct(
            parse_iso_date(entry.getField("key")).alias("date"),
            parse_decimal(fields.getItem(PRICE_FIELDS[0])).alias("open"),
            parse_decimal(fields.getItem(PRICE_FIELDS[1])).alias("high"),
            parse_decimal(fields.getItem(PRICE_FIELDS[2])).alias("low"),
            parse_decimal(fields.getItem(PRICE_FIELDS[3])).alias("close"),
            parse_whole(fields.getItem(PRICE_FIELDS[4])).alias("volume"),
        )

    parsed = spread_for_parsing(payloads).withColumn("_parsed", F.from_json(payload, PRICE_RESPONSE_SCHEMA,
                                                                            JSON_OPTIONS))
    series = F.col("_parsed").getField(PRICE_SERIES_KEY)
    return (parsed
            .withColumn("bars", F.transform(first_entries(series, limit), typed))
            .withColumn("reason", _reason(payload, F.col("_parsed"), series,
                                          F.exists(F.col("bars"), lambda b: _any_null(b, PRICE_BAR_FIELDS)), F.lit(False)))
            .drop("_parsed"))


def price_bars(classified: DataFrame) -> DataFrame:
    """One typed bar per kept entry of each good price payload."""
    # Filtered by what is taken apart, not by the reason: Spark would move such a filter below the parser and parse twice.
    return (classified.select("payload_id", "symbol", "requested_at", F.inline(F.when(F.col("reason").isNull(), F.col("bars"))))
            .select("payload_id", "symbol", "requested_at", *PRICE_BAR_FIELDS))


def strict_price_bars(texts: DataFrame) -> DataFrame:
    """Give an extract of bars, read as text, its types: a malformed, missing or infinite field stops the job.

    Where ``classify_price_payloads`` puts a bad response aside, this is for
    extracts that are expected to be clean.
    """
    return texts.select(
        strict_long("payload_id", "payload_id").alias("payload_id"), "symbol", strict_date("date", "date").alias("date"),
        *[strict_double(name, name).alias(name) for name in ("open", "high", "low", "close")],
        strict_long("volume", "volume").alias("volume"))


def payload_rejects(classified: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The quarantined payloads with their reason."""
    reasons = F.when(F.col("reason").isNotNull(), F.array("reason"))
    return classified.select(id_col, name_col, F.explode(reasons).alias("reason"))


def classify_indicator_payloads(payloads: DataFrame, limit: int = PAYLOAD_ENTRY_LIMIT) -> DataFrame:
    """Add ``reason`` and ``observations``: the newest ``limit`` entries, markers dropped, typed.

    Entries are ordered by date text, newest first, ties in document order;
    the cap comes before the missing-value filter, so fewer than ``limit``
    observations may remain.
    """
    payload = F.col("payload")
    obs = F.col("_parsed").getField(OBSERVATIONS_KEY)
    # Sort by (date text, minus position) descending: newest date first, and
    # among equal dates the earlier document position first.
    positioned = F.transform(obs, lambda o, i: F.struct(o.getField("date").alias("d"), (-i).alias("p"),
                                                        o.getField("value").alias("v")))
    newest = F.slice(F.sort_array(positioned, asc=False), 1, limit)
    present = F.filter(newest, lambda o: ~o.getField("v").eqNullSafe(F.lit(MISSING_VALUE_MARKER)))
    typed = F.transform(present, lambda o: F.struct(parse_iso_date(o.getField("d")).alias("date"),
                                                    parse_decimal(o.getField("v")).alias("value")))
    return (spread_for_parsing(payloads)
            .withColumn("_parsed", F.from_json(payload, INDICATOR_RESPONSE_SCHEMA, JSON_OPTIONS))
            .withColumn("observations", typed)
            .withColumn("reason", _reason(payload, F.col("_parsed"), obs,
                                          F.exists(F.col("observations"),
                                                   lambda o: _any_null(o, ["date", "value"])),
                                          F.coalesce(F.get_json_object(payload, f"$.{OBSERVATIONS_KEY}").startswith("["),
                                                     F.lit(False))))
            .drop("_parsed"))


def indicator_observations(classified: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Named observations of good payloads whose series the catalogue knows.

    The catalogue (one row per series) is joined without a hint: Spark
    broadcasts it while its measured size is under the broadcast threshold.
    """
    names = catalogue.select("series_id", "indicator_name")
    good = classified.where(F.col("reason").isNull())
    return (good.join(names, "series_id", "inner")
            .select("payload_id", "series_id", "indicator_name", "requested_at", F.inline("observations"))
            .select("payload_id", "series_id", "indicator_name", "requested_at", "date", "value"))
