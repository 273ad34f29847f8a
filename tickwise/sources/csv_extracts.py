"""CSV extracts: write a dataset as a folder of CSV parts with a header, and load one back.

Extracts are written in parallel, one part per task, each with its own header
line.  Timestamps carry microseconds and an explicit UTC offset so a round
trip is exact; doubles are written in their shortest round-tripping form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tickwise.sources import versions

#: Text formats shared by writer and reader.
CSV_OPTIONS = {
    "header": "true",
    # Keep blanks, line breaks, quotes and the difference between NULL and empty text.
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": "\"",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Texts may hold line breaks, so one task reads a whole file; short files keep its share small.
    "maxRecordsPerFile": "500000",
}

#: Types that a load detects, in order of preference, and what each value of the type looks like when it is written.
#: Other texts are not tried as one: a failed attempt costs far more than this look.
DETECTED = {
    "bigint": r"^-?[0-9]{1,19}$",
    "double": r"^-?([0-9]+[.][0-9]+(E-?[0-9]+)?|Infinity)$|^NaN$",
    "date": r"^[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}",
}


def _read_as(text: Column, kind: str) -> Column:
    stamp = F.lit(CSV_OPTIONS["timestampFormat"])
    return F.when(text.rlike(DETECTED[kind]), F.try_to_timestamp(text, stamp) if kind == "timestamp" else text.try_cast(kind))


def _read_and_written(text: Column, kind: str) -> Column:
    value = _read_as(text, kind)
    return F.date_format(value, CSV_OPTIONS["timestampFormat"]) if kind == "timestamp" else value.cast("string")


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV parts with a header, and make them the extract at ``path`` in place of the previous one.

    The previous extract is replaced whoever wrote it, once the new one is
    complete, so ``df`` may read it.  An empty input still leaves a part holding
    the header, so the schema survives an empty run.
    """
    versions.replace(df.sparkSession, path, lambda folder: df.write.options(**CSV_OPTIONS).csv(folder))


def extract_folder(spark: SparkSession, path: str) -> str:
    """The folder with the CSV files of the extract at ``path``; a plain folder or file of CSV is its own."""
    return versions.current(spark, path) or path


def read_csv_extract(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read one extract, or several as one with all their rows; a malformed field stops the read."""
    folders = [extract_folder(spark, p) for p in ([path] if isinstance(path, str) else path)]
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(folders)


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with one header row, detecting column types.

    A column gets the first of the types bigint, double, date and timestamp
    through which all its texts come back unchanged.  So ``007`` stays text, and
    no value is altered by loading it.  Other columns, and those without any
    value, are strings.  A path that does not exist raises an error instead of
    returning rows.
    """
    texts = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(extract_folder(spark, path))
    names = [F.col(f"`{name}`") for name in texts.columns]
    # One row per text, so the checks are written once and not for each column.
    text = F.col("text")
    kept = [F.bool_and(_read_and_written(text, kind).eqNullSafe(text)).alias(kind) for kind in DETECTED]
    found = {row.place: row for row in texts.select(F.posexplode(F.array(*names)).alias("place", "text")).where("text is not null")
             .groupBy("place").agg(*kept).collect()} if names else {}
    typed = [next((_read_as(name, kind) for kind in DETECTED if place in found and found[place][kind]), name)
             for place, name in enumerate(names)]
    return texts.select(*[value.alias(name) for value, name in zip(typed, texts.columns)])
