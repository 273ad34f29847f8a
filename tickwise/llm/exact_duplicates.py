"""Exact duplicates: equal texts, found without gathering a popular text in one task.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space.  Groups are combined in three steps, all keyed by the
digest and the whole text, so no step relies on the digest alone:

1. each task combines its own equal texts before anything is shuffled;
2. what the tasks found is merged per salt, so a text that a third of all rows
   repeat is spread over ``salts`` tasks;
3. the salts' winners, at most ``salts`` per text, are combined for good.

The rows then learn their text's winner from one of its copies: there is one
for each part into which the ids of that text fall, so these rows are spread too.

Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


#: Into so many parts the rows of one text are spread when they learn its winner; 63 at most.
PARTS = 32


def normalised(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    # A single space stays as it is, so only other runs are rewritten.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Find the equal texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).

    - Null and empty texts are equal to each other.
    - Rows that share both id and text count as one document delivered twice:
      both count in ``group_size``, and both get the same verdict.
    - A row without an id is kept only if no equal text has one.

    Should two different texts ever share a SHA-256 digest, the job stops
    rather than merge them.
    """
    rows = (docs.select("doc_id", normalised("text").alias("content"))
            .withColumns({"digest": F.sha2("content", 256), "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")}))
    # The parts in which a text has rows, as the bits of a number.
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts).groupBy("digest", "content", "salt")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")))
    texts = (salted.groupBy("digest", "content")
             .agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size"), F.bit_or("parts").alias("parts")))
    one_text = F.when(F.count("*") == 1, F.min("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("bigint"))
    winners = (texts.groupBy("digest").agg(one_text.alias("keep_id"), F.sum("group_size").alias("group_size"), F.bit_or("parts").alias("parts"))
               .withColumn("part", F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)))
               .drop("parts"))
    return (rows.select("doc_id", "digest", "part").join(winners, ["digest", "part"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: the one with the smallest id, unchanged and with all its columns.

    Of rows that share both id and text, one stays.
    """
    kept, digest = _free_names(docs, "kept_id", "digest")
    # A null id is a key of its own here, so rows without an id are compared like any other.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    dropped = exact_duplicates(docs).where("not kept").select(key.alias(kept), F.col("text_sha256").alias(digest)).distinct()
    return (docs.withColumns({kept: key, digest: F.sha2(normalised("text"), 256)})
            .join(dropped, [kept, digest], "left_anti").dropDuplicates([kept, digest]).select(*docs.columns))


def _free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, made longer where a column of ``docs`` has them."""
    taken = {name.lower() for name in docs.columns}
    return [name + "_" * max((len(t) for t in taken if t.startswith(name)), default=0) for name in names]
