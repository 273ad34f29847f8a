"""Quality rules: a table of thresholds compiled into one projection.

The counts a rule can use are columns built from the text with built-in
expressions; a rule is a ratio of two counts and the range it must fall in.
``passes`` turns a table of rules into a single boolean expression, so any
number of rules costs one pass and no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

#: Words in a window that counts as repeated when it is found again in the same text.
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by", "this", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "par", "sur", "pas",
    "der", "die", "das", "und", "den", "von", "mit", "ist", "nicht", "sich", "dem", "ein", "eine", "auf", "als",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "para", "una", "no", "su",
)


class Rule(NamedTuple):
    """``low <= part / whole <= high``; a text whose ``whole`` is 0 fails."""

    part: str
    whole: str
    low: float
    high: float


#: Length, symbols, stop words and lines.  The limits leave room around ordinary prose in each language.
RULES = (
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", 0, 0.1),
    Rule("n_stop_words", "n_words", 0.03, 1),
    Rule("n_dup_lines", "n_lines", 0, 0.4),
)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that rules use to ``doc_id`` and ``text``; no other column is kept.

    Words are runs of anything but ASCII white space.  A null text has none,
    and all its counts are 0.

    - ``n_words``; ``word_chars``: code points in words; ``n_stop_words``
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line
    - ``n_repeat_words``: words in 8-word windows found twice or more, the first time included
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("squeezed", F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    rows = rows.withColumn("words", F.filter(F.split("squeezed", " "), lambda word: word != ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", " "))) > 0))
    return (_with_repeats(rows)
            .select("doc_id", "text",
                    F.size("words").cast("bigint").alias("n_words"),
                    F.length(F.replace("squeezed", F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
                    (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
                    F.col("n_repeat_words").cast("bigint").alias("n_repeat_words")))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, from the hashes of all windows of ``words``."""
    last = F.size("words") - WINDOW
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    rows = rows.withColumn("hashes", hashes)
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    rows = rows.withColumn("windows", F.when(last > 0, windows).otherwise(F.array().cast("array<bigint>")))
    # Only texts that repeat a window go on: its places side by side, those with an equal neighbour, in reading order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("place"))))
    rows = rows.withColumn("placed", F.when(repeats, placed))

    def again(item: Column, i: Column) -> Column:
        return (item["window"].eqNullSafe(F.get("placed", i - 1)["window"])
                | item["window"].eqNullSafe(F.get("placed", i + 1)["window"]))

    places = F.array_sort(F.transform(F.filter("placed", again), lambda item: item["place"]))
    rows = rows.withColumn("places", places)
    # A window counts its words up to the next repeated window's first.
    steps = F.aggregate(F.transform("places", lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - place, F.lit(WINDOW)))),
                        F.lit(0), lambda total, step: total + step)
    return rows.withColumn("n_repeat_words", F.coalesce(steps, F.lit(0)))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One expression that is true when every rule of the table holds."""
    verdict = F.lit(True)
    for rule in rules:
        part, whole = F.col(rule.part), F.col(rule.whole)
        verdict &= (whole > 0) & (part >= rule.low * whole) & (part <= rule.high * whole)
    return verdict
