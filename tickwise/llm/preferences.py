"""Preference pairs: one prompt and two masked completions from a chosen and a rejected conversation.

The turns that both conversations share from the start on are rendered once, as
the prompt.  What follows is each conversation's completion.  A completion says
which characters to train on: the assistant's words and the mark that ends
them, not the headings or other speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: How a turn is written: a heading with the role, the text, and a mark that ends the turn.
HEADING, END = "<|%s|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of ``chosen`` and ``rejected`` that share a ``conv_id``.

    Both need ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns one row per ``conv_id`` found on either side:

    - ``prompt`` and ``prompt_turns``: the longest common start, by role and text
    - ``chosen``, ``rejected``: the rest of each conversation; empty when nothing is left or the side is missing
    - ``chosen_spans``, ``rejected_spans``: ``start`` and ``end`` of the characters to train on, in the completion

    Turns are ordered by number; a repeated row counts once, and different
    turns with one number stand in the order of role and text, nulls first.
    A null role is written as ``unknown`` and a null text as empty.  Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    def side(turns: DataFrame, kept: bool) -> DataFrame:
        return turns.where("conv_id is not null").select(
            "conv_id", F.lit(kept).alias("is_chosen"),
            F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")).alias("item"))

    def turns(kept: bool) -> Column:
        items = F.collect_list(F.when(F.col("is_chosen") == kept, F.col("item")))
        return F.transform(F.array_sort(F.array_distinct(items)), lambda item: item.dropFields("turn"))

    both = (side(chosen, True).union(side(rejected, False)).groupBy("conv_id")
            .agg(turns(True).alias("chosen"), turns(False).alias("rejected")))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    shared = F.when(F.array_contains(equal, False), F.array_position(equal, False) - 1).otherwise(F.size(equal))
    both = both.withColumn("prompt_turns", shared.cast("int"))
    prompt, first = _written(F.slice("chosen", F.lit(1), F.col("prompt_turns"))), F.col("prompt_turns") + 1
    both = both.select("conv_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"),
                       *[F.slice(name, first, F.size(name)).alias(name) for name in ("chosen", "rejected")])
    return both.select("conv_id", "prompt", "prompt_turns",
                       *[F.array_join(_written(name), "").alias(name) for name in ("chosen", "rejected")],
                       *[_spans(name).alias(f"{name}_spans") for name in ("chosen", "rejected")])


def _written(turns: Column | str) -> Column:
    return F.transform(turns, lambda turn: F.concat(F.format_string(HEADING, turn["role"]), turn["text"], F.lit(END)))


def _spans(turns: str) -> Column:
    """Where the trained role's texts, end marks included, stand in the written turns."""
    def add(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(F.format_string(HEADING, turn["role"]))
        end = start + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("length"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, add, lambda state: state["spans"])
