"""Spelling variants: words one letter apart, each led back to the most common spelling.

1. Words are counted over all texts; each task adds up its own counts first.
2. Letters fall into 16 groups, and a word into a vector of how often it uses
   each.  One inserted letter raises one count, a deleted one lowers one, and a
   replaced one does both: near words differ by a surplus and a deficit of one
   at most.
3. Four coarser counts say which task holds a word, and which others it has to
   visit within the same budget.
4. There, words stand in a trie by their successive counts.  A depth-first search
   takes all visitors along that can still pay for the way, and the words in the
   leaves it reaches are compared letter by letter.
5. Each word points to its most common near word, if that is common enough.
   Following these pointers, in steps that double, ends at the root.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.batches import text_parts
from tickwise.llm.components import reliable
from tickwise.llm.worker_state import release

#: What a word is made of: letters of the Latin-1 range, so each is one byte there.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Groups of letters (code point modulo 16), and coarse groups of four of them each.
GROUPS, COARSE = 16, 4
#: Distinct words that a task counts before it passes them on.
COUNTED = 400_000
#: Pairs of visitors and trie leaves that are compared at once instead of descending further.
FEW = 4096
#: Pairs of words whose letters are compared at once.
CHECKED = 200_000


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spelling variants among the words of ``docs`` (``text``; other columns are ignored).

    Words are runs of ``LETTERS``, with A to Z lower-cased.  Those of
    ``min_letters`` or more that occur ``min_count`` times or more are returned,
    one row each:

    - ``word``, and ``n``, how often it occurs
    - ``n_near``: how many other such words differ from it by one inserted, deleted or replaced letter
    - ``form``, ``form_n``: the most common of these (of equals the first in code-point order) and its count, if that
      is ``ratio`` times ``n`` or more, else null
    - ``root``: where following the forms from word to word ends; the word itself if it has none

    Null and empty texts have no words, and a table without words has no rows.
    """
    words = reliable(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    dealt = words.mapInArrow(_dealt, "place bigint, home boolean, word string, n bigint")
    near = (dealt.groupBy("place").applyInArrow(_near_words, "word string, n_near bigint, near string, near_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = reliable(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        runs, counts = regex.compile(LETTERS), Counter()
        for part in text_parts(batches, 0):
            for text in part.column(0).to_pylist():
                if text:
                    # Bytes are lower-cased from A to Z only.
                    counts.update(runs.findall(text.encode().lower().decode()))
            if len(counts) > COUNTED:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


class Letters:
    """Words as bytes, one per letter, in one buffer."""

    def __init__(self, words: list[str]):
        packed = [word.encode("latin-1") for word in words]
        self.data = np.frombuffer(b"".join(packed), np.uint8)
        self.lengths = np.fromiter(map(len, packed), np.int64, len(packed))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def counts(self) -> np.ndarray:
        """How often each word uses each group of letters."""
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(owner * GROUPS + self.data % GROUPS, minlength=len(self.lengths) * GROUPS).reshape(-1, GROUPS).astype(np.int32)

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of words differ by exactly one inserted, deleted or replaced letter."""
        swap = self.lengths[a] > self.lengths[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        out, longer = np.zeros(len(a), dtype=bool), self.lengths[b] - self.lengths[a]
        for length in np.unique(self.lengths[a]).tolist():
            at = np.arange(length)
            for more in (0, 1):
                pairs = np.flatnonzero((self.lengths[a] == length) & (longer == more))
                for some in np.array_split(pairs, len(pairs) * length // (1 << 22) + 1):
                    short = self.data[self.starts[a[some], None] + at]
                    front = short != self.data[self.starts[b[some], None] + at]
                    if not more:
                        out[some] = front.sum(axis=1) == 1
                        continue
                    back = short != self.data[self.starts[b[some], None] + at + 1]
                    # Equal up to the first difference from the left, and from there on to the end.
                    first = np.where(front.any(axis=1), front.argmax(axis=1), length)
                    last = np.where(back.any(axis=1), length - 1 - back[:, ::-1].argmax(axis=1), -1)
                    out[some] = last < first
        return out


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word at home, and as a visitor wherever near words can be; of two places, only the smaller one visits."""
    moves = np.array([[(i == up) - (i == down) for i in range(COARSE)]
                      for up in range(-1, COARSE) for down in range(-1, COARSE) if up != down], dtype=np.int64)
    scale = 1 << (16 * np.arange(COARSE, dtype=np.int64)[::-1])
    for batch in batches:
        if not batch.num_rows:
            continue
        # Counts beyond 15 bits, of words that long, share a place; this only adds comparisons.
        coarse = np.minimum(Letters(batch.column(0).to_pylist()).counts().reshape(-1, COARSE, GROUPS // COARSE).sum(axis=2), 0x7FFE)
        home = coarse @ scale
        around = np.minimum(coarse[:, None] + moves, 0x7FFE)
        owner, move = np.nonzero((around >= 0).all(axis=2) & (around @ scale > home[:, None]))
        rows = np.concatenate((np.arange(len(home)), owner))
        place = np.concatenate((home, (around @ scale)[owner, move]))
        dealt = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.arange(len(rows)) < len(home)), dealt.column(0), dealt.column(1)],
                                         names=["place", "home", "word", "n"])


def _near_words(dealt: pa.Table) -> pa.Table:
    """How many near words each word of a place has there, and the most common one."""
    dealt = dealt.combine_chunks()
    words, n = dealt.column("word").to_pylist(), dealt.column("n").to_numpy()
    letters, home = Letters(words), np.flatnonzero(dealt.column("home").to_numpy())
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    waiting, size = [], 0
    for visitors, leaves in reachable(letters.counts(), home):
        waiting.append((visitors, leaves))
        size += len(visitors)
        if size > CHECKED:
            pairs.append(_checked(letters, waiting))
            waiting, size = [], 0
    pairs.append(_checked(letters, waiting))
    a, b = np.concatenate(pairs, axis=1)
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    rank = np.empty(len(words), dtype=np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    found, first, count = np.unique(a, return_index=True, return_counts=True)
    column = dealt.column("word")
    return pa.table({"word": column.take(pa.array(found)), "n_near": pa.array(count.astype(np.int64)),
                     "near": column.take(pa.array(b[first])), "near_n": pa.array(n[b[first]])})


def _checked(letters: Letters, waiting: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    if not waiting:
        return np.zeros((2, 0), dtype=np.int64)
    a, b = (np.concatenate(side) for side in zip(*waiting))
    near = letters.one_apart(a, b)
    return np.stack((a[near], b[near]))


def reachable(counts: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words whose counts differ by a surplus and a deficit of one at most; one of each is at ``home``.

    The words at home are sorted by their counts, so that a node of the trie is
    a range of them and its children are the ranges with one more count in common.
    Pairs of two words at home come once.
    """
    home = home[np.lexsort(counts[home].T[::-1])]
    leaves, at_home = counts[home], np.zeros(len(counts), dtype=bool)
    at_home[home] = True
    everyone = np.arange(len(counts))
    nothing = np.zeros(len(counts), dtype=bool)
    open_nodes = [(0, 0, len(home), everyone, nothing, nothing)]
    while open_nodes:
        level, low, high, who, surplus, deficit = open_nodes.pop()
        if len(who) * (high - low) <= FEW or level == GROUPS:
            for some in np.array_split(who, len(who) * (high - low) // (1 << 20) + 1):
                apart = counts[some, None] - leaves[None, low:high]
                near = (np.maximum(apart, 0).sum(axis=2) <= 1) & (np.minimum(apart, 0).sum(axis=2) >= -1)
                a, b = np.nonzero(near)
                a, b = some[a], home[low + b]
                once = (a < b) | ~at_home[a]
                yield a[once], b[once]
            continue
        column, own = leaves[low:high, level], counts[who, level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
        for start, end in zip(edges, edges[1:]):
            apart = own - column[start]
            paid = (apart == 0) | ((apart == 1) & ~surplus) | ((apart == -1) & ~deficit)
            if paid.any():
                apart = apart[paid]
                open_nodes.append((level + 1, low + start, low + end, who[paid], surplus[paid] | (apart == 1), deficit[paid] | (apart == -1)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the end of its chain of forms.  Counts grow along a chain, so it has no circles."""
    while True:
        # Every pointer takes over the one it points to, so the steps double.
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reliable(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")))
        forms = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return forms
