"""Token counts under a unigram vocabulary, scored once per shared word start.

A unigram tokenizer cuts each pre-token into the pieces with the greatest total
log-probability.  The forward scores that find this cut depend only on a word's
start, so the words of a batch are put in a trie: each node holds the best score
and piece count of the path to it, computed once for all words that pass
through, and a word's last node holds its token count.  The trie is walked depth
first by going through the words in sorted order; only the path to the current
word is held, so a trie of any size takes as much memory as its longest word.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.batches import text_parts
from tickwise.llm.worker_state import held

#: How the vocabulary's authors cut texts into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 600_000


class UnigramCounter:
    """Counts tokens with the pieces of a rank file (lines of base64 text and rank).

    Rank files hold no probabilities.  Pieces are ranked by frequency, so the
    piece of rank r gets the share that Zipf's law gives it, 1 / (r + 1) up to
    a constant.  All single bytes are pieces, so every text can be cut.
    """

    def __init__(self, ranks: str):
        pairs = [line.split() for line in ranks.splitlines() if line]
        total = math.log(sum(1 / (r + 1) for r in range(len(pairs))))
        self.scores = {base64.b64decode(piece): -math.log(int(rank) + 1) - total for piece, rank in pairs}
        self._longest = {}
        for piece in self.scores:
            self._longest[piece[-1:]] = max(self._longest.get(piece[-1:], 1), len(piece))
        self._split = regex.compile(PRE_TOKENS).findall
        self._known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; null counts as empty."""
        cut = [self._split(text) if text else [] for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = set().union(*cut).difference(self._known)
        self._known.update(self.word_counts(new))
        return [sum(map(self._known.__getitem__, words)) for words in cut]

    def word_counts(self, words: set[str]) -> dict[str, int]:
        """The token count of each pre-token; equal scores take the longer last piece."""
        scores, longest = self.scores, self._longest
        # The path from the root to the current node: best score and token count after each byte.
        best, counts, last, found = [0.0], [0], b"", {}
        for word, text in sorted((word.encode(), word) for word in words):
            shared = 0
            for x, y in zip(word, last):
                if x != y:
                    break
                shared += 1
            del best[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, tokens = -math.inf, 0
                for start in range(max(0, end - longest.get(word[end - 1 : end], 1)), end):
                    score = scores.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, counts[start] + 1
                best.append(top)
                counts.append(tokens)
            found[text], last = counts[-1], word
        return found


def counter(ranks: str) -> UnigramCounter:
    """The counter of a vocabulary, built once per worker with what it remembers."""
    return held(("unigram", ranks), lambda: UnigramCounter(ranks))


def token_counts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Count the tokens of ``text`` for every row of ``docs``; other columns than it and ``doc_id`` are ignored.

    Returns ``doc_id``, ``n_tokens`` and ``n_bytes`` (UTF-8), one row per input
    row.  A null or empty text has none of either.
    """
    with open(rank_file, encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram = counter(ranks.value)
        for part in text_parts(batches):
            texts = part.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(unigram.count(texts), pa.int64()),
                 pa.array([len((text or "").encode()) for text in texts], pa.int64())],
                names=["doc_id", "n_tokens", "n_bytes"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_tokens bigint, n_bytes bigint")
