"""Byte-pair encoding of whole texts, word by word, with rank arrays.

The vocabulary is a ``tokenizers`` JSON file of a word-level BPE: NFC and lower
case first, then a pattern that cuts words, then merges inside each word, whose
last symbol carries a word-end mark.

A word is held as its parts in a row and the merge rank of each adjacent pair.
The lowest rank is merged, the boundary it closes is deleted, and the ranks on
both sides are refreshed, until no pair has a rank.  Short words of similar
length run through these steps side by side as rows of one numpy array.  Only
words not seen before are merged at all: their ids are remembered, so a text
costs one look-up per word.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.batches import text_parts
from tickwise.llm.worker_state import held

#: Longer words take a heap instead of a scan for the lowest rank.
SHORT = 64
#: Entries that a worker remembers before it starts afresh.
REMEMBERED = 800_000
#: The merge table has this many bits of slots, several for each merge.
TABLE_BITS = 18
_NONE = np.int32((1 << 31) - 1)


class WordBpe:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special_split = regex.compile(f"({'|'.join(map(regex.escape, self._special))})").split
        self._special_mark = os.path.commonprefix(list(self._special)).encode()
        pieces = {i: token for token, i in vocab.items()} | {i: token for token, i in self._special.items()}
        self._pieces = [pieces.get(i, "").encode() for i in range(max(pieces) + 1)]

        letters = _byte_letters()
        self._inner = np.array([vocab[c] for c in letters])
        self._last = np.array([vocab[c + end] for c in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self._merged = np.array([vocab[a + b] for a, b in merges])
        self._slots = self._table()
        self._fixed = {token.encode(): np.array([i], "<u4").tobytes() for token, i in self._special.items()}
        self._known = dict(self._fixed)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed little-endian unsigned 32-bit integers; null counts as empty."""
        chunked = []
        for text in texts:
            data = (text or "").encode()
            if self._special_mark not in data:
                data = data.lower()
            chunked.append(data.split())
        if len(self._known) > REMEMBERED:
            self._known = dict(self._fixed)
        missing = set(chain.from_iterable(chunked)).difference(self._known)
        if missing:
            self._learn(missing)
        find = self._known.__getitem__
        return [b"".join(map(find, chunks)) for chunks in chunked]

    def decode(self, ids: bytes) -> bytes:
        """The tokens of packed ids, as written in the vocabulary, with a space between them (UTF-8)."""
        return b" ".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode what stands between white space: special tokens as they are, the rest word by word."""
        known, new, cut = self._known, set(), {}
        for chunk in chunks:
            if chunk.isalpha() and chunk.islower():
                new.add(chunk)
            elif chunk[:-1].isalpha() and chunk[:-1].islower() and chunk[-1] in b".,;:!?":
                cut[chunk] = (chunk[:-1], chunk[-1:])
            elif self._special_mark in chunk:
                cut[chunk] = [word for part in self._special_split(chunk.decode())
                              for word in ([part.encode()] if part in self._special else self._words_of(part))]
            else:
                words = self._words_of(chunk.decode())
                if words == [chunk]:
                    new.add(chunk)
                else:
                    cut[chunk] = words
        new.update(chain.from_iterable(cut.values()))
        new = [word for word in new if word not in known]
        known.update(zip(new, self._merge(new)))
        for chunk, words in cut.items():
            known[chunk] = b"".join([known[word] for word in words])

    def _words_of(self, text: str) -> list[bytes]:
        # Letter by letter, as the case of a letter must not depend on its neighbours.
        text = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return [text.encode()] if text.isalpha() else [word.encode() for word in self._split(text)]

    def _table(self) -> np.ndarray:
        """The merges' ranks in an open hash table: each pair takes the first free slot from its own on."""
        slots = np.full((1 << TABLE_BITS) + 1, -1, dtype=np.int32)
        place, rank = _slot(self._pairs), np.arange(len(self._pairs))
        while len(rank):
            free = slots[place] < 0
            slots[place[free]] = rank[free]
            lost = slots[place] != rank
            place, rank = (place[lost] + 1) & ((1 << TABLE_BITS) - 1), rank[lost]
        return slots

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; _NONE for pairs that never merge and for padding (-1)."""
        keys = (left << 32 | right).reshape(-1)
        place = _slot(keys)
        out = self._slots[place]
        wrong = np.flatnonzero((out >= 0) & (self._pairs[out] != keys))
        while len(wrong):
            place[wrong] = (place[wrong] + 1) & ((1 << TABLE_BITS) - 1)
            out[wrong] = self._slots[place[wrong]]
            wrong = wrong[(out[wrong] >= 0) & (self._pairs[out[wrong]] != keys[wrong])]
        return np.where(out < 0, _NONE, out).reshape(left.shape)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out: list[bytes] = [b""] * len(words)
        low = 0
        for high in (4, 8, 12, 16, 24, 32, SHORT):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            if len(rows):
                data = b"".join([words[r].ljust(high, b"\0") for r in rows.tolist()])
                parts, sizes = self._merge_short(np.frombuffer(data, np.uint8).reshape(-1, high), lengths[rows])
                packed, width = parts.astype("<u4").tobytes(), 4 * high
                for k, (r, size) in enumerate(zip(rows.tolist(), sizes.tolist())):
                    out[r] = packed[k * width : k * width + 4 * size]
        for r in np.flatnonzero(lengths > SHORT).tolist():
            out[r] = self._merge_long(words[r])
        return out

    def _merge_short(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as rows of bytes; returns rows of ids and how many of them count."""
        n, width = letters.shape
        column, sizes = np.arange(width), sizes.copy()
        done = self._inner[letters]
        done[np.arange(n), sizes - 1] = self._last[letters[np.arange(n), sizes - 1]]
        done[column >= sizes[:, None]] = -1
        parts, rows = done.copy(), np.arange(n)
        ranks = np.full((n, width), _NONE, dtype=np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            live = lowest < _NONE
            if not live.all():
                done[rows[~live]] = parts[~live]
                parts, ranks, rows, at, lowest = parts[live], ranks[live], rows[live], at[live], lowest[live]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            parts[each, at] = self._merged[lowest]
            # Delete the boundary: what stands right of the merged pair moves one place to the left.
            source = np.minimum(column + (column > at[:, None]), width - 1)
            parts, ranks = np.take_along_axis(parts, source, 1), np.take_along_axis(ranks, source, 1)
            parts[:, -1], ranks[:, -1] = -1, _NONE
            sizes[rows] -= 1
            after = np.where(at + 1 < width, parts[each, np.minimum(at + 1, width - 1)], -1)
            ranks[each, at] = self._rank(parts[each, at], after)
            inside = each[at > 0]
            ranks[inside, at[inside] - 1] = self._rank(parts[inside, at[inside] - 1], parts[inside, at[inside]])
        return done, sizes

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for a word of any length, with a heap of ranks and links between the parts."""
        letters = np.frombuffer(word, np.uint8)
        parts = [*self._inner[letters[:-1]].tolist(), int(self._last[letters[-1]])]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks = self._rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(ranks) if rank < _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self._merged[rank]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(parts):
                    new = int(self._rank(np.array([parts[a]]), np.array([parts[after[a]]]))[0])
                    if new < _NONE:
                        heapq.heappush(heap, (new, a, parts[a], parts[after[a]]))
        return np.array([part for part in parts if part >= 0], "<u4").tobytes()


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.int64(0x1E3779B97F4A7C15)) >> 40) & ((1 << TABLE_BITS) - 1)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it prints, else the next one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


def encoder(spec: str) -> WordBpe:
    """The encoder of a vocabulary, built once per worker with what it remembers."""
    return held(("word BPE", spec), lambda: WordBpe(spec))


def read_vocabulary(tokenizer_file: str) -> str:
    """The file's text.  It goes to the executors with the job, so they need no such file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Encode ``text`` of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``ids`` (packed little-endian unsigned 32-bit integers)
    and, if asked for, ``decoded``: what the ids decode to.  A null or empty
    text has no ids.  Special tokens written in a text become their own ids.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        for part in text_parts(batches):
            ids = bpe.encode(part.column(1).to_pylist())
            columns = [part.column(0), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array([bpe.decode(x).decode() for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][: len(columns)])

    schema = "doc_id bigint, ids binary" + ", decoded string" * decoded
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, schema)
