"""Pack the tokens of documents into training sequences of near-equal length.

Documents longer than a sequence are cut: full sequences first, and what is
left over is a piece like any shorter document.  Pieces go into sequences by
Karmarkar-Karp differencing.  Every piece starts as a partition of its own,
with all other sequences empty.  The two partitions with the largest imbalance
are merged again and again, the fullest sequence of one on the emptiest of the
other, until one partition is left.  If its fullest sequence exceeds the
capacity, the same is done with one sequence more.

Each task packs what it reads, in blocks of some hundred sequences, so tokens
never move between machines and a block's size bounds the memory.  A block
leaves about one sequence of padding, spread evenly over its sequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.batches import text_parts
from tickwise.llm.bpe import encoder, read_vocabulary

#: Sequences that are balanced together.
BLOCK = 256
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Split the places of ``sizes`` into ``windows`` groups of near-equal sum, by multiway differencing."""
    # A partition: its imbalance, a tie-breaker, and its filled groups (sum, places) from the largest down.
    heap = [(-size, place, [(size, [place])]) for place, size in enumerate(sizes)]
    heapq.heapify(heap)
    if windows == 1 or not heap:
        return [list(range(len(sizes)))] + [[] for _ in range(windows - 1)]
    while len(heap) > 1:
        (_, tie, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        shared = len(a) + len(b) - windows
        if shared > 0:
            # The emptiest groups of both meet: the smallest of one with the largest of those of the other.
            met = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[len(a) - shared :], reversed(b[len(b) - shared :]))]
            a, b = a[: len(a) - shared] + met, b[: len(b) - shared]
        merged = sorted(a + b, key=lambda group: -group[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    groups = [places for _, places in heap[0][2]]
    return groups + [[] for _ in range(windows - len(groups))]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of places whose sizes sum to ``capacity`` at most, as few as differencing finds."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = balance(sizes, windows)
        if max(sum(sizes[place] for place in group) for group in groups) <= capacity:
            return [group for group in groups if group]
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Encode ``text`` of every row of ``docs``, end each with ``end_id``, and pack all tokens into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per piece; each token lies in exactly one:

    - ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``doc_tokens`` (in the whole document)
    - ``ids``: the tokens, as packed little-endian unsigned 32-bit integers
    - ``sequence_id`` and ``offset``: where the piece stands; offsets have no gaps

    A null or empty text is a document of ``end_id`` alone.  Rows that repeat an
    id are packed like any other.  Sequences hold ``capacity`` tokens at most.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Blocks of pieces (document, start, ids, tokens of the document); whole sequences come alone."""
        bpe, block, held = encoder(spec.value), [], 0
        for part in text_parts(batches):
            for doc, ids in zip(part.column(0).to_pylist(), bpe.encode(part.column(1).to_pylist())):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    piece = (doc, start, ids[4 * start : 4 * (start + capacity)], tokens)
                    if tokens - start >= capacity:
                        yield [piece]
                        continue
                    block.append(piece)
                    held += tokens - start
                if held >= BLOCK * capacity:
                    yield block
                    block, held = [], 0
        if block:
            yield block

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids are unique over all tasks: the partition's number stands above the count within it.
        sequence, rows, held = TaskContext.get().partitionId() << 36, [], 0
        for block in pieces(batches):
            for group in pack([len(ids) // 4 for _, _, ids, _ in block], capacity):
                offset = 0
                for place in group:
                    doc, start, ids, tokens = block[place]
                    rows.append((doc, start, len(ids) // 4, ids, tokens, sequence, offset))
                    offset += len(ids) // 4
                sequence, held = sequence + 1, held + offset
            if held >= BLOCK * capacity:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sequences, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
