"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, found over a grid of bit counts.

1. Each text becomes a fingerprint of 64 bits, by a majority vote of its
   shingles' hashes on every bit.  Equal fingerprints collapse to one.
2. A fingerprint is cut into segments of two bits, and the bits set in each are
   counted.  These counts are its place in a grid.  One changed bit moves it by
   one step, so the distance in the grid (Manhattan) is never greater than the
   number of differing bits.
3. At a distance of 4, the first half of the grid's axes holds 2 steps or fewer,
   or the second half holds 1 or none.  Each fingerprint goes to the cells that
   are one step away in a half; two that are near enough meet in one of them.
4. What meets in a cell is compared bit by bit.  A cell passes on which of its
   fingerprints hang together, not every pair of them, and a crowded cell is
   compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.batches import text_parts
from tickwise.llm.components import connected_components, reliable
from tickwise.llm.worker_state import release

#: Bits in which linked fingerprints may differ; the grid's halves are searched for this distance.
DISTANCE = 4
#: Seed of the shingles' hashes.
SEED = 42
#: Fingerprints with equal counts in a half of the grid from which on their cells are compared in blocks of this size.
CROWD = 2000
#: Rows of a table that is sent to every task, at most; they hold 16 bytes each.
SENT = 1_000_000
#: Members of a cell that are compared together with other cells; larger ones are searched one by one.
FEW = 32

_AXES = np.uint64(2) * np.arange(16, dtype=np.uint64)


def similar_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Link documents whose fingerprints differ in ``DISTANCE`` bits or fewer, and group what is linked.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links, itself
    included.

    - Repeated shingles vote each time. A bit is set if more than half of the shingles have it.
    - A text with fewer words than a shingle is one shingle of all its words.
    - A null or wordless text has the fingerprint zero, which is linked like any other.
    - A row without an id gets a fingerprint, but is never linked: its component is null.
    """
    prints = reliable(fingerprints(docs, shingle_words))
    classes = reliable(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")))
    links = reliable(_links(classes))
    labels = connected_components(links).select("node", "component")
    found = reliable(classes.join(labels, "node", "left")
                     .select("print", F.coalesce("component", "node").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return (prints.join(found, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), component))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer, of every row of ``docs``."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for part in text_parts(batches):
            found = [fingerprint(text, shingle_words) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                                             names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(vote, "doc_id bigint, print bigint")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority of the shingles' hashes on each of 64 bits."""
    # Bytes are lower-cased from A to Z and cut at ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def places(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of fingerprints in the grid's two halves: 16 counts of two bits each, and which half in bit 32."""
    halves = prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)
    first, second = (half - ((half >> np.uint64(1)) & np.uint64(0x55555555)) for half in halves)
    return first, second | np.uint64(1 << 32)


def steps(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells one step away from each: the number of the cell they belong to, and the cells."""
    counts = (cells[:, None] >> _AXES) & np.uint64(3)
    up, down = np.nonzero(counts < 2), np.nonzero(counts > 0)
    one = np.uint64(1) << _AXES
    return np.concatenate((up[0], down[0])), np.concatenate((cells[up[0]] + one[up[1]], cells[down[0]] - one[down[1]]))


def meeting_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells in which each fingerprint meets others: the fingerprint's number, and the cell.

    Steps change whether a place's counts add up to an even number.  So even
    and odd places need not both stay at home to meet.
    """
    first, second = places(prints)
    even = [np.flatnonzero(np.bitwise_count(half) % 2 == 0) for half in (prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32))]
    odd = np.setdiff1d(np.arange(len(prints)), even[1])
    near, far = steps(first), steps(second[odd])
    return (np.concatenate((near[0], even[0], odd[far[0]], even[1])),
            np.concatenate((near[1], first[even[0]], far[1], second[even[1]])))


def _links(classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that hold together what is near, among distinct fingerprints (``print``, ``node``)."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.concatenate(places(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64))], names=["cell"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, sizes = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            owner, near = steps(cells)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((cells, near)).view(np.int64)),
                                              pa.array(np.concatenate((sizes, sizes[owner])))], names=["cell", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, cells = meeting_cells(batch.column(0).to_numpy().view(np.uint64))
            rows = batch.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), rows.column(0), rows.column(1)],
                                             names=["cell", "print", "node"])

    sizes = (classes.select("print").mapInArrow(own, "cell bigint").groupBy("cell").agg(F.count("*").alias("size"))
             .where(F.col("size") >= CROWD))
    parts = reliable(sizes.mapInArrow(around, "cell bigint, size bigint").groupBy("cell")
                     .agg((F.sum("size") / CROWD).cast("int").alias("parts")))
    if parts.count() <= SENT:
        parts = F.broadcast(parts)
    parts_of = F.coalesce("parts", F.lit(1))
    met = (classes.select("print", "node").mapInArrow(meet, "cell bigint, print bigint, node bigint").join(parts, "cell", "left")
           .withColumn("part", F.pmod(F.xxhash64("print"), parts_of).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), parts_of - 1))))
    # Should two blocks ever share a hash, more is compared than need be.
    block = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    return (met.select(block, "print", "node").repartition("block").sortWithinPartitions("block")
            .mapInArrow(_compared, "a bigint, b bigint").distinct())


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What hangs together in each block of rows that arrive sorted by block."""
    held = [np.zeros(0, dtype=np.int64)] * 3
    for batch in batches:
        rows = [np.concatenate((a, b.to_numpy())) for a, b in zip(held, batch.columns)]
        # The last block may go on in the next batch.
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        held = [column[cut:] for column in rows]
        yield _together(*[column[:cut] for column in rows])
    yield _together(*held)


def _together(blocks: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1)) if len(blocks) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(blocks)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(blocks))
    rows, a, b = np.flatnonzero(np.repeat(sizes <= FEW, sizes)), [], []
    for apart in range(1, FEW):
        rows = rows[left[rows] > apart]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + apart]) <= DISTANCE]
        a.append(near)
        b.append(near + apart)
    a, b = np.concatenate(a), np.concatenate(b)
    label = np.arange(len(blocks))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        label[start : start + size] = start + reached(prints[start : start + size])
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], names=["a", "b"])


def reached(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint, the first one from which steps of ``DISTANCE`` bits lead to it."""
    label = np.arange(len(prints))
    free = np.arange(len(prints))
    while len(free):
        root, free = free[0], free[1:]
        edge = np.array([root])
        while len(edge) and len(free):
            near = np.zeros(len(free), dtype=bool)
            for at in range(0, len(edge), 64):
                near |= (np.bitwise_count(prints[free] ^ prints[edge[at : at + 64], None]) <= DISTANCE).any(axis=0)
            edge, free = free[near], free[~near]
            label[edge] = root
    return label
