"""Many small rows of numbers moved as few large ones.

Rows that must meet share a bucket.  Spark moves and sorts one row per bucket and
batch instead of each small row by itself, and numpy reads thousands of them at
once.  The columns of a bundle lie one behind the other, so they compress well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of a bucket's number.  A task holds a bucket at a time, which is a 4096th of all rows.
BITS = 12
#: Small rows that are bundled at once, and bundles that are read at once.
ROWS, BUNDLES = 500_000, 2_000
#: Bytes of text whose small rows share a bucket, where the number of buckets follows the input.
BUCKET_BYTES = 1 << 20


def bits_for(size: int) -> int:
    """Bits of a bucket's number for the rows of ``size`` bytes of text.

    Each task makes a bundle for every bucket it has rows of.  With more buckets
    than the input needs, many tasks would move many bundles of hardly any rows;
    with fewer, a bucket would outgrow a task.
    """
    return min(16, max(8, (size // BUCKET_BYTES).bit_length()))


def schema(kinds: Sequence[str]) -> str:
    """The schema of bundles with columns of these numpy types."""
    return ", ".join(["bucket int", *[f"column{i} binary" for i in range(len(kinds))]])


def together(frame: DataFrame) -> DataFrame:
    """All bundles of a bucket in one task, one bucket after the other."""
    return frame.repartition("bucket").sortWithinPartitions("bucket")


def filled(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The same rows, ``ROWS`` or more at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    count = 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= ROWS:
            yield [np.concatenate(column) for column in zip(*held)]
            held, count = [], 0
    if count:
        yield [np.concatenate(column) for column in zip(*held)]


def bundled(bucket: np.ndarray, columns: Sequence[np.ndarray], kinds: Sequence[str]) -> pa.RecordBatch:
    """One row per bucket; rows of a bucket keep their order."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    bucket = bucket[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    edges = np.append(starts, len(bucket))
    arrays = [pa.array(bucket[starts])]
    for column, kind in zip(columns, kinds):
        data = column.astype(kind)[order]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer((edges * data.itemsize).astype(np.int32)), pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *[f"column{i}" for i in range(len(kinds))]])


def binary_values(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a binary column in a row, and the n + 1 offsets that cut them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset :]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def unbundled(batches: Iterable[pa.RecordBatch], kinds: Sequence[str]) -> Iterator[list[np.ndarray]]:
    """The bucket and the columns of the small rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BUNDLES):
            part = batch.slice(start, BUNDLES)
            columns = [binary_values(column, kind) for column, kind in zip(part.columns[1:], kinds)]
            yield [np.repeat(part.column(0).to_numpy(), np.diff(columns[0][1])), *[values for values, _ in columns]]


def halves(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The low 16 bits of whole numbers, and the others, which hardly ever change from row to row."""
    return numbers & 0xFFFF, numbers >> 16


def whole(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 16 | low
