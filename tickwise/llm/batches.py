"""Arrow batches in parts that are small enough to work on at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows and bytes of text in a part.
ROWS, BYTES = 500, 1 << 20


def text_parts(batches: Iterable[pa.RecordBatch], column: int | str = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of ``ROWS`` texts and ``BYTES`` at most; a text that is longer comes alone.

    ``column`` holds the texts.  A Python worker's memory is thus bounded by the
    longest text, whatever Spark puts into a batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = int(np.searchsorted(ends, before + BYTES, side="right"))
            end = max(start + 1, min(start + ROWS, end))
            yield batch.slice(start, end - start)
            start = end
