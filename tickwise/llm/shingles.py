"""Word shingles of whole texts, hashed straight from Arrow's string buffers.

Words are runs of anything but ASCII white space (space, tab to carriage
return), after A to Z are lower-cased. Everything works on whole batches with
numpy, so a text costs a few passes over its bytes and no Python object per
word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal only if equal before)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base``; kept for the next batch."""
    if len(_POWERS.get(base, ())) < n:
        powers = np.full(n, base, dtype=np.uint64)
        powers[:1] = 1
        _POWERS[base] = np.multiply.accumulate(powers)
    return _POWERS[base][:n]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 offsets that cut them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_places(data: np.ndarray, offsets: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the bytes of texts cut at ``offsets``."""
    solid = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[[0, len(data)] if offsets is None else offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the n + 1 word offsets of the texts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_places(data, offsets)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    # Dividing by the power of its start makes a word's hash independent of where it stands.
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct ``size``-word shingles, as sorted 64-bit hashes.

    Returns all sets in a row and the n + 1 offsets that cut them.  A text with
    fewer words is one shingle of all its words; one without words has none.
    """
    data, offsets = text_buffers(texts)
    words, cuts = word_hashes(data, offsets)
    windows = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for j in range(size):
        windows = windows * np.uint64(_BASE) + words[j : j + len(windows)]
    windows = mix(windows)
    sets, lengths = [], np.zeros(len(cuts), dtype=np.int64)
    for i, (start, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if end - start >= size:
            found = np.sort(windows[start : end - size + 1])
            fresh = np.empty(len(found), dtype=bool)
            fresh[0] = True
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            found = found[fresh]
        elif end > start:
            whole = np.zeros(1, dtype=np.uint64)
            for word in words[start:end]:
                whole = whole * np.uint64(_BASE) + word
            found = mix(whole + np.uint64(end - start))
        else:
            continue
        sets.append(found)
        lengths[i + 1] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(lengths)
