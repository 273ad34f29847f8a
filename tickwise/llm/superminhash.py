"""SuperMinHash signatures of many sets at once.

Every element walks through its own random permutation of the registers.  At
step j it offers ``j + r`` (r random in [0, 1)) to the next register of its
permutation, and each register keeps the least offer.  Offers only grow, so a
set is finished as soon as all its registers hold less than the next step: a
large set needs two or three steps instead of one hash per register.  The
registers of one element are correlated, which gives the share of equal
registers a lower variance than independent hashes have.
"""

from __future__ import annotations

import numpy as np

from tickwise.llm.shingles import mix

_STEP = 0xD1342543DE82EF95
_ALL = (1 << 64) - 1
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def signatures(values: np.ndarray, offsets: np.ndarray, registers: int) -> np.ndarray:
    """A row of ``registers`` 64-bit values per set; an empty set keeps the greatest value everywhere.

    ``values`` holds the distinct elements of all sets in a row, cut by the
    n + 1 ``offsets``.
    """
    n = len(offsets) - 1
    out = np.full((n, registers), np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    swaps: list[np.ndarray] = []
    for step in range(registers):
        if not len(values):
            break
        drawn = mix(values + np.uint64((step + 1) * _STEP & _ALL))
        swap = step + (((drawn & _LOW) * np.uint64(registers - step)) >> _HALF).astype(np.int64)
        # The register that earlier swaps of this element have moved to the drawn place.
        register = swap
        for earlier in range(step - 1, -1, -1):
            register = np.where(register == swaps[earlier], earlier, register)
        offer = (np.uint64(step) << _HALF) | (drawn >> _HALF)
        np.minimum.at(out.reshape(-1), owner * registers + register, offer)
        swaps.append(swap)
        open_sets = out.max(axis=1) >= np.uint64(step + 1) << _HALF
        going = open_sets[owner]
        if not going.all():
            values, owner = values[going], owner[going]
            swaps = [s[going] for s in swaps]
    return out


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers, different for equal values in different bands."""
    n, registers = signature.shape
    parts = signature.reshape(n, registers // rows, rows)
    keys = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(rows):
        keys = mix(keys * np.uint64(_STEP) + parts[:, :, row])
    return keys.astype(np.int64)
