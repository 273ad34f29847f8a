"""Fingerprint groups against a brute-force version, on texts made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from tickwise.llm import fingerprints


def brute_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints):
    """The smallest id reachable from each; prints: id to fingerprint."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b], changed = group[a], True
    return group


def near_texts():
    draw = random.Random(7)
    base = [draw.choice("alpha beta gamma delta épsilon zeta").title() + str(draw.randrange(300)) for _ in range(400)]
    texts = [None, "", " \t", "One", "one two  three", "ONE two\nthree", "a b c d", " ".join(base)]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 4 + 1):
            copy[draw.randrange(400)] = f"new{i}"
        texts.append(" ".join(copy))
    return texts + [" ".join(draw.choices(base, k=60)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Also a repeated row, a row without an id and columns whose names the operator uses itself."""
    rows = [(i, text, "x", 1) for i, text in enumerate(near_texts(), 10)]
    return spark.createDataFrame([*rows, rows[8], (None, "One", "x", 1)], "doc_id bigint, text string, print string, node int").repartition(3)


@pytest.mark.parametrize("crowd", [2000, 2])
def test_groups_match_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    found = fingerprints.similar_fingerprints(docs).collect()
    prints = {i: brute_fingerprint(text) for i, text in enumerate(near_texts(), 10)}
    groups = brute_groups(prints)
    assert len(found) == len(prints) + 2 and len(set(groups.values())) < len(prints) - 10
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.fingerprint == f"{brute_fingerprint('One'):016x}"
        else:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", groups[row.doc_id])


def test_every_near_pair_meets_in_a_cell():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 64, 3000, dtype=np.uint64)
    near = prints.copy()
    for _ in range(4):
        near ^= np.uint64(1) << draw.integers(0, 64, len(near), dtype=np.uint64)
    (a, at), (b, also) = fingerprints.meeting_cells(prints), fingerprints.meeting_cells(near)
    cells = [set() for _ in prints]
    for owner, cell in zip(a.tolist(), at.tolist()):
        cells[owner].add(cell)
    met = {owner for owner, cell in zip(b.tolist(), also.tolist()) if cell in cells[owner]}
    assert met == set(range(len(prints)))


def test_large_cells_match_small_ones():
    draw = np.random.default_rng(4)
    prints = np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(7) << draw.integers(0, 61, 300, dtype=np.uint64))
    groups = brute_groups(dict(enumerate(prints.tolist())))
    assert fingerprints.reached(prints).tolist() == [groups[i] for i in range(300)]


def test_a_table_without_rows_has_no_groups(docs):
    assert fingerprints.similar_fingerprints(docs.where("false")).count() == 0
