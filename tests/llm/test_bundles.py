"""Small rows travel in bundles, and common seeds are linked in parts."""

import numpy as np
import pyarrow as pa

from tickwise.llm import bundles, shared_passages


def test_bundles_hold_the_same_rows():
    numbers = np.array([5, -1, 1 << 40, -(1 << 40), 70_000], dtype=np.int64)
    bucket = np.array([3, 0, 3, 4095, 0])
    batch = bundles.bundled(bucket, bundles.halves(numbers), ("u2", "i8"))
    assert batch.num_rows == 3
    (found, low, high), = bundles.unbundled([batch], ("u2", "i8"))
    assert list(zip(found.tolist(), bundles.whole(low, high).tolist())) == [
        (0, -1), (0, 70_000), (3, 5), (3, 1 << 40), (4095, -(1 << 40))]


def test_seeds_move_in_far_fewer_rows_than_there_are():
    texts = [" ".join(f"w{doc}_{place}" for place in range(2000)) for doc in range(100)]
    docs = pa.RecordBatch.from_arrays([pa.array(range(100), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    moved = list(shared_passages._seeded(iter([docs])))
    assert sum(batch.num_rows for batch in moved) <= 1 << bundles.BITS
    assert sum(len(rows[0]) for rows in bundles.unbundled(moved, shared_passages._SEED_KINDS)) == 100 * 1997


def test_a_seed_with_more_rows_than_a_task_holds_links_all_its_documents(monkeypatch):
    monkeypatch.setattr(shared_passages, "HELD", 10)
    monkeypatch.setattr(bundles, "BUNDLES", 1)
    # One phrase in 100 documents, and another that only two of them have, in the same bucket.
    docs = np.append(np.arange(1, 101), [7, 8])
    seeds = np.where(np.arange(102) < 100, 1 << 30, 2 << 30).astype(np.uint64)
    batches = [batch for i in range(0, 102, 6) for batch in shared_passages._occurrences(
        [(seeds[i : i + 6], docs[i : i + 6], np.full(len(docs[i : i + 6]), 4), np.ones(len(docs[i : i + 6]), dtype=np.int64))])]
    links = {(int(doc), int(source)) for part in shared_passages._links(iter(batches), own=False) for doc, _, source, _ in zip(*part)}
    assert links == {(doc, 1) for doc in range(2, 101)} | {(8, 7)}


def test_links_move_in_full_bundles_however_many_tasks_make_them():
    """A phrase that 5000 documents share, and 50 tasks with some of its seeds each."""
    docs, bits = np.arange(5000), bundles.bits_for(5000 * 60)
    made = []
    for task in range(50):
        seeds = np.full(len(docs), task + 1, dtype=np.uint64) << np.uint64(52)
        found = shared_passages._occurrences([(seeds, docs, np.full(len(docs), task), np.ones(len(docs), dtype=np.int64))])
        made += shared_passages._to_first(bits, own=False)(found)
    assert sum(len(rows[0]) for rows in bundles.unbundled(made, shared_passages._LINK_KINDS)) == 50 * 4999
    assert sum(batch.num_rows for batch in made) <= 50 * 256


def test_buckets_grow_in_number_with_the_text():
    assert [bundles.bits_for(size) for size in (0, 1 << 20, 1 << 30, 1 << 33, 1 << 50)] == [8, 8, 11, 14, 16]
