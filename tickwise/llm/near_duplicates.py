"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, components.

1. One pass over the texts gives each document its number of distinct word
   shingles, a 128-bit identity of its shingle set and one key per signature
   band.  Documents with equal sets collapse to the one with the smallest id.
2. Documents that agree in a band are candidates.  In each band's group, all
   are compared with the member that shares most bands with others; in a group
   of edited copies this is the text closest to the common original.
3. What then shares a band but no component is compared as well: outsiders of
   a component meet all its members, in blocks of bounded size.  So large
   groups are never expanded into pairs, yet no candidate goes unchecked.

Links count only if the full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.batches import text_parts
from tickwise.llm.components import connected_components, reliable
from tickwise.llm.shingles import mix, shingle_sets
from tickwise.llm.superminhash import bands, signatures
from tickwise.llm.worker_state import release

#: Documents of a component, and outsiders, that one block compares.
BLOCK = 2000


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    band_rows: int = 5, band_count: int = 30) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` (Jaccard) or more, and group what is linked.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (true
    for that smallest document).

    - A text with fewer words than a shingle is one shingle of all its words.
    - A null or wordless text has no shingles and is linked with nothing.
    - Rows that share an id count as one document and get the same component.
    - A row without an id is never linked: its component is null, and it is kept.

    With the default bands, a pair at exactly 80 percent is missed with a
    probability of about 7 in a million.
    """
    sketches = reliable(_sketches(docs, shingle_words, band_rows, band_count))
    same = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    member = filled.select("doc_id", *same).join(classes, same).select("doc_id", "class_id").distinct()
    groups = reliable(_band_groups(filled.join(classes, same).where("doc_id = class_id")))
    sets = reliable(_sets(docs.select("doc_id", "text").join(groups.select("doc_id").distinct(), "doc_id", "left_semi"),
                          shingle_words))

    near = reliable(_confirm(_with_hubs(groups), sets, percent))
    labels = connected_components(near)
    rest = reliable(_confirm(_across(groups, labels), sets, percent))
    labels = connected_components(near.union(rest).union(member.where("doc_id <> class_id")))
    labels = labels.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; its columns stay as they are."""
    dropped = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def _sketches(docs: DataFrame, shingle_words: int, band_rows: int, band_count: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for part in text_parts(batches):
            values, cuts = shingle_sets(part.column(1), shingle_words)
            sizes = np.diff(cuts)
            sums = np.zeros((2, len(values) + 1), dtype=np.uint64)
            np.cumsum(values, out=sums[0, 1:])
            np.cumsum(mix(values + np.uint64(1)), out=sums[1, 1:])
            keys = (sums[:, cuts[1:]] - sums[:, cuts[:-1]]).astype(np.int64)
            found = bands(signatures(values, cuts, band_rows * band_count), band_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array(keys[0]), pa.array(keys[1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, band_count, dtype=np.int32)),
                                          pa.array(found.reshape(-1)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each document's shingle set, as packed sorted 64-bit hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            values, cuts = shingle_sets(part.column(1), shingle_words)
            packed = [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, "doc_id bigint, shingles binary")


def _band_groups(classes: DataFrame) -> DataFrame:
    """``band``, ``doc_id`` and ``size`` of each group of two or more documents that agree in a band."""
    rows = classes.select(F.explode("bands").alias("band"), "doc_id")
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(shared, "band")


def _with_hubs(groups: DataFrame) -> DataFrame:
    """Compare each member of a band's group with the one that meets most others over all its bands."""
    weight = groups.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    hubs = (groups.join(weight, "doc_id").groupBy("band")
            .agg((-F.max(F.struct("weight", -F.col("doc_id")))["col2"]).alias("hub")))
    rows = groups.join(hubs, "band").where("doc_id <> hub").select("hub", "doc_id").distinct()
    return _blocks(rows.select("hub", "doc_id", F.col("doc_id").alias("label")),
                   rows.select("hub").distinct().select("hub", F.col("hub").alias("doc_id"), F.col("hub").alias("label")))


def _across(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare what shares a band but not yet a component.

    In each band's group the component with most members is the hub.  The
    group's other documents are its outsiders: they meet every member of the
    hub and one another.
    """
    labels = labels.select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    label = F.coalesce("label", "doc_id").alias("label")
    labelled = reliable(groups.select("band", "doc_id").join(labels, "doc_id", "left").select("band", "doc_id", label))
    hubs = (labelled.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band")
            .agg(F.count("*").alias("labels"), (-F.max(F.struct("n", -F.col("label")))["col2"]).alias("hub"))
            .where("labels > 1").select("band", "hub"))
    outsiders = reliable(labelled.join(hubs, "band").where("label <> hub").select("hub", "doc_id", "label").distinct())
    members = (labelled.select("doc_id", "label").distinct()
               .join(outsiders.select(F.col("hub").alias("label")).distinct(), "label")
               .select(F.col("label").alias("hub"), "doc_id", "label"))
    return _blocks(members.union(outsiders), outsiders)


def _blocks(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Deal ``rows`` and ``probes`` of each hub into blocks, so that each row meets each probe in just one."""
    def count(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    def place(parts: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    parts = count(rows, "row_parts").join(count(probes, "probe_parts"), "hub")
    return (rows.join(parts, "hub").select("hub", "doc_id", "label", F.lit(False).alias("probe"),
                                           place("row_parts").alias("i"), every("probe_parts").alias("j"))
            .union(probes.join(parts, "hub").select("hub", "doc_id", "label", F.lit(True), every("row_parts").alias("i"),
                                                    "probe_parts").withColumn("probe_parts", place("probe_parts"))))


def _confirm(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (``a``, ``b``) between probes and rows of other labels that the full sets confirm, one per label."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            links = [link for block in batch.column(0) for link in _links(block.values, percent)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (blocks.join(sets, "doc_id").groupBy("hub", "i", "j")
            .agg(F.collect_list(F.struct("doc_id", "label", "probe", "shingles")).alias("block"))
            .select("block").mapInArrow(compare, "a bigint, b bigint"))


def _links(block: pa.StructArray, percent: int) -> list[tuple[int, int]]:
    ids, labels, probe, packed = (block.field(k) for k in range(4))
    ids, labels, probe = ids.to_numpy(), labels.to_numpy(), probe.to_numpy(zero_copy_only=False)
    sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in packed]
    sizes = np.array([len(x) for x in sets])
    rows = np.flatnonzero(~probe)
    if not len(rows) or probe.sum() == 0:
        return []
    if len(sets) > 2:
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        seen = np.zeros(max(int(c.max()) for c in codes) + 1, dtype=bool)
        flat = np.concatenate([codes[r] for r in rows])
        starts = np.concatenate(([0], np.cumsum(sizes[rows])[:-1]))
    found = []
    for p in np.flatnonzero(probe):
        if len(sets) > 2:
            seen[codes[p]] = True
            common = np.add.reduceat(seen[flat], starts, dtype=np.int64)
            seen[codes[p]] = False
        else:
            common = np.array([len(np.intersect1d(sets[p], sets[rows[0]], assume_unique=True))])
        near = 100 * common >= percent * (sizes[p] + sizes[rows] - common)
        near &= labels[rows] != labels[p]
        _, first = np.unique(labels[rows[near]], return_index=True)
        found += [(int(ids[p]), int(ids[r])) for r in rows[near][first]]
    return found
