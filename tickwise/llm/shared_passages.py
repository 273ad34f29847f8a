"""Passages that documents share, exactly or nearly, found by chaining common seeds.

1. Seeds are all hashed runs of ``SEED`` words.  A text of which every fifth word
   was replaced still has one seed between any two of them.
2. All occurrences of a seed meet, in the order of their documents, and each is
   linked with the first.  A passage that a million documents repeat thus gives a
   million links, not all pairs of them.  Seeds move once, in bundles, and only
   links go on: those of a document are packed into runs of successive places.
3. A document's links with a source are chained: in both texts they must go
   forward, and gaps cost.  A Fenwick tree over the places in the source gives
   the best chain that a link can continue.  However long a chain is, it
   bridges no more than ``REACH`` words without links.
4. The words of both sides are fetched as far as seeds of any source go on, and
   aligned from the chain outwards.  The alignment is split where words without
   a match stand between passages, and each part that is long and similar enough
   is a passage.
5. The first document with a seed may have only a part of the passage.  So where
   enough links are left that no passage covers, documents are linked once more,
   by what such parts cannot hold: whole runs of ``min_words``, and pairs of seeds
   that stand ``APART``.  Only those of which every seed is in several documents
   can be, and the first search has told which seeds are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm import bundles
from tickwise.llm.batches import text_parts
from tickwise.llm.components import reliable
from tickwise.llm.shingles import mix, text_buffers, word_hashes, word_places
from tickwise.llm.worker_state import release

#: Words in a seed, and in a row at which two texts are aligned.
SEED = 4
#: What a word between two matches costs a chain; a match is worth SEED.
GAP_COST = 0.1
#: Words without a match, on both sides together, that a chain can bridge.
REACH = 100
#: Of a run of successive matches, each so many-th and the last are chained.
STEP = 8
#: Sides of chains that are cut from one copy of a text.
CUTS_AT_ONCE = 1000
#: Words from the start of one seed to that of the other, for pairs of seeds.
APART = (16, 30, 45)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Rows of one seed that a task holds.
HELD = 500_000
#: Links that are looked at together.
LINKS = 200_000


def shared_passages(docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """Find passages of ``min_words`` or more that a document shares with one of a smaller id.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per passage: ``doc_id``, ``start``, ``end`` (words, from 0,
    ``end`` not included), ``source_id``, ``source_start``, ``source_end`` and
    ``matched`` (words in common order).  The longer side has ``min_words`` or
    more, and ``matched`` is ``percent`` or more of it.  Passages with other
    words between them are judged and returned each by itself.

    Upper and lower case (A to Z) count as equal.  Null and short texts share
    nothing, and neither do rows without an id.  Rows that repeat an id count as
    one document, which is not compared with itself.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    bits = bundles.bits_for(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    links = reliable(_linked(docs.mapInArrow(_seeded, bundles.schema(_SEED_KINDS)), bits, own=True), tidy=True)
    found = reliable(_passages(docs, links, min_words, percent, _fewest_seeds(min_words, percent)), tidy=True)
    rest = reliable(_uncovered(links, found, min_words, percent), tidy=True)
    keys = docs.join(rest, "doc_id").mapInArrow(_specific(min_words), bundles.schema(_SEED_KINDS))
    return found.union(_passages(docs, reliable(_linked(keys, bits), tidy=True), min_words, percent, 1))


def _fewest_seeds(min_words: int, percent: int) -> int:
    """Seeds that the shortest passage has in common at least: each edit takes SEED of them at most."""
    return max(1, min_words - SEED + 1 - SEED * (min_words * (100 - percent) // 100))


def _passages(docs: DataFrame, links: DataFrame, min_words: int, percent: int, least: int) -> DataFrame:
    """The passages around the chains of the given links, where ``least`` of them stand within ``min_words``."""
    chains = reliable(links.mapInArrow(
        _chained(min_words, percent, least), "doc_id bigint, start int, end int, at int, source_id bigint, source_start int, source_end int, source_at int")
        .withColumn("chain", F.monotonically_increasing_id()), tidy=True)
    sides = (chains.select("chain", F.lit(0).alias("side"), "doc_id", "start", "end", "at")
             .union(chains.select("chain", F.lit(1), "source_id", "source_start", "source_end", "source_at")))
    # Few documents are the source of so many passages; a small table of them joins without moving the sides.
    parts = F.broadcast(reliable(sides.groupBy("doc_id").agg(F.ceil(F.count("*") / CUTS_AT_ONCE).alias("parts")).where("parts > 1")))
    count = F.coalesce("parts", F.lit(1))
    cuts = (sides.join(parts, "doc_id", "left").groupBy("doc_id", F.pmod(F.xxhash64("chain", "side"), count).alias("part"))
            .agg(F.collect_list(F.struct("chain", "side", "start", "end", "at")).alias("cuts")))
    # Each part of the sides meets a copy of the text, so that no task has all of them.
    copies = docs.join(parts, "doc_id", "left").select("doc_id", "text", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("part"))
    words = copies.join(cuts, ["doc_id", "part"]).select("doc_id", "text", "cuts").mapInArrow(_cut, "chain bigint, side int, first int, at int, words binary")
    pairs = words.groupBy("chain").agg(*[
        F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{name}_{side}") for side in (0, 1) for name in ("first", "at", "words")])
    aligned = pairs.mapInArrow(_aligned(min_words, percent), "chain bigint, start int, end int, source_start int, source_end int, matched int")
    return (chains.select("chain", "doc_id", "source_id").join(aligned, "chain")
            .select("doc_id", "start", "end", "source_id", "source_start", "source_end", "matched").distinct())


#: An occurrence of a seed: 32 bits of its hash beside those of its bucket (alignment tells apart what they do not), the
#: document and the place in halves, the latter with a last bit that says whether its links are wanted.
_SEED_KINDS = ("u4", "u2", "i8", "u2", "i4")
#: A link: the document and the place in it, and how far those of the source are from them, in halves.
_LINK_KINDS = ("u2", "i8", "u2", "i4", "u2", "i8", "u2", "i4")


def _occurrences(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Bundle seeds, given with their documents, places and whether they are wanted."""
    for seeds, docs, places, wanted in bundles.filled(parts):
        columns = [seeds >> np.uint64(32 - bundles.BITS) & np.uint64(0xFFFFFFFF), *bundles.halves(docs), *bundles.halves(places * 2 + wanted)]
        yield bundles.bundled(seeds >> np.uint64(64 - bundles.BITS), columns, _SEED_KINDS)


def _runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` successive words."""
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for j in range(size):
        runs = runs * _FACTOR + words[j : j + len(runs)]
    return mix(runs)


def _seeds_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All hashed runs of words in a row, where those of each text start, how many it has, and which text each is from.

    Runs that go on into the next text are among them, and belong to no text: -1.
    """
    words, cuts = word_hashes(*text_buffers(part.column(1)))
    seeds = _runs_of(words, SEED)
    lengths = np.maximum(np.diff(cuts) - SEED + 1, 0)
    owner = np.repeat(np.arange(len(lengths)), np.diff(cuts))[: len(seeds)]
    owner[np.arange(len(seeds)) - cuts[owner] >= lengths[owner]] = -1
    return seeds, cuts[:-1], lengths, owner


def _seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seed of every text, with its place."""
    release()

    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for part in text_parts(batches):
            seeds, starts, _, owner = _seeds_of(part)
            at = np.flatnonzero(owner >= 0)
            owner = owner[at]
            yield seeds[at], part.column(0).to_numpy()[owner], at - starts[owner], np.ones(len(at), dtype=np.int64)

    return _occurrences(parts())


def _linked(seeds: DataFrame, bits: int, own: bool = False) -> DataFrame:
    """Each document's links with the first document that has a seed as well, in runs of successive places.

    The links are moved in buckets whose numbers have ``bits`` bits.
    With ``own``, that first document is linked with itself, which tells the seeds that it shares.
    """
    links = bundles.together(seeds).mapInArrow(_to_first(bits, own), bundles.schema(_LINK_KINDS))
    return bundles.together(links).mapInArrow(_packed, "doc_id bigint, place array<int>, source_id array<bigint>, source_place array<int>, length array<int>")


def _to_first(bits: int, own: bool):
    """Link the rows of each seed, which arrive together, with the smallest document among them."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, place, source, source_place in bundles.filled(_links(batches, own)):
            # Sorted, so that documents compress.
            order = np.argsort(doc)
            doc, place, source, source_place = doc[order], place[order], source[order], source_place[order]
            columns = [half for column in (doc, place, source - doc, source_place - place) for half in bundles.halves(column)]
            yield bundles.bundled(mix(doc.view(np.uint64)) >> np.uint64(64 - bits), columns, _LINK_KINDS)

    return link


def _links(batches: Iterator[pa.RecordBatch], own: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """The links of all seeds.

    A seed with more than ``HELD`` rows is linked in parts, each with the smallest
    document so far, so a task's memory does not grow with the most common phrase.
    """
    held: list[np.ndarray] = []
    count, most = 0, 2 * HELD
    for bucket, seed, low, high, place, rest in bundles.unbundled(batches, _SEED_KINDS):
        if not len(bucket):
            continue
        rest = bundles.whole(place, rest)
        rows = np.stack((bucket.astype(np.int64) << 32 | seed, bundles.whole(low, high), rest >> 1, rest & 1))
        last = int(np.searchsorted(bucket, bucket[-1]))
        if last or held and held[0][0, 0] >> 32 != bucket[0]:
            yield _links_of(np.concatenate((*held, rows[:, :last]), axis=1), own)
            held, count, most = [], 0, 2 * HELD
        held.append(rows[:, last:])
        count += rows.shape[1] - last
        if count > most:
            rows = np.concatenate(held, axis=1)
            _, run, lengths = np.unique(rows[0], return_inverse=True, return_counts=True)
            common = lengths[run] > HELD
            if common.any():
                yield _links_of(rows[:, common], own, more=True)
            order = np.flatnonzero(common)[np.lexsort(rows[:3, common][::-1])]
            first = order[np.flatnonzero(np.diff(rows[0, order], prepend=-1))]
            held = [np.concatenate((rows[:, ~common], rows[:, first]), axis=1)]
            count = held[0].shape[1]
            most = max(2 * HELD, 2 * count)
    if held:
        yield _links_of(np.concatenate(held, axis=1), own)


def _links_of(rows: np.ndarray, own: bool, more: bool = False) -> tuple[np.ndarray, ...]:
    """The links of whole seeds; with ``more``, each has further rows, maybe of other documents."""
    order = np.argsort(rows[0])
    new = np.diff(rows[0, order], prepend=-1, append=-1) != 0
    # Most seeds stand in one place only.
    rows = rows[:, order[~(new[:-1] & new[1:])]]
    seed, doc, place, wanted = rows[:, np.lexsort(rows[:3][::-1])]
    starts = np.flatnonzero(np.diff(seed, prepend=-1))
    lengths = np.diff(np.append(starts, len(seed)))
    # Of several places in the smallest document the first one counts.
    source, source_place = np.repeat(doc[starts], lengths), np.repeat(place[starts], lengths)
    shared = np.repeat((doc[starts + lengths - 1] > doc[starts]) | more, lengths)
    first = doc == source
    at = np.flatnonzero((wanted == 1) & shared & (own | ~first))
    return doc[at], place[at], source[at], np.where(first, place, source_place)[at]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, whose links arrive together; they are bounded by its length."""
    def rows_of(links: np.ndarray) -> pa.RecordBatch:
        _, doc, x, source, y = links[:, np.lexsort((links[2], links[2] - links[4], links[3], links[1]))]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (np.diff(x) != 1) | (np.diff(y) != 1) | (np.diff(source) != 0) | (np.diff(doc) != 0)
        starts = np.flatnonzero(new)
        docs, cuts = np.unique(doc[starts], return_index=True)
        cuts = pa.array(np.append(cuts, len(starts)), pa.int32())
        columns = [(x[starts], pa.int32()), (source[starts], pa.int64()), (y[starts], pa.int32()), (np.diff(np.append(starts, len(doc))), pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(docs), *[pa.ListArray.from_arrays(cuts, pa.array(column, kind)) for column, kind in columns]],
                                          names=["doc_id", "place", "source_id", "source_place", "length"])

    held: list[np.ndarray] = []
    for bucket, *columns in bundles.unbundled(batches, _LINK_KINDS):
        if not len(bucket):
            continue
        doc, place, source, source_place = (bundles.whole(low, high) for low, high in zip(columns[::2], columns[1::2]))
        links = np.stack((bucket.astype(np.int64), doc, place, source + doc, source_place + place))
        last = int(np.searchsorted(bucket, bucket[-1]))
        if last or held and held[0][0, 0] != bucket[0]:
            yield rows_of(np.concatenate((*held, links[:, :last]), axis=1))
            held = []
        held.append(links[:, last:])
    if held:
        yield rows_of(np.concatenate(held, axis=1))


def _dense(place: np.ndarray, min_words: int, least: int) -> np.ndarray:
    """Which places, in rising order, stand with ``least`` of them within ``min_words``."""
    first = np.flatnonzero(place[least - 1 :] - place[: max(0, len(place) - least + 1)] + SEED <= min_words)
    ends = np.zeros(len(place) + 1, dtype=np.int64)
    ends[first] += 1
    ends[first + least] -= 1
    return np.cumsum(ends[:-1]) > 0


def _link_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with ``LINKS`` links at most; one that has more comes alone."""
    for batch in batches:
        lengths = np.concatenate(([0], np.cumsum(batch.column(4).flatten().to_numpy(), dtype=np.int64)))
        ends = lengths[np.cumsum(batch.column(4).value_lengths().to_numpy())]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + LINKS, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _expanded(part: pa.RecordBatch, others: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places with links, the source and the place there; with ``others``, without a document's links with itself.

    The number of the document in ``part`` is in the upper 32 bits of a place, so places of two documents are far apart.
    """
    x, source, y, length = (column.flatten().to_numpy() for column in part.columns[1:5])
    row = np.repeat(np.arange(part.num_rows), part.column(1).value_lengths().to_numpy())
    if others:
        kept = source != part.column(0).to_numpy()[row]
        x, source, y, length, row = x[kept], source[kept], y[kept], length[kept], row[kept]
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(row << 32 | x, length) + step, np.repeat(source, length), np.repeat(y, length) + step


def _columns(part: pa.RecordBatch, min_words: int, least: int) -> dict[str, np.ndarray]:
    """The documents' links with others by place, where ``least`` of them stand near enough for a passage.

    ``row`` is the number of the document in ``part``, and ``low`` to ``high`` is how far the links go on.
    """
    place, source, source_place = _expanded(part, others=True)
    order = np.argsort(place, kind="stable")
    order = order[_dense(place[order], min_words, least)]
    place = place[order]
    own = {"row": place >> 32, "place": place & 0xFFFFFFFF, "source_id": source[order], "source_place": source_place[order]}
    if len(place):
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(place) > SEED + min_words // 2) + 1, [len(place)]))
        # A single link says little about where its passage ends.
        margin = 2 * min_words if least == 1 else 0
        own["low"] = np.repeat(np.maximum(own["place"][cuts[:-1]] - margin, 0), np.diff(cuts))
        own["high"] = np.repeat(own["place"][cuts[1:] - 1] + SEED + margin, np.diff(cuts))
    return own


def _without_repeats(own: dict[str, np.ndarray], min_words: int) -> dict[str, np.ndarray]:
    """A document's links, without most of those from a phrase that it repeats over and over.

    All repeats are linked with one place in the source.  Passages around links
    that stand an eighth of ``min_words`` apart overlap, so such links are enough,
    and none of these passages needs to go on far.  They are marked as
    ``repeated``: what is left of them says nothing about longer chains.
    """
    order = np.lexsort((own["place"], own["source_place"], own["source_id"]))
    own = {name: column[order] for name, column in own.items()}
    place, every = own["place"], max(1, min_words // 8)
    new = np.ones(len(place), dtype=bool)
    new[1:] = (np.diff(own["source_id"]) != 0) | (np.diff(own["source_place"]) != 0) | (np.diff(place) > every)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(place)))
    first, last = np.repeat(place[starts], lengths), np.repeat(place[starts + lengths - 1], lengths)
    heads = new.copy()
    heads[1:] |= np.diff((place - first) // every) != 0
    keep = (place == place[heads][np.cumsum(heads) - 1]) | (place == last)
    repeated = first < last
    own["low"] = np.where(repeated, np.maximum(own["low"], place - 2 * min_words), own["low"])
    own["high"] = np.where(repeated, np.minimum(own["high"], place + 2 * min_words), own["high"])
    own["repeated"] = repeated
    return {name: column[keep] for name, column in own.items()}


def _uncovered(links: DataFrame, passages: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Where documents have links enough for a passage but none was found: ``doc_id`` and a list of such ``places``.

    ``shared`` are the places around them of seeds that other documents have as well.
    """
    least = _fewest_seeds(min_words, percent)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _link_parts(batches):
            place, _, _ = _expanded(part, others=True)
            place = np.sort(place)
            place = np.unique(place[_dense(place, min_words, least)])
            spans = part.column(5)
            row = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            covers = np.zeros(len(place) + 1, dtype=np.int64)
            for name, change in (("start", 1), ("end", -1)):
                edges = spans.flatten().field(name).to_numpy()
                np.add.at(covers, np.searchsorted(place, row << 32 | edges), change)
            place = place[np.cumsum(covers[:-1]) == 0]
            place = place[_dense(place, min_words, least)]
            rows = np.unique(place >> 32)
            # What a source has beyond these places belongs to the passage as well.
            shared = np.unique(_expanded(part.take(pa.array(rows)), others=False)[0])
            shared = rows[shared >> 32] << 32 | shared & 0xFFFFFFFF
            shared = shared[np.searchsorted(place, shared + 3 * min_words) > np.searchsorted(place, shared - 3 * min_words)]
            lists = [pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(column >> 32, rows), len(column)), pa.int32()),
                                              pa.array(column & 0xFFFFFFFF, pa.int32())) for column in (place, shared)]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *lists], names=["doc_id", "places", "shared"])

    covered = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("covered"))
    return links.join(covered, "doc_id", "left").mapInArrow(keep, "doc_id bigint, places array<int>, shared array<int>")


def _specific(min_words: int):
    """Runs of ``min_words`` and pairs of seeds that several documents can share; wanted if one of the given places is in them."""
    def found(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        seeds, starts, lengths, owner = _seeds_of(part)
        docs = part.column(0).to_numpy()
        free, shared = (np.zeros(len(seeds) + 1, dtype=np.int64) for _ in range(2))
        for marks, places in ((free, part.column(2)), (shared, part.column(3))):
            row, at = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy()), places.flatten().to_numpy()
            # Another row of the same id may have a longer text.
            inside = at < lengths[row]
            marks[(starts[row] + at)[inside] + 1] = 1
        free, before, shared = np.cumsum(free), np.cumsum(shared), shared[1:] == 1
        span = min_words - SEED
        # No seed between two texts is shared, so these runs are each in one text.
        whole = np.flatnonzero(before[span + 1 :] - before[: max(0, len(seeds) - span)] == span + 1)
        runs = np.zeros(len(whole), dtype=np.uint64)
        for j in (*range(0, span, SEED), span):
            runs = runs * _FACTOR + seeds[whole + j]
        keys = [(whole, mix(runs), span)]
        for apart in APART:
            at = np.flatnonzero(shared[: max(0, len(seeds) - apart)] & shared[apart:])
            at = at[owner[at] == owner[at + apart]]
            keys.append((at, mix(seeds[at] * _FACTOR + seeds[at + apart] + np.uint64(apart)), apart))
        for at, key, span in keys:
            yield key, docs[owner[at]], at - starts[owner[at]], (free[at + span + 1] > free[at]).astype(np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _occurrences(keys for part in text_parts(batches) for keys in found(part))

    return find


def best_chains(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Chain matches (place, place in the source): the first and last match of each chain, best chains first.

    Every match belongs to one chain at most.
    """
    places = sorted(set(places))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in places}))}
    # A prefix maximum over places in the source: of the chain's score, as if its gaps were paid back.
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    scores, before = [0.0] * len(places), [-1] * len(places)
    waiting: list[int] = []
    for i, (x, y) in enumerate(places):
        if waiting and places[waiting[0]][0] < x:
            # Only now, as a chain has one match at each place.
            for j in waiting:
                entry, at = (min(scores[j], GAP_COST * REACH) + GAP_COST * sum(places[j]), j), rank[places[j][1]]
                while at < len(tree):
                    if entry > tree[at]:
                        tree[at] = entry
                    at += at & -at
            waiting = []
        best, at = (0.0, -1), rank[y] - 1
        while at:
            if tree[at] > best:
                best = tree[at]
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y)
        if best[1] >= 0 and gain > 0:
            # What the chain before has gained beyond its reach counts for its rank, not for bridging.
            scores[i], before[i] = SEED + gain + max(0.0, scores[best[1]] - GAP_COST * REACH), best[1]
        else:
            scores[i] = SEED
        waiting.append(i)
    used, chains = [False] * len(places), []
    for last in sorted(range(len(places)), key=lambda i: (-scores[i], i)):
        if used[last]:
            continue
        first, i = last, last
        while i >= 0 and not used[i]:
            used[i], first, i = True, i, before[i]
        chains.append((places[first], places[last]))
    return chains


def _chained(min_words: int, percent: int, least: int):
    """Chains, with the room around them where a passage could go on, and where to align from."""
    def chains_of(own: dict[str, np.ndarray]) -> Iterator[tuple[int, ...]]:
        chains = []
        if least == 1:
            own = _without_repeats(own, min_words)
        x, y, source = own["place"].astype(np.int64), own["source_place"].astype(np.int64), own["source_id"]
        order = np.lexsort((x, x - y, source))
        x, y, source, low, high = x[order], y[order], source[order], own["low"][order], own["high"][order]
        if least == 1:
            room = dict(zip(zip(source.tolist(), x.tolist(), y.tolist()), zip(low.tolist(), high.tolist())))
            alone = own["repeated"][order]
            chains = [(-1, other, a, b, a + SEED, b + SEED) for other, a, b in set(zip(source[alone].tolist(), x[alone].tolist(), y[alone].tolist()))]
            x, y, source = x[~alone], y[~alone], source[~alone]
        new = np.ones(len(x) + 1, dtype=bool)
        new[1:-1] = (np.diff(x) != 1) | (np.diff(y) != 1) | (np.diff(source) != 0)
        starts = np.flatnonzero(new)
        since = np.arange(len(x)) - np.repeat(starts[:-1], np.diff(starts))
        thin = (since % STEP == 0) | new[1:]
        edges = [0, *(np.flatnonzero(np.diff(source)) + 1).tolist(), len(x)] if len(x) else []
        for i, k in zip(edges, edges[1:]):
            # A source that is linked with less than this has a part only, or is found by the second search.
            if k - i < least:
                continue
            if not new[i + 1 : k].any():
                chains.append((i - k, int(source[i]), int(x[i]), int(y[i]), int(x[k - 1]) + SEED, int(y[k - 1]) + SEED))
                continue
            places = np.sort(x[i:k])
            for (a, b), (c, d) in best_chains(list(zip(x[i:k][thin[i:k]].tolist(), y[i:k][thin[i:k]].tolist()))):
                n = int(np.searchsorted(places, c, side="right") - np.searchsorted(places, a))
                if n >= least:
                    chains.append((-n, int(source[i]), a, b, c + SEED, d + SEED))
        covered: list[tuple[int, int]] = []
        for n, other, a, b, c, d in sorted(chains):
            if any(first <= a and c <= end for first, end in covered):
                continue
            if least == 1:
                start, end = room[other, a, b][0], room[other, c - SEED, d - SEED][1]
            else:
                start, end = (int(own[name][np.searchsorted(own["place"], at)]) for name, at in (("low", a), ("high", c - SEED)))
            # Into what is a passage already, no further than a passage needs.
            start = min(a, max([start, *[last - min_words for _, last in covered if last <= a + SEED]]))
            end = max(c, min([end, *[first + min_words for first, _ in covered if first >= c - SEED]]))
            more = [(a - start) * 100 // percent + SEED, (end - c) * 100 // percent + SEED]
            yield max(0, start - SEED), end + SEED, a, other, max(0, b - more[0]), d + more[1], b
            if c - a >= min_words and -100 * n >= percent * max(c - a, d - b):
                covered.append((a, c))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _link_parts(batches):
            rows = []
            own = _columns(part, min_words, least)
            edges = np.flatnonzero(np.diff(own["row"], prepend=-1, append=-1)).tolist()
            for i, k in zip(edges, edges[1:]):
                doc = part.column(0)[int(own["row"][i])].as_py()
                rows += [(doc, *row) for row in chains_of({name: column[i:k] for name, column in own.items()})]
            columns = zip(*rows) if rows else [()] * 8
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                             names=["doc_id", "start", "end", "at", "source_id", "source_start", "source_end", "source_at"])

    return chain


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed words of each side of a chain."""
    for part in text_parts(batches):
        words, cuts = word_hashes(*text_buffers(part.column(1)))
        rows = []
        for i, wanted in enumerate(part.column(2)):
            own = words[cuts[i] : cuts[i + 1]].astype(np.uint32)
            columns = [wanted.values.field(k).to_pylist() for k in range(5)]
            rows += [(chain, side, first, at - first, own[first:end].tobytes()) for chain, side, first, end, at in zip(*columns)]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                         names=["chain", "side", "first", "at", "words"])


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are equal from the start of both on."""
    n = min(len(a), len(b))
    other = a[:n] != b[:n]
    return int(other.argmax()) if other.any() else n


def equal_runs(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of ``SEED`` or more equal words, forward in both texts: place in each, and length.

    ``left`` and ``right`` have a hash for each ``SEED`` successive words.  After each
    run the next one is that with the fewest words in between, up to ``REACH``.
    """
    found, i = [], _equal_words(a, b)
    if i >= SEED:
        found = [(0, 0, i)]
    else:
        i = 0
    j = i
    left, right = left[i:], right[j:]
    if not len(left) or not len(right):
        return found
    order = np.argsort(right, kind="stable")
    right = right[order]
    low = np.searchsorted(right, left)
    shared = np.flatnonzero(right[np.minimum(low, len(right) - 1)] == left)
    if not len(shared):
        return found
    starts, lows, highs = (shared + i).tolist(), low[shared].tolist(), np.searchsorted(right, left[shared], side="right").tolist()
    # The places of each hash in the other text lie together, in rising order.
    at = (order + j).tolist()
    xs, ys = a.tolist(), b.tolist()
    while True:
        best = (REACH, 0, 0)
        for k in range(bisect_left(starts, i), len(starts)):
            x = starts[k]
            if x - i >= best[0]:
                break
            if at[highs[k] - 1] >= j:
                y = at[bisect_left(at, j, lows[k], highs[k])]
                best = min(best, (x - i + y - j, x, y))
        distance, x, y = best
        if distance == REACH:
            return found
        i, j = x + SEED, y + SEED
        while i < len(xs) and j < len(ys) and xs[i] == ys[j]:
            i, j = i + 1, j + 1
        found.append((x, y, i - x))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit for each word of a."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        common = row & places.get(word, 0)
        row = (row + common | row - common) & full
    return len(a) - row.bit_count()


def common_passages(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, at: tuple[int, int],
                    min_words: int, percent: int) -> list[tuple[int, int, int, int, int]]:
    """The common passages of two texts, aligned from a place in each: start and end in both, and the words in common order.

    Each starts and ends with ``SEED`` equal words.  More words without a match
    than a passage of ``min_words`` may have in all stand between passages, not
    in one; only parts that are no passage by themselves are joined over them.
    """
    i, j = at
    back = _equal_words(a[:i][::-1], b[:j][::-1])
    i, j = i - back, j - back
    runs = [(i - x - n, j - y - n, n) for x, y, n in reversed(equal_runs(
        a[:i][::-1], b[:j][::-1], left[: max(0, i - SEED + 1)][::-1], right[: max(0, j - SEED + 1)][::-1]))]
    runs += [(i + x, j + y, n) for x, y, n in equal_runs(a[i:], b[j:], left[i:], right[j:])]
    if not runs:
        return []
    x, y, n = np.array(runs).T
    gaps = np.maximum(x[1:] - x[:-1] - n[:-1], y[1:] - y[:-1] - n[:-1])
    wide = gaps > min_words * (100 - percent) // 100
    between = [0 if far else common_words(a[i:k], b[j:m])
               for far, i, k, j, m in zip(wide, x[:-1] + n[:-1], x[1:], y[:-1] + n[:-1], y[1:])]
    # Matched words up to the end of each run.
    matched = np.cumsum(n + np.concatenate(([0], between)).astype(np.int64))

    def longest(low: int, high: int) -> list[tuple[int, int]]:
        """The longest passage among the runs from low to high (not included), and those on both sides of it."""
        best = (min_words - 1, 0, 0)
        for first in range(low, high):
            if max(x[high - 1] + n[high - 1] - x[first], y[high - 1] + n[high - 1] - y[first]) <= best[0]:
                break
            sides = np.maximum(x[first:high] + n[first:high] - x[first], y[first:high] + n[first:high] - y[first])
            good = np.flatnonzero(100 * (matched[first:high] - matched[first] + n[first]) >= percent * sides)
            if sides[good[-1]] > best[0]:
                best = (sides[good[-1]], first, first + int(good[-1]) + 1)
        _, first, end = best
        return longest(low, first) + [(first, end)] + longest(end, high) if end else []

    cuts = [0, *(np.flatnonzero(wide) + 1).tolist(), len(runs)]
    passages = [passage for low, high in zip(cuts, cuts[1:]) for passage in longest(low, high)]
    edges = [0, *[edge for passage in passages for edge in passage], len(runs)]
    passages += [passage for low, high in zip(edges[::2], edges[1::2]) for passage in longest(low, high)]
    return [(int(x[i]), int(x[k - 1] + n[k - 1]), int(y[i]), int(y[k - 1] + n[k - 1]), int(matched[k - 1] - matched[i] + n[i]))
            for i, k in sorted(passages)]


def _aligned(min_words: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
            rows = []
            sides = []
            for column in (batch.column(3), batch.column(6)):
                words, cuts = bundles.binary_values(column, "u4")
                sides.append([(words[i:k], runs[i : max(i, k - SEED + 1)]) for runs in [_runs_of(words, SEED)] for i, k in zip(cuts.tolist(), cuts[1:].tolist())])
            places = [batch.column(k).to_pylist() for k in (0, 1, 2, 4, 5)]
            for chain, first, at, source_first, source_at, (a, left), (b, right) in zip(*places, *sides):
                rows += [(chain, first + start, first + end, source_first + source_start, source_first + source_end, matched)
                         for start, end, source_start, source_end, matched in common_passages(a, b, left, right, (at, source_at), min_words, percent)]
            kinds = [pa.int64()] + [pa.int32()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 6, kinds)],
                                             names=["chain", "start", "end", "source_start", "source_end", "matched"])

    return compare


def without_shared_passages(docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """``docs`` without the passages that a document of a smaller id has as well; see ``shared_passages``.

    The columns stay as they are; an integer ``n_chars`` is counted anew.  A
    document of which no word is left goes.
    """
    spans = "passages"
    while spans in docs.columns:
        spans += "_"
    passages = reliable(shared_passages(docs, min_words, percent).groupBy("doc_id")
                        .agg(F.collect_list(F.struct("start", "end")).alias(spans)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            texts = [_removed(text, found) if text else text
                     for text, found in zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist())]
            at = batch.schema.get_field_index("text")
            out = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield out.filter(pa.array([bool(text) for text in texts], pa.bool_())).drop_columns([spans])

    cut = docs.join(passages, "doc_id").select(*docs.columns, spans).mapInArrow(remove, docs.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.join(passages.select("doc_id"), "doc_id", "left_anti").select(*docs.columns).union(cut)


def _removed(text: str, spans: list[dict]) -> str:
    """The text without the given words; empty if no word is left."""
    data = text.encode()
    starts, ends = word_places(np.frombuffer(data, np.uint8))
    keep = np.ones(len(starts), dtype=bool)
    for span in spans:
        keep[span["start"] : span["end"]] = False
    if not keep.any():
        return ""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], keep, [False])).astype(np.int8)))
    # A run of kept words takes the white space that follows it.
    following = np.append(starts, len(data))
    return b"".join(data[starts[a] if a else 0 : following[b]] for a, b in zip(edges[::2], edges[1::2])).decode()
