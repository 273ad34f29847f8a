"""Deal documents into a fixed number of shards of near-equal bytes, keeping equal texts together.

Equal texts form a group.  Groups are packed by best-fit decreasing: from the
largest down, each enters the shard with the least room that still holds it,
found by bisection in the shards' sorted rooms.  The smallest capacity at which
this fits into the given number of shards makes them near equal.

Only a bounded number of items is packed, whatever the size of the corpus:

- a group larger than a ``grain`` (a fixed share of all bytes) is an item; only
  one that is larger than a shard's fair share is cut into several, as no shard
  could hold it without outgrowing the others;
- smaller groups are dealt by digest into as many bundles as there are grains,
  and each bundle is an item.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window, functions as F

from tickwise.llm.components import reliable

#: Grains for each shard.  Items, at most twice as many in all, are packed on the driver.
GRAINS = 200
#: Bytes each document counts for besides its text.
OVERHEAD = 8
#: Bytes of documents for each cell that a task numbers.
CELL_BYTES = 4 << 20


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, opening a new bin only when no open one has room."""
    bins, rooms = [0] * len(sizes), []
    opened = 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(rooms, (sizes[item], -1))
        if at < len(rooms):
            room, bin_ = rooms.pop(at)
        else:
            room, bin_, opened = max(capacity, sizes[item]), opened, opened + 1
        insort(rooms, (room - sizes[item], bin_))
        bins[item] = bin_
    return bins


def into_shards(sizes: list[int], shards: int) -> list[int]:
    """Bins of the least capacity that best-fit decreasing needs for at most ``shards`` of them."""
    low = max([-(-sum(sizes) // shards), *sizes], default=0)
    high = 2 * low + 1
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, low)


def shard_documents(docs: DataFrame, shards: int = 24, split: int = 20) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``; other columns are ignored) to a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (the place in the shard,
    without gaps from 0).  A null text counts as empty.  Equal texts share a
    shard, unless all of them take more than a shard's fair share of the bytes:
    such a group is cut into parts of about ``split`` grains at most, a tenth of
    a shard by default.
    """
    text = F.coalesce("text", F.lit(""))
    rows = reliable(docs.select(F.col("doc_id").cast("bigint"), (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("digest")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    grain = max(1, total // (GRAINS * shards))

    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    parts = F.when(F.col("bytes") * shards > total, F.ceil(F.col("bytes") / (split * grain))).otherwise(1)
    large = reliable(groups.where(F.col("bytes") > grain).select("digest", parts.cast("int").alias("parts")))
    bundle = F.pmod(F.xxhash64("digest"), F.lit(GRAINS * shards)).cast("string")
    part = F.concat_ws("/", "digest", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    placed = rows.join(large, "digest", "left").withColumn("item", F.when(F.col("parts").isNull(), bundle).otherwise(part))
    # Slots are numbered within small cells of a shard, after all rows of the cells before.
    cell = F.pmod(F.xxhash64("doc_id", "size"), F.lit(max(1, total // CELL_BYTES))).alias("cell")
    placed = reliable(placed.select("doc_id", "size", "text_crc32", "item", cell))

    items = placed.groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect()
    bins = into_shards([item["size"] for item in items], shards)
    spark = docs.sparkSession
    shard_of = spark.createDataFrame([(item["item"], bin_) for item, bin_ in zip(items, bins)], "item string, shard int")
    dealt = placed.join(F.broadcast(shard_of), "item")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "size", "text_crc32")) - 1
    return (dealt.join(cells, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + within).cast("bigint").alias("slot")))
