"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwise.session import ensure_checkpoint_dir


#: Setting under which Spark removes a query's shuffle files when the query is done.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def reliable(frame: DataFrame, tidy: bool = False) -> DataFrame:
    """Write a frame to the shared checkpoint folder, so that no lost executor makes it run again.

    With ``tidy``, the shuffle files behind it go at once instead of when the
    driver happens to collect its garbage; nothing reads them any more.
    """
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    if not tidy:
        return frame.checkpoint()
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        # The setting holds for frames that are made under it.
        return frame.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEANUP, before)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, both bigint) with the smallest node it can reach.

    Returns ``node``, ``component``.  Edges may repeat and point either way;
    edges with a null end are left out.  The edges are rewired to the smallest
    neighbour seen so far, first from larger to smaller nodes and then back,
    until every node points at its component's smallest one.  Each pass is an
    aggregate and a join of the edge table: nothing is gathered in one place,
    and the number of passes grows with the logarithm of the longest path.
    """
    nodes = edges.where("a is not null and b is not null")
    stars = reliable(nodes.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                     .where("node <> root").distinct())
    before = None
    while True:
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (stars.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("root")))
        # Every smaller neighbour, and the node itself, moves to the smallest of them.
        linked = larger.where("node <> root").distinct()
        least = linked.groupBy("node").agg(F.min("root").alias("least"))
        stars = reliable(linked.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                         .union(least.select("node", "least")).where("node <> root").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = stars.select("node", F.col("root").alias("component"))
    return labels.union(labels.select("component", "component").distinct())
