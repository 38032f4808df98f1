"""Connected components of a link table, as repeated star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from closingbook.llm.shared import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on the node's least neighbour."""
    near = _both_ways(links)
    if not larger:
        near = near.filter("b < a")
    least = stored(near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
    moved = near.join(least, "a").select(F.col("b").alias("x"), "a", "low")
    if larger:
        moved = moved.filter("x > a").select(F.col("x").alias("a"), F.col("low").alias("b"))
    else:
        own = least.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("x").alias("a"), F.col("low").alias("b")).unionByName(own)
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the least node it can reach.

    Each pass hangs neighbours on their least common neighbour until only stars are left, which takes
    about as many passes as the logarithm of the longest chain. Nodes without a link have no row;
    an empty table gives an empty result. Returns ``node, root``.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        links = stored(_contract(_contract(links, larger=True), larger=False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
