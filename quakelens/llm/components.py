"""Connected components of a graph given by its links, as DataFrame joins and aggregations.

Each level lets every node follow the neighbour (or itself) with the smallest
hash and replaces both ends of every link by the nodes they follow. A dense
group collapses in one level; a long chain loses a constant share of its nodes
per level, because the hash order changes from level to level. The followed
nodes of all levels are then joined back together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.llm.work import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link to another node.

    ``links`` has columns ``a`` and ``b`` of type long, in any order and with
    repeats; links with a null end or from a node to itself are left out.
    ``component`` is the smallest node that can be reached. No links give an
    empty result.
    """
    links = staged(links.where("a <> b").select("a", "b"), "links")
    followed: list[DataFrame] = []
    while not links.isEmpty():
        level = F.lit(len(followed))
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
        nearest = ends.groupBy("node").agg(
            F.min_by("near", F.xxhash64("near", level)).alias("near"))
        leader = F.when(F.xxhash64("near", level) < F.xxhash64("node", level), F.col("near"))
        follows = staged(nearest.select("node", F.coalesce(leader, "node").alias("leader")), "follows")
        followed.append(follows)
        first = follows.select(F.col("node").alias("a"), F.col("leader").alias("first"))
        second = follows.select(F.col("node").alias("b"), F.col("leader").alias("second"))
        moved = links.join(first, "a").join(second, "b").where("first <> second")
        links = staged(moved.select(F.least("first", "second").alias("a"),
                                    F.greatest("first", "second").alias("b")).distinct(), "links")
    if not followed:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def through(later: DataFrame, earlier: DataFrame) -> DataFrame:
        last = later.select(F.col("node").alias("leader"), F.col("leader").alias("last"))
        return earlier.join(last, "leader", "left").select(
            "node", F.coalesce("last", "leader").alias("leader"))

    rooted = staged(reduce(through, reversed(followed)), "rooted")
    smallest = rooted.groupBy("leader").agg(F.min("node").alias("component"))
    return rooted.join(smallest, "leader").select("node", "component")
