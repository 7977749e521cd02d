"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import Scratch


def settled(links: DataFrame) -> bool:
    """Whether each node has a single root and no root has one of its own."""
    ends = links.select(F.explode(F.expr("array(struct(node as end, 1 as below), struct(root as end, 0 as below))")).alias("link")).select("link.*")
    return ends.groupBy("end").agg(F.sum("below").alias("roots"), F.min("below").alias("least")).filter("roots > 1 or (roots = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node each node can reach, as rows ``node, root``.

    ``edges`` has columns ``a, b``; nodes that are their own root are left
    out.  Every pass points each node's neighbours to the smallest of them,
    first upwards and then downwards, until every node has one root that has
    none itself.  Only edges are shuffled; a node with many neighbours is
    pre-aggregated.
    """
    links = scratch.store(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct())
    while not settled(links):
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        up = both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct()
        low = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(low, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
        before, links = links, scratch.store(down.select("link.*").filter("node != root").distinct())
        scratch.drop(before)
    return links
