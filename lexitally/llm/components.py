"""Connected groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.workspace import Workspace


def connected(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) that isn't a root: the
    smallest node that it is connected with.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest of them.  Both are joins with
    one row per node.  All links of a node, two ids each, pass through one task.
    """
    edges = space.keep(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                       .distinct(), f"{name}_0")
    state = F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    before, step = None, 0
    while (now := edges.agg(*state).first()) != before:
        before, step = now, step + 1
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")))
        edges = space.keep(small.where("node != root").distinct(), f"{name}_{step}")
        space.drop(f"{name}_{step - 1}")
    return edges
