"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.tables import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, bigint); component is the smallest node.

    Every node is merged into its smallest neighbour, edges are rewritten between the merged
    nodes, and this repeats until no edge is left.  Rounds grow with the logarithm of the graph;
    each writes its tables to ``folder``, so a lost executor costs one round at most.
    """
    left = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/edges-0")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = nodes.select("node", F.col("node").alias("component"))
    step = 0
    while not left.isEmpty():
        step += 1
        both = left.union(left.select("b", "a"))
        merged = both.groupBy(F.col("a").alias("old")).agg(F.least("old", F.min("b")).alias("new"))
        merged = materialize(merged, f"{folder}/merged-{step}")
        further = merged.select(F.col("old").alias("new"), F.col("new").alias("newer"))
        merged = merged.join(further, "new", "left").select("old", F.coalesce("newer", "new").alias("new"))
        a, b = (merged.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab")
        moved = left.join(a, "a").join(b, "b").where("new_a <> new_b")
        left = materialize(moved.select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b")).distinct(),
                           f"{folder}/edges-{step}")
        members = members.join(merged.withColumnRenamed("old", "component"), "component", "left") \
            .select("node", F.coalesce("new", "component").alias("component"))
        members = materialize(members, f"{folder}/members-{step}")
    return members
