"""Connected components of a large undirected graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to one node of its component.

    Each pass ranks the nodes afresh by a hash, merges every node into the lowest-ranked of
    itself and its neighbours, and relabels the edges; edges inside a merged node vanish. The
    random ranks shrink chains as well as stars, so the number of passes grows with the
    logarithm of the graph. Aggregates combine before the shuffle and the joins can be split
    on skewed nodes, so a hub with many neighbours does not fill one task.

    Returns ``node``, ``root``; empty edges give an empty table. Loops, repeated edges and
    edges with a null end add nothing.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    merges = []
    while not edges.isEmpty():
        def rank(node, turn=len(merges)):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("h"), node.alias("n"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min(rank(F.col("b"))).alias("low"))
        merge = cut_lineage(lowest.select(
            "node", F.least(F.col("low"), rank(F.col("node")))["n"].alias("root")))
        merges.append(merge)
        left = merge.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = merge.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        edges = cut_lineage(edges.join(left, "a").join(right, "b").where("ra <> rb")
                            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                            .distinct())
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = merges.pop()
    while merges:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = merges.pop().join(later, "root", "left").select(
            "node", F.coalesce("last", "root").alias("root"))
    return found
