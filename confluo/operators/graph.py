"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "name") -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round lets every node follow its smallest neighbour, jumps along
    those pointers until they end, and contracts the edges to what is left.
    At least half of the nodes that still have edges go in a round, and the
    jumps double in length, so chains of any length end after a few rounds;
    there is no limit on them. Minima are combined before the shuffle, so a
    node with very many neighbours does no harm. Every step is checkpointed
    to the session's checkpoint dir.

    ``nodes`` has ``node_col``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Returns (``node_col``, cluster).
    """
    checkpoint_root(nodes.sparkSession)

    def both_ways(e: DataFrame) -> DataFrame:
        e = e.where("src <> dst")
        return e.select("src", "dst").union(e.select("dst", "src")).distinct().checkpoint()

    left = both_ways(edges)
    labels = None
    while not left.isEmpty():
        ends = _follow(left.groupBy("src").agg(F.min("dst").alias("dst"))
                       .select(F.col("src").alias("node"), F.least("src", "dst").alias("label")).checkpoint())
        if labels is None:
            labels = ends
        else:
            further = ends.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            labels = labels.join(further, "label", "left") \
                .select("node", F.coalesce("_next", "label").alias("label")).checkpoint()
        src = ends.select(F.col("node").alias("src"), F.col("label").alias("_src"))
        dst = ends.select(F.col("node").alias("dst"), F.col("label").alias("_dst"))
        left = both_ways(left.where("src < dst").join(src, "src").join(dst, "dst")
                         .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    if labels is None:
        return nodes.select(node_col, F.col(node_col).alias("cluster"))
    named = nodes.join(labels, nodes[node_col] == labels["node"], "left")
    return named.select(node_col, F.coalesce("label", node_col).alias("cluster"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each (node, label) by the end of the way that starts there; labels never exceed their node."""
    while True:
        ahead = pointers.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        jumped = pointers.join(ahead, "label") \
            .select("node", F.col("_next").alias("label"), (F.col("_next") != F.col("label")).alias("_moved")) \
            .checkpoint()
        pointers = jumped.select("node", "label")
        if jumped.where("_moved").isEmpty():
            return pointers
