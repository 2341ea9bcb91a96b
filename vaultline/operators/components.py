"""Connected components of an edge list, by repeated contraction.

Every round merges each node into the smallest node next to it and rewrites the edges
between the merged nodes, so the edge list shrinks and stars vanish in one or two rounds.
Every second round compares nodes by a hash instead of their value: a long chain whose
nodes happen to be in order then still loses a constant share of its length per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (u, v); label is the component's smallest node.

    Edges may repeat, point either way or join a node to itself; edges with a null end are
    ignored.  Each round stores one merge table and one edge list, and the joins that use
    them read both sides from storage, so adaptive execution can split a node that holds
    much of the edges.
    """
    live = materialize(edges.where(F.col("u").isNotNull() & F.col("v").isNotNull()).select("u", "v").distinct())
    merges: list[DataFrame] = []
    while not merges or not live.isEmpty():
        merge = materialize(_merge_into_neighbour(live, by_hash=len(merges) % 2 == 1, turn=len(merges)))
        merges.append(merge)
        live = materialize(_contract(live, merge))
    labels = merges[0]
    for merge in merges[1:]:
        labels = labels.join(merge.select(F.col("node").alias("into"), F.col("into").alias("_next")), "into", "left").select(
            "node", F.coalesce("_next", "into").alias("into"))
    labels = materialize(labels)
    smallest = materialize(labels.groupBy("into").agg(F.min("node").alias("label")))
    return labels.join(smallest, "into").select("node", "label")


def _merge_into_neighbour(edges: DataFrame, by_hash: bool, turn: int) -> DataFrame:
    """(node, into): the first node, in this turn's order, among the node and its neighbours."""
    def ranked(c: str):
        return F.struct((F.xxhash64(F.lit(turn), c) if by_hash else F.lit(0)).alias("rank"), F.col(c).alias("id"))

    ends = edges.select(F.col("u").alias("node"), ranked("v").alias("near")).unionByName(
        edges.select(F.col("v").alias("node"), ranked("u").alias("near")))
    return ends.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.least(F.col("near"), ranked("node"))["id"].alias("into"))


def _contract(edges: DataFrame, merge: DataFrame) -> DataFrame:
    u = merge.select(F.col("node").alias("u"), F.col("into").alias("_u"))
    v = merge.select(F.col("node").alias("v"), F.col("into").alias("_v"))
    return edges.join(u, "u").join(v, "v").where(F.col("_u") != F.col("_v")).select(
        F.least("_u", "_v").alias("u"), F.greatest("_u", "_v").alias("v")).distinct()
