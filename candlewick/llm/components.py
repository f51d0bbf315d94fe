"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import shared_dir


def materialise(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it from there.

    Cuts the lineage, so later steps do not repeat the work and a lost executor
    costs nothing that was finished.
    """
    shared_dir(frame.sparkSession)  # makes sure that a checkpoint folder is set
    return frame.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    edges has columns a and b (long, in any order, repeats allowed). Returns node
    and component, one row per node that has an edge to another node. Each round
    hangs every node's larger neighbours, then the node itself, below its smallest
    neighbour; trees flatten in a number of rounds that grows with the logarithm of
    the longest path. A node's neighbours are reduced to their minimum and joined
    back, never gathered, so a node with very many edges is no obstacle.
    """
    current = materialise(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _fingerprint(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        hung = hung.join(lowest, "a")
        moved = hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = materialise(lowest.select("a", F.col("low").alias("b")).unionByName(moved).distinct())
        before, state = state, _fingerprint(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFFFF))).first())
