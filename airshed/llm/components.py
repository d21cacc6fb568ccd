"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import staged


def _least(edges: DataFrame) -> DataFrame:
    """Each edge ``node, other`` with the least ``other`` of its node; a node with a great many edges is no hot task."""
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for the long ``node, other`` edges.

    Nodes without edges do not appear.  Every round hangs each node's larger
    neighbours, then its smaller ones, below its smallest neighbour, until all
    nodes hang below their component's smallest.  That takes few rounds even
    for long chains, and no step gathers a component in one place.
    """
    edges = staged(edges.where("node != other").select("node", "other").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _least(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct()
        )
        small = _least(large)
        hung = small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = staged(hung.union(small.select("node", F.col("least").alias("other"))).distinct(), "edges")
