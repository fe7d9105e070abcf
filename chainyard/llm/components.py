"""Connected components of a graph whose edges stay distributed.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest node it knows, then its smaller ones. Both replace edges
and never add more than there were, so a node with millions of links stays a
column of rows and is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.session import checkpoint_dir


def _linked_to_least(links: DataFrame) -> DataFrame:
    """``links`` of (node, other) with ``least``, the smallest of a node and its others."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    # Compared as structs, the join deals both sides out anew, and Spark can split a node with many links.
    return links.join(least.withColumnRenamed("node", "center"), F.struct("node") == F.struct("center")).drop("center")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _linked_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    known = _linked_to_least(edges)  # every edge leads from the larger node to the smaller one
    return (known.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(known.select("node", F.col("least").alias("other"))).where("node <> other").distinct())


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of an edge but the smallest of each component, which names it."""
    checkpoint_dir(edges.sparkSession)
    state = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other")
             .distinct().checkpoint())
    mark = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == mark or not now[0]:
            return state.select("node", F.col("other").alias("component"))
        mark, state = now, _small_star(_large_star(state)).checkpoint()
