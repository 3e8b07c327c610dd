"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node on an edge.

    ``edges`` has columns ``a`` and ``b``.  Alternating large-star and small-star steps
    (Kiveris et al., 2014) turn every component into a star around its smallest node in a
    logarithmic number of rounds.  Each step is a partial minimum and an ordinary join, so
    a node with very many edges is pre-aggregated, and its join partition can be split.
    An edge from a node to itself, or to null, is ignored.
    """
    linked = edges.where("a is not null and b is not null and a != b")
    stars = stored(linked.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), name)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        before = state
        # Large star: a node's higher neighbours move to its smallest neighbour.
        lowest = stars.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        large = stars.join(lowest, stars.low == lowest.node, "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        large = large.distinct()
        # Small star: a node and its lower neighbours move to the smallest of them.
        lowest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(lowest, large.high == lowest.node).select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")
        )
        stars = stored(small.where("high > low").distinct(), name)
