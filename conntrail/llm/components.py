"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conntrail.storage import keep_only_result, materialize


@keep_only_result
def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """node and component (the smallest node reachable) for every node with an edge.

    ``edges`` has the columns a and b. Alternating star contractions shorten
    all paths at once, so the number of passes grows with the logarithm of the
    longest path. Each pass is stored, which cuts the lineage.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    for _ in range(rounds):
        if not state[0]:
            break
        # Every node points its larger neighbours at its smallest one.
        pairs = both(edges)
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = pairs.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every node points its smaller neighbours and itself at the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(small.filter("a != b").distinct(), "component-edges")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(before) == tuple(state):
            break
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
