"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab.llm.tables import staged


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``); the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the smallest one it knows, then
    its smaller neighbours. Stars that form around the smallest nodes hold one row per node, so no step collects a
    component in one place. Loops, repeated and reversed edges are harmless; without edges the result is empty.
    """
    stars = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    last = _fingerprint(stars)
    while last[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = staged(larger.distinct(), "stars")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        stars = staged(smaller.union(least.select("a", "m")).distinct(), "stars")
        now = _fingerprint(stars)
        if now == last:
            break
        last = now
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
