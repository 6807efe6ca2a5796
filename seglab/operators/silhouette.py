"""How well separated segments are, without comparing their members with each other.

The mean squared distance from a point to a whole segment follows from the segment's size, its sums and its sum of squares.
These are taken as decimals: amounts are large, and what is left after subtracting their squares may be very small.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Holds features up to 10**16 with two decimals; their products keep four.
EXACT = "decimal(18,2)"


def _total(terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def segment_silhouettes(members: DataFrame, features: Sequence[str], segment: str = "cluster_label") -> DataFrame:
    """``segment, members, silhouette, misplaced`` for every segment that holds members; ``members`` is read twice.

    A member's silhouette compares its mean squared distance to the others of its segment with that to the nearest other
    segment: 1 is well placed, below 0 another segment would suit it better. It is 0 in a segment of one, without another
    segment, and where both distances are 0. Every member needs a segment and all features.
    """
    exact = {f: F.col(f).cast(EXACT) for f in features}
    square = _total([x * x for x in exact.values()])
    sums = members.groupBy(segment).agg(
        F.count(F.lit(1)).alias("n"), F.sum(square).alias("squares"), *[F.sum(x).alias(f) for f, x in exact.items()]
    ).collect()
    own = F.lit(None).cast("double")
    others = []
    for s in sums:
        inside = F.col(segment) == s[segment]
        products = _total([x * F.lit(s[f]) for f, x in exact.items()])
        # The sum of squared distances to all of the segment's members.
        distance = (square * F.lit(Decimal(s["n"])) - products - products + F.lit(s["squares"])).cast("double")
        own = F.when(inside, distance / max(s["n"] - 1, 1)).otherwise(own)
        others.append(F.when(~inside, distance / s["n"]))
    nearest = F.array_min(F.array(*others)) if others else F.lit(None).cast("double")
    sizes = {s[segment]: s["n"] for s in sums}
    alone = F.col(segment).isin([label for label, n in sizes.items() if n == 1])
    placed = members.select(segment, own.alias("own"), nearest.alias("nearest"), alone.alias("alone"))
    widest = F.greatest("own", "nearest")
    value = F.when(F.col("alone") | F.col("nearest").isNull() | (widest == 0), 0.0).otherwise((F.col("nearest") - F.col("own")) / widest)
    return placed.withColumn("value", value).groupBy(segment).agg(
        F.count(F.lit(1)).alias("members"), F.avg("value").alias("silhouette"), F.count_if(F.col("value") < -1e-9).alias("misplaced")
    )
