"""Nearest-centroid assignment as a single projection.

The centroid model is small and fixed for a run, so it enters the plan as
literal values: each row's squared distance to every centroid is an arithmetic
expression and ``least`` over ``(distance², number, label)`` structs picks the
nearest, ties going to the lowest number. The population is neither shuffled
nor joined, and the expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.operators.centroids import Centroid, missing_as_null
from seglab.operators.scaling import Scale


def _point(features: Sequence[str], scales: dict[str, Scale] | None) -> list[Column]:
    if scales is None:
        return [missing_as_null(F.col(f)) for f in features]
    return [scales[f].column(F.col(f)) for f in features]


def nearest_struct(features: Sequence[str], centroids: Sequence[Centroid], scales: dict[str, Scale] | None = None) -> Column:
    """Struct (d2, cluster, cluster_label) of the nearest centroid; null if a feature is missing."""
    xs = _point(features, scales)
    complete = reduce(lambda a, b: a & b, [x.isNotNull() for x in xs])
    if not centroids:
        return F.lit(None).cast("struct<d2:double,cluster:int,cluster_label:int>")
    candidates = []
    for c in centroids:
        terms = [(x - F.lit(v)) * (x - F.lit(v)) for x, v in zip(xs, c.coords)]
        d2 = reduce(lambda a, b: a + b, terms)
        candidates.append(F.struct(d2.alias("d2"), F.lit(c.cluster).alias("cluster"), F.lit(c.label).alias("cluster_label")))
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return F.when(complete, best)


def assign_nearest(
    df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Centroid],
    scales: dict[str, Scale] | None = None,
) -> DataFrame:
    """``df`` plus ``cluster``, ``cluster_label`` and Euclidean ``distance`` of the nearest centroid."""
    best = nearest_struct(features, centroids, scales)
    return (
        df.withColumn("_best", best)
        .withColumn("cluster", F.col("_best.cluster").cast("int"))
        .withColumn("cluster_label", F.col("_best.cluster_label").cast("int"))
        .withColumn("distance", F.sqrt(F.col("_best.d2")))
        .drop("_best")
    )


def nearest_index(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Position of the nearest centroid in ``centroids`` (ties to the lowest).

    Plain arithmetic on literals: compiling it anew for each round of an
    iterative caller costs less than interpreting array functions on every
    row. Rows must have every feature present.
    """
    xs = _point(features, None)
    found = []
    for i, c in enumerate(centroids):
        d2 = reduce(lambda a, b: a + b, [(x - F.lit(v)) * (x - F.lit(v)) for x, v in zip(xs, c.coords)])
        found.append(F.struct(d2.alias("d2"), F.lit(i).alias("i")))
    return (F.least(*found) if len(found) > 1 else found[0]).getField("i")
