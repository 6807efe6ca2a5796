"""Refining centroids on a population by Lloyd iterations.

Every round is one distributed aggregation: rows are assigned by the
nearest-centroid projection, summed per centroid (map-side combined) and only
the k new centroids return to the driver. Sums are taken as decimals, which
makes them exact and the result independent of row order and partitioning.
The population is checkpointed once so the rounds do not recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.operators.centroids import Centroid
from seglab.operators.nearest import nearest_index
from seglab.session import reliable_checkpoint

EXACT_SUM = "decimal(38,10)"


class Refit(NamedTuple):
    """The refined centroids, the rounds performed, and each centroid's members in the last round, who belonged to ``last``."""

    final: list[Centroid]
    rounds: int
    members: dict[int, int]
    last: list[Centroid]


def complete(features: Sequence[str]) -> Column:
    """Whether a row has every feature."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])


def refine_centroids(
    population: DataFrame,
    features: Sequence[str],
    start: Sequence[Centroid],
    max_rounds: int = 20,
) -> Refit:
    """Iterate assign-and-average from ``start``.

    Rows with a missing feature take no part. A centroid with no rows stays
    where it is. Stops when no assignment changes between two rounds or after
    ``max_rounds``.
    """
    # Reliable checkpoint (survives executor loss) plus an in-memory copy for the rounds.
    points = reliable_checkpoint(population.where(complete(features)).select(*features)).persist()
    current = list(start)
    if not current:
        return Refit(current, 0, {}, current)
    previous: list[Centroid] | None = None
    members: dict[int, int] = {c.cluster: 0 for c in current}
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        assigned = points.withColumn("_a", nearest_index(features, current))
        if previous is not None:
            assigned = assigned.withColumn("_p", nearest_index(features, previous))
            changed = F.count_if(F.col("_a") != F.col("_p"))
        else:
            changed = F.count(F.lit(1))
        stats = assigned.groupBy("_a").agg(
            F.count(F.lit(1)).alias("_n"),
            changed.alias("_changed"),
            *[F.sum(F.col(f).cast(EXACT_SUM)).alias(f) for f in features],
        ).collect()
        by_position = {r["_a"]: r for r in stats}
        members = {c.cluster: (by_position[i]["_n"] if i in by_position else 0) for i, c in enumerate(current)}
        moved = []
        for i, c in enumerate(current):
            r = by_position.get(i)
            if r is None:
                moved.append(c)
            else:
                n = Decimal(r["_n"])
                moved.append(Centroid(c.cluster, c.label, tuple(float(r[f] / n) for f in features)))
        total_changed = sum(r["_changed"] for r in stats)
        previous, current = current, moved
        if rounds > 1 and total_changed == 0:
            break
    points.unpersist()
    return Refit(current, rounds, members, previous or current)
