"""Newest row per key as an aggregate.

Picking the newest row is written as ``max(struct(order..., values...))`` per
key rather than a ``row_number`` window: the aggregate is combined map-side
before the shuffle, so a key holding a large share of the rows never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys`` holding ``values`` of the row greatest in ``order``.

    ``order`` is compared field by field; a null field ranks below any value
    (wrap a column as ``isNull()`` first to rank nulls above). Ties on the
    whole order are broken by the values themselves, greatest first, which
    makes the choice deterministic.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(v).alias(v) for v in values]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
