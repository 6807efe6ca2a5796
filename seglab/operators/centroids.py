"""Segment centroids from labelled rows and the numbering of labels.

Centroids are small (one row per label), so they are collected as a model and
applied to a population as literal values inside a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Centroid:
    cluster: int
    label: int
    coords: tuple[float, ...]


def missing_as_null(c: F.Column) -> F.Column:
    """A feature as double with NaN turned into null, so averages skip it."""
    d = c.cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def label_centroids(rows: DataFrame, features: Sequence[str], label_col: str = "cluster") -> DataFrame:
    """Per non-null label: the mean of each feature (NaN and null skipped).

    Labels with an undefined mean for some feature are dropped; the rest are
    numbered from 0 in ascending label order as ``cluster``. ``rows`` counts
    the label's rows.
    """
    means = [F.avg(missing_as_null(F.col(f))).alias(f) for f in features]
    per_label = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"), *means)
    defined = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    # One row per label: the unpartitioned window sorts only those few rows.
    number = F.row_number().over(Window.orderBy(label_col)) - 1
    return per_label.where(defined).select(
        number.cast("int").alias("cluster"), F.col(label_col).cast("int").alias("cluster_label"), "rows", *features
    )


def label_positions(rows: DataFrame, group_cols: Sequence[str], label_col: str = "cluster") -> DataFrame:
    """0-based position of each distinct non-null label among its group's sorted labels."""
    labels = rows.where(F.col(label_col).isNotNull()).select(*group_cols, label_col).distinct()
    position = F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(label_col)) - 1
    return labels.select(*group_cols, F.col(label_col).cast("int").alias("cluster_label"), position.cast("int").alias("position"))


def collect_centroids(centroids: DataFrame, features: Sequence[str]) -> list[Centroid]:
    """The centroid model on the driver: one entry per label, ordered by number."""
    rows = centroids.select("cluster", "cluster_label", *features).orderBy("cluster").collect()
    return [Centroid(int(r["cluster"]), int(r["cluster_label"]), tuple(float(r[f]) for f in features)) for r in rows]
