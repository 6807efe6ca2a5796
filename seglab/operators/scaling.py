"""Standardization to mean 0 and population standard deviation 1."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.operators.centroids import Centroid, missing_as_null


@dataclass(frozen=True)
class Scale:
    mean: float | None
    std: float | None
    constant: bool

    def value(self, x: float) -> float:
        return 0.0 if self.constant else (x - self.mean) / self.std

    def column(self, c: Column) -> Column:
        x = missing_as_null(c)
        if self.mean is None:
            return F.lit(None).cast("double")
        if self.constant:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.mean)) / F.lit(self.std)


def fit_scales(df: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
    """Mean and population deviation of each feature (NaN and null skipped).

    A feature is constant when its smallest and largest values agree; it then
    standardizes to 0 exactly.
    """
    aggs = []
    for f in features:
        x = missing_as_null(F.col(f))
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std"), F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    row = df.agg(*aggs).first()
    scales = {}
    for f in features:
        mean, std = row[f"{f}__mean"], row[f"{f}__std"]
        constant = mean is not None and (row[f"{f}__min"] == row[f"{f}__max"] or not std)
        scales[f] = Scale(mean, std, constant)
    return scales


def standardize(df: DataFrame, features: Sequence[str], scales: dict[str, Scale]) -> DataFrame:
    """Replace each feature by its standardized double; missing values stay null."""
    return df.withColumns({f: scales[f].column(F.col(f)) for f in features})


def standardize_centroids(centroids: list[Centroid], features: Sequence[str], scales: dict[str, Scale]) -> list[Centroid]:
    return [Centroid(c.cluster, c.label, tuple(scales[f].value(v) for f, v in zip(features, c.coords))) for c in centroids]
