"""Two-dimensional segment maps by principal axes.

The covariance matrix is accumulated by Spark in one aggregation (a d × d sum
of products, d being the number of features), so only d² numbers reach the
driver; the eigenvectors of that small matrix are then applied to every row as
dot-product expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_axes(df: DataFrame, features: Sequence[str], k: int = 2) -> np.ndarray:
    """The ``k`` unit eigenvectors of the population covariance with the largest eigenvalues.

    Only rows with every feature present take part. Each axis is signed so its
    entry of largest magnitude is positive. Returns a (k, d) array.
    """
    d = len(features)
    complete = df.where(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features]))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(f)).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = complete.agg(*aggs).first()
    n = row["n"]
    if not n:
        return np.zeros((k, d))
    mean = np.array([row[f"s{i}"] for i in range(d)]) / n
    cov = np.empty((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order].T.copy()
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return axes


def project(df: DataFrame, features: Sequence[str], axes: np.ndarray, names: Sequence[str] = ("x", "y")) -> DataFrame:
    """Add each row's dot products with the axes; null when a feature is missing."""
    complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    cols = {}
    for name, axis in zip(names, axes):
        dot = reduce(lambda a, b: a + b, [F.col(f) * F.lit(float(w)) for f, w in zip(features, axis)])
        cols[name] = F.when(complete, dot)
    return df.withColumns(cols)
