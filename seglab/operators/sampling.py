"""Reproducible exact-size samples ranked by a seeded hash of a key.

Rows are ranked by the lower-case hex MD5 of ``"<seed>:<key>"``, then by the
key, then by the remaining columns, so the choice depends neither on row order
nor on partitioning. Each group is first cut to ``n`` rows within salted
sub-groups, then ranked again, so a group holding most rows is never sorted
whole in one task and the final ranking of a group sees at most
``salt_buckets × n`` rows. (For limits up to
``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also cuts each group
before the shuffle.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(key: str, seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def hash_sample(
    df: DataFrame,
    n: int,
    seed: int,
    key: str,
    group_cols: Sequence[str] = (),
    rank_col: str = "sample_rank",
    salt_buckets: int = 256,
) -> DataFrame:
    """The ``n`` lowest-ranked rows per group (all rows of smaller groups), numbered from 1."""
    groups = list(group_cols)
    ties = [c for c in df.columns if c not in (key, *groups)]
    ranked = df.withColumn("_h", seeded_hash(key, seed))
    order = [F.col("_h"), F.col(key), *[F.col(c) for c in ties]]
    salt = F.pmod(F.xxhash64(F.col("_h"), *[F.col(c) for c in ties]), F.lit(salt_buckets))
    first = (
        ranked.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order)))
        .where(F.col("_r") <= n)
        .drop("_salt", "_r")
    )
    final_window = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    second = first.withColumn(rank_col, F.row_number().over(final_window).cast("int")).where(F.col(rank_col) <= n)
    return second.drop("_h")
