"""Idempotent keyed merges into a bucketed Parquet table.

The target is partitioned by a bucket of the key. A merge reads only the
buckets the batch touches, resolves each key to one row with an
order-independent rule, checkpoints the result (cutting its lineage from the
files about to be replaced) and overwrites just those buckets. Replaying a
batch therefore changes nothing, and batches may arrive in any order or split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from seglab.session import reliable_checkpoint

BUCKET_COL = "key_bucket"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder or it has no data file yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def hash_bucket(key: str, buckets: int = 64) -> Column:
    """Bucket by a hash of the key: even buckets for keys without order."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))


def range_bucket(key: str, width: int = 1_000_000) -> Column:
    """Bucket an increasing integer key by ranges, so new keys touch only the newest buckets."""
    return F.floor(F.col(key) / F.lit(width))


def merge_keyed(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    key: str,
    resolve: Callable[[DataFrame], DataFrame],
    bucket: Column | None = None,
) -> None:
    """Merge ``batch`` into the table at ``target`` so it holds one row per ``key``.

    ``bucket`` is a deterministic function of the key (a hash bucket by default).
    """
    bucket = hash_bucket(key) if bucket is None else bucket
    incoming = batch.withColumn(BUCKET_COL, bucket.cast("long"))
    existing = read_table(spark, target)
    if existing is not None:
        # The numbers of the touched buckets, so that the scan skips all other folders.
        touched = [r[0] for r in incoming.select(BUCKET_COL).distinct().collect()]
        known = F.col(BUCKET_COL).isin(touched) | (F.col(BUCKET_COL).isNull() if None in touched else F.lit(False))
        incoming = existing.where(known).withColumn(BUCKET_COL, F.col(BUCKET_COL).cast("long")).unionByName(incoming)
    merged = reliable_checkpoint(resolve(incoming))
    (
        merged.hint("rebalance", BUCKET_COL)  # several tasks for a large bucket, few files for small ones
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COL)
        .parquet(target)
    )


def stored(spark: SparkSession, target: str) -> DataFrame:
    """The merged table without its bucket column."""
    return spark.read.parquet(target).drop(BUCKET_COL)
