"""Reading and staging tables in folders that every executor can reach."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the session's shared checkpoint folder."""
    return work_dir(spark, f"{purpose}-{uuid.uuid4().hex}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back: computed once, and safe if executors are lost."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def held_out(doc_id: Column, folds: int) -> Column:
    """True for rows kept out of training: CRC-32 of the id as text is divisible by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def keep_one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``groups`` marks as ``kept``, with the columns of ``docs``.

    ``groups`` gets every row under a new, unique ``doc_id`` with its ``text`` and returns ``doc_id`` and ``kept``. The choice
    therefore depends on texts alone: rows without an id, and different texts that share one, are all kept.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = staged(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    kept = groups(rows.select(F.col(key).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)
