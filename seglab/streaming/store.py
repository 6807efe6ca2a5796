"""An idempotent de-duplicating store fed by Structured Streaming micro-batches.

Each micro-batch keeps the rows whose key is not yet stored by an earlier batch
and writes them as its own partitions (``epoch``) below the month the row
belongs to. Copies of a row agree on its day, so a batch is compared with its
own months only. A batch that is replayed after a restart sees the same earlier
partitions, keeps the same rows and overwrites its own partitions, so nothing
is lost or counted twice. The streaming checkpoint records which input files
each batch consumed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seglab.operators.merge import read_table
from seglab.session import reliable_checkpoint

EPOCH_COL = "epoch"
MONTH_COL = "stored_month"


def month_of(day: str) -> Column:
    """``yyyyMM`` of a text date with or without separators; ``other`` if it has none."""
    month = F.regexp_replace(F.substring(day, 1, 7), "-", "").substr(1, 6)
    return F.when(month.rlike("^[0-9]{6}$"), month).otherwise("other")


def append_new_keys(spark: SparkSession, batch: DataFrame, epoch_id: int, store: str, key: str, day: str) -> DataFrame:
    """Store rows of ``batch`` whose key no earlier batch stored; returns those rows with their month."""
    fresh = batch.dropDuplicates([key]).withColumn(MONTH_COL, month_of(day))
    prior = read_table(spark, store)
    if prior is not None:
        months = [r[0] for r in fresh.select(MONTH_COL).distinct().collect()]
        earlier = in_months(prior, months).where(F.col(EPOCH_COL) < epoch_id)
        fresh = fresh.join(earlier.select(key), key, "left_anti")
    fresh = reliable_checkpoint(fresh)
    (
        fresh.withColumn(EPOCH_COL, F.lit(epoch_id))
        .hint("rebalance", MONTH_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COL, EPOCH_COL)
        .parquet(store)
    )
    return fresh


def in_months(rows: DataFrame, months: Iterable[str]) -> DataFrame:
    """Rows of the given months; the scan skips all others."""
    return rows.where(F.col(MONTH_COL).cast("string").isin(list(months)))


def stored_rows(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """All rows of the store, with their month; an empty table with the columns of ``like`` if nothing was stored."""
    df = read_table(spark, store)
    if df is None:
        return spark.createDataFrame([], like.schema).withColumn(MONTH_COL, F.lit("other"))
    return df.drop(EPOCH_COL)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of arriving files.

    A single-file table is streamed as its folder filtered to that file name.
    The schema is taken from the files already present.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source yields, then stop."""
    query: StreamingQuery = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
