"""Exact de-duplication of texts with a stateful stream.

Arriving documents are reduced to a digest, an id and a locator of their content (delivery and row). A streaming
aggregation keeps one state row per digest (the id that stays, where its text was first seen and the number of copies) in
RocksDB, on disk and without expiry, so a copy is recognised however late it arrives, also in a later delivery that names
the same folder. A digest seen twice is a hit; the full bytes of all hits are then compared, and texts that share a digest
without being equal are grouped by the text itself.

Texts that aren't repeated never leave the task that reads them: a bitmap of the repeated digests, bounded in size, goes to
every task. Of repeated ones each task hands on two per digest at most, so no group of copies meets in one place.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.llm.tables import ascii_lower, fresh_folder, staged

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise every state partition reserves some megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Bits in one bitmap of Spark's bitmap functions (4 kB), and the most bitmaps that go to every task.
BITMAP_BITS, MOST_BITMAPS = 32_768, 1 << 14


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _digest_state(arrivals: DataFrame, folder: str, files_per_batch: int | None) -> DataFrame:
    """Run new arrivals through the keyed state in ``folder``; return the last row of every digest among them."""
    spark = arrivals.sparkSession
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    reader = session.readStream.schema(arrivals.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(f"{folder}/arrivals").groupBy("digest").agg(
        # Of rows that repeat an id, that of the earliest delivery stays.
        F.max(F.struct("doc_id", (-F.col("delivery")).alias("age"), "row")).alias("keep"),
        F.min("delivery").alias("since"), F.count(F.lit(1)).alias("group_size"),
    )
    written: list[str] = []

    def write(batch: DataFrame, number: int) -> None:
        written.append(f"{folder}/updates/batch={number}")
        batch.write.mode("overwrite").parquet(written[-1])

    query = (
        state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not written:
        return spark.createDataFrame([], state.schema)
    rows = spark.read.schema(state.schema).parquet(*written)
    if len(written) == 1:
        return rows
    latest = rows.groupBy("digest").agg(F.max(F.struct("group_size", "keep", "since")).alias("last"))
    return latest.select("digest", "last.keep", "last.since", "last.group_size")


def rows_with_digests(rows: DataFrame, digests: DataFrame, most_bitmaps: int = MOST_BITMAPS) -> DataFrame:
    """The ``rows`` whose ``digest`` is among ``digests``, and a few others, without a shuffle of ``rows``.

    Each digest sets one bit of up to ``most_bitmaps`` bitmaps, 16 bits being there for each digest as long as that bound
    allows it. Beyond it more and more other rows pass; none that belongs is lost.
    """
    bitmaps = min(most_bitmaps, 16 * digests.count() // BITMAP_BITS + 1)
    slot = F.pmod(F.xxhash64("digest"), F.lit(bitmaps * BITMAP_BITS)) + 1
    marks = digests.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bitmap_number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )
    place = F.bitmap_bit_position(slot)
    octet = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("bitmap_number"))
        .where(F.getbit(octet, (place % 8).cast("int")) == 1).select(rows.columns)
    )


def exact_groups(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None, state_folder: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. The row with the
    largest ``doc_id`` stays; of rows that repeat this id exactly one is marked ``kept``. A null id never wins over
    another id. An empty table gives an empty result. Other columns of ``docs`` are ignored. ``digest`` maps the
    normalised text to a key; ``files_per_batch`` bounds a micro-batch of the stream.

    ``state_folder`` is a shared folder in which state and texts are kept for later deliveries: their rows are then matched
    with all rows given before under the same folder, one delivery at a time. Rows of a delivery whose call failed may
    already be counted when it is given again. Without a folder every call starts afresh and no text is stored.
    """
    spark = docs.sparkSession
    folder = state_folder.rstrip("/") if state_folder else fresh_folder(spark, "dedup")
    delivery = time.time_ns()
    text = ascii_lower(F.col("text"))
    rows = docs.select("doc_id", digest(text).alias("digest"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    (rows if state_folder else rows.drop("text")).write.option("compression", "zstd").parquet(f"{folder}/arrivals/delivery={delivery}")
    stored = spark.read.schema(rows.withColumn("delivery", F.lit(delivery)).schema).parquet(f"{folder}/arrivals")
    arrivals = stored.drop("text")
    groups = _digest_state(arrivals, folder, files_per_batch)
    arrivals = arrivals.where(F.col("delivery") == delivery)

    hits = groups.where("group_size > 1")
    # A hit is compared with the delivery in which its digest was first seen; those in between were compared then.
    compared = stored.where(F.col("delivery").isin(delivery, *(r["since"] for r in hits.select("since").distinct().collect())))
    differing = (
        rows_with_digests((compared if state_folder else rows).select("digest", "text"), hits.select("digest"))
        .groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest")
    )
    differing = staged(differing, "dedup-collisions")

    result = (
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        ((F.col("row") == F.col("keep.row")) & (F.col("delivery") == -F.col("keep.age"))).alias("kept"), "digest",
    )
    found = arrivals.join(groups, "digest", "left").select(*result)
    if differing.isEmpty():
        return found
    texts = stored if state_folder else rows.withColumn("delivery", F.lit(delivery))
    texts = staged(texts.join(differing, "digest", "left_semi"), "dedup-by-text")
    by_text = texts.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", (-F.col("delivery")).alias("age"), "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    split = texts.where(F.col("delivery") == delivery).join(by_text, ["digest", "text"]).select(*result)
    return found.join(differing, "digest", "left_anti").select(split.columns).unionByName(split)
