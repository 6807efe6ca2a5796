"""Ingest and merge jobs: typed tables, quarantines and keyed current-state tables.

Output locations default to a fresh folder under the session's shared
checkpoint location; pass explicit paths to maintain tables across runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab import DEFAULT_AS_OF
from seglab.operators.merge import merge_keyed, range_bucket, read_table, stored
from seglab.plans import ingest as ig
from seglab.plans import parent_features as pf
from seglab.plans import segmentation as sg
from seglab.plans.segment_jobs import parent_model
from seglab.session import reliable_checkpoint, work_dir
from seglab.sources.tables import Tables


def fresh_dir(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def delivery_batches(df: DataFrame, batches: int) -> list[DataFrame]:
    """Split a delivery into ``batches`` parts that together hold every row once."""
    if batches <= 1:
        return [df]
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(batches))
    return [df.where(part == i) for i in range(batches)]


def menu_log_ingest_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Validated, de-duplicated visits; invalid rows go to a quarantine with a reason."""
    out = output_root or fresh_dir(spark, "menu_log_ingest")
    clean, quarantine = ig.split_menu_log(Tables(spark, root)("menu_log"))
    clean.write.mode("overwrite").parquet(f"{out}/visits")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out}/visits").select(*ig.MENU_LOG_COLUMNS)


def reading_event_ingest_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Validated, de-duplicated reading events partitioned by day, with a quarantine."""
    out = output_root or fresh_dir(spark, "reading_event_ingest")
    clean, quarantine = ig.split_reading_events(Tables(spark, root)("reading_events"))
    # Rebalancing gives a large day several tasks and joins small days.
    clean.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(f"{out}/events")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out}/events").select(*ig.EVENT_COLUMNS)


def point_snapshot_load_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Store snapshots partitioned by month and report each month's dirt."""
    out = output_root or fresh_dir(spark, "point_snapshots")
    snapshots = Tables(spark, root)("point_snapshots").select("parent_id", "snapshot_month", "points")
    # The files keep the month as delivered; the folders carry a copy, as folder names can't tell empty text from null.
    (
        snapshots.withColumn("month", F.col("snapshot_month")).hint("rebalance", "month")
        .write.mode("overwrite").partitionBy("month").parquet(f"{out}/snapshots")
    )
    return ig.snapshot_month_stats(spark.read.schema(snapshots.schema).parquet(f"{out}/snapshots"))


def purchase_upsert_job(spark: SparkSession, root: str, target: str | None = None, batches: int = 1) -> DataFrame:
    """Merge the purchase deliveries into a table keyed by order number."""
    target = target or fresh_dir(spark, "purchases")
    deliveries = Tables(spark, root)("purchases").select(*ig.PURCHASE_COLUMNS)
    for batch in delivery_batches(deliveries, batches):
        merge_keyed(spark, target, batch, "order_no", ig.one_per_order, range_bucket("order_no"))
    return stored(spark, target).select(*ig.PURCHASE_COLUMNS)


def customer_current_merge_job(spark: SparkSession, root: str, target: str | None = None, batches: int = 1) -> DataFrame:
    """Merge customer record versions into a table of each customer's newest version."""
    target = target or fresh_dir(spark, "customers")
    versions = Tables(spark, root)("customer_records", ig.CUSTOMER_COLUMNS).select(*ig.CUSTOMER_COLUMNS)
    for batch in delivery_batches(versions, batches):
        merge_keyed(spark, target, batch, "customer_id", ig.newest_customer_version)
    return stored(spark, target).select(*ig.CUSTOMER_COLUMNS)


CURRENT_SEGMENT_RUNS = (date(2024, 6, 12), date(2024, 7, 12), DEFAULT_AS_OF)


def apply_segment_run(spark: SparkSession, target: str, run_date: date, assigned: DataFrame) -> None:
    """Merge one run's (parent_id, cluster_label) rows into the current-segment table.

    The table keeps one version per applied run date; a run date already
    applied is skipped, so replays change nothing.
    """
    versions = read_table(spark, target)
    if versions is not None:
        versions = versions.withColumn("run_date", F.col("run_date").cast("string"))
    applied = [] if versions is None else sorted(r["run_date"] for r in versions.select("run_date").distinct().collect())
    if run_date.isoformat() in applied:
        return
    if applied and run_date.isoformat() < applied[-1]:
        raise ValueError(f"run {run_date} is older than the last applied run {applied[-1]}")
    current = assigned.select("parent_id", F.col("cluster_label").alias("new_label"), F.lit(True).alias("present"))
    r = F.lit(run_date)
    if versions is None:
        merged = current.select("parent_id", F.col("new_label").alias("cluster_label"), r.alias("since"), r.alias("last_seen"))
    else:
        prev = versions.where(F.col("run_date") == applied[-1]).select("parent_id", "cluster_label", "since", "last_seen")
        joined = prev.join(current, "parent_id", "full_outer")
        present = F.coalesce(F.col("present"), F.lit(False))
        merged = joined.select(
            "parent_id",
            F.when(present, F.col("new_label")).otherwise(F.col("cluster_label")).alias("cluster_label"),
            F.when(present & (F.col("cluster_label") == F.col("new_label")), F.col("since"))
            .when(present, r)
            .otherwise(F.col("since"))
            .alias("since"),
            F.when(present, r).otherwise(F.col("last_seen")).alias("last_seen"),
        )
    merged = reliable_checkpoint(merged)
    (
        merged.withColumn("run_date", F.lit(run_date.isoformat()))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(target)
    )


def parent_segment_current_job(
    spark: SparkSession, root: str, run_dates: Sequence[date] = CURRENT_SEGMENT_RUNS, target: str | None = None
) -> DataFrame:
    """Each parent's current segment and since when it has held it, over successive runs."""
    target = target or fresh_dir(spark, "parent_segment_current")
    t = Tables(spark, root)
    _, model = parent_model(t)
    # Features for every run date from one scan of each input, computed once.
    features = pf.parent_features_backfill(
        t("purchases"), t("point_snapshots"), t("customer_records"), t("contracts"),
        t("menu_log"), t("menus"), t("materials"), t("memberships"), list(run_dates),
    )
    assigned = reliable_checkpoint(sg.assign(features, sg.PARENTS, model).select("run_date", "parent_id", "cluster", "cluster_label"))
    for run_date in sorted(run_dates):
        apply_segment_run(spark, target, run_date, assigned.where(F.col("run_date") == F.lit(run_date)))
    versions = spark.read.parquet(target).withColumn("run_date", F.col("run_date").cast("string"))
    latest = versions.agg(F.max("run_date")).first()[0]
    return versions.where(F.col("run_date") == latest).select("parent_id", "cluster_label", "since", "last_seen")
