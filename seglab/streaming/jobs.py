"""Streaming jobs: features kept current from arriving visits, events and purchases.

Each job reads its table as a Parquet file stream and stores every key once in
an idempotent store, whatever the run date. Windows and look-ups apply only when
the result is made from the store, so a later run date or a newly named menu
finds all rows. The result equals the batch job over the same rows; a restart
with the same state folder resumes from the streaming checkpoint.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab import DEFAULT_AS_OF
from seglab.plans import parent_features as pf
from seglab.plans import reading as rd
from seglab.plans import reports as rp
from seglab.operators.merge import read_table
from seglab.plans.ingest import PURCHASE_COLUMNS
from seglab.session import work_dir
from seglab.sources.sinks import write_dated
from seglab.sources.tables import Tables
from seglab.streaming.store import MONTH_COL, append_new_keys, file_stream, in_months, run_available, stored_rows


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or work_dir(spark, "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def reading_profile_stream_job(
    spark: SparkSession,
    root: str,
    as_of: date = DEFAULT_AS_OF,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Child reading profile kept current from the reading-event stream."""
    t = Tables(spark, root)
    contents, members = t("contents"), t("members")
    source = source or t.path("reading_events")
    state = _state_dir(spark, "reading_profile", state_dir)
    store = f"{state}/events"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_new_keys(spark, rd.qualifying_events(batch, None).drop("day"), epoch_id, store, "event_id", "event_day")

    run_available(file_stream(spark, source, max_files_per_trigger), handle, f"{state}/checkpoint")
    events = stored_rows(spark, store, t("reading_events"))
    write_dated(rd.reading_profile(events, contents, members, as_of), f"{state}/profile", as_of, fmt="parquet")
    return spark.read.parquet(f"{state}/profile/run_date={as_of.isoformat()}")


def app_activity_stream_job(
    spark: SparkSession,
    root: str,
    as_of: date = DEFAULT_AS_OF,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-parent app activity kept current from the stream of app visits."""
    t = Tables(spark, root)
    menus, materials, memberships = t("menus"), t("materials"), t("memberships")
    source = source or t.path("menu_log")
    state = _state_dir(spark, "app_activity", state_dir)
    store = f"{state}/visits"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_new_keys(spark, batch, epoch_id, store, "log_id", "visited_at")

    run_available(file_stream(spark, source, max_files_per_trigger), handle, f"{state}/checkpoint")
    visits = stored_rows(spark, store, t("menu_log"))
    write_dated(pf.app_activity(visits, menus, materials, memberships, as_of), f"{state}/activity", as_of, fmt="parquet")
    return spark.read.parquet(f"{state}/activity/run_date={as_of.isoformat()}")


def daily_active_children_stream_job(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Qualifying events and distinct known children per day from the event stream.

    Only the months a batch touches are recomputed, from the stored events of
    those months, and replaced as partitions of the result; a late event,
    however late, therefore updates its own day.
    """
    t = Tables(spark, root)
    members = t("members")
    source = source or t.path("reading_events")
    state = _state_dir(spark, "daily_active", state_dir)
    store, daily = f"{state}/events", f"{state}/daily"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        candidates = rd.qualifying_events(batch, None).drop("day")
        fresh = append_new_keys(spark, candidates, epoch_id, store, "event_id", "event_day")
        touched = [r[0] for r in fresh.select(MONTH_COL).distinct().collect()]
        if not touched:
            return
        events = in_months(stored_rows(spark, store, candidates), touched)
        counts = rp.daily_active_children(rd.qualifying_events(events, None), members)
        (
            counts.withColumn("month", F.date_format("event_day", "yyyy-MM"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(daily)
        )

    run_available(file_stream(spark, source, max_files_per_trigger), handle, f"{state}/checkpoint")
    result = read_table(spark, daily)
    if result is None:
        return spark.createDataFrame([], "event_day date, events bigint, children bigint")
    return result.select("event_day", "events", "children")


def purchase_dedup_stream_job(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A clean purchase table appended from the purchase stream, one row per order line."""
    t = Tables(spark, root)
    t("purchases")
    source = source or t.path("purchases")
    state = _state_dir(spark, "purchases", state_dir)
    store = f"{state}/purchases"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        append_new_keys(spark, batch.select(*PURCHASE_COLUMNS), epoch_id, store, "order_no", "purchase_ymd")

    run_available(file_stream(spark, source, max_files_per_trigger), handle, f"{state}/checkpoint")
    return stored_rows(spark, store, t("purchases")).select(*PURCHASE_COLUMNS)
