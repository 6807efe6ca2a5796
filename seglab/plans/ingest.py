"""Validating, de-duplicating and merging raw deliveries into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.functions.dates import parse_iso_date, parse_local_timestamp
from seglab.operators.latest import latest_per_key

MENU_LOG_COLUMNS = ("log_id", "user_seq", "menu_code", "menu_params", "visited_at", "loaded_at")
EVENT_COLUMNS = (
    "event_id", "member_code", "book_code", "event_day", "action", "media_format",
    "age", "age_range", "gender", "privilege_code", "loaded_at",
)
PURCHASE_COLUMNS = ("order_no", "parent_id", "purchase_ymd", "amount", "series_count", "channel")
CUSTOMER_COLUMNS = ("customer_id", "birth_ymd", "gender_code", "status_code", "updated_at")


def menu_log_reason(visits: DataFrame) -> Column:
    """Why a raw visit is invalid (first failing check), null when valid."""
    return (
        F.when(F.col("user_seq").isNull(), F.lit("null_user"))
        .when(F.col("menu_code").isNull() | (F.col("menu_code") == ""), F.lit("empty_menu"))
        .when(parse_local_timestamp("visited_at").isNull(), F.lit("bad_time"))
    )


def split_menu_log(menu_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean visits, one per log_id, visited_at typed; quarantined rows with reason)."""
    checked = menu_log.select(*MENU_LOG_COLUMNS).withColumn("reason", menu_log_reason(menu_log))
    clean = (
        checked.where(F.col("reason").isNull())
        .withColumn("visited_at", parse_local_timestamp("visited_at"))
        .drop("reason")
        .dropDuplicates(["log_id"])
    )
    return clean, checked.where(F.col("reason").isNotNull())


def split_reading_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, one per event_id, event_day as date; quarantined rows unchanged)."""
    raw = events.select(*EVENT_COLUMNS)
    day = parse_iso_date("event_day")
    clean = raw.where(day.isNotNull()).withColumn("event_day", parse_iso_date("event_day")).dropDuplicates(["event_id"])
    return clean, raw.where(day.isNull())


def snapshot_month_stats(snapshots: DataFrame) -> DataFrame:
    """Per month: delivered rows, parents, parents restated with several balances, null balances."""
    per_parent = snapshots.groupBy("snapshot_month", "parent_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("points").alias("values"),
        F.max(F.col("points").isNull().cast("int")).alias("has_null"),
        F.count_if(F.col("points").isNull()).alias("null_points"),
    )
    return per_parent.groupBy("snapshot_month").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("parents"),
        F.count_if(F.col("values") + F.col("has_null") >= 2).alias("restated"),
        F.sum("null_points").alias("null_points"),
    )


def one_per_order(rows: DataFrame) -> DataFrame:
    """Resolve purchase deliveries: copies of an order line agree, keep one."""
    return rows.dropDuplicates(["order_no"])


def newest_customer_version(rows: DataFrame) -> DataFrame:
    """Resolve customer versions: latest updated_at, then greatest birth, gender and status codes."""
    order = [F.col("updated_at"), F.col("birth_ymd"), F.col("gender_code"), F.col("status_code")]
    keep = ["birth_ymd", "gender_code", "status_code", "updated_at"]
    extra = [c for c in rows.columns if c not in ("customer_id", *keep)]
    return latest_per_key(rows, ["customer_id", *extra], order, keep) if extra else latest_per_key(rows, ["customer_id"], order, keep)
