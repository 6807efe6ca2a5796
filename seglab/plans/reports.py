"""Descriptive reports over features and segment assignments.

Reports reduce large inputs per key before joining them to assignments (one
row per customer), so shared accounts and the pooled unknown-child group are
combined map-side rather than shuffled whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seglab.functions.dates import parse_iso_date, parse_local_timestamp


def parent_segment_profile(assigned: DataFrame) -> DataFrame:
    """Size, share and mean spend, points, age and app use of each parent segment."""
    per = assigned.groupBy("cluster", "cluster_label").agg(
        F.count(F.lit(1)).alias("parents"),
        F.avg(F.col("total_purchase_amount").cast("double")).alias("mean_total_purchase_amount"),
        F.avg(F.col("remain_point").cast("double")).alias("mean_remain_point"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.avg(F.col("months_since_last_visit").cast("double")).alias("mean_months_since_last_visit"),
        F.avg(F.col("lounge_home_visit_count").cast("double")).alias("mean_lounge_home_visit_count"),
    ).where(F.col("cluster").isNotNull())
    # One row per segment: the unpartitioned window only spans those rows.
    share = F.col("parents") / F.sum("parents").over(Window.partitionBy())
    return per.select(
        "cluster", "cluster_label", "parents", share.alias("share"),
        "mean_total_purchase_amount", "mean_remain_point", "mean_age", "mean_months_since_last_visit", "mean_lounge_home_visit_count",
    )


def child_segment_profile(assigned: DataFrame) -> DataFrame:
    """Size and mean reading rates and book level of each child segment (and the unassigned)."""
    return assigned.groupBy("cluster", "cluster_label").agg(
        F.count(F.lit(1)).alias("children"),
        F.avg(F.col("ct_click").cast("double")).alias("mean_ct_click"),
        F.avg(F.col("ct_completed").cast("double")).alias("mean_ct_completed"),
        F.avg("avg_book_idx").alias("mean_avg_book_idx"),
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Parents per (earlier label, later label), a missing side giving a null label."""
    b = before.select("parent_id", F.col("cluster_label").alias("from_label"))
    a = after.select("parent_id", F.col("cluster_label").alias("to_label"))
    moved = b.join(a, "parent_id", "full_outer")
    return moved.groupBy("from_label", "to_label").agg(F.count_distinct("parent_id").alias("parents"))


def migration_from_runs(assigned: DataFrame, before, after) -> DataFrame:
    """Parents per (earlier label, later label) from one table of both runs' assignments."""
    per_parent = assigned.groupBy("parent_id").agg(
        F.max(F.when(F.col("run_date") == F.lit(before), F.col("cluster_label"))).alias("from_label"),
        F.max(F.when(F.col("run_date") == F.lit(after), F.col("cluster_label"))).alias("to_label"),
    )
    return per_parent.groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("parents"))


def household_pairs(eligible: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Counting (parent, child) pairs per (parent label, child label)."""
    pairs = eligible.select("parent_id", "child_id").distinct()
    p = parents.select("parent_id", F.col("cluster_label").alias("parent_label"))
    c = children.where(F.col("cluster").isNotNull() & F.col("child_id").isNotNull()).select(
        "child_id", F.col("cluster_label").alias("child_label")
    )
    joined = pairs.join(p, "parent_id").join(c, "child_id")
    return joined.groupBy("parent_label", "child_label").agg(F.count(F.lit(1)).alias("pairs"))


def centroid_drift(centroids: DataFrame, assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per centroid and feature: the centroid value against the mean of its assigned rows."""
    means = assigned.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("assigned"), *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features]
    )
    wide = centroids.select("cluster", *features).join(means, "cluster", "left")
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("centroid"), F.col(f"m_{f}").alias("assigned_mean")) for f in features])
    )
    long = wide.select("cluster", F.coalesce("assigned", F.lit(0)).alias("assigned"), stack.alias("s"))
    return long.select(
        "cluster",
        F.col("s.feature").alias("feature"),
        F.col("s.centroid").alias("centroid"),
        F.col("s.assigned_mean").alias("assigned_mean"),
        F.col("assigned").cast("bigint").alias("assigned"),
        (F.col("s.assigned_mean") - F.col("s.centroid")).alias("gap"),
    )


def subject_mix(events: DataFrame, contents: DataFrame, members: DataFrame, children: DataFrame) -> DataFrame:
    """Share of each child segment's qualifying events per subject as stored."""
    subjects = contents.select("book_code", "subject")
    per_member = events.join(subjects, "book_code", "left").groupBy("member_code", "subject").agg(F.count(F.lit(1)).alias("events"))
    per_child = per_member.join(members.select("member_code", "child_id"), "member_code", "left").groupBy("child_id", "subject").agg(
        F.sum("events").alias("events")
    )
    labels = children.select(F.col("child_id").alias("c_id"), "cluster_label")
    labelled = per_child.join(labels, per_child["child_id"].eqNullSafe(labels["c_id"]), "left")
    mix = labelled.groupBy("cluster_label", "subject").agg(F.sum("events").alias("events"))
    share = F.col("events") / F.sum("events").over(Window.partitionBy("cluster_label"))
    return mix.select("cluster_label", "subject", "events", share.alias("share"))


def top_books(events: DataFrame, members: DataFrame, contents: DataFrame, children: DataFrame, top: int = 10) -> DataFrame:
    """The books read by the most distinct assigned children of each segment."""
    readers = events.select("member_code", "book_code").distinct().join(members.select("member_code", "child_id"), "member_code")
    readers = readers.where(F.col("child_id").isNotNull()).select("child_id", "book_code").distinct()
    labels = children.where(F.col("cluster").isNotNull() & F.col("child_id").isNotNull()).select("child_id", "cluster_label")
    per_book = readers.join(labels, "child_id").groupBy("cluster_label", "book_code").agg(F.count(F.lit(1)).alias("children"))
    rank = F.row_number().over(Window.partitionBy("cluster_label").orderBy(F.desc("children"), F.asc("book_code")))
    ranked = per_book.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    titles = contents.select("book_code", "book_title")
    return ranked.join(titles, "book_code", "left").select("cluster_label", "rank", "book_code", "children", "book_title")


def daily_active_children(events: DataFrame, members: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per qualifying day: events and distinct known children (exact or estimated)."""
    per_member_day = events.groupBy("member_code", "day").agg(F.count(F.lit(1)).alias("events"))
    joined = per_member_day.join(members.select("member_code", "child_id"), "member_code", "left")
    if approximate:
        return joined.groupBy(F.col("day").alias("event_day")).agg(F.approx_count_distinct("child_id", rsd).alias("children"))
    return joined.groupBy(F.col("day").alias("event_day")).agg(
        F.sum("events").alias("events"), F.count_distinct("child_id").alias("children")
    )


def feature_quantiles(features: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column in one pass (rank error about n / accuracy)."""
    probs = list(probabilities)
    q = features.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("values")) for c in columns]))
    long = q.select(stack.alias("s"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("s.values").alias("value"))
    return long.select(F.col("s.feature").alias("feature"), F.explode(pairs).alias("z")).select(
        "feature", F.col("z.p").alias("p"), F.col("z.value").alias("value")
    )


def late_arrivals(reading_events: DataFrame, menu_log: DataFrame) -> DataFrame:
    """Per source and day: rows, late rows and the largest delay in whole days."""
    def summary(df: DataFrame, key: str, day: F.Column, source: str) -> DataFrame:
        rows = df.select(key, day.alias("day"), "loaded_at").where(F.col("day").isNotNull()).dropDuplicates([key])
        delay = F.datediff(F.to_date("loaded_at"), F.col("day"))
        return rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(delay >= 1).alias("late"), F.max(delay).cast("int").alias("max_delay_days")
        ).select(F.lit(source).alias("source"), "day", "rows", "late", "max_delay_days")

    events = summary(reading_events, "event_id", parse_iso_date("event_day"), "reading_events")
    visits = summary(menu_log, "log_id", F.to_date(parse_local_timestamp("visited_at")), "menu_log")
    return events.unionByName(visits)


def segment_stability(assigned: DataFrame, run_dates: Sequence) -> DataFrame:
    """How many customers keep their segment from one run to the next.

    ``assigned`` has ``run_date, population, customer_id, cluster_label``. One row per run but the first, population and
    label held in the run before it.
    """
    order = {d: i for i, d in enumerate(sorted(run_dates))}
    number = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("run_date")]
    rows = assigned.where("customer_id IS NOT NULL AND cluster_label IS NOT NULL").withColumn("run", number)
    later = rows.select("population", "customer_id", "run", F.col("cluster_label").alias("label_now"))
    earlier = rows.where(F.col("run") < len(order) - 1).withColumn("run", F.col("run") + 1).drop("run_date")
    dates = F.array(*[F.lit(d) for d in order])
    return (
        earlier.join(later, ["population", "customer_id", "run"], "left").groupBy("run", "population", "cluster_label").agg(
            F.count(F.lit(1)).alias("members"), F.count_if(F.col("label_now") == F.col("cluster_label")).alias("kept"),
            F.count_if(F.col("label_now") != F.col("cluster_label")).alias("moved"), F.count_if(F.col("label_now").isNull()).alias("gone"),
        )
        .select(dates[F.col("run")].alias("run_date"), "population", "cluster_label", "members", "kept", "moved", "gone",
                (F.col("kept") / F.col("members")).alias("kept_share"))
    )


def purchase_outcomes(assigned: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """Per segment, its parents and what they bought afterwards; ``later_purchases`` has one row per order line."""
    bought = later_purchases.groupBy("parent_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    return assigned.select("parent_id", "cluster_label").join(bought, "parent_id", "left").groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("parents"), F.count("lines").alias("buyers"), (F.count("lines") / F.count(F.lit(1))).alias("buyer_share"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("order_lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
