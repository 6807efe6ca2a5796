"""What was known about customers at past dates, and how their purchases add up on any day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seglab.functions.dates import as_date_lit, elapsed_years, parse_birth_date, parse_compact_date


def _valid_runs(rows: DataFrame, key: str, n_runs: int) -> DataFrame:
    """Adds ``until``, the first run at which a later row of the key takes over; there is one row per key and ``since``."""
    later = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return rows.withColumn("until", F.coalesce(later, F.lit(n_runs)))


def customer_states(customer_records: DataFrame, snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Each customer's age, codes and points as known at 00:00 of each run date.

    The newest version known by then counts (those without a time are known always and rank last; ties go to the greatest age
    at the run date, then the greatest codes), and the newest balance of an earlier month. Each version and balance is given
    the run dates at which it is the newest. For that, a customer's rows are first reduced to one for each run date, so the
    work grows with the rows and the results, not with their product. Versions meet balances while each still stands for all
    its run dates; they are spread over these last, so the many rows of the result are neither shuffled nor sorted.
    """
    runs = sorted(run_dates)
    n = len(runs)
    known = F.col("updated_at").cast("timestamp_ntz")
    dates = F.array(*[F.lit(r) for r in runs])
    months = F.array(*[F.lit(f"{r:%Y%m}") for r in runs])

    versions = customer_records.select(
        "customer_id", known.alias("updated_at"), parse_birth_date("birth_ymd").alias("birth"), "gender_code", "status_code",
        F.when(known.isNull(), 0).otherwise(F.size(F.filter(dates, lambda r: r.cast("timestamp_ntz") < known))).alias("since"),
    ).where(F.col("since") < n).distinct()
    newest = _valid_runs(versions.groupBy("customer_id", "since").agg(F.max("updated_at").alias("newest")), "customer_id", n)

    month = F.col("snapshot_month")
    balances = snapshots.select(
        F.col("parent_id").alias("customer_id"), F.struct(month.isNull().alias("undated"), month.alias("month"), "points").alias("balance"),
        F.when(month.isNull(), 0).otherwise(F.size(F.filter(months, lambda r: r <= month))).alias("since"),
    ).where(F.col("since") < n)
    so_far = Window.partitionBy("customer_id").orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    balances = balances.groupBy("customer_id", "since").agg(F.max("balance").alias("balance")).withColumn("balance", F.max("balance").over(so_far))
    points = _valid_runs(balances, "customer_id", n).groupBy("customer_id").agg(
        F.collect_list(F.struct("since", "until", F.col("balance.points").alias("points"))).alias("points")
    )
    meanwhile = F.filter("points", lambda p: (p["since"] < F.col("until")) & (p["until"] > F.col("since")))
    newest = newest.join(points, "customer_id", "left").withColumn("points", meanwhile)
    tied = versions.join(newest, ["customer_id", "since"]).where(F.col("updated_at").eqNullSafe(F.col("newest")))
    states = tied.groupBy("customer_id", "since").agg(
        F.collect_list(F.struct("birth", "gender_code", "status_code")).alias("tied"),
        *[F.first(c).alias(c) for c in ("until", "updated_at", "points")],
    )
    at_runs = states.withColumn("run", F.explode(F.sequence(F.col("since"), F.col("until") - 1))).withColumn("run_date", F.element_at(dates, F.col("run") + 1))
    age = lambda birth: elapsed_years(birth, F.col("run_date")).cast("bigint")
    best = F.array_max(F.transform("tied", lambda v: F.struct(age(v["birth"]).alias("age"), v["gender_code"].alias("gender_code"), v["status_code"].alias("status_code"))))
    balance = F.filter("points", lambda p: (p["since"] <= F.col("run")) & (p["until"] > F.col("run")))
    return at_runs.withColumn("best", best).select(
        "run_date", "customer_id", "best.age", "best.gender_code", "best.status_code", "updated_at", F.get(balance, F.lit(0))["points"].alias("remain_point")
    )


def first_day_without(day: Column, months: int) -> Column:
    """The first day whose date ``months`` earlier (clamped to the month's end) lies after ``day``."""
    after = F.date_add(day, 1)
    candidate = F.add_months(after, months)
    return F.when(F.add_months(candidate, -months) >= after, candidate).otherwise(F.date_add(candidate, 1))


def purchase_windows(purchases: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Purchases, spend and purchase days in the ``months`` up to each day, as runs of days on which all three stay the same.

    Each purchase day adds its sums once and takes them back on the day it leaves the window; running totals of these changes
    give every day's window without reading a purchase twice. Repeated order lines count once, null amounts as nothing.
    """
    day = parse_compact_date("purchase_ymd")
    lines = purchases.select("order_no", "parent_id", "amount", day.alias("day")).where(
        F.col("parent_id").isNotNull() & (F.col("day") <= as_date_lit(as_of))
    ).dropDuplicates(["order_no"])
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")
    days = lines.groupBy("parent_id", "day").agg(F.count(F.lit(1)).alias("purchases"), amount.alias("amount"), F.lit(1).alias("purchase_days"))
    changes = F.explode(F.array(
        F.struct(F.col("day").alias("at"), F.lit(1).alias("sign")), F.struct(first_day_without(F.col("day"), months).alias("at"), F.lit(-1).alias("sign"))
    ))
    totals = ("purchases", "amount", "purchase_days")
    changed = days.withColumn("change", changes).groupBy("parent_id", F.col("change.at").alias("first_day")).agg(
        *[F.sum(F.when(F.col("change.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in totals]
    ).where(F.col("first_day") <= as_date_lit(as_of))
    in_order = Window.partitionBy("parent_id").orderBy("first_day")
    running = changed.select("parent_id", "first_day", *[F.sum(c).over(in_order).alias(c) for c in totals])
    state = F.struct(*totals)
    fresh = running.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where(~F.col("same"))
    last = F.coalesce(F.date_sub(F.lead("first_day").over(in_order), 1), as_date_lit(as_of))
    return fresh.select("parent_id", "first_day", last.alias("last_day"), "purchases", F.col("amount").cast("decimal(28,2)").alias("amount"), "purchase_days")


def next_purchase_curve(segments: DataFrame, purchases: DataFrame, as_of: date, months: int = 24) -> DataFrame:
    """How long the parents of each segment take to buy again, counting those who have not yet done so (Kaplan-Meier).

    Every purchase day of the last ``months`` opens a wait, which the parent's next purchase day ends; the last is still open.
    Waits are counted by segment and length first, so that the running totals have at most one row for each day of the window.
    """
    end = as_date_lit(as_of)
    day = parse_compact_date("purchase_ymd")
    days = purchases.select("parent_id", day.alias("day")).where(F.col("day").between(F.add_months(end, -months), end)).distinct()
    days = days.join(segments.select("parent_id", "cluster_label"), "parent_id")
    following = F.lead("day").over(Window.partitionBy("parent_id").orderBy("day"))
    waits = days.select("cluster_label", F.datediff(F.coalesce(following, end), "day").alias("days"), following.isNotNull().alias("ended"))
    lengths = waits.groupBy("cluster_label", "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("bought"))
    as_long = Window.partitionBy("cluster_label").orderBy(F.desc("days"))
    shorter = Window.partitionBy("cluster_label").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(as_long)).where("bought > 0")
    still = F.product(1 - F.col("bought") / F.col("at_risk")).over(shorter)
    return at_risk.select("cluster_label", "days", "at_risk", "bought", still.alias("still_waiting"))
