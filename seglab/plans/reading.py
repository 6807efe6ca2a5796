"""Per-child reading features from reading-platform events.

The plan avoids the skew of shared accounts (one member may hold a large share
of all events): events are de-duplicated on their event number, enriched from
the fixed-size contents table, and reduced to one row per member and day before
they meet the members table. The member and child aggregates that follow work
on those reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab import codes
from seglab.functions.dates import as_date_lit, parse_iso_date
from seglab.functions.numbers import numeric_or_null
from seglab.plans.parent_features import months_before

PROFILE_ATTRIBUTES = ("age", "age_range", "gender", "privilege_code")
RATE_COLUMNS = ("ct_click", "ct_completed") + tuple(n for n, _ in codes.CONTENT_TYPE_COLUMNS) + tuple(n for n, _ in codes.SUBJECT_COLUMNS)
PROFILE_COLUMNS = ("child_id",) + PROFILE_ATTRIBUTES + ("ct_click", "ct_completed", "avg_book_idx") + RATE_COLUMNS[2:]


def qualifying_events(
    reading_events: DataFrame,
    as_of: date | None,
    window_months: int = codes.READING_WINDOW_MONTHS,
    fixed_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Distinct events with a counted action and media format on a valid day.

    With ``as_of`` the day must lie in [as_of − window, as_of]; without it any
    valid day counts. ``fixed_range`` further bounds the day text (inclusive).
    Adds ``day`` (date); copies of an event are dropped on ``event_id``.
    """
    ev = reading_events.where(
        F.col("action").isin(*codes.READING_ACTIONS) & F.col("media_format").isin(*codes.READING_MEDIA_FORMATS)
    )
    if as_of is not None:
        lo = months_before(as_of, window_months)
        ev = ev.where((F.col("event_day") >= lo.isoformat()) & (F.col("event_day") <= as_of.isoformat()))
    if fixed_range is not None:
        ev = ev.where(F.col("event_day").between(fixed_range[0], fixed_range[1]))
    ev = ev.withColumn("day", parse_iso_date("event_day")).where(F.col("day").isNotNull())
    if as_of is not None:
        ev = ev.where(F.col("day").between(as_date_lit(months_before(as_of, window_months)), as_date_lit(as_of)))
    return ev.dropDuplicates(["event_id"])


def _event_measures(events: DataFrame, contents: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    books = contents.select(
        "book_code", "content_type", "subject", numeric_or_null("book_idx").alias("book_level")
    )
    ev = events.join(books, "book_code", "left")
    cols: list[Column] = [
        *[F.col(c) for c in run_cols],
        F.col("member_code"),
        F.col("day"),
        F.col("age"),
        F.col("age_range"),
        F.col("gender"),
        F.col("privilege_code"),
        F.col("book_level"),
        F.col("action").isin(*codes.CLICK_ACTIONS).alias("ct_click"),
        F.col("action").isin(*codes.COMPLETION_ACTIONS).alias("ct_completed"),
    ]
    cols += [(F.col("content_type") == v).alias(n) for n, v in codes.CONTENT_TYPE_COLUMNS]
    cols += [(F.col("subject") == v).alias(n) for n, v in codes.SUBJECT_COLUMNS]
    return ev.select(*cols)


def _sums(rate_columns, counter) -> list[Column]:
    return [counter(c).alias(c) for c in rate_columns]


def child_day_totals(events: DataFrame, contents: DataFrame, members: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (child_id, day): event count, flag counts, book-level sums, attributes.

    Unknown members and members without a child pool into child_id null.
    ``run_cols`` are extra grouping columns (a run date in back-fills).
    """
    measures = _event_measures(events, contents, run_cols)
    per_member_day = measures.groupBy(*run_cols, "member_code", "day").agg(
        F.count(F.lit(1)).alias("events"),
        *_sums(RATE_COLUMNS, F.count_if),
        F.sum("book_level").alias("level_sum"),
        F.count("book_level").alias("level_n"),
        *[F.max(a).alias(a) for a in PROFILE_ATTRIBUTES],
    )
    children = members.select("member_code", "child_id")
    joined = per_member_day.join(children, "member_code", "left")
    return joined.groupBy(*run_cols, "child_id", "day").agg(
        F.sum("events").alias("events"),
        *_sums(RATE_COLUMNS, F.sum),
        F.sum("level_sum").alias("level_sum"),
        F.sum("level_n").alias("level_n"),
        *[F.max(a).alias(a) for a in PROFILE_ATTRIBUTES],
    )


def profile_from_days(days: DataFrame, fractional: bool = False, run_cols: Sequence[str] = ()) -> DataFrame:
    """Reading profile per child from its (child, day) totals.

    Rates are counts per distinct active day, truncated to integers unless
    ``fractional``.
    """
    per_child = days.groupBy(*run_cols, "child_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        *_sums(RATE_COLUMNS, F.sum),
        F.sum("level_sum").alias("level_sum"),
        F.sum("level_n").alias("level_n"),
        *[F.max(a).alias(a) for a in PROFILE_ATTRIBUTES],
    )

    def rate(c: str) -> Column:
        if fractional:
            return (F.col(c) / F.col("active_days")).alias(c)
        return F.expr(f"`{c}` div active_days").alias(c)

    return per_child.select(
        *run_cols,
        "child_id",
        F.col("age").cast("int").alias("age"),
        "age_range",
        "gender",
        "privilege_code",
        rate("ct_click"),
        rate("ct_completed"),
        (F.col("level_sum") / F.col("level_n")).alias("avg_book_idx"),
        *[rate(c) for c in RATE_COLUMNS[2:]],
    )


def reading_profile(
    reading_events: DataFrame,
    contents: DataFrame,
    members: DataFrame,
    as_of: date,
    fractional: bool = False,
    fixed_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Per-child reading behaviour over the five months up to ``as_of``."""
    events = qualifying_events(reading_events, as_of, fixed_range=fixed_range)
    return profile_from_days(child_day_totals(events, contents, members), fractional=fractional)


def child_daily_activity(reading_events: DataFrame, members: DataFrame, as_of: date) -> DataFrame:
    """Qualifying events, clicks and completions per child and day."""
    ev = qualifying_events(reading_events, as_of).select(
        "member_code",
        "day",
        F.col("action").isin(*codes.CLICK_ACTIONS).alias("click"),
        F.col("action").isin(*codes.COMPLETION_ACTIONS).alias("completion"),
    )
    per_member_day = ev.groupBy("member_code", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("click").alias("clicks"), F.count_if("completion").alias("completions")
    )
    joined = per_member_day.join(members.select("member_code", "child_id"), "member_code", "left")
    return joined.groupBy("child_id", F.col("day").alias("event_day")).agg(
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"), F.sum("completions").alias("completions")
    )


def reading_event_enrichment(reading_events: DataFrame, members: DataFrame, contents: DataFrame) -> DataFrame:
    """Every distinct event with its child and content attributes, unknowns kept."""
    ev = reading_events.select("event_id", "member_code", "book_code", "event_day", "action").dropDuplicates(["event_id"])
    books = contents.select("book_code", "content_type", "subject", numeric_or_null("book_idx").alias("book_level"))
    ev = ev.join(members.select("member_code", "child_id"), "member_code", "left").join(books, "book_code", "left")
    return ev.select("event_id", "member_code", "child_id", "event_day", "action", "content_type", "subject", "book_level")


def reading_profile_backfill(
    reading_events: DataFrame,
    contents: DataFrame,
    members: DataFrame,
    run_dates: Sequence[date],
    window_months: int = codes.READING_WINDOW_MONTHS,
) -> DataFrame:
    """Reading profiles as of each run date, from one scan of the events.

    Events are first reduced to one row per child and day. These rows are
    repeated for every run date whose trailing window holds their day (at most
    ``window_months`` + 1 monthly dates) and aggregate with the run date as a key.
    A child's rows are brought together before that, so only the rows per day are shuffled, not their repeats.
    """
    lo, hi = min(run_dates), max(run_dates)
    events = qualifying_events(reading_events, hi, window_months=window_months + months_between_dates(lo, hi))
    dates = F.array(*[F.lit(r) for r in sorted(run_dates)])
    holding = F.filter(dates, lambda r: (F.col("day") >= F.add_months(r, -window_months)) & (F.col("day") <= r))
    days = child_day_totals(events, contents, members).repartition("child_id").withColumn("run_date", F.explode(holding))
    return profile_from_days(days, run_cols=["run_date"])


def months_between_dates(lo: date, hi: date) -> int:
    """Whole calendar months from ``lo`` to ``hi`` (rounded up)."""
    return (hi.year - lo.year) * 12 + (hi.month - lo.month) + (1 if hi.day < lo.day else 0)
