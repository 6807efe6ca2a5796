"""Jobs on customers' behaviour over time, over a folder of input tables."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab import DEFAULT_AS_OF
from seglab.operators.silhouette import segment_silhouettes
from seglab.operators.similar_sets import similar_sets
from seglab.plans import active_children as ac
from seglab.plans import histories as hs
from seglab.plans import journeys as jn
from seglab.plans import parent_features as pf
from seglab.plans import searches as se
from seglab.plans import segmentation as sg
from seglab.plans import suggestions as su
from seglab.plans.reading import qualifying_events
from seglab.plans.segment_jobs import child_assignments, child_model, parent_assignments, parent_model
from seglab.session import reliable_checkpoint, work_dir
from seglab.sources.tables import Tables


def customer_state_history_job(spark: SparkSession, root: str, last: date = DEFAULT_AS_OF, runs: int = 36) -> DataFrame:
    """Age, codes and points of every customer as known at each of the last monthly run dates."""
    t = Tables(spark, root)
    records = t("customer_records", ("customer_id", "birth_ymd", "gender_code", "status_code", "updated_at"))
    return hs.customer_states(records, t("point_snapshots"), pf.monthly_run_dates(last, runs))


def purchase_window_history_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Every parent's trailing purchases and spend on any past day."""
    return hs.purchase_windows(Tables(spark, root)("purchases"), as_of, months)


def next_purchase_curve_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each segment's parents still waiting to buy again, by days since a purchase."""
    t = Tables(spark, root)
    _, model = parent_model(t)
    return hs.next_purchase_curve(parent_assignments(t, as_of, model), t("purchases"), as_of)


def _parent_visits(t: Tables, as_of: date) -> DataFrame:
    return jn.parent_visits(t("menu_log"), t("menus"), t("materials"), t("memberships"), as_of)


def app_sessions_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions of every parent in the app."""
    return jn.app_sessions(_parent_visits(Tables(spark, root), as_of), gap)


def product_view_chances_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """The chance that a visit to a menu leads to a product view."""
    return jn.product_view_chances(jn.menu_changes(_parent_visits(Tables(spark, root), as_of), gap))


def search_terms_by_segment_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What the parents of each segment search for, different spellings of a term counted together."""
    t = Tables(spark, root)
    _, model = parent_model(t)
    searches = se.parent_searches(t("menu_log"), t("menus"), t("memberships"), as_of)
    return se.search_terms_by_segment(searches, parent_assignments(t, as_of, model))


def segment_silhouette_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How well separated the segments of today's parents and children are."""
    t = Tables(spark, root)
    _, p_model = parent_model(t)
    _, c_model = child_model(t)
    children = child_assignments(t, as_of, c_model).where("child_id is not null and cluster is not null")
    parts = []
    for population, assigned in ((sg.PARENTS, parent_assignments(t, as_of, p_model)), (sg.CHILDREN, children)):
        members = reliable_checkpoint(assigned.select("cluster_label", *population.assign_features))
        parts.append(segment_silhouettes(members, population.assign_features).select(F.lit(population.name).alias("population"), "*"))
    return parts[0].unionByName(parts[1])


def active_children_any_period_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Children active in the week, month and year up to any day; ``store`` keeps the daily summaries for later events."""
    t = Tables(spark, root)
    store = store or work_dir(spark, "daily-children", uuid.uuid4().hex)
    ac.renew_daily_summaries(t("reading_events"), t("members"), store)
    return ac.active_children(spark, store)


def child_book_suggestions_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """For every child, the ``n`` books that most children of its segment read and it never opened."""
    t = Tables(spark, root)
    _, model = child_model(t)
    children = child_assignments(t, as_of, model).where("child_id is not null and cluster is not null")
    children = reliable_checkpoint(children.select("child_id", "cluster_label"))
    members = t("members").where("child_id is not null").select("member_code", "child_id")
    # Shared accounts open the same books again and again: one row per account and book meets the members.
    by_child = lambda events: events.select("member_code", "book_code").distinct().join(members, "member_code").select("child_id", "book_code")
    books = reliable_checkpoint(su.segment_books(children, by_child(qualifying_events(t("reading_events"), as_of)), t("contents")))
    # The few members learn their segment first; then the many books opened needn't be gathered by child for it.
    segments = members.join(children, "child_id")
    opened = t("reading_events").select("member_code", "book_code").distinct().join(segments, "member_code").drop("member_code")
    return su.book_suggestions(children, opened, books, n)


def books_read_together_job(spark: SparkSession, root: str, min_share: float = 0.1, min_common: int = 3) -> DataFrame:
    """All pairs of books that largely the same children read."""
    t = Tables(spark, root)
    events = qualifying_events(t("reading_events"), None).select("member_code", "book_code").distinct()
    readers = events.join(t("members").where("child_id is not null").select("member_code", "child_id"), "member_code")
    pairs = similar_sets(readers.select(F.col("book_code").alias("set_id"), F.col("child_id").alias("member")).distinct(), min_share, min_common)
    titles = t("contents", ("book_code", "book_title"))
    for side in ("a", "b"):
        pairs = pairs.join(titles.select(F.col("book_code").alias(f"set_{side}"), F.col("book_title").alias(f"title_{side}")), f"set_{side}", "left")
    return pairs.select(
        F.col("set_a").alias("book_a"), F.col("set_b").alias("book_b"), "title_a", "title_b", F.col("size_a").alias("readers_a"),
        F.col("size_b").alias("readers_b"), "common", (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("share"),
    )
