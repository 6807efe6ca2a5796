"""Report and back-fill jobs over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab import DEFAULT_AS_OF, codes
from seglab.functions.dates import parse_compact_date
from seglab.operators.distribution_gap import distribution_gaps
from seglab.plans import parent_features as pf
from seglab.plans import reading as rd
from seglab.plans import reports as rp
from seglab.plans import segmentation as sg
from seglab.plans import tracing as tr
from seglab.plans.feature_jobs import parent_features_of, reading_profile_of
from seglab.plans.segment_jobs import child_assignments, child_model, layout, parent_assignments, parent_model
from seglab.session import reliable_checkpoint
from seglab.sources.sinks import read_dated, write_dated
from seglab.sources.tables import Tables


def parent_segment_profile_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Size and average spend, points, age and app use of each parent segment."""
    t = Tables(spark, root)
    _, model = parent_model(t)
    return rp.parent_segment_profile(parent_assignments(t, as_of, model))


def child_segment_profile_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Size and average reading rates and book level of each child segment."""
    t = Tables(spark, root)
    _, model = child_model(t)
    return rp.child_segment_profile(child_assignments(t, as_of, model))


def segment_migration_job(spark: SparkSession, root: str, before: date = date(2024, 2, 12), after: date = DEFAULT_AS_OF) -> DataFrame:
    """How parents move between segments from one run date to a later one.

    Both dates' features come from one scan of each input; each parent's two
    labels are then gathered by an aggregate, a parent missing on one date
    taking a null label there.
    """
    t = Tables(spark, root)
    _, model = parent_model(t)
    both = pf.parent_features_backfill(
        t("purchases"), t("point_snapshots"), t("customer_records"), t("contracts"),
        t("menu_log"), t("menus"), t("materials"), t("memberships"), [before, after],
    )
    return rp.migration_from_runs(sg.assign(both, sg.PARENTS, model), before, after)


def household_segment_pairs_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parent segments against their children's segments through eligible contracts."""
    t = Tables(spark, root)
    _, p_model = parent_model(t)
    _, c_model = child_model(t)
    eligible = pf.eligible_contracts(t("contracts"))
    return rp.household_pairs(eligible, parent_assignments(t, as_of, p_model), child_assignments(t, as_of, c_model))


def centroid_drift_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each parent centroid against the mean of the parents now assigned to it."""
    t = Tables(spark, root)
    cents, model = parent_model(t)
    return rp.centroid_drift(cents, parent_assignments(t, as_of, model), sg.PARENTS.assign_features)


def labelled_feature_drift_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How far each feature of today's customers has moved from the labelled profiles."""
    t = Tables(spark, root)
    children = reading_profile_of(t, as_of).where("child_id IS NOT NULL")
    parts = []
    for population, current in ((sg.PARENTS, parent_features_of(t, as_of)), (sg.CHILDREN, children)):
        labelled = sg.file_rows(t("labelled_profiles"), population).where("cluster IS NOT NULL")
        parts.append(distribution_gaps(labelled, current, population.map_features).select(
            F.lit(population.name).alias("population"), "feature", F.col("n_left").alias("labelled"), F.col("n_right").alias("current"),
            F.col("mean_left").alias("labelled_mean"), F.col("mean_right").alias("current_mean"), "gap",
        ))
    return parts[0].unionByName(parts[1])


def _events_and_segments(t: Tables, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Qualifying events, read and de-duplicated once, and the child segments that follow from them."""
    _, model = child_model(t)
    events = reliable_checkpoint(rd.qualifying_events(t("reading_events"), as_of).drop("loaded_at"))
    profiles = rd.profile_from_days(rd.child_day_totals(events, t("contents"), t("members")))
    return events, sg.assign(profiles, sg.CHILDREN, model)


def reading_subject_mix_by_segment_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each child segment's qualifying reading events per subject area."""
    t = Tables(spark, root)
    events, assigned = _events_and_segments(t, as_of)
    return rp.subject_mix(events, t("contents"), t("members"), assigned)


def top_books_by_child_segment_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """The books read by the most distinct children of each child segment."""
    t = Tables(spark, root)
    events, assigned = _events_and_segments(t, as_of)
    return rp.top_books(events, t("members"), t("contents"), assigned, top)


def approx_daily_active_children_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active children per day (HyperLogLog, about 1% error)."""
    t = Tables(spark, root)
    return rp.daily_active_children(rd.qualifying_events(t("reading_events"), None), t("members"), approximate=True)


def daily_active_children_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact qualifying events and distinct known children per day."""
    t = Tables(spark, root)
    return rp.daily_active_children(rd.qualifying_events(t("reading_events"), None), t("members"))


def approx_parent_feature_quantiles_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartiles of every parent feature."""
    return rp.feature_quantiles(parent_features_of(Tables(spark, root), as_of), codes.PARENT_MAP_FEATURES)


def late_arrival_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals per day of reading events and app visits."""
    t = Tables(spark, root)
    return rp.late_arrivals(t("reading_events"), t("menu_log"))


def rfm_monthly_backfill_job(spark: SparkSession, root: str, last: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Purchase RFM as of the same day of each of the last twelve months.

    Writes one partition per run date (a rerun replaces only its dates) and
    returns those partitions as stored.
    """
    run_dates = pf.monthly_run_dates(last)
    rfm = pf.purchase_rfm_backfill(Tables(spark, root)("purchases"), run_dates)
    path = f"{layout(spark, output_root).root}/rfm_monthly"
    rfm = reliable_checkpoint(rfm)
    rows = rfm.drop("run_date")
    for run_date in run_dates:
        write_dated(rfm.where(F.col("run_date") == F.lit(run_date)).select(rows.columns), path, run_date, fmt="parquet")
    stored = read_dated(spark, path, rows.schema, fmt="parquet").where(F.col("run_date").isin(*[r.isoformat() for r in run_dates]))
    return stored.select(F.col("run_date").cast("date").alias("run_date"), *rows.columns)


def reading_profile_backfill_job(spark: SparkSession, root: str, last: date = DEFAULT_AS_OF) -> DataFrame:
    """Child reading profiles as of the same day of each of the last twelve months."""
    t = Tables(spark, root)
    return rd.reading_profile_backfill(t("reading_events"), t("contents"), t("members"), pf.monthly_run_dates(last))


def segment_size_backfill_job(spark: SparkSession, root: str, last: date = DEFAULT_AS_OF) -> DataFrame:
    """Parent and child segment sizes for each monthly run date of the last year.

    The centroids are computed once. Parent features and child profiles for all
    twelve run dates come from one scan of each input (a row is repeated only
    for the run dates whose window holds it), and assignment is a projection.
    """
    assigned = _monthly_segments(Tables(spark, root), pf.monthly_run_dates(last))
    return assigned.groupBy("run_date", "population", "cluster_label").agg(F.count(F.lit(1)).alias("members"))


def _monthly_segments(t: Tables, run_dates: Sequence[date]) -> DataFrame:
    """Segments of all parents and children as of each run date, from one scan of each input."""
    _, p_model = parent_model(t)
    _, c_model = child_model(t)
    parents = pf.parent_features_backfill(
        t("purchases"), t("point_snapshots"), t("customer_records"), t("contracts"),
        t("menu_log"), t("menus"), t("materials"), t("memberships"), run_dates,
    )
    children = rd.reading_profile_backfill(t("reading_events"), t("contents"), t("members"), run_dates)
    columns = lambda name, key: ("run_date", F.lit(name).alias("population"), F.col(key).alias("customer_id"), "cluster_label")
    return sg.assign(parents, sg.PARENTS, p_model).select(*columns("parents", "parent_id")).unionByName(
        sg.assign(children, sg.CHILDREN, c_model).select(*columns("children", "child_id"))
    )


def segment_stability_job(spark: SparkSession, root: str, last: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of customers who keep their segment between consecutive monthly runs of the last year."""
    run_dates = pf.monthly_run_dates(last)
    return rp.segment_stability(reliable_checkpoint(_monthly_segments(Tables(spark, root), run_dates)), run_dates)


def segment_purchase_outcomes_job(spark: SparkSession, root: str, as_of: date = date(2024, 5, 12), months: int = 3) -> DataFrame:
    """What each parent segment, as known on ``as_of``, bought in the ``months`` after it."""
    t = Tables(spark, root)
    _, model = parent_model(t)
    day = parse_compact_date("purchase_ymd")
    known = t("purchases").where(day.isNull() | (day <= F.lit(as_of)))
    month = F.col("snapshot_month")
    balances = t("point_snapshots").where(month.isNull() | (month < f"{as_of:%Y%m}"))
    features = pf.parent_features(
        pf.purchase_rfm(known, as_of), pf.latest_points(balances), pf.parent_age(t("customer_records"), t("contracts"), as_of),
        pf.app_activity(t("menu_log"), t("menus"), t("materials"), t("memberships"), as_of),
    )
    later = t("purchases").where((day > F.lit(as_of)) & (day <= F.add_months(F.lit(as_of), months))).dropDuplicates(["order_no"])
    return rp.purchase_outcomes(sg.assign(features, sg.PARENTS, model), later)


def child_feature_coverage_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Children at each stage from membership to a complete reading profile."""
    t = Tables(spark, root)
    events = reliable_checkpoint(rd.qualifying_events(t("reading_events"), as_of).drop("loaded_at"))
    return tr.child_feature_coverage(events, t("contents"), t("members"))


def unresolved_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the logs without a look-up row."""
    t = Tables(spark, root)
    names = ("menu_log", "menus", "materials", "memberships", "reading_events", "contents", "members")
    return tr.unresolved_codes(*map(t, names))
