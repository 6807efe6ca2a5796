"""Feature jobs over a folder of named input tables.

Each job takes a session and the folder holding the input tables, loads what it
needs (failing by name on a missing table or column) and returns the result
DataFrame without collecting it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seglab import DEFAULT_AS_OF, codes
from seglab.plans import parent_features as pf
from seglab.plans import reading as rd
from seglab.session import reliable_checkpoint
from seglab.sources.tables import Tables


def purchase_rfm_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Purchase recency, frequency and spend per parent."""
    return pf.purchase_rfm(Tables(spark, root)("purchases"), as_of)


def calendar_differences_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Recency months, elapsed months and elapsed years for each valid purchase date."""
    return pf.purchase_dates(Tables(spark, root)("purchases"), as_of)


def latest_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Point balance of each parent's newest snapshot."""
    return pf.latest_points(Tables(spark, root)("point_snapshots"))


def app_activity_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """App usage per parent, a visit counted once per qualifying membership."""
    t = Tables(spark, root)
    return pf.app_activity(t("menu_log"), t("menus"), t("materials"), t("memberships"), as_of)


def app_activity_distinct_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """App usage per parent, a visit counted once per parent."""
    t = Tables(spark, root)
    return pf.app_activity(t("menu_log"), t("menus"), t("materials"), t("memberships"), as_of, distinct_memberships=True)


def visit_attribution_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Qualifying visits paired with the membership rows they count for."""
    t = Tables(spark, root)
    return pf.visit_attribution(t("menu_log"), t("menus"), t("memberships"), as_of)


def menu_visit_counts_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Qualifying visits per parent and menu name."""
    t = Tables(spark, root)
    return pf.menu_visit_counts(t("menu_log"), t("menus"), t("memberships"), as_of)


def product_code_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Product number and name of every distinct app visit."""
    t = Tables(spark, root)
    return pf.product_code_extract(t("menu_log"), t("materials"))


def parent_age_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Age of customers holding an eligible contract."""
    t = Tables(spark, root)
    return pf.parent_age(t("customer_records"), t("contracts"), as_of)


def customer_ages_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Age and birth-date validity of every customer."""
    return pf.customer_ages(Tables(spark, root)("customer_records"), as_of)


def eligible_parents_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers with eligible contracts and their contract and child counts."""
    t = Tables(spark, root)
    return pf.eligible_parents(t("contracts"), t("customer_records"))


def _parent_sources(t: Tables, as_of: date):
    rfm = pf.purchase_rfm(t("purchases"), as_of)
    points = pf.latest_points(t("point_snapshots"))
    age = pf.parent_age(t("customer_records"), t("contracts"), as_of)
    activity = pf.app_activity(t("menu_log"), t("menus"), t("materials"), t("memberships"), as_of)
    return rfm, points, age, activity


def parent_features_of(t: Tables, as_of: date) -> DataFrame:
    return pf.parent_features(*_parent_sources(t, as_of))


def parent_features_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Complete parent feature rows (purchase RFM, points, age, app activity)."""
    return parent_features_of(Tables(spark, root), as_of)


def parent_features_preview_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, rows: int = 5) -> DataFrame:
    """The first rows of the parent feature table by parent number, for inspection."""
    return parent_features_job(spark, root, as_of).orderBy("parent_id").limit(rows)


def parent_feature_coverage_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parents yielded by each feature source and how many survive the merge."""
    t = Tables(spark, root)
    sources = [reliable_checkpoint(source) for source in _parent_sources(t, as_of)]  # each is counted several times
    return pf.feature_coverage(*sources, pf.parent_features(*sources))


def reading_profile_of(t: Tables, as_of: date, fractional: bool = False, fixed_range=None) -> DataFrame:
    return rd.reading_profile(t("reading_events"), t("contents"), t("members"), as_of, fractional=fractional, fixed_range=fixed_range)


def reading_profile_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per-child reading profile with truncated daily rates."""
    return reading_profile_of(Tables(spark, root), as_of)


def reading_profile_fractional_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per-child reading profile with exact fractional daily rates."""
    return reading_profile_of(Tables(spark, root), as_of, fractional=True)


def reading_profile_fixed_range_job(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, fixed_range: tuple[str, str] = codes.FIXED_READING_RANGE
) -> DataFrame:
    """Reading profile also restricted to a fixed reading period, for comparison with earlier outputs."""
    return reading_profile_of(Tables(spark, root), as_of, fixed_range=fixed_range)


def child_daily_activity_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Qualifying events, clicks and completions per child and day."""
    t = Tables(spark, root)
    return rd.child_daily_activity(t("reading_events"), t("members"), as_of)


def reading_event_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reading events with child and content attributes."""
    t = Tables(spark, root)
    return rd.reading_event_enrichment(t("reading_events"), t("members"), t("contents"))
