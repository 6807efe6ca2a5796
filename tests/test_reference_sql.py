"""Each feature job equals its reference SQL text over the sf0.01 tables."""

import pytest

from seglab.plans import behaviour_jobs as bj
from seglab.plans import feature_jobs as fj
from seglab.plans import ingest_jobs as ij
from seglab.plans import report_jobs as rj
from seglab.plans import segment_jobs as sj
from seglab.streaming import jobs as st
from seglab.plans.reference_sql import reference_sql
from tests.frames import assert_rows_equal, duck, duck_rows, spark_rows

JOBS = {
    "purchase_rfm": fj.purchase_rfm_job,
    "calendar_differences": fj.calendar_differences_job,
    "latest_points": fj.latest_points_job,
    "app_activity": fj.app_activity_job,
    "app_activity_distinct": fj.app_activity_distinct_job,
    "visit_attribution": fj.visit_attribution_job,
    "menu_visit_counts": fj.menu_visit_counts_job,
    "product_code_extract": fj.product_code_extract_job,
    "eligible_parents": fj.eligible_parents_job,
    "customer_ages": fj.customer_ages_job,
    "parent_age": fj.parent_age_job,
    "parent_features": fj.parent_features_job,
    "parent_features_preview": fj.parent_features_preview_job,
    "parent_feature_coverage": fj.parent_feature_coverage_job,
    "reading_profile": fj.reading_profile_job,
    "reading_profile_fractional": fj.reading_profile_fractional_job,
    "reading_profile_fixed_range": fj.reading_profile_fixed_range_job,
    "child_daily_activity": fj.child_daily_activity_job,
    "reading_event_enrichment": fj.reading_event_enrichment_job,
    "labelled_profile_check": sj.labelled_profile_check_job,
    "labelled_sample": sj.labelled_sample_job,
    "parent_centroids": sj.parent_centroids_job,
    "child_centroids": sj.child_centroids_job,
    "cluster_label_positions": sj.cluster_label_positions_job,
    "labelled_self_assignment": sj.labelled_self_assignment_job,
    "parent_standardized_features": sj.parent_standardized_features_job,
    "segment_parents_all_labelled": sj.segment_parents_all_labelled_job,
    "parent_segments_standardized": sj.parent_segments_standardized_job,
    "child_segments_standardized": sj.child_segments_standardized_job,
    "scaling_effect_matrix": sj.scaling_effect_matrix_job,
    "parent_segment_profile": rj.parent_segment_profile_job,
    "child_segment_profile": rj.child_segment_profile_job,
    "household_segment_pairs": rj.household_segment_pairs_job,
    "centroid_drift": rj.centroid_drift_job,
    "labelled_feature_drift": rj.labelled_feature_drift_job,
    "reading_subject_mix_by_segment": rj.reading_subject_mix_by_segment_job,
    "top_books_by_child_segment": rj.top_books_by_child_segment_job,
    "late_arrival_summary": rj.late_arrival_summary_job,
    "daily_active_children": rj.daily_active_children_job,
    "purchase_upsert": ij.purchase_upsert_job,
    "menu_log_ingest": ij.menu_log_ingest_job,
    "reading_event_ingest": ij.reading_event_ingest_job,
    "customer_current_merge": ij.customer_current_merge_job,
    "point_snapshot_load": ij.point_snapshot_load_job,
    "reading_profile_backfill": rj.reading_profile_backfill_job,
    "customer_state_history": bj.customer_state_history_job,
    "app_sessions": bj.app_sessions_job,
    "next_purchase_curve": bj.next_purchase_curve_job,
    "purchase_window_history": bj.purchase_window_history_job,
    "books_read_together": bj.books_read_together_job,
    "child_book_suggestions": bj.child_book_suggestions_job,
    "segment_silhouette": bj.segment_silhouette_job,
}

# Streaming jobs are checked against the SQL of the batch result they maintain.
STREAM_JOBS = {
    "reading_profile": st.reading_profile_stream_job,
    "app_activity": st.app_activity_stream_job,
    "daily_active_children": st.daily_active_children_stream_job,
    "purchase_upsert": st.purchase_dedup_stream_job,
}

WRITING_JOBS = {
    "segment_parents": sj.segment_parents_job,
    "segment_children": sj.segment_children_job,
    "segmentation_run": sj.segmentation_run_job,
    "parent_segment_output": sj.parent_segment_output_job,
    "child_segment_output": sj.child_segment_output_job,
    "centroid_output": sj.centroid_output_job,
    "rfm_monthly_backfill": rj.rfm_monthly_backfill_job,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_job_matches_batch_sql(spark, sf001, con, scratch, name):
    cols, rows = spark_rows(STREAM_JOBS[name](spark, sf001, state_dir=scratch))
    ecols, erows = duck_rows(con, reference_sql(name))
    assert_rows_equal(cols, rows, ecols, erows)
