"""Report and current-state operators on small built rows, checked by hand or brute force."""

from datetime import date
from decimal import Decimal

from seglab.plans import ingest_jobs as ij
from seglab.plans import parent_features as pf
from seglab.plans import reports as rp

ASSIGNED = "parent_id string, cluster int, cluster_label int"


def test_migration_counts_appearing_and_leaving_parents(spark):
    before = spark.createDataFrame([("a", 0, 1), ("b", 1, 2), ("c", 1, 2)], ASSIGNED)
    after = spark.createDataFrame([("a", 1, 2), ("b", 1, 2), ("d", 0, 1)], ASSIGNED)
    out = {(r["from_label"], r["to_label"]): r["parents"] for r in rp.segment_migration(before, after).collect()}
    assert out == {(1, 2): 1, (2, 2): 1, (2, None): 1, (None, 1): 1}


def test_current_segment_keeps_absent_parents_and_restarts_since(spark, scratch):
    target = f"{scratch}/current"
    runs = [
        (date(2024, 6, 12), [("a", 0, 1), ("b", 0, 1), ("c", 1, 2)]),
        (date(2024, 7, 12), [("a", 0, 1), ("b", 1, 2)]),
        (date(2024, 8, 12), [("a", 0, 1), ("b", 1, 2), ("c", 1, 2), ("d", 0, 1)]),
    ]
    for run_date, rows in runs:
        ij.apply_segment_run(spark, target, run_date, spark.createDataFrame(rows, ASSIGNED))
    ij.apply_segment_run(spark, target, date(2024, 7, 12), spark.createDataFrame([("a", 1, 9)], ASSIGNED))  # replay: no change
    latest = spark.read.parquet(target).where("cast(run_date as string) = '2024-08-12'")
    out = {r["parent_id"]: (r["cluster_label"], r["since"], r["last_seen"]) for r in latest.collect()}
    assert out == {
        "a": (1, date(2024, 6, 12), date(2024, 8, 12)),
        "b": (2, date(2024, 7, 12), date(2024, 8, 12)),
        "c": (2, date(2024, 6, 12), date(2024, 8, 12)),
        "d": (1, date(2024, 8, 12), date(2024, 8, 12)),
    }
    july = spark.read.parquet(target).where("cast(run_date as string) = '2024-07-12'")
    assert {r["parent_id"]: r["last_seen"] for r in july.collect()}["c"] == date(2024, 6, 12)


def test_household_pairs_need_both_segments(spark):
    eligible = spark.createDataFrame([("p1", "c1"), ("p1", "c1"), ("p1", "c2"), ("p2", "c3"), ("p9", "c1")], "parent_id string, child_id string")
    parents = spark.createDataFrame([("p1", 0, 1), ("p2", 1, 2)], ASSIGNED)
    children = spark.createDataFrame([("c1", 0, 5), ("c2", None, None), ("c3", 1, 6), (None, 0, 5)], "child_id string, cluster int, cluster_label int")
    out = {(r["parent_label"], r["child_label"]): r["pairs"] for r in rp.household_pairs(eligible, parents, children).collect()}
    assert out == {(1, 5): 1, (2, 6): 1}


def test_rfm_backfill_equals_per_date_runs(spark):
    rows = [
        (1, "a", "20240812", Decimal("10"), 1, "w"), (1, "a", "20240812", Decimal("10"), 1, "w"), (2, "a", "20240301", Decimal("5"), 2, "w"),
        (3, "a", "20221001", Decimal("7"), None, "w"), (4, "b", "20240112", None, 3, "w"), (5, None, "20231231", Decimal("1"), 1, "w"),
        (6, "b", "2024-01-12", Decimal("1"), 1, "w"), (7, "c", "20240813", Decimal("1"), 1, "w"),
    ]
    purchases = spark.createDataFrame(rows, "order_no bigint, parent_id string, purchase_ymd string, amount decimal(18,2), series_count bigint, channel string")
    run_dates = pf.monthly_run_dates(date(2024, 8, 12))
    got = {(r["run_date"], r["parent_id"]): tuple(r)[2:] for r in pf.purchase_rfm_backfill(purchases, run_dates).collect()}
    expected = {}
    for r in run_dates:
        for row in pf.purchase_rfm(purchases, r, until=r).collect():
            expected[(r, row["parent_id"])] = tuple(row)[1:]
    assert got == expected
    assert (date(2024, 8, 12), "c") not in got  # a purchase after the run date never counts


def test_backfills_shuffle_days_before_repeating_them(spark):
    from seglab.plans import reading as rd

    purchases = spark.createDataFrame([(1, "a", "20240812", Decimal("10"), 1)], "order_no bigint, parent_id string, purchase_ymd string, amount decimal(18,2), series_count bigint")
    events = spark.createDataFrame(
        [(1, "M1", "B1", "2024-08-01", "RMS_EB_RA", "PDF", 7, "young", "F", "P")],
        "event_id bigint, member_code string, book_code string, event_day string, action string, media_format string, "
        "age int, age_range string, gender string, privilege_code string",
    )
    contents = spark.createDataFrame([("B1", "3", "EBOOK", "언어")], "book_code string, book_idx string, content_type string, subject string")
    members = spark.createDataFrame([("M1", "C1")], "member_code string, child_id string")
    run_dates = pf.monthly_run_dates(date(2024, 8, 12))
    for df in (pf.purchase_rfm_backfill(purchases, run_dates), rd.reading_profile_backfill(events, contents, members, run_dates)):
        after, generated, _ = df._jdf.queryExecution().executedPlan().toString().partition("Generate")
        assert generated and "Exchange" not in after


def test_reading_profile_backfill_equals_per_date_profiles(spark):
    from seglab.plans import reading as rd

    def e(i, m, b, d, a):
        return (i, m, b, d, a, "PDF", 7, "young", "F", "P")

    events = spark.createDataFrame(
        [e(1, "M1", "B1", "2024-08-01", "RMS_EB_RA"), e(1, "M1", "B1", "2024-08-01", "RMS_EB_RA"), e(2, "M1", "B2", "2024-03-12", "RMS_EB_RE"),
         e(3, "M1", "B1", "2024-03-11", "RMS_EB_RA"), e(4, "M9", "B9", "2024-06-30", "RMS_MO_DVS"), e(5, "M2", "B1", "2023-10-12", "RMS_EB_RA"),
         e(6, "M1", "B1", "2024-08-13", "RMS_EB_RA"), e(7, "M1", "B1", "20240301", "RMS_EB_RA")],
        "event_id bigint, member_code string, book_code string, event_day string, action string, media_format string, "
        "age int, age_range string, gender string, privilege_code string",
    )
    contents = spark.createDataFrame([("B1", "3", "EBOOK", "언어"), ("B2", "-", "VIDEO", "사회역사")], "book_code string, book_idx string, content_type string, subject string")
    members = spark.createDataFrame([("M1", "C1"), ("M2", None)], "member_code string, child_id string")
    run_dates = pf.monthly_run_dates(date(2024, 8, 12))
    got = {(r["run_date"], r["child_id"]): tuple(r)[2:] for r in rd.reading_profile_backfill(events, contents, members, run_dates).collect()}
    expected = {}
    for r in run_dates:
        for row in rd.reading_profile(events, contents, members, r).collect():
            expected[(r, row["child_id"])] = tuple(row)[1:]
    assert got == expected and len(got) > 3


def test_parent_features_backfill_equals_per_date_features(spark, sf001):
    from seglab.plans.feature_jobs import parent_features_of
    from seglab.sources.tables import Tables

    t = Tables(spark, sf001)
    run_dates = [date(2024, 8, 12), date(2024, 2, 12), date(2023, 9, 12)]
    got = pf.parent_features_backfill(
        t("purchases"), t("point_snapshots"), t("customer_records"), t("contracts"),
        t("menu_log"), t("menus"), t("materials"), t("memberships"), run_dates,
    )
    got = {(r["run_date"], r["parent_id"]): tuple(r)[2:] for r in got.collect()}
    expected = {}
    for r in run_dates:
        for row in parent_features_of(t, r).collect():
            expected[(r, row["parent_id"])] = tuple(row)[1:]
    assert got == expected and len(got) > 100


def test_segment_size_backfill_equals_per_date_runs(spark, sf001):
    from pyspark.sql import functions as F

    from seglab.plans import report_jobs as rj
    from seglab.plans import segment_jobs as sj
    from seglab.sources.tables import Tables

    t = Tables(spark, sf001)
    _, p_model = sj.parent_model(t)
    _, c_model = sj.child_model(t)
    got = {(r["run_date"], r["population"], r["cluster_label"]): r["members"] for r in rj.segment_size_backfill_job(spark, sf001).collect()}
    expected = {}
    for r in pf.monthly_run_dates(date(2024, 8, 12)):
        for name, df in (("parents", sj.parent_assignments(t, r, p_model)), ("children", sj.child_assignments(t, r, c_model))):
            for row in df.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("n")).collect():
                expected[(r, name, row["cluster_label"])] = row["n"]
    assert got == expected


def test_migration_job_equals_two_separate_runs(spark, sf001):
    from seglab.plans import report_jobs as rj
    from seglab.plans import segment_jobs as sj
    from seglab.sources.tables import Tables

    t = Tables(spark, sf001)
    _, model = sj.parent_model(t)
    expected = rp.segment_migration(sj.parent_assignments(t, date(2024, 2, 12), model), sj.parent_assignments(t, date(2024, 8, 12), model))
    got = rj.segment_migration_job(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
