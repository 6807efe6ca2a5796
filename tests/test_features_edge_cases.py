"""Feature rules on small hand-built rows, including malformed and repeated ones."""

from datetime import date, datetime
from decimal import Decimal

from seglab.plans import parent_features as pf
from seglab.plans import reading as rd

AS_OF = date(2024, 8, 12)

PURCHASE_SCHEMA = "order_no bigint, parent_id string, purchase_ymd string, amount decimal(18,2), series_count bigint, channel string"


def purchases(spark, rows):
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_rfm_windows_copies_and_bad_dates(spark):
    rows = [
        (1, "007", "20240812", Decimal("100"), 1, "web"),
        (1, "007", "20240812", Decimal("100"), 1, "web"),  # a repeated delivery counts once
        (2, "007", "20230812", Decimal("50"), 3, "web"),
        (3, "007", "20230811", Decimal("20"), 2, "web"),
        (4, "007", "20220812", Decimal("5"), 0, "web"),
        (5, "007", "20220811", Decimal("999"), 9, "web"),
        (6, "007", "20230230", Decimal("7"), 99, "web"),
        (7, "007", "2024-03-05", Decimal("7"), 99, "web"),
        (8, "007", "00000000", Decimal("7"), 99, "web"),
        (9, "007", None, Decimal("7"), 99, "web"),
        (10, None, "20240101", None, None, "app"),
    ]
    out = by_key(pf.purchase_rfm(purchases(spark, rows), AS_OF), "parent_id")
    p = out["007"]
    assert p["recent_purchase_in_months"] == 1
    assert p["total_purchase_count"] == 4
    assert p["total_purchase_amount"] == Decimal("175.00")
    assert p["purchase_freque_last_6_months"] == 2
    assert p["purchase_cost_last_6_months"] == Decimal("150.00")
    assert p["total_series_count"] == 3
    nobody = out[None]
    assert nobody["total_purchase_count"] == 1 and nobody["total_purchase_amount"] is None
    assert nobody["purchase_cost_last_6_months"] is None and nobody["total_series_count"] is None


def test_recency_month_ends_and_future(spark):
    cases = {"a": "20240713", "b": "20240712", "c": "20240813"}
    rows = [(i, k, v, Decimal("1"), 1, "web") for i, (k, v) in enumerate(cases.items())]
    out = by_key(pf.purchase_rfm(purchases(spark, rows), AS_OF), "parent_id")
    assert [out[k]["recent_purchase_in_months"] for k in "abc"] == [1, 2, 0]
    both_ends = purchases(spark, [(1, "x", "20240131", Decimal("1"), 1, "web")])
    assert pf.purchase_rfm(both_ends, date(2024, 2, 29)).first()["recent_purchase_in_months"] == 2


def test_calendar_differences_examples(spark):
    rows = [(1, "x", "20240713", None, None, "w"), (2, "x", "20240712", None, None, "w"), (3, "x", "20240813", None, None, "w"),
            (4, "x", "20000229", None, None, "w")]
    out = {r["purchase_date"]: r for r in pf.purchase_dates(purchases(spark, rows), AS_OF).collect()}
    assert tuple(out[date(2024, 7, 13)][1:]) == (1, 0, 0)
    assert tuple(out[date(2024, 7, 12)][1:]) == (2, 1, 0)
    assert tuple(out[date(2024, 8, 13)][1:]) == (0, -1, -1)
    leap = pf.purchase_dates(purchases(spark, [(1, "x", "20000229", None, None, "w")]), date(2023, 2, 28)).first()
    assert leap["elapsed_years"] == 23


def test_latest_points_null_month_and_ties(spark):
    rows = [("a", "202406", 10), ("a", "202407", None), ("b", "202407", 10), ("b", None, 5),
            ("c", "202407", 10), ("c", "202407", 30), ("c", "202407", 30)]
    out = by_key(pf.latest_points(spark.createDataFrame(rows, "parent_id string, snapshot_month string, points bigint")), "parent_id")
    assert out["a"]["remain_point"] is None
    assert out["b"]["remain_point"] == 5
    assert out["c"]["remain_point"] == 30


def test_product_code_rules(spark):
    log = spark.createDataFrame(
        [(1, "prdMstCd=A1&x=2"), (2, "x=2&prdMstCd=A1"), (3, "prdMstCd=&x=2"), (4, None), (5, "PRDMSTCD=A1"), (6, "prdMstCd=B2")],
        "log_id bigint, menu_params string",
    )
    materials = spark.createDataFrame([("A1", "Book A"), ("B2", None)], "material_id string, material_name string")
    out = by_key(pf.product_code_extract(log, materials), "log_id")
    assert out[1]["product_code"] == "A1" and out[1]["material_name"] == "Book A"
    assert [out[i]["product_code"] for i in (2, 3, 4, 5)] == [None, None, None, None]
    assert out[6]["product_code"] == "B2" and out[6]["material_name"] is None


MENUS = [("H", "라운지 홈"), ("S", "북클럽몰>검색결과 상품 목록"), ("N", "NULL"), ("Z", None), ("T", "라운지 홈 ")]


def app_frames(spark, visits, memberships):
    log = spark.createDataFrame(visits, "log_id bigint, user_seq bigint, menu_code string, menu_params string, visited_at string, loaded_at timestamp_ntz")
    menus = spark.createDataFrame(MENUS, "menu_code string, menu_name string")
    materials = spark.createDataFrame([("P1", "x")], "material_id string, material_name string")
    ms = spark.createDataFrame(memberships, "contract_number string, parent_id string, user_seq bigint, subscriber_type string, member_status string")
    return log, menus, materials, ms


def test_app_activity_window_names_and_repeat_counting(spark):
    t = datetime(2024, 8, 1)
    visits = [
        (1, 10, "H", None, "2024-08-12 00:00:00", t),
        (1, 10, "H", None, "2024-08-12 00:00:00", t),  # the same visit delivered twice
        (2, 10, "H", None, "2024-08-12 00:00:01", t),  # after as_of midnight
        (3, 10, "N", None, "2024-08-01 10:00:00", t),
        (4, 10, "Z", None, "2024-08-01 10:00:00", t),
        (5, 10, "Q", None, "2024-08-01 10:00:00", t),  # unknown menu
        (6, 10, "S", "prdMstCd=P1&a=1", "2024-07-12 10:00:00", t),
        (7, 10, "T", None, "2024-07-01 10:00:00", t),
        (8, 10, "H", None, "2024/07/01 10:00:00", t),
    ]
    memberships = [("c1", "p", 10, "M", "1"), ("c2", "p", 10, "M", "3"), ("c3", "q", 10, "X", "1"), ("c4", "r", 10, "M", "2")]
    frames = app_frames(spark, visits, memberships)
    out = by_key(pf.app_activity(*frames, AS_OF), "parent_id")
    assert set(out) == {"p"}
    p = out["p"]
    assert p["lounge_home_visit_count"] == 2  # one home visit, two qualifying contracts
    assert p["search_count_total"] == 2 and p["mtrl_search_count"] == 2
    assert p["months_since_last_visit"] == 0
    once = by_key(pf.app_activity(*frames, AS_OF, distinct_memberships=True), "parent_id")["p"]
    assert once["lounge_home_visit_count"] == 1 and once["search_count_total"] == 1


def test_months_since_last_visit_clamps(spark):
    memberships = [("c1", "p", 10, "M", "1")]
    for ts, as_of, expected in [("2024-07-12 00:00:00", AS_OF, 1), ("2024-07-12 10:00:00", AS_OF, 0), ("2024-01-31 00:00:00", date(2024, 2, 29), 1)]:
        frames = app_frames(spark, [(1, 10, "H", None, ts, datetime(2024, 1, 1))], memberships)
        assert pf.app_activity(*frames, as_of).first()["months_since_last_visit"] == expected


def test_parent_age_newest_record_and_eligibility(spark):
    records = spark.createDataFrame(
        [
            ("p1", "19850715", datetime(2020, 1, 1)),
            ("p1", "19900101", None),
            ("p2", "00000000", datetime(2020, 1, 1)),
            ("p3", "20000229", datetime(2020, 1, 1)),
            ("p3", "20010301", datetime(2020, 1, 1)),  # tie on time: the greater age wins
            ("p4", "19850715", datetime(2020, 1, 1)),
        ],
        "customer_id string, birth_ymd string, updated_at timestamp_ntz",
    )
    contracts = spark.createDataFrame(
        [("p1", "c1", "1", "2000"), ("p1", "c2", "3", "2000"), ("p1", "c3", "4", "2000"), ("p2", "c", "6", "2000"),
         ("p3", "c", "1", "2000"), ("p4", None, "1", "2000"), ("p4", "c", " 1", "2000"), ("p4", "c", "1", "1000")],
        "parent_id string, child_id string, status string, org_code string",
    )
    out = by_key(pf.parent_age(records, contracts, date(2024, 3, 1)), "parent_id")
    assert set(out) == {"p1", "p2", "p3"}
    assert out["p1"]["age"] == 38 and out["p2"]["age"] is None
    assert by_key(pf.parent_age(records, contracts, date(2023, 2, 28)), "parent_id")["p3"]["age"] == 23


EVENT_SCHEMA = (
    "event_id bigint, member_code string, book_code string, event_day string, action string, media_format string, "
    "age int, age_range string, gender string, privilege_code string"
)


def reading_frames(spark, events):
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    contents = spark.createDataFrame(
        [("B1", "3", "EBOOK", "언어"), ("B2", "N/A", "VIDEO", "사회역사")], "book_code string, book_idx string, content_type string, subject string"
    )
    members = spark.createDataFrame([("M1", "C1"), ("M2", None)], "member_code string, child_id string")
    return ev, contents, members


def test_reading_rates_truncate_and_unknowns_pool(spark):
    def e(i, m, b, d, a):
        return (i, m, b, d, a, "PDF", 7, "young", "F", "P")

    events = [
        e(1, "M1", "B1", "2024-08-01", "RMS_EB_RA"), e(2, "M1", "B1", "2024-08-01", "RMS_EB_RA"), e(3, "M1", "B1", "2024-08-01", "RMS_EB_RA"),
        e(4, "M1", "B2", "2024-08-02", "RMS_MO_DVS"), e(5, "M1", "BX", "2024-08-02", "RMS_EB_RA"),
        e(5, "M1", "BX", "2024-08-02", "RMS_EB_RA"),  # repeated delivery
        e(6, "M1", "B1", "2024-08-13", "RMS_EB_RA"), e(7, "M1", "B1", "2024-02-30", "RMS_EB_RA"), e(8, "M1", "B1", "2024-08-03", "rms_eb_ra"),
        e(9, "M2", "B1", "2024-08-01", "RMS_EB_RE"), e(10, "M9", "B1", "2024-08-01", "RMS_EB_RE"),
    ]
    frames = reading_frames(spark, events)
    out = by_key(rd.reading_profile(*frames, AS_OF), "child_id")
    c1 = out["C1"]
    assert c1["ct_click"] == 2  # five clicks over two days
    assert c1["ebook_count"] == 1 and c1["video_count"] == 0 and c1["lang"] == 1
    assert c1["avg_book_idx"] == 3.0
    assert out[None]["ct_completed"] == 2  # two unknown members pool into one row, one day
    frac = by_key(rd.reading_profile(*frames, AS_OF, fractional=True), "child_id")["C1"]
    assert frac["ct_click"] == 2.5


def test_fixed_range_empties_late_runs(spark):
    events = [(1, "M1", "B1", "2024-08-12", "RMS_EB_RA", "PDF", 7, "y", "F", "P"), (2, "M1", "B1", "2025-01-13", "RMS_EB_RA", "PDF", 7, "y", "F", "P")]
    frames = reading_frames(spark, events)
    out = rd.reading_profile(*frames, date(2025, 1, 12), fixed_range=("2023-02-12", "2024-08-12")).collect()
    assert len(out) == 1 and out[0]["ct_click"] == 1
    assert rd.reading_profile(*frames, date(2025, 1, 13), fixed_range=("2023-02-12", "2024-08-12")).count() == 0
