"""Coverage, unresolved codes, segment stability and purchase outcomes on rows worked out by hand."""

from datetime import date

import pytest

from seglab.plans import reports as rp
from seglab.plans import tracing as tr
from seglab.sources.tables import MissingInputError, Tables


def test_stability_counts_kept_moved_and_gone(spark):
    a, b, c = date(2024, 1, 12), date(2024, 2, 12), date(2024, 3, 12)
    rows = [(a, "p", "1", 0), (a, "p", "2", 0), (a, "p", "3", 0), (a, "p", None, 0), (a, "p", "4", None), (b, "p", "1", 0), (b, "p", "2", 5), (b, "p", "3", None), (c, "p", "1", 0)]
    assigned = spark.createDataFrame(rows, "run_date date, population string, customer_id string, cluster_label int")
    found = {(r.run_date, r.cluster_label): (r.members, r.kept, r.moved, r.gone) for r in rp.segment_stability(assigned, [c, a, b]).collect()}
    assert found == {(b, 0): (3, 1, 1, 1), (c, 0): (1, 1, 0, 0), (c, 5): (1, 0, 0, 1)}


def test_outcomes_count_buyers_once_and_refunds_as_rows(spark):
    assigned = spark.createDataFrame([("1", 0), ("2", 0), ("3", 1)], "parent_id string, cluster_label int")
    later = spark.createDataFrame([("1", 10), ("1", -4), ("1", None), ("9", 5)], "parent_id string, amount int").selectExpr("parent_id", "cast(amount AS decimal(18,2)) AS amount")
    found = {r.cluster_label: (r.parents, r.buyers, r.buyer_share, r.order_lines, float(r.amount)) for r in rp.purchase_outcomes(assigned, later).collect()}
    assert found == {0: (2, 1, 0.5, 3, 6.0), 1: (1, 0, 0.0, 0, 0.0)}


def test_unresolved_codes_name_near_codes(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    logs = [(1, "A1", "prdMstCd=7&x=1", 5), (1, "A1", "prdMstCd=7&x=1", 5), (2, "a1 ", None, 6), (3, "", None, None), (4, "zz", None, 5)]
    events = [(1, "M1", "B1"), (2, "m1", "B1"), (2, "m1", "B1"), (3, "M1", "B9")]
    found = tr.unresolved_codes(
        frame(logs, "log_id bigint, menu_code string, menu_params string, user_seq bigint"), frame([("A1",), ("a1",)], "menu_code string"),
        frame([("8",)], "material_id string"), frame([(5,), (None,)], "user_seq bigint"),
        frame(events, "event_id bigint, member_code string, book_code string"), frame([("B1",)], "book_code string"), frame([("M1",)], "member_code string"),
    )
    assert {(r.lookup, r.code): (r.affected, r.near_code) for r in found.collect()} == {
        ("menu", "a1 "): (1, "A1"), ("menu", ""): (1, None), ("menu", "zz"): (1, None), ("product", "7"): (1, None),
        ("user", "6"): (1, None), ("member", "m1"): (1, "M1"), ("book", "B9"): (1, None),
    }


def test_coverage_counts_children_once(spark):
    day = date(2024, 8, 1)
    event = lambda i, member, book, age=7: (i, member, book, day, "2024-08-01", "RMS_EB_RA", "ebook", age, "a", "F", "p")
    events = spark.createDataFrame(
        [event(1, "M1", "B1"), event(2, "M2", "B1"), event(3, "M3", "B9"), event(4, "M4", "B1"), event(5, "M9", "B1"), event(6, "M5", "B1", None)],
        "event_id int, member_code string, book_code string, day date, event_day string, action string, media_format string, age int,"
        " age_range string, gender string, privilege_code string",
    )
    members = spark.createDataFrame([("M1", "c1"), ("M2", "c1"), ("M3", "c3"), ("M4", None), ("M5", "c5"), ("M6", "c6")], "member_code string, child_id string")
    contents = spark.createDataFrame([("B1", "3", "EBOOK", "x")], "book_code string, book_idx string, content_type string, subject string")
    found = {r.stage: r.children for r in tr.child_feature_coverage(events, contents, members).collect()}
    assert found == {"members": 4, "events": 3, "contents": 2, "assignable": 2, "complete": 1}


def test_tables_from_other_sources_have_text_keys(spark):
    rows = spark.createDataFrame([("B1", "3", "EBOOK", "x")], "book_code string, book_idx string, content_type string, subject string")
    rows.createOrReplaceTempView("books_of_the_catalog")
    members = spark.createDataFrame([(7, "c")], "member_code int, child_id string").selectExpr("*", "'20240101' AS joined_ymd")
    tables = Tables(spark, {"contents": "books_of_the_catalog", "members": members})
    assert tables("contents").first().book_code == "B1" and tables("members").first().member_code == "7"
    with pytest.raises(MissingInputError, match="purchases"):
        tables("purchases")
