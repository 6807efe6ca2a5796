"""Search terms and distribution gaps on small built rows."""

import random

import pytest
from pyspark.sql import functions as F

from seglab import DEFAULT_AS_OF
from seglab.operators.distribution_gap import distribution_gaps
from seglab.plans.searches import parent_searches, search_term, search_terms_by_segment


@pytest.mark.parametrize("value, term", [
    ("%50oke", "poke"), ("Ｐｏｋｅ", "poke"), (" a \t b ", "a b"), ("é", "é"), ("%ED%95%9C", "한"),
    ("1+1", "1+1"), ("100%", "100%"), ("%zz", "%zz"), ("%ff", "%ff"), ("%20", ""), ("a%26b", "a&b"),
])
def test_spellings_of_a_term(value, term):
    assert search_term(value) == term


def test_searches_count_once_per_parent_and_visit(spark):
    visits = [
        ("v1", "u1", "page=1&keyword=Poke&keyword=other"), ("v1", "u1", "page=1&keyword=Poke&keyword=other"), ("v2", "u1", "keyword=%50OKE "),
        ("v3", "u2", "keyword=poke"), ("v4", "u2", "mykeyword=poke"), ("v5", "u2", "keyword=&x=1"), ("v6", "u2", None), ("v7", "u9", "keyword=poke"),
    ]
    log = spark.createDataFrame(visits, "log_id string, user_seq string, menu_params string").select(
        "*", F.lit("m").alias("menu_code"), F.lit("2024-05-01 10:00:00").alias("visited_at")
    )
    menus = spark.createDataFrame([("m", "Search")], "menu_code string, menu_name string")
    owners = [("c1", "p1", "u1"), ("c2", "p1", "u1"), ("c3", "p2", "u1"), ("c4", "p3", "u2")]
    memberships = spark.createDataFrame(owners, "contract_number string, parent_id string, user_seq string").select(
        "*", F.lit("M").alias("subscriber_type"), F.lit("1").alias("member_status")
    )
    searches = parent_searches(log, menus, memberships, DEFAULT_AS_OF)
    assert sorted(tuple(r) for r in searches.collect()) == [("p1", "poke", 2), ("p2", "poke", 2), ("p3", "poke", 1)]
    assigned = spark.createDataFrame([("p1", 4), ("p2", 4)], "parent_id string, cluster_label int")
    found = search_terms_by_segment(searches, assigned).collect()
    assert sorted(tuple(r) for r in found if r.cluster_label) == [(4, "poke", 4, 2)]
    assert [tuple(r) for r in found if r.cluster_label is None] == [(None, "poke", 1, 1)]


def test_gaps_equal_brute_force(spark):
    rng = random.Random(1)
    side = lambda n, shift: [(rng.choice((None, float("nan"), *range(9))), rng.gauss(shift, 1), None, 1.0 + shift) for _ in range(n)]
    left, right = side(300, 0.0), side(170, 1.0)
    schema = "few double, many double, none double, apart double"
    found = distribution_gaps(spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in left], schema),
                              spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in right], schema), schema.replace(" double", "").split(", "))
    found = {r.feature: r for r in found.collect()}
    for at, name in enumerate(("few", "many")):
        a, b = ([r[at] for r in rows if r[at] is not None and r[at] == r[at]] for rows in (left, right))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        assert (found[name].n_left, found[name].n_right) == (len(a), len(b))
        assert found[name].mean_left == pytest.approx(sum(a) / len(a))
        assert found[name].gap == pytest.approx(max(abs(share(a, x) - share(b, x)) for x in a + b))
    assert tuple(found["none"])[1:] == (0, 0, None, None, None) and found["apart"].gap == 1.0
