"""Sessions, histories, silhouettes, set joins and daily summaries on rows built by hand or at random."""

import os
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F

from seglab.operators import similar_sets as similar_sets_module
from seglab.operators.silhouette import segment_silhouettes
from seglab.operators.similar_sets import similar_sets
from seglab.plans import active_children as ac
from seglab.plans import histories as hs
from seglab.plans import journeys as jn
from seglab.plans.reading import qualifying_events
from seglab.sources.tables import Tables

VISIT = "log_id int, parent_id string, menu_name string, visited_at timestamp_ntz, product_view boolean"


def visits(spark, rows):
    """Visits ``(parent, minutes since the evening of 1 May, menu, product view)``."""
    evening = datetime(2024, 5, 1, 23, 0)
    return spark.createDataFrame([(i, p, m, evening + timedelta(minutes=t), v) for i, (p, t, m, v) in enumerate(rows)], VISIT)


def test_sessions_run_past_midnight(spark):
    rows = [("p", 0, "a", False), ("p", 30, "b", True), ("p", 60, "a", True), ("p", 90.02, "c", False), ("q", 5, "a", False), ("p", 45, "a", False)]
    rows += [("n", t, "ab"[t % 2], False) for t in range(0, 4000, 25)]  # for almost three days without a pause
    found = {(r.parent_id, r.started.minute): tuple(r)[3:] for r in jn.app_sessions(visits(spark, rows)).collect()}
    assert found == {
        ("p", 0): (4, 2, "a", "a", 2), ("p", 30): (1, 1, "c", "c", 0), ("q", 5): (1, 1, "a", "a", 0), ("n", 0): (160, 2, "a", "b", 0),
    }


def test_chances_of_a_product_view(spark):
    # home -> list or nothing; list -> product or home; an island of two menus that only lead to each other.
    rows = [("a", 0, "home", False), ("a", 1, "list", False), ("a", 2, "list", True), ("b", 0, "home", False), ("b", 1441, "list", True)]
    rows += [("c", 0, "list", False), ("c", 1, "home", False)]
    rows += [("d", t, ("x", "y")[t % 2], False) for t in range(5)]
    changes = jn.menu_changes(visits(spark, rows))
    found = {r.menu_name: (r.visits, r.direct, r.chance) for r in jn.product_view_chances(changes).collect()}
    # chance(home) = chance(list) / 3 and chance(list) = 1/2 + chance(home) / 2
    assert found["home"] == (3, 0.0, pytest.approx(0.2)) and found["list"] == (2, 0.5, pytest.approx(0.6))
    assert found["x"] == (3, 0.0, 0.0) and found["y"] == (2, 0.0, 0.0)
    assert jn.product_view_chances(changes.limit(0)).count() == 0


def test_first_day_outside_a_window(spark):
    days = [date(2023, 1, 27) + timedelta(days=i) for i in range(430)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    found = df.select("d", *[hs.first_day_without(F.col("d"), m).alias(f"m{m}") for m in (1, 6, 12)]).collect()
    for m in (1, 6, 12):
        for r in found:
            x = r[f"m{m}"]
            assert x - relativedelta(months=m) > r.d >= x - timedelta(days=1) - relativedelta(months=m)


def test_silhouettes_equal_all_pairs(spark):
    random.seed(6)
    big = 3 * 10**9
    rows = [(s, big + random.choice((0, 0, 1, 40 * s)), random.randrange(3)) for s in (1, 1, 2, 5) for _ in range(12)] + [(7, big, 1), (8, 0, 0), (8, 0, 0)]
    distance = lambda x, y: (x[1] - y[1]) ** 2 + (x[2] - y[2]) ** 2
    expected = {}
    for i, x in enumerate(rows):
        means = {}
        for label in {r[0] for r in rows}:
            others = [distance(x, y) for j, y in enumerate(rows) if j != i and y[0] == label]
            means[label] = sum(others) / len(others) if others else None
        a, b = means.pop(x[0]), min(means.values())
        expected.setdefault(x[0], []).append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    df = spark.createDataFrame(rows, "cluster_label int, x bigint, y int")
    found = {r.cluster_label: (r.members, r.silhouette, r.misplaced) for r in segment_silhouettes(df, ["x", "y"]).collect()}
    assert found == {s: (len(v), pytest.approx(sum(v) / len(v), abs=1e-9), sum(x < -1e-9 for x in v)) for s, v in expected.items()}
    only = segment_silhouettes(df.where("cluster_label = 1"), ["x", "y"]).first()
    assert (only.members, only.silhouette, only.misplaced) == (24, 0.0, 0)


@pytest.mark.parametrize("min_share, min_common", [(0.1, 3), (0.5, 1), (0.3, 2)])
def test_similar_sets_equal_all_pairs(spark, min_share, min_common):
    random.seed(min_common)
    # Some members are in nearly all sets, and some sets have no others.
    sets = {f"s{i:02}": set(random.sample(range(60), random.randrange(1, 9))) | set(random.sample(range(60, 65), random.randrange(5))) for i in range(70)}
    sets |= {f"t{i}": {60, 61, 62, 63 + i % 2} for i in range(4)}
    expected = {
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_common and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= min_share
    }
    df = spark.createDataFrame([(s, m) for s, members in sets.items() for m in members], "set_id string, member int")
    found = [tuple(r) for r in similar_sets(df, min_share, min_common).select("set_a", "set_b", "size_a", "size_b", "common").collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_sets_of_a_common_member_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets_module, "PAIRS_PER_TASK", 500)
    rows = [(f"s{i:03}", 5, (200, "everywhere")) for i in range(200)] + [(f"s{i:03}", 5, (2, f"m{i // 2}")) for i in range(200)]
    met = similar_sets_module._meetings(spark.createDataFrame(rows, "set_id string, size int, rank struct<in_sets: bigint, member: string>"))
    by_task = met.groupBy(F.spark_partition_id().alias("task")).count().agg(F.sum("count"), F.max("count")).first()
    assert by_task[0] == 200 * 200 + 100 * 4 and by_task[1] < 200 * 200 / 4


def test_states_are_spread_over_run_dates_last(spark):
    at = lambda month, hour=0: datetime(2024, month, 1, hour)
    records = [
        ("a", "20000229", "F", "1", None), ("a", "20000101", "F", "2", at(2)), ("a", "20000102", "M", "1", at(2)), ("a", "20000102", "M", "1", at(2)),
        ("a", None, None, "3", at(3, 1)), ("b", "19900101", "M", "1", at(4, 1)),
    ]
    records = spark.createDataFrame(records, "customer_id string, birth_ymd string, gender_code string, status_code string, updated_at timestamp_ntz")
    balances = spark.createDataFrame([("a", "202401", 5), ("a", "202401", 7), ("a", "202403", None), ("c", "202401", 1)], "parent_id string, snapshot_month string, points bigint")
    states = hs.customer_states(records, balances, [date(2024, m, 1) for m in (1, 2, 3, 4)])
    assert sorted((r.run_date.month, *tuple(r)[1:]) for r in states.collect()) == [
        (1, "a", 23, "F", "1", None, None), (2, "a", 24, "M", "1", at(2), 7), (3, "a", 24, "M", "1", at(2), 7), (4, "a", None, None, "3", at(3, 1), None),
    ]
    after = states._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Exchange" not in after and "Sort" not in after


def test_daily_summaries_estimate_any_period(spark, sf001, scratch):
    t = Tables(spark, sf001)
    events, members = t("reading_events"), t("members")
    exact = {}
    for r in qualifying_events(events, None).join(members, "member_code", "left").select("day", "child_id").distinct().collect():
        exact.setdefault(r.day, set()).add(r.child_id)
    # In two deliveries that overlap, the second with days of the first.
    first = events.where("event_id % 3 <> 0")
    ac.renew_daily_summaries(first, members, f"{scratch}/days")
    ac.renew_daily_summaries(events.where("event_id % 3 <> 1"), members, f"{scratch}/days")
    found = ac.active_children(spark, f"{scratch}/days").collect()
    assert [r.day for r in sorted(found)] == sorted(exact)
    for r in found:
        for n in (7, 30, 365):
            children = set().union(*(exact.get(r.day - timedelta(days=i), ()) for i in range(n))) - {None}
            assert abs(r[f"last_{n}"] - len(children)) <= 0.05 * len(children) + 1


def test_only_the_days_of_later_events_are_renewed(spark, sf001, scratch):
    t = Tables(spark, sf001)
    ac.renew_daily_summaries(t("reading_events").where("event_day >= '2024-07'"), t("members"), f"{scratch}/days")
    files = lambda: {d: sorted(os.listdir(f"{scratch}/days/{d}")) for d in os.listdir(f"{scratch}/days") if d.startswith("day=")}
    before = files()
    ac.renew_daily_summaries(t("reading_events").where("event_day = '2024-07-09'"), t("members"), f"{scratch}/days")
    assert {d for d, names in files().items() if names != before[d]} == {"day=2024-07-09"}
