"""Error bounds of the approximate reports, contents of the quarantines and centres of the segment maps."""

import random
from datetime import date

import pytest

from seglab.plans import ingest as ig
from seglab.plans import reports as rp
from seglab.plans import segmentation as sg


def test_estimated_children_stay_within_five_percent(spark):
    rng = random.Random(1)
    events = [(f"M{rng.randrange(9_000)}", date(2024, 8, d)) for d, n in ((1, 12_000), (2, 4_000), (3, 3)) for _ in range(n)]
    members = [(f"M{i}", None if i % 10 == 0 else f"c{i % 7_000}") for i in range(8_000)]
    child_of = dict(members)
    exact = {}
    for member, day in events:
        exact.setdefault(day, set()).add(child_of.get(member))
    frames = spark.createDataFrame(events, "member_code string, day date"), spark.createDataFrame(members, "member_code string, child_id string")
    found = {r.event_day: r.children for r in rp.daily_active_children(*frames, approximate=True).collect()}
    assert found.keys() == exact.keys()
    for day, children in exact.items():
        n = len(children - {None})
        assert abs(found[day] - n) <= 0.05 * n + 1


def test_estimated_quartiles_stay_within_one_percent_of_ranks(spark):
    rng = random.Random(2)
    values = [(float(int(rng.paretovariate(1.2) * 10)), rng.gauss(0, 5)) for _ in range(20_000)]
    found = rp.feature_quantiles(spark.createDataFrame(values, "a double, b double"), ["a", "b"]).collect()
    assert sorted((r.feature, r.p) for r in found) == [(f, p) for f in "ab" for p in (0.25, 0.5, 0.75)]
    for r in found:
        column = [v["ab".index(r.feature)] for v in values]
        below, up_to = sum(v < r.value for v in column), sum(v <= r.value for v in column)
        assert below <= (r.p + 0.01) * len(column) and up_to >= (r.p - 0.01) * len(column)


def test_quarantines_hold_every_invalid_row_with_its_first_reason(spark):
    day = "2024-08-01 10:00:00"
    visits = [(1, None, "", day), (2, 5, "", day), (3, 5, None, day), (4, 5, "A", "2024-13-01 10:00:00"), (5, 5, "A", day), (5, 5, "A", day), (6, 5, "A", None), (6, 5, "A", None)]
    raw = spark.createDataFrame(visits, "log_id bigint, user_seq bigint, menu_code string, visited_at string").selectExpr("*", "'' AS menu_params", "now() AS loaded_at")
    clean, quarantine = ig.split_menu_log(raw)
    assert [r.log_id for r in clean.collect()] == [5]
    assert sorted((r.log_id, r.reason) for r in quarantine.collect()) == [
        (1, "null_user"), (2, "empty_menu"), (3, "empty_menu"), (4, "bad_time"), (6, "bad_time"), (6, "bad_time"),
    ]
    days = ["2024-08-01", "2024-08-01", "2024-02-30", "20240801", "", None]
    events = spark.createDataFrame([(max(i, 1), d) for i, d in enumerate(days)], "event_id bigint, event_day string")
    events = events.selectExpr("*", *(f"'' AS {c}" for c in ig.EVENT_COLUMNS if c not in ("event_id", "event_day")))
    clean, quarantine = ig.split_reading_events(events)
    assert [(r.event_id, r.event_day) for r in clean.collect()] == [(1, date(2024, 8, 1))]
    assert sorted(r.event_id for r in quarantine.collect()) == [2, 3, 4, 5]


def test_map_centres_are_means_of_placed_and_labelled_rows(spark):
    points = [(0, 1.0, 2.0), (0, 3.0, 6.0), (1, -4.0, 0.0), (None, 9.0, 9.0), (1, None, None)]
    placed = spark.createDataFrame(points, "cluster int, x double, y double")
    found = {(r.population, r.cluster_label): (r.rows, r.x, r.y) for r in sg.map_centres({"p": placed, "c": placed.where("cluster = 1")}).collect()}
    assert found == {("p", 0): (2, pytest.approx(2.0), pytest.approx(4.0)), ("p", 1): (1, -4.0, 0.0), ("c", 1): (1, -4.0, 0.0)}
