"""Segmentation operators against hand-worked values and NumPy brute force."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seglab.operators.centroids import Centroid, collect_centroids, label_centroids, label_positions
from seglab.operators.kmeans import refine_centroids
from seglab.operators.nearest import assign_nearest
from seglab.operators.projection import principal_axes, project
from seglab.operators.sampling import hash_sample
from seglab.operators.scaling import fit_scales, standardize


def test_centroid_means_skip_nan_and_null_and_number_labels(spark):
    rows = [(5, 1.0), (5, float("nan")), (5, None), (5, 3.0), (-1, 7.0), (None, 100.0), (9, float("nan"))]
    df = spark.createDataFrame(rows, "cluster int, x double")
    out = {r["cluster_label"]: r for r in label_centroids(df, ["x"]).collect()}
    assert set(out) == {-1, 5}  # label 9 has no defined mean, a null label is ignored
    assert out[5]["x"] == 2.0 and out[5]["rows"] == 4
    assert out[-1]["cluster"] == 0 and out[5]["cluster"] == 1


def test_label_positions(spark):
    df = spark.createDataFrame([("f", 5), ("f", 1), ("f", 5), ("f", None), ("g", 3)], "source_file string, cluster int")
    out = {(r["source_file"], r["cluster_label"]): r["position"] for r in label_positions(df, ["source_file"]).collect()}
    assert out == {("f", 1): 0, ("f", 5): 1, ("g", 3): 0}


def test_standardize_population_deviation_and_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, float("nan"))], "a double, b double")
    scales = fit_scales(df, ["a", "b"])
    out = standardize(df, ["a", "b"], scales).collect()
    a = [r["a"] for r in out]
    assert [round(v, 6) for v in a[:3]] == [-1.224745, 0.0, 1.224745] and a[3] is None
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, None]


def test_nearest_ties_labels_and_missing(spark):
    model = [Centroid(0, -1, (0.0, 0.0)), Centroid(1, 0, (10.0, 0.0)), Centroid(2, 2, (20.0, 0.0))]
    df = spark.createDataFrame([(1, 5.0, 0.0), (2, 11.0, 0.0), (3, 19.0, 0.0), (4, None, 0.0)], "id int, x double, y double")
    out = {r["id"]: r for r in assign_nearest(df, ["x", "y"], model).collect()}
    assert [out[i]["cluster"] for i in (1, 2, 3)] == [0, 1, 2]
    assert [out[i]["cluster_label"] for i in (1, 2, 3)] == [-1, 0, 2]
    assert out[1]["distance"] == 5.0
    assert out[4]["cluster"] is None and out[4]["cluster_label"] is None and out[4]["distance"] is None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50), st.integers(-50, 50)), min_size=1, max_size=30),
    centres=st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50), st.integers(-50, 50)), min_size=1, max_size=6),
)
def test_nearest_equals_brute_force(spark, points, centres):
    model = [Centroid(i, 10 * i, tuple(float(v) for v in c)) for i, c in enumerate(centres)]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id int, a double, b double, c double")
    got = {r["id"]: (r["cluster"], r["distance"]) for r in assign_nearest(df, ["a", "b", "c"], model).collect()}
    cm = np.array(centres, dtype=float)
    for i, p in enumerate(points):
        d2 = ((cm - np.array(p, dtype=float)) ** 2).sum(axis=1)
        best = int(np.flatnonzero(d2 == d2.min())[0])
        assert got[i][0] == best
        assert math.isclose(got[i][1], math.sqrt(d2[best]), rel_tol=1e-12, abs_tol=1e-12)


def test_sample_is_independent_of_partitioning(spark):
    rows = [("f", f"{i:03d}", i % 3) for i in range(10)]
    df = spark.createDataFrame(rows, "source_file string, customer_id string, cluster int")
    first = sorted(r["customer_id"] for r in hash_sample(df, 4, 42, "customer_id", ["source_file"]).collect())
    again = sorted(r["customer_id"] for r in hash_sample(df.repartition(7), 4, 42, "customer_id", ["source_file"]).collect())
    assert first == again and len(first) == 4
    import hashlib

    expected = sorted(sorted((hashlib.md5(f"42:{c}".encode()).hexdigest(), c) for _, c, _ in rows)[:4])
    assert first == sorted(c for _, c in expected)
    assert hash_sample(df, 5000, 42, "customer_id", ["source_file"]).count() == 10


def test_principal_axes_match_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double")
    axes = principal_axes(df, ["a", "b", "c", "d"], 2)
    cov = np.cov(data.T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    expected = vectors[:, np.argsort(values)[::-1][:2]].T
    for got, exp in zip(axes, expected):
        exp = exp if exp[np.argmax(np.abs(exp))] > 0 else -exp
        assert np.allclose(got, exp, atol=1e-8)
    xy = np.array([(r["x"], r["y"]) for r in project(df, ["a", "b", "c", "d"], axes).collect()])
    assert np.allclose(xy, data @ axes.T, atol=1e-8)


def test_kmeans_refit_matches_lloyd(spark):
    rng = np.random.default_rng(3)
    data = np.vstack([rng.integers(0, 10, size=(40, 2)), rng.integers(30, 40, size=(40, 2))]).astype(float)
    df = spark.createDataFrame([tuple(map(float, r)) for r in data] + [(None, 1.0)], "a double, b double")
    start = [Centroid(0, 7, (0.0, 0.0)), Centroid(1, 8, (5.0, 5.0)), Centroid(2, 9, (100.0, 100.0))]
    final, rounds, members, _ = refine_centroids(df, ["a", "b"], start, max_rounds=20)
    cur = np.array([c.coords for c in start])
    prev_assign = None
    for r in range(1, 21):
        d2 = ((data[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2)
        assign = d2.argmin(axis=1)
        new = cur.copy()
        for k in range(len(cur)):
            if (assign == k).any():
                new[k] = data[assign == k].mean(axis=0)
        cur = new
        if prev_assign is not None and (assign == prev_assign).all():
            break
        prev_assign = assign
    assert rounds == r
    assert np.allclose(np.array([c.coords for c in final]), cur)
    assert [members[k] for k in range(3)] == [int((assign == k).sum()) for k in range(3)]
    assert final[2].coords == (100.0, 100.0)  # an empty centroid stays put


def test_collect_centroids_orders_by_number(spark):
    df = spark.createDataFrame([(1, 4, 2, 1.0), (0, 2, 3, 0.0)], "cluster int, cluster_label int, rows bigint, x double")
    assert collect_centroids(df, ["x"]) == [Centroid(0, 2, (0.0,)), Centroid(1, 4, (1.0,))]
