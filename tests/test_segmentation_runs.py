"""Segmentation runs: reruns, earlier dates and input checks."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from seglab.plans import segment_jobs as sj
from seglab.plans import segmentation as sg
from seglab.sources.tables import MissingInputError


def test_rerun_replaces_only_its_date(spark, sf001, scratch):
    first = {r["dataset"]: r["rows"] for r in sj.segmentation_run_job(spark, sf001, date(2024, 7, 12), scratch).collect()}
    second = {r["dataset"]: r["rows"] for r in sj.segmentation_run_job(spark, sf001, date(2024, 8, 12), scratch).collect()}
    again = {r["dataset"]: r["rows"] for r in sj.segmentation_run_job(spark, sf001, date(2024, 8, 12), scratch).collect()}
    assert second == again
    layout = sj.OutputLayout(scratch)
    stored = spark.read.option("header", True).csv(layout.parent_segments)
    per_date = {r["run_date"]: r["count"] for r in stored.groupBy(F.col("run_date").cast("string").alias("run_date")).count().collect()}
    assert per_date == {"2024-07-12": first["parent_segments"], "2024-08-12": second["parent_segments"]}
    children = spark.read.option("header", True).csv(layout.child_segments)
    assert children.where(F.col("stnd_ymd").cast("string") == "2024-08-12").count() == second["child_segments"]


def test_missing_labelled_column_fails_by_name(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/labelled_profiles.parquet").drop("ct_click")
    with pytest.raises(MissingInputError, match="ct_click"):
        sg.labelled_profile_check(labelled)
    with pytest.raises(MissingInputError, match="cluster"):
        sg.centroids(labelled.drop("cluster"), sg.PARENTS)


def test_segments_use_positions_not_labels(spark, sf001):
    cents = {r["cluster"]: r["cluster_label"] for r in sj.child_centroids_job(spark, sf001).collect()}
    assert sorted(cents) == list(range(len(cents)))
    assert [cents[i] for i in sorted(cents)] == sorted(cents.values())
    assert cents[0] != 0  # child labels start at 1, so number and label differ


def test_command_line_run_writes_four_datasets(spark, data_dir, scratch, capsys):
    import os

    from seglab.__main__ import main

    main(["run", "--tables", os.path.join(data_dir, "sf0.001"), "--output", f"{scratch}/segments", "--as-of", "2024-08-12"])
    printed = capsys.readouterr().out
    for name in ("parent_segments", "parent_centroids", "child_segments", "child_centroids"):
        assert name in printed
        assert os.path.isdir(f"{scratch}/segments/{name}")
