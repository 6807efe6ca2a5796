"""Dated outputs, CSV and JDBC sources, keyed merges and stream restarts."""

import os
import uuid
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from seglab.operators.merge import merge_keyed, range_bucket, stored
from seglab.plans import feature_jobs as fj
from seglab.plans import ingest as ig
from seglab.plans import ingest_jobs as ij
from seglab.plans import segmentation as sg
from seglab.plans.label_model import accuracy, fit_label_model, training_rows
from seglab.sources.tables import MissingInputError, Tables
from seglab.streaming import jobs as st


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_missing_table_or_column_fails_by_name(spark, scratch):
    with pytest.raises(MissingInputError, match="purchases"):
        Tables(spark, scratch)("purchases")
    spark.createDataFrame([(1,)], "order_no bigint").write.parquet(f"{scratch}/purchases.parquet")
    with pytest.raises(MissingInputError, match="parent_id"):
        Tables(spark, scratch)("purchases")


def test_customer_merge_is_order_independent_and_idempotent(spark, scratch):
    schema = "customer_id string, birth_ymd string, gender_code string, status_code string, updated_at timestamp_ntz"
    from datetime import datetime

    v = [("a", "19800101", "F", "1", datetime(2020, 1, 1)), ("a", "19810101", "F", "1", datetime(2021, 1, 1)),
         ("a", "19820101", "M", "1", None), ("b", "19900101", "F", "1", None), ("b", None, "F", "2", None),
         ("c", "19700101", "F", "1", datetime(2020, 1, 1)), ("c", "19710101", "F", "1", datetime(2020, 1, 1))]
    batches = [spark.createDataFrame(v[i::3], schema) for i in range(3)]
    t1, t2 = f"{scratch}/one", f"{scratch}/two"
    for b in batches:
        merge_keyed(spark, t1, b, "customer_id", ig.newest_customer_version)
    for b in reversed(batches + [batches[0]]):
        merge_keyed(spark, t2, b, "customer_id", ig.newest_customer_version)
    one = sorted(map(tuple, stored(spark, t1).select(*ig.CUSTOMER_COLUMNS).collect()), key=str)
    two = sorted(map(tuple, stored(spark, t2).select(*ig.CUSTOMER_COLUMNS).collect()), key=str)
    assert one == two
    newest = {r[0]: r[1] for r in one}
    assert newest == {"a": "19810101", "b": "19900101", "c": "19710101"}


def test_purchase_upsert_in_batches_with_replay(spark, sf001, scratch):
    target = f"{scratch}/purchases"
    first = ij.purchase_upsert_job(spark, sf001, target=target, batches=3).count()
    again = ij.purchase_upsert_job(spark, sf001, target=target, batches=2)
    expected = spark.read.parquet(f"{sf001}/purchases.parquet").dropDuplicates(["order_no"])
    assert first == again.count() == expected.count()
    assert again.exceptAll(expected).count() == 0


def stage_stream_files(spark, table_path, folder, parts):
    """Split a table into files ordered by arrival time, as a stream would deliver them."""
    df = spark.read.parquet(table_path)
    bucket = F.ntile(parts).over(Window.orderBy("loaded_at", *df.columns[:1]))
    staged = df.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(1, parts + 1)]


def test_reading_profile_stream_survives_restart(spark, sf001, scratch):
    import shutil

    staged = stage_stream_files(spark, f"{sf001}/reading_events.parquet", f"{scratch}/staged", 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    state = f"{scratch}/state"
    for p in staged[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(source, os.path.basename(p) + ".parquet"))
    st.reading_profile_stream_job(spark, sf001, source=source, state_dir=state, max_files_per_trigger=1)
    # The first two deliveries again (repeats) plus the rest, then a restart from the saved progress.
    for p in staged:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(source, "late-" + os.path.basename(p) + ".parquet"))
    result = st.reading_profile_stream_job(spark, sf001, source=source, state_dir=state, max_files_per_trigger=2)
    batch = fj.reading_profile_job(spark, sf001)
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_label_model_held_out_accuracy(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    feats = [f"f{i}" for i in range(4)]
    centres = rng.normal(scale=6.0, size=(3, 4))
    rows = [(int(k), *map(float, centres[k] + rng.normal(size=4))) for k in rng.integers(0, 3, size=600)]
    df = spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{f} double" for f in feats))
    data = training_rows(df, feats)
    train, test = data.randomSplit([0.7, 0.3], seed=5)
    model = fit_label_model(train, feats)
    assert accuracy(model, test) > 0.9


def test_plans_stay_in_the_jvm_and_push_date_bounds(spark, sf001):
    rfm = fj.purchase_rfm_job(spark, sf001)
    plan = rfm._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "purchase_ymd" in plan and "GreaterThanOrEqual(purchase_ymd" in plan
    from seglab.plans import segment_jobs as sj

    t = Tables(spark, sf001)
    _, model = sj.parent_model(t)
    feats = fj.parent_features_of(t, date(2024, 8, 12))
    assigned = sj.parent_assignments(t, date(2024, 8, 12), model)

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert exchanges(assigned) == exchanges(feats)


def _deliver(staged, source, prefix):
    import shutil

    for p in staged:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(source, f"{prefix}-{os.path.basename(p)}.parquet"))


def test_app_activity_stream_survives_restart(spark, sf001, scratch):
    staged = stage_stream_files(spark, f"{sf001}/menu_log.parquet", f"{scratch}/staged", 3)
    source, state = f"{scratch}/source", f"{scratch}/state"
    os.makedirs(source)
    _deliver(staged[:1], source, "first")
    st.app_activity_stream_job(spark, sf001, source=source, state_dir=state, max_files_per_trigger=1)
    _deliver(staged, source, "again")  # every delivery once more, the first one repeated
    result = st.app_activity_stream_job(spark, sf001, source=source, state_dir=state, max_files_per_trigger=1)
    batch = fj.app_activity_job(spark, sf001)
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_purchase_stream_keeps_one_row_per_order_across_restarts(spark, sf001, scratch):
    df = spark.read.parquet(f"{sf001}/purchases.parquet")
    source, state = f"{scratch}/source", f"{scratch}/state"
    halves = df.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(f"{source}/a")
    first = st.purchase_dedup_stream_job(spark, sf001, source=f"{source}/a", state_dir=state).count()
    halves[1].unionByName(halves[0]).coalesce(1).write.mode("append").parquet(f"{source}/a")
    result = st.purchase_dedup_stream_job(spark, sf001, source=f"{source}/a", state_dir=state)
    expected = df.dropDuplicates(["order_no"])
    assert first <= expected.count()
    assert result.count() == expected.count() and result.exceptAll(expected).count() == 0


@pytest.mark.parametrize("more_files", [False, True])
def test_streams_keep_rows_for_later_run_dates(spark, sf001, scratch, more_files):
    early, late = date(2024, 6, 12), date(2024, 8, 12)
    for table, key, stream, batch in (
        ("reading_events", "event_id", st.reading_profile_stream_job, fj.reading_profile_job),
        ("menu_log", "log_id", st.app_activity_stream_job, fj.app_activity_job),
    ):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        source, state = f"{scratch}/{table}", f"{scratch}/{table}-state"
        first = rows.where(F.col(key) % 3 > 0) if more_files else rows
        first.coalesce(1).write.parquet(source)
        stream(spark, sf001, as_of=early, source=source, state_dir=state)
        if more_files:
            rows.where(F.col(key) % 3 == 0).coalesce(1).write.mode("append").parquet(source)
        result, expected = stream(spark, sf001, as_of=late, source=source, state_dir=state), batch(spark, sf001, as_of=late)
        assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_stream_without_qualifying_rows_gives_an_empty_table(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/reading_events.parquet").limit(5).withColumn("event_day", F.lit("none"))
    events.coalesce(1).write.parquet(f"{scratch}/source")
    assert st.reading_profile_stream_job(spark, sf001, source=f"{scratch}/source", state_dir=f"{scratch}/state").count() == 0


def test_merge_reads_touched_buckets_only_and_reports_unreadable_targets(spark, scratch, monkeypatch):
    batch = lambda *keys: spark.createDataFrame([(k, k) for k in keys], "k bigint, v bigint")
    target, seen = f"{scratch}/table", []

    def resolve(df):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return df.dropDuplicates(["k"])

    merge_keyed(spark, target, batch(1, 2_000_001), "k", resolve, range_bucket("k"))
    merge_keyed(spark, target, batch(2_000_002), "k", resolve, range_bucket("k"))
    assert "PartitionFilters: [" in seen[1] and "key_bucket" in seen[1].split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r.k for r in stored(spark, target).collect()) == [1, 2_000_001, 2_000_002]
    with open(f"{scratch}/broken.parquet", "wb") as file:
        file.write(b"this is no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge_keyed(spark, f"{scratch}/broken.parquet", batch(1), "k", resolve)


def test_months_as_delivered_and_labels_without_complete_rows(spark, scratch):
    rows = [("1", "", 5), ("2", None, 6), ("3", "202401", None), ("3", "202401", 4), ("4", "0202", 1)]
    spark.createDataFrame(rows, "parent_id string, snapshot_month string, points bigint").write.parquet(f"{scratch}/point_snapshots.parquet")
    found = {r.snapshot_month: (r.rows, r.restated) for r in ij.point_snapshot_load_job(spark, scratch).collect()}
    assert found == {"": (1, 0), None: (1, 0), "202401": (2, 1), "0202": (1, 0)}

    features = sg.CHILDREN.map_features
    columns = dict.fromkeys((*sg.PARENTS.map_features, *features))
    profile = lambda i, label, value: (f"{i}", "child_x.csv", label, *(value if c in features else None for c in columns))
    labelled = spark.createDataFrame(
        [profile(1, 1, 1.0), profile(2, 1, 2.0), profile(3, 2, None)],
        "customer_id string, source_file string, cluster int, " + ", ".join(f"{c} double" for c in columns),
    )
    found = {r.cluster_label: (r.rows, r.agree, r.share) for r in sg.self_assignment(labelled, sg.CHILDREN).collect()}
    assert found == {1: (2, 2, 1.0), 2: (0, 0, None)}
