"""Segmentation jobs: centroids, maps, assignments, dated outputs and the full run.

Assignments are written as CSV datasets with a header under an output folder
(by default a new folder under the session's shared checkpoint location), one
partition per run date, so a rerun replaces only its date.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from seglab import DEFAULT_AS_OF, codes
from seglab.operators.centroids import Centroid
from seglab.operators.kmeans import Refit, complete, refine_centroids
from seglab.operators.nearest import nearest_index
from seglab.plans import segmentation as sg
from seglab.plans.feature_jobs import parent_features_of, reading_profile_of
from seglab.session import reliable_checkpoint, work_dir
from seglab.sources.labelled_csv import newest_files, scan_labelled_files
from seglab.sources.sinks import CSV_OPTIONS, DatedOutput, folder_exists, publish_csv_file, publish_dated, read_dated, write_dated
from seglab.sources.tables import Tables

PARENT_DATE_COL = "run_date"
CHILD_DATE_COL = "stnd_ymd"


@dataclass(frozen=True)
class OutputLayout:
    """Where the four dated datasets of a segmentation run live."""

    root: str

    @property
    def parent_segments(self) -> str:
        return f"{self.root}/parent_segments"

    @property
    def parent_centroids(self) -> str:
        return f"{self.root}/parent_centroids"

    @property
    def child_segments(self) -> str:
        return f"{self.root}/child_segments"

    @property
    def child_centroids(self) -> str:
        return f"{self.root}/child_centroids"


def layout(spark: SparkSession, output_root: str | None) -> OutputLayout:
    return OutputLayout(output_root or work_dir(spark, "outputs", uuid.uuid4().hex))


# ------------------------------------------------------------ centroids

def labelled_profile_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, labelled rows, labels and incomplete rows per labelled profile file."""
    return sg.labelled_profile_check(Tables(spark, root)("labelled_profiles"))


def labelled_sample_job(spark: SparkSession, root: str, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """The reproducible sample of at most n rows per labelled file."""
    sample = sg.labelled_sample(Tables(spark, root)("labelled_profiles"), n, seed)
    return sample.select("source_file", "customer_id", "cluster", "sample_rank")


def parent_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-label means of the eight parent assignment features over the sample."""
    return sg.centroids(Tables(spark, root)("labelled_profiles"), sg.PARENTS)


def child_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-label means of the ten child features over the sample."""
    return sg.centroids(Tables(spark, root)("labelled_profiles"), sg.CHILDREN)


def cluster_label_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Position of each label among its file's sorted sample labels."""
    return sg.cluster_label_positions(Tables(spark, root)("labelled_profiles"))


def labelled_self_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    """How often sampled labelled rows are nearest to their own label's centroid."""
    labelled = Tables(spark, root)("labelled_profiles")
    return sg.self_assignment(labelled, sg.PARENTS).unionByName(sg.self_assignment(labelled, sg.CHILDREN))


def parent_standardized_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The parent sample's thirteen map features standardized over the sample."""
    return sg.standardized_sample(Tables(spark, root)("labelled_profiles"), sg.PARENTS)


def parent_segment_map_job(spark: SparkSession, root: str) -> DataFrame:
    """Sampled labelled parents on the plane of their two leading principal axes."""
    return sg.segment_map(Tables(spark, root)("labelled_profiles"), sg.PARENTS)


def child_segment_map_job(spark: SparkSession, root: str) -> DataFrame:
    """Sampled labelled children on the plane of their two leading principal axes."""
    return sg.segment_map(Tables(spark, root)("labelled_profiles"), sg.CHILDREN)


def segment_map_centres_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean map position per population and label."""
    labelled = Tables(spark, root)("labelled_profiles")
    return sg.map_centres({"parents": sg.segment_map(labelled, sg.PARENTS), "children": sg.segment_map(labelled, sg.CHILDREN)})


# ------------------------------------------------------------ assignment

def parent_assignments(t: Tables, as_of: date, model: list[Centroid], scales=None) -> DataFrame:
    return sg.assign(parent_features_of(t, as_of), sg.PARENTS, model, scales)


def child_assignments(t: Tables, as_of: date, model: list[Centroid], scales=None) -> DataFrame:
    return sg.assign(reading_profile_of(t, as_of), sg.CHILDREN, model, scales)


def _model(t: Tables, population: sg.Population, n: int | None) -> tuple[DataFrame, list[Centroid]]:
    """The centroid table as a small DataFrame and as the model, from one collect of k rows."""
    centroids = sg.centroids(t("labelled_profiles"), population, n)
    rows = centroids.orderBy("cluster").collect()
    frame = t.spark.createDataFrame(rows, centroids.schema)
    model = [Centroid(int(r["cluster"]), int(r["cluster_label"]), tuple(float(r[f]) for f in population.assign_features)) for r in rows]
    sg.require_population(model, population)
    return frame, model


def parent_model(t: Tables, n: int | None = codes.SAMPLE_SIZE) -> tuple[DataFrame, list[Centroid]]:
    return _model(t, sg.PARENTS, n)


def child_model(t: Tables) -> tuple[DataFrame, list[Centroid]]:
    return _model(t, sg.CHILDREN, codes.SAMPLE_SIZE)


def _check_parent_inputs(t: Tables) -> None:
    t.check("labelled_profiles", "purchases", "point_snapshots", "customer_records", "contracts", "menu_log", "menus", "materials", "memberships")
    sg.check_labelled(t("labelled_profiles"), sg.PARENTS)


def _check_child_inputs(t: Tables) -> None:
    t.check("labelled_profiles", "reading_events", "contents", "members")
    sg.check_labelled(t("labelled_profiles"), sg.CHILDREN)


def segment_parents_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Assign complete parent feature rows to the nearest parent centroid and write them.

    Writes the assignments and the labelled centroids for ``as_of`` and
    returns the assignments as stored.
    """
    t = Tables(spark, root)
    _check_parent_inputs(t)
    out = layout(spark, output_root)
    cents, model = parent_model(t)
    assigned = parent_assignments(t, as_of, model)
    publish_dated(
        [DatedOutput(assigned, out.parent_segments, PARENT_DATE_COL), DatedOutput(cents, out.parent_centroids, PARENT_DATE_COL)], as_of
    )
    return read_dated(spark, out.parent_segments, assigned.schema, PARENT_DATE_COL, as_of).drop(PARENT_DATE_COL)


def segment_children_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Assign every child reading profile to the nearest child centroid and write them."""
    t = Tables(spark, root)
    _check_child_inputs(t)
    out = layout(spark, output_root)
    cents, model = child_model(t)
    assigned = child_assignments(t, as_of, model)
    publish_dated(
        [DatedOutput(assigned, out.child_segments, CHILD_DATE_COL), DatedOutput(cents, out.child_centroids, CHILD_DATE_COL)], as_of
    )
    return read_dated(spark, out.child_segments, assigned.schema, CHILD_DATE_COL, as_of).drop(CHILD_DATE_COL)


def segmentation_run_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Build parent and child features and segments for ``as_of`` and write all four datasets.

    Every input is checked before anything is written; both assignment tables
    are computed once and checkpointed, and the four datasets are published
    together, so a failed run leaves all earlier outputs as they were.
    Returns the number of rows each dataset holds for ``as_of``.
    """
    t = Tables(spark, root)
    _check_parent_inputs(t)
    _check_child_inputs(t)
    out = layout(spark, output_root)
    p_cents, p_model = parent_model(t)
    c_cents, c_model = child_model(t)
    parents = reliable_checkpoint(parent_assignments(t, as_of, p_model))
    children = reliable_checkpoint(child_assignments(t, as_of, c_model))
    publish_dated(
        [
            DatedOutput(parents, out.parent_segments, PARENT_DATE_COL), DatedOutput(p_cents, out.parent_centroids, PARENT_DATE_COL),
            DatedOutput(children, out.child_segments, CHILD_DATE_COL), DatedOutput(c_cents, out.child_centroids, CHILD_DATE_COL),
        ],
        as_of,
    )
    stored = [
        ("parent_segments", read_dated(spark, out.parent_segments, parents.schema, PARENT_DATE_COL, as_of)),
        ("parent_centroids", read_dated(spark, out.parent_centroids, p_cents.schema, PARENT_DATE_COL, as_of)),
        ("child_segments", read_dated(spark, out.child_segments, children.schema, CHILD_DATE_COL, as_of)),
        ("child_centroids", read_dated(spark, out.child_centroids, c_cents.schema, CHILD_DATE_COL, as_of)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in stored]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def segment_parents_all_labelled_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parent assignment with centroids from every labelled parent row."""
    t = Tables(spark, root)
    _, model = parent_model(t, n=None)
    return parent_assignments(t, as_of, model).select("parent_id", "cluster", "cluster_label", "distance")


def parent_segments_standardized_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parent assignment in feature space standardized by the labelled sample."""
    t = Tables(spark, root)
    _, model = parent_model(t)
    scales = sg.sample_scales(t("labelled_profiles"), sg.PARENTS)
    return parent_assignments(t, as_of, model, scales).select("parent_id", "cluster", "cluster_label", "distance")


def child_segments_standardized_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Child assignment in feature space standardized by the labelled sample."""
    t = Tables(spark, root)
    _, model = child_model(t)
    scales = sg.sample_scales(t("labelled_profiles"), sg.CHILDREN)
    return child_assignments(t, as_of, model, scales).select("child_id", "cluster", "cluster_label", "distance")


def scaling_effect_matrix_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Parents per (raw-distance label, standardized-distance label) pair.

    Both assignments are computed in the same projection over the parent
    features, so no join is needed.
    """
    t = Tables(spark, root)
    _, model = parent_model(t)
    scales = sg.sample_scales(t("labelled_profiles"), sg.PARENTS)
    feats = parent_features_of(t, as_of)
    raw = sg.assign(feats, sg.PARENTS, model).withColumnRenamed("cluster_label", "raw_label").drop("cluster", "distance")
    both = sg.assign(raw, sg.PARENTS, model, scales).withColumnRenamed("cluster_label", "scaled_label")
    return both.groupBy("raw_label", "scaled_label").agg(F.count(F.lit(1)).alias("parents"))


# ------------------------------------------------------------ outputs

def parent_segment_output_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Write the dated parent assignments as CSV with a header and read them back."""
    out = layout(spark, output_root)
    assigned = segment_parents_job(spark, root, as_of, out.root)
    stored = read_dated(spark, out.parent_segments, assigned.schema, PARENT_DATE_COL, as_of)
    return stored.select(PARENT_DATE_COL, "parent_id", "cluster", "cluster_label", "distance")


def child_segment_output_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Write the child assignments under the run-date partition and read the dataset back."""
    out = layout(spark, output_root)
    assigned = segment_children_job(spark, root, as_of, out.root)
    stored = read_dated(spark, out.child_segments, assigned.schema, CHILD_DATE_COL)
    return stored.select(CHILD_DATE_COL, "child_id", "cluster", "cluster_label", "distance")


def centroid_output_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Write both populations' labelled centroids for ``as_of`` and read them back."""
    t = Tables(spark, root)
    out = layout(spark, output_root)
    parts = []
    for population, path, date_col, model in (
        (sg.PARENTS, out.parent_centroids, PARENT_DATE_COL, parent_model),
        (sg.CHILDREN, out.child_centroids, CHILD_DATE_COL, child_model),
    ):
        cents, _ = model(t)
        write_dated(cents, path, as_of, date_col)
        stored = read_dated(spark, path, cents.schema, date_col, as_of)
        parts.append(
            stored.select(
                F.lit(population.name).alias("population"),
                F.col(date_col).alias("run_date"),
                "cluster",
                "cluster_label",
                F.array(*[F.col(f) for f in population.assign_features]).alias("features"),
            )
        )
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------ refits

def _refit_frame(spark: SparkSession, population: sg.Population, refit: Refit) -> DataFrame:
    schema = StructType(
        [StructField("cluster", IntegerType()), StructField("cluster_label", IntegerType()), StructField("rounds", IntegerType()), StructField("members", LongType())]
        + [StructField(f, DoubleType()) for f in population.assign_features]
    )
    rows = [(c.cluster, c.label, refit.rounds, int(refit.members.get(c.cluster, 0)), *c.coords) for c in refit.final]
    return spark.createDataFrame(rows, schema)


def parent_kmeans_refit_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, max_rounds: int = 20) -> DataFrame:
    """Parent centroids refined on the whole current parent population."""
    t = Tables(spark, root)
    _, model = parent_model(t)
    return _refit_frame(spark, sg.PARENTS, refine_centroids(parent_features_of(t, as_of), sg.PARENTS.assign_features, model, max_rounds))


def child_kmeans_refit_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, max_rounds: int = 20) -> DataFrame:
    """Child centroids refined on all current reading profiles."""
    t = Tables(spark, root)
    _, model = child_model(t)
    return _refit_frame(spark, sg.CHILDREN, refine_centroids(reading_profile_of(t, as_of), sg.CHILDREN.assign_features, model, max_rounds))


def labelled_profiles_refresh_job(
    spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, folder: str | None = None, max_rounds: int = 20
) -> DataFrame:
    """Write the next pair of labelled files from the whole current population, and return their rows.

    Labels are those of the refitted centroids. Each file keeps its base name and lies in a folder of ``folder`` that is named
    for the run date, so that the next scan of ``folder`` picks it up; earlier files stay. It fails before writing if an
    earlier file's path would sort behind the new one's, as that file would be picked again.
    """
    t = Tables(spark, root)
    folder = folder or work_dir(spark, "labelled-profiles", uuid.uuid4().hex)
    target = f"{folder}/refreshed-{as_of.isoformat()}"
    names = []
    for population, model_of, features_of in ((sg.PARENTS, parent_model, parent_features_of), (sg.CHILDREN, child_model, reading_profile_of)):
        name = sg.file_rows(t("labelled_profiles"), population).agg(F.max("source_file")).first()[0]
        _, model = model_of(t)
        people = reliable_checkpoint(features_of(t, as_of))
        refit = refine_centroids(people, population.assign_features, model, max_rounds)
        labels = F.array(*[F.lit(c.label) for c in refit.last])
        label = F.element_at(labels, nearest_index(population.assign_features, refit.last) + 1)
        rows = people.where(complete(population.assign_features) & F.col(population.key).isNotNull()).select(
            F.col(population.key).alias("customer_id"), label.alias("cluster"), *[F.col(f).cast("double").alias(f) for f in population.map_features]
        )
        names.append((name, rows))
    if folder_exists(spark, folder):
        for name, path in newest_files(spark, folder, [n for n, _ in names]).items():
            if path.split(":", 1)[-1].lstrip("/") > f"{target}/{name}".split(":", 1)[-1].lstrip("/"):
                raise ValueError(f"{path} sorts behind {target}, so the next run would not take the refreshed file")
    for name, rows in names:
        publish_csv_file(rows, target, name)
    return scan_labelled_files(spark, folder, [n for n, _ in names])


def segment_label_model_job(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Train a segment-label classifier on labelled parents and score every current parent."""
    from seglab.plans.label_model import fit_label_model, score, training_rows

    t = Tables(spark, root)
    labelled = sg.file_rows(t("labelled_profiles"), sg.PARENTS)
    model = fit_label_model(training_rows(labelled, sg.PARENTS.map_features), sg.PARENTS.map_features)
    return score(model, parent_features_of(t, as_of), "parent_id", sg.PARENTS.map_features)


def segmentation_from_sources_job(
    spark: SparkSession, sources: Mapping[str, DataFrame | str], as_of: date = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """The full segmentation run on tables from any mix of sources; returns every customer's segment as written.

    ``sources`` maps each table name to a DataFrame (a warehouse or CSV scan) or to the name of a catalog table.
    """
    out = layout(spark, output_root)
    segmentation_run_job(spark, sources, as_of, out.root)
    types = {"cluster": "int", "cluster_label": "int", "distance": "double"}
    parts = []
    for name, path, date_col, key in (
        ("parents", out.parent_segments, PARENT_DATE_COL, "parent_id"), ("children", out.child_segments, CHILD_DATE_COL, "child_id"),
    ):
        rows = spark.read.options(**CSV_OPTIONS).csv(f"{path}/{date_col}={as_of.isoformat()}")
        columns = [F.col(c).cast(kind).alias(c) for c, kind in types.items()]
        parts.append(rows.select(F.lit(name).alias("population"), F.col(key).alias("customer_id"), *columns))
    return parts[0].unionByName(parts[1])
