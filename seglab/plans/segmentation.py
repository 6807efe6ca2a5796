"""Segment centroids from labelled profiles and nearest-segment assignment.

Labelled profiles arrive as the rows of two files: parents (``parents_*.csv``)
and children (``child_*.csv``). A reproducible hash sample of each file gives
per-label centroids; every current parent or child is then assigned to the
nearest centroid by Euclidean distance, on raw values by default or after
standardizing with the sample's statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab import codes
from seglab.operators.centroids import Centroid, collect_centroids, label_centroids, label_positions, missing_as_null
from seglab.operators.nearest import assign_nearest
from seglab.operators.projection import principal_axes, project
from seglab.operators.sampling import hash_sample
from seglab.operators.scaling import Scale, fit_scales, standardize, standardize_centroids
from seglab.sources.tables import MissingInputError, require_columns
from seglab.session import reliable_checkpoint


@dataclass(frozen=True)
class Population:
    """Which labelled file a population's seed comes from and its features."""

    name: str
    file_prefix: str
    key: str
    assign_features: tuple[str, ...]
    map_features: tuple[str, ...]


PARENTS = Population("parents", codes.PARENT_FILE_PREFIX, "parent_id", codes.PARENT_ASSIGN_FEATURES, codes.PARENT_MAP_FEATURES)
CHILDREN = Population("children", codes.CHILD_FILE_PREFIX, "child_id", codes.CHILD_FEATURES, codes.CHILD_FEATURES)


def check_labelled(labelled: DataFrame, population: Population) -> DataFrame:
    """Fail by name unless the labelled rows carry the label and the population's features."""
    return require_columns(labelled, "labelled_profiles", ("customer_id", "source_file", "cluster", *population.map_features))


def file_rows(labelled: DataFrame, population: Population) -> DataFrame:
    """Rows of the population's labelled file."""
    name = F.col("source_file")
    return check_labelled(labelled, population).where(
        name.startswith(population.file_prefix) & name.endswith(codes.LABELLED_FILE_SUFFIX)
    )


def labelled_sample(labelled: DataFrame, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """At most ``n`` rows per file, the lowest by seeded hash of customer_id, numbered from 1."""
    return hash_sample(labelled, n, seed, "customer_id", group_cols=["source_file"])


def seed_rows(labelled: DataFrame, population: Population, n: int | None = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """The sample centroids are computed from; ``n=None`` takes the whole file."""
    rows = file_rows(labelled, population)
    if n is None:
        return rows
    return hash_sample(rows, n, seed, "customer_id", group_cols=["source_file"])


def centroids(labelled: DataFrame, population: Population, n: int | None = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """Per-label centroids of the assignment features over the seed sample."""
    return label_centroids(seed_rows(labelled, population, n, seed), population.assign_features)


def centroid_model(labelled: DataFrame, population: Population, n: int | None = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> list[Centroid]:
    return collect_centroids(centroids(labelled, population, n, seed), population.assign_features)


def sample_scales(labelled: DataFrame, population: Population, features: Sequence[str] | None = None, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> dict[str, Scale]:
    return fit_scales(seed_rows(labelled, population, n, seed), features or population.assign_features)


def assign(df: DataFrame, population: Population, model: Sequence[Centroid], scales: dict[str, Scale] | None = None) -> DataFrame:
    """Every row of ``df`` with its nearest centroid's number, label and distance."""
    if scales is not None:
        model = standardize_centroids(list(model), population.assign_features, scales)
    return assign_nearest(df, population.assign_features, model, scales)


def cluster_label_positions(labelled: DataFrame, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """Position of each label among the sorted labels of its file's sample."""
    return label_positions(labelled_sample(labelled, n, seed), ["source_file"])


def self_assignment(labelled: DataFrame, population: Population, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """Agreement of each sampled labelled row's nearest centroid with its own label."""
    sample = seed_rows(labelled, population, n, seed)
    model = collect_centroids(label_centroids(sample, population.assign_features), population.assign_features)
    complete = F.col("cluster").isNotNull()
    for f in population.assign_features:
        complete = complete & missing_as_null(F.col(f)).isNotNull()
    # A label without a complete row stays in the report, with no rows and no share.
    rows = sample.where(F.col("cluster").isNotNull()).withColumn("complete", complete).withColumnRenamed("cluster", "own_label")
    assigned = assign_nearest(rows, population.assign_features, model).select(
        "source_file", "own_label", "complete", F.col("cluster_label").alias("assigned_label")
    )
    return assigned.groupBy("source_file", F.col("own_label").alias("cluster_label")).agg(
        F.count_if("complete").alias("rows"), F.count_if(F.col("complete") & (F.col("assigned_label") == F.col("own_label"))).alias("agree")
    ).withColumn("share", F.when(F.col("rows") > 0, F.col("agree") / F.col("rows")))


def standardized_sample(labelled: DataFrame, population: Population, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """The sample with its map features standardized over the sample."""
    sample = seed_rows(labelled, population, n, seed)
    scales = fit_scales(sample, population.map_features)
    return standardize(sample, population.map_features, scales).select("sample_rank", "customer_id", "cluster", *population.map_features)


def segment_map(labelled: DataFrame, population: Population, n: int = codes.SAMPLE_SIZE, seed: int = codes.SAMPLE_SEED) -> DataFrame:
    """Each sampled row placed on the plane of the two leading principal axes."""
    scaled = reliable_checkpoint(standardized_sample(labelled, population, n, seed))
    axes = principal_axes(scaled, population.map_features, k=2)
    return project(scaled, population.map_features, axes).select("sample_rank", "customer_id", "cluster", "x", "y")


def map_centres(maps: dict[str, DataFrame]) -> DataFrame:
    """Mean map position per population and label."""
    parts = []
    for name, m in maps.items():
        parts.append(
            m.where(F.col("cluster").isNotNull() & F.col("x").isNotNull())
            .groupBy(F.col("cluster").alias("cluster_label"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("x").alias("x"), F.avg("y").alias("y"))
            .select(F.lit(name).alias("population"), "cluster_label", "rows", "x", "y")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled_profile_check(labelled: DataFrame) -> DataFrame:
    """Rows, labelled rows, distinct labels and incomplete rows per labelled file."""
    for pop in (PARENTS, CHILDREN):
        check_labelled(labelled, pop)
    name = F.col("source_file")

    def incomplete(features) -> F.Column:
        cond = F.lit(False)
        for f in features:
            cond = cond | missing_as_null(F.col(f)).isNull()
        return cond

    own_missing = (
        F.when(name.startswith(PARENTS.file_prefix) & name.endswith(codes.LABELLED_FILE_SUFFIX), incomplete(PARENTS.map_features))
        .when(name.startswith(CHILDREN.file_prefix) & name.endswith(codes.LABELLED_FILE_SUFFIX), incomplete(CHILDREN.map_features))
        .otherwise(F.lit(False))
    )
    return labelled.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("cluster").alias("labelled_rows"),
        F.count_distinct("cluster").alias("labels"),
        F.count_if(own_missing).alias("nan_rows"),
    )


def require_population(model: Sequence[Centroid], population: Population) -> None:
    if not model:
        raise MissingInputError(f"no labelled {population.name} rows with a complete centroid")
