"""A classifier predicting a parent's segment label from its thirteen features.

Trained with Spark MLlib on the labelled parent profiles (rows with a label
and every feature present): features are assembled, standardized and fed to a
multinomial logistic regression. Scoring is a distributed projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seglab import codes
from seglab.operators.centroids import missing_as_null


def training_rows(labelled: DataFrame, features: Sequence[str], label_col: str = "cluster") -> DataFrame:
    """Labelled rows with every feature present (NaN counts as missing), features as doubles."""
    rows = labelled.select(F.col(label_col).cast("double").alias("label"), *[missing_as_null(F.col(f)).alias(f) for f in features])
    complete = F.col("label").isNotNull()
    for f in features:
        complete = complete & F.col(f).isNotNull()
    return rows.where(complete)


def fit_label_model(train: DataFrame, features: Sequence[str] = codes.PARENT_MAP_FEATURES, reg: float = 0.01, max_iter: int = 200) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=reg, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame, key: str, features: Sequence[str] = codes.PARENT_MAP_FEATURES) -> DataFrame:
    """``key``, the predicted label and the model's probability for it."""
    prepared = rows.select(key, *[F.col(f).cast("double").alias(f) for f in features])
    scored = model.transform(prepared)
    return scored.select(
        key,
        F.col("prediction").cast("int").alias("predicted_label"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def accuracy(model: PipelineModel, rows: DataFrame) -> float:
    """Share of labelled rows whose predicted label equals the label."""
    scored = model.transform(rows)
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
