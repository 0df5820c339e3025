"""Infer the pickup borough of for-hire trips, many of which lack a valid pickup zone."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripmill.learning.training import fit_and_save, build_feature_hasher
from tripmill.plans.facts import with_route
from tripmill.plans.fhv import normalize_dispatch_base
from tripmill.plans.zones import join_zone


def with_actual_borough(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``actual_borough`` to raw for-hire rows; it is null unless the pickup zone is known."""
    joined = join_zone(with_route(raw), zones, "pickup", "left")
    return joined.select(*raw.columns, col("pickup_borough").alias("actual_borough"))


def train_borough_model(labelled: DataFrame, path: str) -> None:
    """Fit and save a naive Bayes classifier for ``actual_borough``, which must not be null.

    The features are the dispatch base and the dropoff zone, because bases mostly serve their own
    borough and most trips are short. Fitting only aggregates counts per borough, with no iteration.
    """
    stages = [
        StringIndexer(inputCol="actual_borough", outputCol="label"),
        build_feature_hasher(numbers=(), categories=("base", "dolocationid")),
        NaiveBayes(smoothing=0.1),
    ]
    fit_and_save(stages, labelled.withColumn("base", normalize_dispatch_base()), path)


def predict_boroughs(raw: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_borough`` to raw for-hire rows; it is always a label seen in training."""
    indexer, *stages = PipelineModel.load(path).stages
    scored = PipelineModel(stages).transform(
        raw.withColumn("base", normalize_dispatch_base())
    )
    borough = lit(list(indexer.labelsArray[0]))[col("prediction").cast("int")]
    return scored.select(*raw.columns, borough.alias("predicted_borough"))
