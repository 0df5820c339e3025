"""Predict which card-paid trips receive a tip of at least 20% of the fare."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, lit, ln

from tripmill.functions import money
from tripmill.functions.trips import has_known_tip
from tripmill.learning.training import (
    band,
    aggregate_examples,
    fit_and_save,
    build_feature_hasher,
)

_NUMERIC_FEATURES = ("log_fare",)
_CATEGORICAL_FEATURES = (
    "pickup_locationid",
    "pickup_borough",
    "dropoff_borough",
    "ratecodeid",
    "hour",
)


def is_generous() -> Column:
    """Return whether the tip is at least 20% of the fare, using exact arithmetic."""
    return money.multiply("tip_amount", lit(5)) >= col("fare_amount")


def train_tip_model(fact: DataFrame, path: str) -> None:
    """Fit and save a logistic regression on fare, route, rate code and pickup hour."""
    classifier = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-5
    )
    trips = _prepare_examples(fact).withColumn(
        "label", col("is_generous").cast("double")
    )
    examples = aggregate_examples(
        trips, [*_CATEGORICAL_FEATURES, band("log_fare"), "label"], _NUMERIC_FEATURES
    )
    fit_and_save(
        [build_feature_hasher(_NUMERIC_FEATURES, _CATEGORICAL_FEATURES), classifier],
        examples,
        path,
    )


def predict_tips(fact: DataFrame, path: str) -> DataFrame:
    """Return the ``is_generous`` label and its predicted probability for trips with a known tip."""
    scored = PipelineModel.load(path).transform(_prepare_examples(fact))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select("service_type", "tripid", "is_generous", probability)


def _prepare_examples(fact: DataFrame) -> DataFrame:
    return fact.filter(has_known_tip()).withColumns(
        {
            "is_generous": is_generous(),
            "log_fare": ln("fare_amount"),
            "hour": hour("pickup_datetime"),
        }
    )
