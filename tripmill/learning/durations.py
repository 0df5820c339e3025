"""Predict trip duration from route, distance and time of day."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    exp,
    greatest,
    hour,
    least,
    lit,
    ln,
    weekday,
    when,
)

from tripmill.functions.trips import (
    MAX_DURATION,
    has_plausible_distance,
    has_plausible_duration,
    trip_duration_seconds,
)
from tripmill.learning.training import (
    band,
    aggregate_examples,
    fit_and_save,
    build_feature_hasher,
)

_NUMERIC_FEATURES = ("log_miles", "log_miles_squared")
_CATEGORICAL_FEATURES = ("service_type", "pickup_locationid", "boroughs", "hour_of_day")


def train_duration_model(fact: DataFrame, path: str) -> None:
    """Fit and save a linear regression model of log duration.

    The label is log-transformed because congestion has a multiplicative effect on duration.
    """
    regression = LinearRegression(
        weightCol="weight", solver="l-bfgs", regParam=1e-3, maxIter=40
    )
    trips = _prepare_examples(fact).withColumn("label", ln("actual_seconds"))
    examples = aggregate_examples(
        trips,
        [*_CATEGORICAL_FEATURES, band("log_miles")],
        [*_NUMERIC_FEATURES, "label"],
    )
    fit_and_save(
        [build_feature_hasher(_NUMERIC_FEATURES, _CATEGORICAL_FEATURES), regression],
        examples,
        path,
    )


def predict_durations(fact: DataFrame, path: str) -> DataFrame:
    """Return actual and predicted seconds for trips with a plausible distance and duration."""
    max_log_seconds = math.log(MAX_DURATION.total_seconds())
    seconds = exp(greatest(least("prediction", lit(max_log_seconds)), lit(0)))
    scored = PipelineModel.load(path).transform(_prepare_examples(fact))
    predicted = seconds.alias("predicted_seconds")
    return scored.select("service_type", "tripid", "actual_seconds", predicted)


def _prepare_examples(fact: DataFrame) -> DataFrame:
    log_miles = ln("trip_distance")
    is_weekend = weekday("pickup_datetime") >= 5
    return fact.filter(has_plausible_distance() & has_plausible_duration()).withColumns(
        {
            "actual_seconds": trip_duration_seconds(),
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "boroughs": concat_ws(">", "pickup_borough", "dropoff_borough"),
            "hour_of_day": hour("pickup_datetime") + when(is_weekend, 24).otherwise(0),
        }
    )
