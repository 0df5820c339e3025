"""Shared utilities for model training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor

from tripmill.period import REPORTING_PERIOD, Period
from tripmill.sinks.scratch import materialize

# Time-based split: models are trained on earlier trips and evaluated on later ones.
TRAINING_PERIOD = Period(REPORTING_PERIOD.start, date(2020, 10, 1))
SCORING_PERIOD = Period(TRAINING_PERIOD.end, REPORTING_PERIOD.end)


def build_feature_hasher(
    numbers: Sequence[str], categories: Sequence[str]
) -> FeatureHasher:
    """Return a pipeline stage that builds the ``features`` vector.

    Feature hashing fixes the model size in advance, needs no pass over the data, and handles nulls
    and unseen categories.
    """
    return FeatureHasher(
        inputCols=[*numbers, *categories],
        categoricalCols=list(categories),
        outputCol="features",
        numFeatures=2**15,
    )


def aggregate_examples(
    examples: DataFrame, group_cols: Sequence[Column | str], mean_cols: Sequence[str]
) -> DataFrame:
    """Group examples by ``group_cols``, averaging ``mean_cols`` and counting rows as ``weight``.

    An optimizer makes dozens of passes over its training set. After this single pass over all
    trips, the size of that set depends on feature cardinality rather than on the number of trips.
    """
    mean_exprs = [avg(name).alias(name) for name in mean_cols]
    return materialize(
        examples.groupBy(*group_cols).agg(count("*").alias("weight"), *mean_exprs)
    )


def band(log_col: str) -> Column:
    """Bucket a natural-log column into bins that are about 28% wide on the original scale."""
    return floor(col(log_col) * 4).alias("band")


def fit_and_save(
    stages: Sequence[Estimator | Transformer], examples: DataFrame, path: str
) -> None:
    """Fit a pipeline of ``stages`` to ``examples`` and save it to ``path``, which must not exist."""
    if examples.isEmpty():
        raise ValueError("there are no trips to train on")
    Pipeline(stages=list(stages)).fit(examples).save(path)
