"""Cluster zones by hourly pickup profile to distinguish residential, office and nightlife areas."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import filter_by_pickup_period
from tripmill.session import run_concurrently
from tripmill.sinks.scratch import materialize

_HOURS = range(24)
_NUM_RESTARTS = 6


def cluster_zones(
    fact: DataFrame,
    n_clusters: int = 4,
    min_trips: int = 20,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Run k-means on the zones' hourly pickup shares. A cluster's id is its smallest zone id."""
    hourly_counts = [count_if(col("hour") == hour) for hour in _HOURS]
    zones = materialize(
        filter_by_pickup_period(fact, period)
        .withColumn("hour", F.hour("pickup_datetime"))
        .groupBy("pickup_locationid")
        .agg(count("*").alias("trips"), array(*hourly_counts).alias("hourly"))
        .filter(col("trips") >= min_trips)
        .withColumn(
            "profile", transform("hourly", lambda pickups: pickups / col("trips"))
        )
    )
    assigned = _assign_clusters(zones, n_clusters)
    centroids = assigned.groupBy("cluster").agg(
        F.min("pickup_locationid").alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    sq_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    return assigned.join(centroids, "cluster").select(
        "pickup_locationid",
        "trips",
        (array_position("hourly", array_max("hourly")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        sqrt(aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _assign_clusters(zones: DataFrame, n_clusters: int) -> DataFrame:
    """Add a ``cluster`` column from the lowest-cost k-means restart with no empty clusters."""
    if zones.select("profile").distinct().count() <= n_clusters:
        return zones.withColumn("cluster", col("profile"))
    points = zones.withColumn("features", array_to_vector(col("profile")))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=n_clusters, predictionCol="cluster", seed=seed, maxIter=500, tol=1e-9
        )
        return k_means.fit(points.sortWithinPartitions("pickup_locationid"))

    models = run_concurrently(zones.sparkSession, fit, range(_NUM_RESTARTS))
    valid_models = [model for model in models if all(model.summary.clusterSizes)]
    if not valid_models:
        raise RuntimeError(
            f"k-means found no division into {n_clusters} non-empty clusters"
        )
    return min(valid_models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
