"""Rank trips by anomaly score to prioritize reviews for fraud and faulty meters.

The model is a histogram-based outlier score (Goldstein and Dengel, 2012) with one histogram per
trip aspect and peer group. It is fitted from bin counts, assumes no particular distribution, and
treats missing, zero and negative values as ordinary bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    hour,
    log2,
    rint,
    signum,
    sqrt,
    when,
)

from tripmill.functions import money
from tripmill.functions.trips import trip_duration_seconds, total_amount_residual
from tripmill.operators.joins import join_null_safe
from tripmill.operators.running import cumulative_counts
from tripmill.operators.sizing import broadcast_if_small
from tripmill.session import run_concurrently
from tripmill.sinks.scratch import Materializer, materialize, scratch_tables

_BINS_PER_DOUBLING = 2
_OUTPUT_COLUMNS = (
    "service_type",
    "tripid",
    "pickup_datetime",
    "trip_distance",
    "total_amount",
)

# Maps each trip aspect to (columns that define the peer group, feature columns to score).
ASPECTS = {
    # Two aspects define peer groups by distance, so an outlying distance needs its own score.
    "distance": (("service_type",), ("miles",)),
    "fare_for_distance": (("ratecodeid", "miles"), ("fare",)),
    "distance_for_route": (("pickup_locationid", "dropoff_borough"), ("miles",)),
    "time_for_distance": (("hour", "miles"), ("seconds",)),
    "payment_and_tip": (("service_type",), ("payment_type", "tip_share")),
    "total_for_charges": (("service_type", "vendorid"), ("unbilled",)),
}


def rank_unusual_trips(fact: DataFrame) -> DataFrame:
    """Return every trip with its ``score``, most anomalous aspect and ``review_rank``.

    Each aspect is scored in bits, as the log ratio of the peer group's largest bin count to that of
    the trip's bin. The overall score is the L2 norm of the aspect scores, so one extreme value
    outweighs several mildly rare ones. Rank 1 is a service's most anomalous trip; ties share a rank.
    """
    with scratch_tables(fact.sparkSession) as store:
        return materialize(_rank_trips(store(_bin_features(fact)), store))


def _rank_trips(trips: DataFrame, store: Materializer) -> DataFrame:
    histograms = run_concurrently(
        trips.sparkSession, store, [_fit_histograms(trips, a) for a in ASPECTS]
    )
    for histogram, (group_cols, feature_cols) in zip(histograms, ASPECTS.values()):
        trips = join_null_safe(
            trips, broadcast_if_small(histogram), [*group_cols, *feature_cols]
        )

    max_aspect_score = greatest(*ASPECTS)
    reason = coalesce(*(when(col(name) == max_aspect_score, name) for name in ASPECTS))
    score = sqrt(sum(col(name) ** 2 for name in ASPECTS))
    scored = trips.select(
        *_OUTPUT_COLUMNS,
        (rint(score * 100) / 100).alias("score"),
        when(max_aspect_score > 0, reason).alias("main_reason"),
    )
    ranks = cumulative_counts(scored, ["service_type"], "score").selectExpr(
        "service_type", "score", "rows_overall - rows_so_far + 1 AS review_rank"
    )
    ranked = scored.join(broadcast_if_small(store(ranks)), ["service_type", "score"])
    return ranked.select(*scored.columns, "review_rank")


def _bin_features(fact: DataFrame) -> DataFrame:
    """Discretize each trip's numeric features into signed, log-scale bins."""

    def log_bin(value: Column) -> Column:
        number = value.cast("double")
        log_magnitude = log2(1 + F.abs(number))
        return (signum(number) * ceil(log_magnitude * _BINS_PER_DOUBLING)).cast("int")

    features = {
        "miles": col("trip_distance"),
        "fare": col("fare_amount"),
        "seconds": trip_duration_seconds(),
        "tip_share": money.ratio("tip_amount", "fare_amount") * 10,
        "unbilled": total_amount_residual(),
    }
    return fact.select(
        *_OUTPUT_COLUMNS,
        "vendorid",
        "ratecodeid",
        "payment_type",
        "pickup_locationid",
        "dropoff_borough",
        hour("pickup_datetime").alias("hour"),
        *(log_bin(value).alias(name) for name, value in features.items()),
    )


def _fit_histograms(trips: DataFrame, aspect: str) -> DataFrame:
    """Build an aspect's histograms, with each bin's score in a column named after the aspect."""
    group_cols, feature_cols = ASPECTS[aspect]
    max_count = F.max("count").over(Window.partitionBy(*group_cols))
    bins = trips.groupBy(*group_cols, *feature_cols).count()
    return bins.withColumn(aspect, log2(max_count / col("count"))).drop("count")
