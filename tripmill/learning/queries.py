"""Jobs that fit each model to a dataset. Trained models are saved to scratch space and reloaded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tripmill.learning.boroughs import (
    predict_boroughs,
    train_borough_model,
    with_actual_borough,
)
from tripmill.learning.demand import forecast_demand
from tripmill.learning.durations import predict_durations, train_duration_model
from tripmill.learning.phases import demand_phases
from tripmill.learning.surcharge import surcharge_effect
from tripmill.learning.tariff import fit_tariff
from tripmill.learning.tips import predict_tips, train_tip_model
from tripmill.learning.training import SCORING_PERIOD, TRAINING_PERIOD
from tripmill.learning.unusual_trips import rank_unusual_trips
from tripmill.learning.zone_profiles import cluster_zones
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import (
    filter_by_pickup_period,
    read_fact,
    read_trip_times_and_locations,
)
from tripmill.reports.flows import daily_pickups
from tripmill.schemas import FHV
from tripmill.sinks.scratch import materialize, new_scratch_path
from tripmill.sources.dataset import read_trips, read_zones


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each quarter."""
    return fit_tariff(
        read_trip_times_and_locations(
            spark, data_dir, "ratecodeid", "trip_distance", "fare_amount"
        )
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training period and predict trip durations in the scoring period."""
    fact = read_trip_times_and_locations(spark, data_dir, "tripid", "trip_distance")
    model_path = new_scratch_path(spark, "model")
    train_duration_model(filter_by_pickup_period(fact, TRAINING_PERIOD), model_path)
    return predict_durations(filter_by_pickup_period(fact, SCORING_PERIOD), model_path)


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier card-paid trips and predict the generous-tip probability of later ones."""
    payment_cols = ("ratecodeid", "payment_type", "fare_amount", "tip_amount")
    fact = read_trip_times_and_locations(spark, data_dir, "tripid", *payment_cols)
    model_path = new_scratch_path(spark, "model")
    train_tip_model(filter_by_pickup_period(fact, TRAINING_PERIOD), model_path)
    return predict_tips(filter_by_pickup_period(fact, SCORING_PERIOD), model_path)


def infer_fhv_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pickup borough of every for-hire row outside the training set."""
    trips = with_actual_borough(
        read_trips(spark, data_dir, FHV), read_zones(spark, data_dir)
    )
    is_training_row = isnotnull("actual_borough") & (
        col("source_month") < TRAINING_PERIOD.end
    )
    model_path = new_scratch_path(spark, "model")
    train_borough_model(trips.filter(is_training_row), model_path)
    return predict_boroughs(trips.filter(~is_training_row), model_path).select(
        "dispatching_base_num",
        "pickup_datetime",
        "dolocationid",
        "source_month",
        "actual_borough",
        "predicted_borough",
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Hold out the reporting period's last ``horizon_days`` and forecast their pickups per zone."""
    history = Period(
        REPORTING_PERIOD.start, REPORTING_PERIOD.end - timedelta(days=horizon_days)
    )
    daily = materialize(
        daily_pickups(read_trip_times_and_locations(spark, data_dir), REPORTING_PERIOD)
    )
    return forecast_demand(daily, history, horizon_days)


def zone_demand_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each zone's reporting period into four demand phases, with their dates and levels."""
    return demand_phases(read_trip_times_and_locations(spark, data_dir))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day pickup profile."""
    return cluster_zones(read_trip_times_and_locations(spark, data_dir))


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by how anomalous their fare, distance, time and payment are."""
    return rank_unusual_trips(read_fact(spark, data_dir))


def estimate_surcharge_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the congestion surcharge's effect on pickups and tips in the zones it covers."""
    return surcharge_effect(read_fact(spark, data_dir))
