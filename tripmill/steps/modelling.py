"""Steps that build the fact and revenue tables from staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.clock import month_start
from tripmill.maintenance.zone_editions import count_trips_by_zone
from tripmill.operators.rows import union_all
from tripmill.plans import revenue
from tripmill.plans.facts import (
    FACT_KEY,
    ROUTE_KEY,
    read_fact,
    read_trip_times_and_locations,
    with_service_type,
)
from tripmill.plans.staging import read_staged, stage_trips
from tripmill.plans.zones import join_zone, dim_zones, known_zones
from tripmill.schemas import TAXI_SERVICES, Service
from tripmill.sources.dataset import read_trips, read_zones


def tag_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged green and yellow trip's key, including the service type for uniqueness."""
    return union_services(spark, data_dir).select(*FACT_KEY)


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged trips of both taxi services, before any zone filtering."""
    return union_all(
        _read_tagged_trips(spark, data_dir, service) for service in TAXI_SERVICES
    )


def filter_known_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known zones used in trip joins, with the staged trip count for each."""
    zones = known_zones(read_zones(spark, data_dir))
    return count_trips_by_zone(zones, read_staged(spark, data_dir, *ROUTE_KEY))


def replace_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's relabelled service zone and staged trip count."""
    zones = dim_zones(read_zones(spark, data_dir)).select("locationid", "service_zone")
    return count_trips_by_zone(zones, read_staged(spark, data_dir, *ROUTE_KEY))


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a known pickup zone, enriched with its borough and name."""
    trips = read_staged(spark, data_dir, *FACT_KEY, "pickup_locationid")
    return join_zone(trips, read_zones(spark, data_dir), "pickup")


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a known dropoff zone, enriched with its borough and name."""
    trips = read_staged(spark, data_dir, *FACT_KEY, "dropoff_locationid")
    return join_zone(trips, read_zones(spark, data_dir), "dropoff")


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table without materializing it."""
    return read_fact(spark, data_dir)


def truncate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each fact row's pickup time to its revenue month."""
    fact = read_trip_times_and_locations(spark, data_dir, "tripid")
    return fact.select(*FACT_KEY, month_start("pickup_datetime").alias("revenue_month"))


def group_zone_month_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct grouping keys of the revenue table."""
    return count_trips(spark, data_dir).select(*revenue.REVENUE_KEY)


def sum_revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each of the eight revenue components by zone, month and service."""
    return revenue.group_by_zone_month(read_fact(spark, data_dir)).agg(
        *revenue.revenue_sums()
    )


def count_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by zone, month and service."""
    grouped = revenue.group_by_zone_month(
        read_trip_times_and_locations(spark, data_dir)
    )
    return grouped.agg(revenue.trip_count().alias("trips"))


def avg_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean passenger count by zone, month and service."""
    grouped = revenue.group_by_zone_month(
        read_trip_times_and_locations(spark, data_dir, "passenger_count")
    )
    return grouped.agg(revenue.mean_passengers().alias("mean_passengers"))


def avg_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip distance by zone, month and service."""
    grouped = revenue.group_by_zone_month(
        read_trip_times_and_locations(spark, data_dir, "trip_distance")
    )
    return grouped.agg(revenue.mean_distance().alias("mean_distance"))


def _read_tagged_trips(
    spark: SparkSession, data_dir: str, service: Service
) -> DataFrame:
    return with_service_type(
        stage_trips(read_trips(spark, data_dir, service), service), service
    )
