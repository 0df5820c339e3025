"""Entry points that compute each report from a dataset's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.facts import read_fact, read_trip_times_and_locations
from tripmill.plans.fhv import read_fhv_fact
from tripmill.plans.revenue import monthly_zone_revenue
from tripmill.reports import fhv, fleet, flows, revenue, trips
from tripmill.sources.dataset import read_zones


def report_trip_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count, mean passengers and mean distance by service, pickup borough and month."""
    return trips.trip_report(
        read_trip_times_and_locations(
            spark, data_dir, "passenger_count", "trip_distance"
        )
    )


def report_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eight revenue components and the trip count by month and service."""
    return revenue.revenue_report(monthly_zone_revenue(read_fact(spark, data_dir)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue with subtotals, from pickup zone to grand total."""
    return revenue.rollup(
        read_trip_times_and_locations(spark, data_dir, "total_amount")
    )


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year revenue growth by service and borough."""
    return revenue.quarterly_growth(
        read_trip_times_and_locations(spark, data_dir, "total_amount")
    )


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by revenue per service and month."""
    return revenue.top_zones(monthly_zone_revenue(read_fact(spark, data_dir)))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue time series per service and borough."""
    return revenue.daily_trend(
        read_trip_times_and_locations(spark, data_dir, "total_amount")
    )


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price and zone mix effects."""
    return revenue.change_breakdown(
        read_trip_times_and_locations(spark, data_dir, "total_amount")
    )


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips by payment type, and the card tip rate, per service, borough and month."""
    fact = read_trip_times_and_locations(
        spark, data_dir, "payment_type", "fare_amount", "tip_amount"
    )
    return trips.payment_mix(fact)


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of the fare per service and month."""
    return trips.fare_percentiles(
        read_trip_times_and_locations(spark, data_dir, "fare_amount")
    )


def airport_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue to and from each airport, and how often an airport rate applied."""
    fact = read_trip_times_and_locations(
        spark, data_dir, "ratecodeid", "tolls_amount", "total_amount"
    )
    return trips.airport_report(fact, read_zones(spark, data_dir))


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire pickups per zone and month."""
    return trips.market_share(
        read_trip_times_and_locations(spark, data_dir), read_fhv_fact(spark, data_dir)
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, passengers and speed by weekday and hour, per service and borough."""
    return trips.weekly_profile(
        read_trip_times_and_locations(
            spark, data_dir, "passenger_count", "trip_distance"
        )
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly zone-to-zone matrix of trips and revenue."""
    return flows.route_matrix(
        read_trip_times_and_locations(spark, data_dir, "total_amount")
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly departures, arrivals and running net flow of taxis per zone."""
    return flows.net_flow(read_trip_times_and_locations(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's pickups far exceeded its trailing average for that weekday."""
    return flows.demand_spikes(read_trip_times_and_locations(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per service and day."""
    return fleet.peak_concurrency(read_trip_times_and_locations(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time from each dropoff to the next pickup in the same zone."""
    return fleet.next_pickups(read_trip_times_and_locations(spark, data_dir, "tripid"))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of vehicles needed to serve each day's trips, per service."""
    return fleet.minimum_fleet(read_trip_times_and_locations(spark, data_dir))


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dispatch base's monthly activity and streak of consecutive active months."""
    return fhv.base_activity(read_fhv_fact(spark, data_dir))


def fhv_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 duration of for-hire trips per route."""
    return fhv.route_durations(read_fhv_fact(spark, data_dir))


def fhv_shared_ride_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides flagged as shared that overlap another from the same base and pickup zone."""
    return fhv.shared_ride_overlaps(read_fhv_fact(spark, data_dir))
