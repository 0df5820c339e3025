"""Test staging, the fact table and the revenue table against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tests.builders import UNKNOWN_ZONE, make_df, records, make_trip, values, zones
from tests.comparison import assert_same_rows
from tripmill.plans.facts import FACT_COLUMNS, build_fact_trips, read_fact
from tripmill.plans.revenue import build_monthly_zone_revenue
from tripmill.plans.staging import publish_staging_view, stage_records, stage_trips
from tripmill.plans.zones import join_zone, build_dim_zones
from tripmill.quality.quarantine import CLEAN_TRIPS, quarantine_trips
from tripmill.quality.suite import (
    NotNull,
    Unique,
    check_staging,
    has_errors,
    run_checks,
)
from tripmill.schemas import GREEN, YELLOW
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP, read_table

TRIPS = {
    YELLOW: [
        make_trip(
            "2019-01-15 08:30", passenger_count=1, trip_distance=2.0, fare_amount=10.0
        ),
        make_trip(
            "2019-01-15 08:30",
            25,
            passenger_count=4,
            trip_distance=9.0,
            fare_amount=99.0,
        ),
        make_trip("2019-01-16 09:00", vendorid=None),
        make_trip(
            "2019-01-31 23:59:59", pulocationid=2, trip_distance=3.0, fare_amount=-2.5
        ),
        make_trip("2019-02-01 00:00", payment_type=0, fare_amount=7.25),
        make_trip("2019-02-02 10:00", pulocationid=UNKNOWN_ZONE),
        make_trip("2019-02-02 10:00", 11),
        make_trip("2019-02-03 10:00", pulocationid=999),
    ],
    GREEN: [
        make_trip(
            "2019-01-15 08:30", pulocationid=4, passenger_count=3, fare_amount=12.0
        ),
        make_trip("2019-01-20 10:00", dolocationid=999),
        make_trip("2019-01-21 10:00", pulocationid=None, payment_type=None),
        make_trip(None, month="2019-01"),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.store(zones(spark), ZONE_LOOKUP)
    for service, trips in TRIPS.items():
        warehouse.store(make_df(spark, trips, service.schema), service.table)
        publish_staging_view(warehouse, service)
    build_dim_zones(warehouse)
    build_fact_trips(warehouse)
    return warehouse


def test_revenue_counts_each_trip_between_known_zones_once(warehouse):
    revenue = values(
        build_monthly_zone_revenue(warehouse),
        "revenue_zone",
        "revenue_month",
        "service_type",
        "revenue_monthly_fare",
        "total_monthly_trips",
        "avg_montly_passenger_count",
        "avg_montly_trip_distance",
    )
    assert revenue == [
        (
            "Alder",
            datetime(2019, 1, 1),
            "Yellow",
            Decimal("7.5"),
            2,
            1.0,
            Decimal("2.5"),
        ),
        ("Alder", datetime(2019, 2, 1), "Yellow", Decimal("7.25"), 1, None, None),
        ("Alder", None, "Green", None, 1, None, None),
        ("Boro Hill", datetime(2019, 1, 1), "Green", Decimal("12"), 1, 3.0, None),
    ]


def test_only_unmatched_green_dropoff_zone_is_an_error(warehouse):
    report = check_staging(warehouse)
    assert report.count() == 10
    assert values(report.filter("failures > 0"), "model", "column_name", "status") == [
        ("stg_green_tripdata", "dropoff_locationid", "error"),
        ("stg_yellow_tripdata", "payment_type", "warn"),
        ("stg_yellow_tripdata", "pickup_locationid", "warn"),
    ]
    assert has_errors(report)
    assert not has_errors(report.filter("model = 'stg_yellow_tripdata'"))


def test_checks_can_be_declared_on_any_table(warehouse):
    checks = [
        Unique(YELLOW.table, YELLOW.pickup),
        NotNull(YELLOW.table, "vendorid", severity="warn"),
    ]
    report = run_checks(warehouse.table, checks)
    assert values(report, "check_name", "failures", "status") == [
        ("not_null", 1, "warn"),
        ("unique", 2, "error"),
    ]
    empty_table_report = run_checks(lambda name: warehouse.table(name).limit(0), checks)
    assert values(empty_table_report, "status") == ["pass", "pass"]
    with pytest.raises(ValueError, match="severity"):
        Unique(YELLOW.table, "vendorid", severity="fatal")


def test_union_of_quarantined_and_clean_trips_equals_fact_table(warehouse):
    quarantined_df = quarantine_trips(warehouse)
    clean_df = warehouse.table(CLEAN_TRIPS)
    assert clean_df.count() == 1
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop("reasons")),
        warehouse.table("fact_trips"),
    )


def test_trip_id_hashes_are_stable(spark):
    trips = records(
        spark, make_trip("2019-01-15 08:30"), make_trip(None, month="2019-01")
    )
    assert values(stage_records(trips), "tripid") == [
        "38ad1dd3768f8ccda028d7b4dae06203",
        "eb4046d4d10c8ae654fd50bace243939",
    ]


def test_staging_raises_on_decimal_overflow(spark):
    with pytest.raises(ArithmeticException):
        stage_records(
            records(spark, make_trip("2019-01-15 08:30", total_amount=1e30))
        ).collect()


def test_staging_view_reflects_source_table_rebuilds(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.store(make_df(spark, [], GREEN.schema), GREEN.table)
    assert publish_staging_view(warehouse, GREEN).count() == 0
    for row_count in (3, 1):
        warehouse.store(
            make_df(spark, TRIPS[GREEN][:row_count], GREEN.schema), GREEN.table
        )
        assert (
            spark.sql(f"SELECT * FROM {warehouse.database}.stg_green_tripdata").count()
            == row_count
        )


def test_staging_ignores_row_order_and_column_name_case(spark, awkward_dataset):
    raw_df = read_table(spark, awkward_dataset, YELLOW.table)
    shuffled_df = raw_df.repartition(7).toDF(*(name.upper() for name in raw_df.columns))
    assert_same_rows(stage_trips(shuffled_df, YELLOW), stage_trips(raw_df, YELLOW))


def test_column_pruning_does_not_affect_deduplication(spark, awkward_dataset):
    full_table = read_fact(spark, awkward_dataset).toArrow()
    for column in FACT_COLUMNS[1:]:
        pruned_df = read_fact(spark, awkward_dataset, "tripid", column)
        assert_same_rows(pruned_df, full_table.select(["tripid", column]))


def test_fractional_zone_id_matches_no_trip(spark):
    lookup = spark.sql("VALUES (1.5, 'North', 'Alder'), (2.0, 'North', 'Birch')")
    trips = spark.range(1, 3).toDF("pickup_locationid")
    joined_df = join_zone(trips, lookup.toDF("locationid", "borough", "zone"), "pickup")
    assert values(joined_df, "pickup_zone") == ["Birch"]
