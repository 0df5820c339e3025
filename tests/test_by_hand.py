"""Edge-case tests for reports and audits, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from tests.builders import make_fact_df, make_df, records, make_trip, values
from tripmill.estimates.completeness import expected_rows
from tripmill.quality.feeds import vendor_gaps
from tripmill.reports.fleet import next_pickups, peak_concurrency
from tripmill.reports.revenue import change_breakdown
from tripmill.sources.dataset import read_pickups


def test_peak_concurrency_handles_midnight_back_to_back_trips_and_max_duration(spark):
    trips = [
        make_trip("2019-05-05 23:50", minutes=10),
        make_trip("2019-05-10 23:50", minutes=11),
        *(
            make_trip(f"2019-05-15 {time}")
            for time in ("08:00", "08:10", "09:00", "09:05", "09:10")
        ),
        make_trip("2019-05-20 01:00", minutes=360),
        make_trip("2019-05-21 01:00", minutes=360.01),
        make_trip("2019-05-22 01:00", minutes=0),
        make_trip(None, month="2019-05"),
    ]
    assert values(
        peak_concurrency(make_fact_df(spark, trips)), "peak_at", "peak_trips"
    ) == [
        (datetime(2019, 5, 5, 23, 50), 1),
        (datetime(2019, 5, 10, 23, 50), 1),
        (datetime(2019, 5, 11, 0, 0), 1),
        (datetime(2019, 5, 15, 9, 5), 2),
        (datetime(2019, 5, 20, 1, 0), 1),
    ]


def test_next_pickup_matches_within_one_hour_after_dropoff_inclusive(spark):
    next_pickup_times = ["08:10:00", "09:10:00", "09:10:00.01", "08:09:59.99"]
    trips = [make_trip(f"2019-05-0{day} 08:00") for day in range(1, 5)]
    trips += [
        make_trip(
            f"2019-05-0{day} {time}", pulocationid=4, dolocationid=1, vendorid=vendor
        )
        for day, time in enumerate(next_pickup_times, 1)
        for vendor in (1, 2)
    ]
    fact_df = make_fact_df(spark, trips)
    waits_df = next_pickups(fact_df).filter("dropoff_locationid = 4")
    assert values(waits_df, "wait_seconds") == [0, 3600, None, None]
    tied_trip_ids = values(
        fact_df.filter("pickup_datetime = '2019-05-01 08:10:00'"), "tripid"
    )
    assert values(waits_df.filter("wait_seconds = 0"), "next_tripid") == [
        min(tied_trip_ids)
    ]


def test_vendor_gap_requires_at_least_six_hours(spark):
    times = ["00:00:00", "06:00:00", "11:59:59.99"]
    trips = [make_trip(f"2019-05-01 {time}") for time in times]
    trips += [make_trip("2019-05-01 03:00", vendorid=vendor) for vendor in (2, None)]
    gaps_df = vendor_gaps(records(spark, *trips, make_trip(None, month="2019-05")))
    assert values(gaps_df, "vendorid", "hour(gap_start)", "gap_seconds") == [
        (1, 0, 21600)
    ]


def test_change_breakdown_isolates_price_volume_and_mix_effects(spark):
    zone_amounts_by_month = {
        "2019-01": [(1, 10.0), (4, 30.0)],
        "2019-02": [(1, 12.0), (4, 36.0)],
        "2019-03": [(1, 12.0), (1, 12.0), (4, 36.0), (4, 36.0)],
        "2019-04": [(1, 12.0), (4, 36.0), (4, 36.0), (4, 36.0)],
        "2019-06": [(1, 99.0)],
    }
    trips = [
        make_trip(f"{month}-10 10:0{n}", pulocationid=zone, total_amount=amount)
        for month, zone_amounts in zone_amounts_by_month.items()
        for n, (zone, amount) in enumerate(zone_amounts)
    ]
    columns = (
        "month(pickup_month)",
        "revenue_change",
        "price_effect",
        "volume_effect",
        "mix_effect",
    )
    assert values(change_breakdown(make_fact_df(spark, trips)), *columns) == [
        (2, 8, 8, 0, 0),
        (3, 48, 0, 48, 0),
        (4, 24, 0, 0, 24),
    ]


def test_expected_rows_uses_previous_month_late_arrival_rate(spark):
    row_counts = {(1, 1): 8, (2, 1): 2, (2, 2): 4}
    pickups = [
        ("fhv", date(2019, source_month, 1), datetime(2019, pickup_month, 9))
        for (source_month, pickup_month), n in row_counts.items()
        for _ in range(n)
    ]
    schema = "service string, source_month date, pickup_datetime timestamp_ntz"
    estimate_df = expected_rows(make_df(spark, pickups, schema))
    assert values(estimate_df, "reported_rows", "round(expected_rows, 9)") == [
        (4, 5),
        (10, 10),
    ]


def test_unreported_trip_estimate_is_close_to_held_out_count(spark, large_dataset):
    pickups_df = read_pickups(spark, large_dataset).filter(
        "year(pickup_datetime) = 2019"
    )
    estimate_df = expected_rows(pickups_df.filter("source_month < '2020-01-01'"))
    held_out_count = pickups_df.filter("source_month >= '2020-01-01'").count()
    estimated_count = sum(values(estimate_df, "expected_rows - reported_rows"))
    assert held_out_count > 100 and estimated_count == pytest.approx(
        held_out_count, rel=0.2
    )
