"""Test the minimum fleet size against a maximum bipartite matching of chainable trips."""

from collections import defaultdict
from datetime import timedelta

from tests.builders import records, make_trip, values, zones
from tests.comparison import select
from tripmill.plans.facts import fact_trips
from tripmill.plans.staging import stage_records
from tripmill.reports.fleet import minimum_fleet
from tripmill.reports.queries import minimum_fleet_size


def min_path_cover_size(trips) -> int:
    """Compute the size of a minimum path cover using augmenting paths."""
    trips_by_pickup_zone = defaultdict(list)
    for trip in trips:
        trips_by_pickup_zone[trip.pickup_locationid].append(trip)
    predecessors = {}

    def try_augment(trip, visited) -> bool:
        for next_trip in trips_by_pickup_zone[trip.dropoff_locationid]:
            wait = next_trip.pickup_datetime - trip.dropoff_datetime
            if next_trip.tripid not in visited and timedelta(0) <= wait <= timedelta(
                minutes=30
            ):
                visited.add(next_trip.tripid)
                if next_trip.tripid not in predecessors or try_augment(
                    predecessors[next_trip.tripid], visited
                ):
                    predecessors[next_trip.tripid] = trip
                    return True
        return False

    return len(trips) - sum(try_augment(trip, set()) for trip in trips)


def test_fleet_size_matches_minimum_path_cover(spark, dataset):
    fact = select(dataset, "period_trips", "FROM rows WHERE seconds > 0")
    expected = [
        (*group_key, len(trips), min_path_cover_size(list(trips.itertuples())))
        for group_key, trips in fact.groupby(["service_type", "pickup_date"])
    ]
    assert any(vehicle_count < trip_count for *_, trip_count, vehicle_count in expected)
    fleet = minimum_fleet_size(spark, dataset)
    assert values(fleet, *fleet.columns) == expected


def test_thirty_minute_wait_limit_is_inclusive(spark):
    trips = [
        make_trip("2019-05-05 08:00", pulocationid=1, dolocationid=2),
        make_trip("2019-05-05 08:10", pulocationid=2, dolocationid=3),
        make_trip("2019-05-05 08:50", pulocationid=3, dolocationid=4),
        make_trip("2019-05-05 09:30:00.000001", pulocationid=4, dolocationid=1),
    ]
    fact = fact_trips(stage_records(records(spark, *trips)), zones(spark))
    assert values(minimum_fleet(fact), "trips", "vehicles") == [(4, 2)]
