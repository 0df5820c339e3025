"""Test the graph algorithms against single-machine, dense-matrix reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, values
from tests.comparison import select, to_pandas
from tripmill.network import queries
from tripmill.network.catchments import find_catchments
from tripmill.network.communities import find_communities
from tripmill.network.ranking import rank_zones
from tripmill.network.travel_times import find_shortest_paths


def build_trip_matrix(origins, destinations):
    """Return the sorted zone IDs and an adjacency matrix of trip counts, excluding self-loops."""
    zone_ids = np.union1d(origins, destinations)
    matrix = np.zeros((len(zone_ids), len(zone_ids)))
    np.add.at(
        matrix, (zone_ids.searchsorted(origins), zone_ids.searchsorted(destinations)), 1
    )
    np.fill_diagonal(matrix, 0)
    return zone_ids, matrix


def solve_page_rank(matrix):
    size = len(matrix)
    weights = np.where(matrix.sum(axis=1, keepdims=True) > 0, matrix, 1)
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )


def routes(spark, edges, borough_expr="'North'"):
    return make_df(
        spark, edges, "pickup_locationid bigint, dropoff_locationid bigint"
    ).selectExpr(
        "*",
        "TIMESTAMP_NTZ '2019-05-05' AS pickup_datetime",
        f"{borough_expr.format(zone='pickup_locationid')} AS pickup_borough",
        f"{borough_expr.format(zone='dropoff_locationid')} AS dropoff_borough",
    )


def test_page_rank_matches_linear_system_solution(spark, dataset):
    fact = select(dataset, "fact_trips")
    zone_ids, matrix = build_trip_matrix(
        fact.pickup_locationid, fact.dropoff_locationid
    )
    ranks = to_pandas(queries.zone_flow_rank(spark, dataset)).sort_values("locationid")
    assert list(ranks.locationid) == list(zone_ids)
    assert list(ranks.inbound_trips) == list(matrix.sum(axis=0))
    np.testing.assert_allclose(ranks.score, solve_page_rank(matrix), rtol=1e-8)


def test_page_rank_handles_dangling_nodes_disconnected_components_and_cycles(spark):
    edges = [(1, 2), (2, 1), (3, 1), (3, 4), (3, 4), (5, 5), (6, 7)]
    ranks = to_pandas(rank_zones(routes(spark, edges))).sort_values("locationid")
    _, matrix = build_trip_matrix(*zip(*edges))
    np.testing.assert_allclose(ranks.score, solve_page_rank(matrix), rtol=1e-8)


def test_travel_times_match_floyd_warshall(spark, dataset):
    legs = select(
        dataset,
        "dated_trips",
        """SELECT pickup_locationid AS a, dropoff_locationid AS b,
                  list(ceil(seconds)::BIGINT ORDER BY seconds)[(count(*) + 1) // 2] AS seconds
           FROM rows WHERE seconds > 0 AND a <> b GROUP BY a, b HAVING count(*) >= 3""",
    )
    zone_ids = np.union1d(legs.a, legs.b)
    cost = np.full((len(zone_ids), len(zone_ids)), np.inf)
    cost[zone_ids.searchsorted(legs.a), zone_ids.searchsorted(legs.b)] = (
        legs.seconds * 1000 + 1
    )
    for via in range(len(zone_ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    direct_seconds = {(leg.a, leg.b): leg.seconds for leg in legs.itertuples()}
    expected = [
        (
            zone_ids[i],
            zone_ids[j],
            *divmod(int(cost[i, j]), 1000),
            direct_seconds.get((zone_ids[i], zone_ids[j])),
        )
        for i, j in zip(*np.isfinite(cost).nonzero())
        if i != j
    ]
    travel_times = queries.zone_travel_times(spark, dataset)
    assert values(travel_times, *travel_times.columns) == expected


def test_shortest_paths_minimize_time_then_leg_count(spark):
    chain = [(zone, zone + 1, 1) for zone in range(20)]
    schema = "from_locationid bigint, to_locationid bigint, direct_seconds bigint"
    paths = find_shortest_paths(
        make_df(spark, [*chain, (0, 20, 21), (3, 7, 4)], schema)
    )
    end_to_end = paths.where("from_locationid = 0 AND to_locationid = 20")
    assert values(end_to_end, "fastest_seconds", "legs", "direct_seconds") == [
        (20, 17, 21)
    ]
    assert paths.count() == 21 * 20 // 2


def test_catchments_handle_long_chains_ending_in_cycles(spark):
    chain = [(zone, zone + 1) for zone in range(1, 20)]
    cycle = [(20 + step, 20 + (step + 1) % 11) for step in range(11)]
    catchments = find_catchments(routes(spark, [*chain, *cycle, (41, 40)]))
    sizes = catchments.groupBy("catchment_id", "catchment_zones").count()
    assert values(sizes, *sizes.columns) == [(1, 30, 30), (40, 2, 2)]


def test_community_modularity_is_locally_optimal_and_no_worse_than_boroughs(
    spark, dataset
):
    fact = select(
        dataset, "fact_trips", "FROM rows WHERE pickup_locationid <> dropoff_locationid"
    )
    zone_ids, matrix = build_trip_matrix(
        fact.pickup_locationid, fact.dropoff_locationid
    )
    matrix += matrix.T
    degrees = matrix.sum(axis=0)
    modularity_matrix = (
        matrix - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    np.fill_diagonal(modularity_matrix, 0)

    communities = to_pandas(queries.zone_communities(spark, dataset)).sort_values(
        "locationid"
    )
    assert list(zip(communities.locationid, communities.trips)) == list(
        zip(zone_ids, degrees)
    )
    assert (
        communities.groupby("community_id").locationid.transform("min")
        == communities.community_id
    ).all()

    membership = pd.get_dummies(communities.community_id).to_numpy(float)
    lookup = select(dataset, "known_zones").set_index("locationid")
    boroughs = pd.get_dummies(lookup.borough[zone_ids]).to_numpy(float)
    gain = np.trace(membership.T @ modularity_matrix @ membership) - np.trace(
        boroughs.T @ modularity_matrix @ boroughs
    )
    assert gain >= -1e-12
    affinity = 2 * modularity_matrix @ membership
    assert (affinity.max(axis=1) - (affinity * membership).sum(axis=1)).max() <= 1e-6


@pytest.mark.parametrize("borough", ["{zone} % 2", "{zone}"])
def test_detects_communities_that_cross_borough_boundaries(spark, borough):
    clique_edges = [(a, b) for a in range(8) for b in range(a) if a // 4 == b // 4]
    communities = find_communities(routes(spark, [*clique_edges * 3, (3, 4)], borough))
    assert values(communities, "locationid", "community_id") == [
        (n, n // 4 * 4) for n in range(8)
    ]
