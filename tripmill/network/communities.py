"""Community detection: find groups of zones in which most trips start and end in the same group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, struct, when

from tripmill.sinks.scratch import materialize


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each zone's community and best move, the total modularity, and the number of improving moves."""

    zones: DataFrame
    modularity: float
    movers: int


def find_communities(fact: DataFrame, min_gain: float = 1e-6) -> DataFrame:
    """Cluster zones into high-modularity communities, each identified by its smallest zone id.

    The local search starts with one community per borough and stops when no single-zone move
    increases modularity by more than ``min_gain``. All improving moves are applied at once.
    Simultaneous moves can conflict, so if modularity does not improve, only the best half is
    retried. A single move is guaranteed to improve it.
    """
    edges = materialize(
        fact.filter("pickup_locationid != dropoff_locationid")
        .selectExpr(
            "stack(2, pickup_locationid, pickup_borough, dropoff_locationid, dropoff_locationid, "
            "dropoff_borough, pickup_locationid) AS (locationid, borough, neighbour)"
        )
        .groupBy("locationid", "borough", "neighbour")
        .agg(count("*").alias("ties"))
    )
    total_degree = edges.agg(F.sum("ties")).first()[0] or 1
    edges_by_zone = edges.groupBy("locationid", col("borough").alias("community"))
    best = _evaluate_moves(
        edges_by_zone.agg(F.sum("ties").alias("trips")), edges, total_degree, min_gain
    )

    num_moves = best.movers
    while num_moves:
        candidate = _evaluate_moves(
            _apply_best_moves(best.zones, num_moves), edges, total_degree, min_gain
        )
        if candidate.modularity > best.modularity + min_gain / 2:
            best, num_moves = candidate, candidate.movers
        else:
            num_moves //= 2

    community_id = F.min("locationid").over(Window.partitionBy("community"))
    return best.zones.select("locationid", "trips", community_id.alias("community_id"))


def _apply_best_moves(zones: DataFrame, num_moves: int) -> DataFrame:
    """Return the community assignment after applying the ``num_moves`` highest-gain moves."""
    top_moves = (
        zones.orderBy(desc("gain"), "locationid")
        .limit(num_moves)
        .select("locationid", "target")
    )
    joined = zones.drop("target").join(top_moves, "locationid", "left")
    return joined.select(
        "locationid", "trips", coalesce("target", "community").alias("community")
    )


def _evaluate_moves(
    zones: DataFrame, edges: DataFrame, total_degree: int, min_gain: float
) -> _CommunityAssignment:
    """Find each zone's best ``target`` community and the modularity ``gain`` of moving there.

    ``total_degree`` is twice the trip count. A zone's affinity to a community is the modularity it
    contributes as a member. At least one neighbouring community always has positive affinity and
    non-neighbouring ones never do, so they are not evaluated as move targets.
    """
    neighbour_communities = zones.selectExpr(
        "locationid AS neighbour", "community AS target"
    )
    candidate_moves = (
        edges.join(neighbour_communities, "neighbour")
        .select("locationid", "target", "ties")
        .unionByName(
            zones.selectExpr("locationid", "community AS target", "0L AS ties")
        )
        .groupBy("locationid", "target")
        .agg(F.sum("ties").alias("ties"))
    )
    volumes = zones.groupBy(col("community").alias("target")).agg(
        F.sum("trips").alias("volume")
    )

    is_current_community = col("target") == col("community")
    zone_weight = col("trips") / total_degree
    other_members_weight = col("volume") / total_degree - when(
        is_current_community, zone_weight
    ).otherwise(0)
    affinity = 2 * (col("ties") / total_degree - zone_weight * other_members_weight)
    scored_zones = materialize(
        candidate_moves.join(volumes, "target")
        .join(zones, "locationid")
        .groupBy("locationid", "trips", "community")
        .agg(
            F.max(when(is_current_community, affinity)).alias("home_affinity"),
            F.max(struct(affinity.alias("affinity"), "target")).alias("best"),
        )
        .selectExpr(
            "* EXCEPT (best)", "best.target", "best.affinity - home_affinity AS gain"
        )
    )
    modularity, num_improving_moves = scored_zones.agg(
        F.sum(col("home_affinity") / 2 - zone_weight * zone_weight),
        count_if(col("gain") > min_gain),
    ).first()
    return _CommunityAssignment(scored_zones, modularity or 0.0, num_improving_moves)
