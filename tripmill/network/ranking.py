"""Weighted PageRank of the zones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    try_divide,
)

from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.facts import ROUTE_KEY
from tripmill.sinks.scratch import materialize

_STEPS_PER_PASS = 8


def rank_zones(
    fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each zone's PageRank ``score`` and ``inbound_trips``, weighting edges by trip count.

    Intra-zone trips carry no weight, and dangling zones (no outgoing edges) distribute their score
    uniformly. Uniform contributions only scale the result, so it is enough to solve ``score = 1 +
    damping * inbound_score`` and normalize by the total. Iteration stops when a step would change
    the scores by at most ``tolerance`` in total (L1 norm).
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = broadcast_if_small(materialize(_build_edges(fact)))
    scores = edges.filter("zone = target").select("zone", lit(1.0).alias("score"))

    error = np.inf
    while error > tolerance:
        zones = scores.select("zone", array("score").alias("trail"))
        for _ in range(_STEPS_PER_PASS):
            zones = _propagate_scores(zones, edges, damping)
        zones = materialize(zones)
        weights, total, error = _extrapolate(zones)
        extrapolated_score = sum(
            weight * col("trail")[step + 1] for step, weight in enumerate(weights)
        )
        scores = zones.withColumn("score", extrapolated_score)
    return scores.select(
        col("zone").alias("locationid"),
        (col("score") / total).alias("score"),
        "inbound_trips",
    )


def _build_edges(fact: DataFrame) -> DataFrame:
    """Build the edges from ``zone`` to ``target``, with their ``share`` of the zone's outbound trips.

    Every zone also gets a zero-weight self-loop, which keeps it in each step's result even if it
    has no incoming edges.
    """
    routes = fact.groupBy(*ROUTE_KEY).count().toDF("origin", "destination", "trips")
    edges = (
        routes.selectExpr(
            "stack(3, origin, destination, if(origin = destination, 0L, trips), "
            "origin, origin, 0L, destination, destination, 0L) AS (zone, target, trips)"
        )
        .groupBy("zone", "target")
        .agg(F.sum("trips").alias("trips"))
    )
    outbound_trips = F.sum("trips").over(Window.partitionBy("zone"))
    return edges.withColumn(
        "share", coalesce(try_divide("trips", outbound_trips), lit(0.0))
    )


def _propagate_scores(zones: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Run one PageRank step and append each zone's new score to its score history, ``trail``."""
    score_history = F.max(expr("if(zone = target, trail, NULL)"))
    inbound_score = F.sum(element_at("trail", -1) * col("share"))
    return (
        zones.join(edges, "zone")
        .groupBy("target")
        .agg(
            array_append(score_history, 1 + damping * inbound_score).alias("trail"),
            F.sum("trips").alias("inbound_trips"),
        )
        .withColumnRenamed("target", "zone")
    )


def _extrapolate(zones: DataFrame) -> tuple[list[float], float, float]:
    """Return weights for combining a pass's scores, the combined total, and a relative error bound.

    Few trips cross boroughs, so plain iteration converges slowly. Reduced rank extrapolation (Sidi,
    2008) picks the weights that minimize the combined residual, and only needs Spark to compute the
    residuals' dot products. The last step's scores are used unless extrapolation is provably better.
    """
    score_history = col("trail")
    steps = range(_STEPS_PER_PASS)
    residuals = [f"(trail[{step + 1}] - trail[{step}])" for step in steps]
    num_zones, totals, dot_products, last_residual_norm = zones.agg(
        count("*"),
        array(*(F.sum(score_history[step + 1]) for step in steps)),
        array(
            *(
                expr(f"sum({left} * {right})")
                for left in residuals
                for right in residuals
            )
        ),
        expr(f"sum(abs({residuals[-1]}))"),
    ).first()
    weights = np.eye(_STEPS_PER_PASS)[-1]
    if not num_zones:
        return weights.tolist(), 1.0, 0.0

    error = last_residual_norm
    if error:
        gram = np.reshape(dot_products, (_STEPS_PER_PASS, _STEPS_PER_PASS))
        gram += 1e-13 * np.diag(gram.diagonal())
        rre_weights = np.linalg.solve(gram, np.ones(_STEPS_PER_PASS))
        rre_weights /= rre_weights.sum()
        error_bound = np.sqrt(num_zones * abs(rre_weights @ gram @ rre_weights))
        if error_bound < error:
            weights, error = rre_weights, error_bound
    total = float(weights @ totals)
    return weights.tolist(), total, error / total
