"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tripmill.sinks.scratch import Materializer


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its component's ``root``.

    ``root`` is the smallest node in the component. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in a logarithmic number of iterations, even on long chains. Each
    step is a materialized aggregation and a join that Spark can split, so no single task has to
    collect all of a node's neighbours.
    """
    node_cols = edges.columns
    oriented = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    current_edges = store(oriented.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges, store), store)
    return current_edges


def _large_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = store(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    joined = edges.join(min_neighbours, "root", "left")
    return store(joined.select("node", coalesce("least", "root").alias("root")))


def _small_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("least")))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return store(
        edges.join(min_neighbours, "node")
        .select(src, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, points_down)"
    )
    violates_star = bool_or("points_down") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
