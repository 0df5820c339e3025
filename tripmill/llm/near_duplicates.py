"""Cluster near-duplicate documents.

1. Documents with identical shingle sets are reduced to one representative.
2. Each MinHash bucket becomes a star graph: every member is compared with one hub using their full
   shingle sets. A bucket of n documents costs n - 1 comparisons.
3. Members left in different components may still be similar. They are re-bucketed by their rarest
   shingles, where prefix and positional filtering prune nearly all pairs (Xiao et al., 2008), and
   further rounds of hub comparisons resolve the rest. No bucket is capped or skipped.

Bucket statistics are aggregated map-side and materialized before being joined back to the members.
Adaptive query execution can only split a skewed join if its stage contains no aggregation.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
    when,
)

from tripmill.llm.components import connected_components
from tripmill.llm.corpus import deduplicate_by_id, select_texts, exclude_ids
from tripmill.llm.minhash import MinHash
from tripmill.operators.sizing import broadcast_if_small
from tripmill.sinks.scratch import Materializer, materialize, scratch_tables

_HUB_GROWTH = 32


def find_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the ``percent``
    threshold (inclusive). ``component_id`` is the lowest id in the connected component, and that
    document is marked ``kept``.

    A text shorter than the shingle width yields one shingle. Null and blank texts have no shingles
    and are never linked, and long texts are not truncated. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Empty input produces an empty result.
    """
    return _find_components(select_texts(deduplicate_by_id(docs)), percent, minhash)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents marked ``kept`` by ``find_near_duplicates``, with columns unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, _find_components(select_texts(docs), percent, minhash).filter("NOT kept")
    )


def _find_components(texts_df: DataFrame, percent: int, minhash: MinHash) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    with scratch_tables(texts_df.sparkSession) as store:
        sketches_df = store(minhash.sketches(texts_df))
        representatives_df = store(
            sketches_df.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"), any_value("buckets").alias("buckets"))
        )
        edges_df = store(_build_star_edges(representatives_df, store))
        endpoints_df = edges_df.select(explode(array("id", "hub")).alias("doc_id"))
        candidates_df = broadcast_if_small(store(endpoints_df.distinct()))
        shingles_df = store(
            minhash.shingle_sets(texts_df.join(candidates_df, "doc_id", "left_semi"))
        )

        tracker = _ComponentTracker(shingles_df.toDF("id", "shingles"), percent, store)
        tracker.link(edges_df)
        _resolve_remaining_links(tracker, edges_df)

        labeled_df = tracker.label(
            sketches_df.join(representatives_df.drop("buckets"), "fingerprint", "left")
        )
        component = coalesce("component", "doc_id")
        is_canonical = component == col("doc_id")
        columns = [
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            is_canonical.alias("kept"),
        ]
        return materialize(labeled_df.select(*columns))


class _ComponentTracker:
    """Track the connected components of candidate documents as edges are verified."""

    def __init__(
        self, shingles_df: DataFrame, percent: int, store: Materializer
    ) -> None:
        self.sets = shingles_df
        self.percent = percent
        self.store = store
        self._roots = shingles_df.select("id", col("id").alias("root")).limit(0)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's ``id``."""
        with_roots_df = df.join(self._roots, "id", "left")
        return with_roots_df.withColumn("component", coalesce("root", "id")).drop(
            "root"
        )

    def link(self, edges_df: DataFrame) -> None:
        """Check each ``id``/``hub`` pair by exact Jaccard similarity and merge those that match."""
        intersection_size = size(array_intersect("shingles", "hub_shingles")).cast(
            "long"
        )
        total_size = size("shingles").cast("long") + size("hub_shingles")
        verified_df = self.store(
            edges_df.select("id", "hub")
            .distinct()
            .join(self.sets, "id")
            .join(self.sets.toDF("hub", "hub_shingles"), "hub")
            .filter(
                (100 + self.percent) * intersection_size >= self.percent * total_size
            )
            .select("id", "hub")
        )
        if not verified_df.isEmpty():
            roots_df = connected_components(verified_df.union(self._roots), self.store)
            self._roots = roots_df.toDF("id", "root")


def _build_star_edges(representatives_df: DataFrame, store: Materializer) -> DataFrame:
    """Return a (``bucket``, ``id``, ``hub``) edge for every non-hub member of each bucket.

    The hub is the member whose shared buckets have the largest total size. Among edited copies this
    tends to be the original, which is similar to all of them, and the same document in every band.
    """
    exploded_df = representatives_df.select("id", explode("buckets").alias("bucket"))
    shared_buckets_df = store(exploded_df.groupBy("bucket").count().filter("count > 1"))
    members_df = store(exploded_df.join(shared_buckets_df, "bucket"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("id"))
    hubs_df = store(
        members_df.select(
            "bucket", struct((-total_bucket_size).alias("rank"), "id").alias("member")
        )
        .groupBy("bucket")
        .agg(F.min("member")["id"].alias("hub"))
    )
    return (
        members_df.join(hubs_df, "bucket")
        .filter("id != hub")
        .select("bucket", "id", "hub")
    )


def _resolve_remaining_links(tracker: _ComponentTracker, edges_df: DataFrame) -> None:
    """Link similar documents that share a bucket but are still in different components.

    A bucket's first hub is its smallest shingle set, which is the easiest to match. Later hubs come
    from the smallest components, so members of a large component are never compared with each
    other. After each round the hubs are dropped, having been checked against their whole bucket.
    """
    store = tracker.store
    edges_df = tracker.label(edges_df)
    bucket_stats_df = edges_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved_df = (
        edges_df.join(store(bucket_stats_df.filter("mixed")), "bucket")
        .select("id")
        .distinct()
    )
    shingles_df = store(tracker.label(tracker.sets.join(unresolved_df, "id")))
    pending_df = store(_rare_shingle_buckets(shingles_df, tracker.percent, store))
    for iteration in itertools.count():
        if (
            pending_df.isEmpty()
            or (
                pending_df := store(
                    _filter_cross_component_candidates(pending_df, store)
                )
            ).isEmpty()
        ):
            return
        sort_keys = ["peers", "size", "id"] if iteration else ["size", "id"]
        rank = row_number().over(Window.partitionBy("bucket").orderBy(*sort_keys))
        hubs_df = store(
            pending_df.withColumn("place", rank).filter(
                col("place") <= _HUB_GROWTH**iteration
            )
        )
        tracker.link(
            pending_df.join(
                hubs_df.select("bucket", struct("*").alias("other")), "bucket"
            )
            .filter(
                "component != other.component AND size <= other.room AND other.size <= room"
            )
            .select("id", col("other.id").alias("hub"))
        )
        non_hubs_df = pending_df.join(hubs_df, ["bucket", "id"], "left_anti").drop(
            "component", "peers"
        )
        pending_df = store(tracker.label(non_hubs_df))


def _rare_shingle_buckets(
    shingles_df: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Bucket each set by the shingles that could be the rarest one it shares with a match.

    Only shingles that occur in multiple components can produce a new link. The overlap of two sets
    is limited to their rarest shared shingle and the more frequent ones. This gives an upper bound
    on the size of a matching set, returned as ``room``.
    """
    exploded_df = shingles_df.select(
        "id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("bucket"),
    )
    cross_component_df = store(
        exploded_df.groupBy("bucket")
        .agg(
            count("*").alias("n"),
            (F.min("component") < F.max("component")).alias("crosses"),
        )
        .filter("crosses")
    )
    max_overlap = row_number().over(
        Window.partitionBy("id").orderBy(desc("n"), "bucket")
    )
    max_match_size = expr(f"{100 + percent} * overlap DIV {percent} - size")
    return (
        exploded_df.join(cross_component_df, "bucket")
        .withColumn("overlap", max_overlap.cast("long"))
        .filter(100 * col("overlap") >= percent * col("size").cast("long"))
        .select("bucket", "id", "component", "size", max_match_size.alias("room"))
    )


def _filter_cross_component_candidates(
    members_df: DataFrame, store: Materializer
) -> DataFrame:
    """Keep the members whose bucket may contain a match from another component.

    Adds ``peers``, the number of bucket members in the row's own component.
    """
    peer_counts_df = members_df.groupBy("bucket", "component").agg(
        count("*").alias("peers")
    )
    # The smaller set of a matching pair always satisfies its own size bound (size <= room).
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.min(when(col("size") <= col("room"), col("size"))).alias("least_size"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    cross_component_df = store(
        peer_counts_df.join(store(bucket_stats_df.filter("mixed")), "bucket")
    )
    return (
        members_df.join(cross_component_df, ["bucket", "component"])
        .filter("least(size, room) >= least_size")
        .drop("least_size", "mixed")
    )
