"""Test near-duplicate groups against all-pairs comparison in Python, and MinHash candidates."""

import itertools
import random

import numpy as np
import pytest
from tripmill.llm.components import connected_components
from tripmill.llm.minhash import MinHash
from tripmill.llm.queries import near_duplicate_groups
from tripmill.sinks.scratch import scratch_tables


class SingleBucketMinHash(MinHash):
    """Worst-case sketch: one bucket gives one star graph, so nearly all edges must be found later."""

    def sketches(self, df):
        return (
            MinHash()
            .sketches(df)
            .selectExpr("* EXCEPT (buckets)", "array(0L) AS buckets")
        )

    def shingle_sets(self, df):
        return MinHash().shingle_sets(df)


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((1020, n) for n in range(1000, 1050)),
        (7, 7),
        (-5, -5),
    ]
    with scratch_tables(spark) as store:
        roots = dict(
            connected_components(spark.createDataFrame(edges), store).collect()
        )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 1050), 1000
    )
