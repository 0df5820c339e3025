"""Test the generic DataFrame operators against plain Python reference implementations."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import make_df, get_executed_plan, values
from tests.comparison import assert_same_rows
from tripmill.operators.changes import apply_changes, find_changes
from tripmill.operators.dedup import deduplicate_by_order, deduplicate_by_preference
from tripmill.operators.joins import join_next_event, join_null_safe
from tripmill.operators.running import (
    nearest_rank,
    number_rows,
    order_statistics,
    running_totals,
    sum_in_time_range,
)

EVENT_SCHEMA = "key bigint, time timestamp_ntz, n bigint"


def make_events(seed, count=300):
    """Generate events on a ten-minute grid, with microsecond jitter to test range boundaries."""
    rng = random.Random(seed)
    start = datetime(2019, 3, 9, 20)
    offsets = [timedelta(minutes=10 * rng.randrange(300)) for _ in range(count)]
    jitter = [timedelta(microseconds=n) for n in (-1, 0, 0, 1)]
    times = [start + offset + rng.choice(jitter) for offset in offsets]
    return [(rng.choice([1, 1, 2]), time, rng.randrange(3)) for time in times]


def test_deduplicate_by_order_sorts_numbers_before_nan_before_null(spark):
    rows = [
        (1, None),
        (1, float("nan")),
        (None, 2.0),
        (None, float("nan")),
        (None, 3.0),
    ]
    deduplicated_df = deduplicate_by_order(
        make_df(spark, rows, "key bigint, x double"), ["KEY"]
    )
    assert values(deduplicated_df, "key", "string(x)") == [(1, "NaN"), (None, "2.0")]


def test_row_numbers_are_sequential_with_many_duplicates(spark):
    rows = [
        *make_events(6),
        *[(1, datetime(2019, 3, 10, 12), 0)] * 25_000,
        (1, None, 1),
        (1, None, 0),
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or datetime.max, row[2]))
    expected = [
        (*row, row_number)
        for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0])
        for row_number, row in enumerate(group, start=1)
    ]
    numbered_df = number_rows(make_df(spark, rows, EVENT_SCHEMA), ["key"], "time")
    assert values(numbered_df, "key", "time", "n", "rn") == expected


def test_deduplicate_by_preference_respects_sort_direction_with_nulls_last(spark):
    lower_ranked_rows = [
        (1, None, 0, "a"),
        (1, -(2**63), 0, "b"),
        (1, 9, None, "c"),
        (1, 9, 4, "e"),
    ]
    rows = [*lower_ranked_rows, (1, 9, 4, "d")]
    df = make_df(spark, rows, "key bigint, high bigint, low bigint, label string")
    deduplicated_df = deduplicate_by_preference(
        df, ["key"], {"high": "greatest", "low": "least"}, expr("count(*) n")
    )
    assert values(deduplicated_df, *deduplicated_df.columns) == [(1, 9, 4, "d", 5)]
    for preference in ({"high": "newest"}, {"label": "greatest"}):
        with pytest.raises(ValueError):
            deduplicate_by_preference(df, ["key"], preference)


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(
        spark, [(None, 1, "a"), (2, None, "b")], "x bigint, y bigint, l string"
    )
    right_df = make_df(
        spark, [(None, 1, "c"), (None, None, "d")], "x bigint, y bigint, r string"
    )
    assert values(
        join_null_safe(left_df, right_df, ["x", "y"], "full"), "x", "y", "l", "r"
    ) == [
        (2, None, "b", None),
        (None, 1, "a", "c"),
        (None, None, None, "d"),
    ]


def test_next_event_join_matches_earliest_event_within_tolerance(spark):
    rows = make_events(1)
    events = make_events(2)
    tolerance = timedelta(minutes=20)
    joined_df = join_next_event(
        make_df(spark, rows, EVENT_SCHEMA),
        make_df(spark, events, EVENT_SCHEMA),
        ["key"],
        "time",
        tolerance,
    )

    def find_next_event(key, time):
        candidates = [
            (t, n) for k, t, n in events if k == key and time <= t <= time + tolerance
        ]
        return min(candidates, default=(None, None))

    expected = [(*row, *find_next_event(*row[:2])) for row in sorted(rows)]
    assert values(joined_df, "key", "time", "n", "next.time", "next.n") == expected


@pytest.mark.parametrize("crowded_rows", [0, 40, 10_000])
def test_next_event_join_is_independent_of_skew_threshold(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr("tripmill.operators.joins.CROWDED_ROWS", crowded_rows)
    midnight = datetime(2019, 3, 10)
    tolerance = timedelta(minutes=20)
    edge_cases = [(None, midnight, 1), (1, None, 2), (1, midnight, 3), (1, midnight, 3)]
    rows = [*make_events(1), *edge_cases, (1, midnight - tolerance, 4)]
    events = [*make_events(2), *edge_cases]
    joined_df = join_next_event(
        make_df(spark, rows, EVENT_SCHEMA),
        make_df(spark, events, EVENT_SCHEMA),
        ["key"],
        "time",
        tolerance,
    )

    def find_next_event(key, time):
        candidates = [
            (t, n) for k, t, n in events if k == key and None not in (k, t, time)
        ]
        return min(
            ((t, n) for t, n in candidates if time <= t <= time + tolerance),
            default=(None, None),
        )

    actual = values(joined_df, "key", "time", "n", "next.time", "next.n")
    assert Counter(actual) == Counter(
        (*row, *find_next_event(*row[:2])) for row in rows
    )


def test_next_event_join_uses_one_shuffle_without_skew(spark):
    rows_df, events_df = (
        make_df(spark, make_events(seed), EVENT_SCHEMA) for seed in (1, 2)
    )
    joined_df = join_next_event(
        rows_df, events_df, ["key"], "time", timedelta(minutes=20)
    )
    joined_df.collect()
    assert (
        get_executed_plan(joined_df)
        .partition("Initial Plan")[0]
        .count("Exchange hashpartitioning")
        == 1
    )


def test_sum_in_time_range_includes_both_bounds(spark):
    rows = make_events(3)
    before = timedelta(minutes=90)
    after = timedelta(minutes=10)
    df = make_df(spark, rows, EVENT_SCHEMA).withColumn("probes", lit(1))
    summed_df = sum_in_time_range(df, ["key"], "time", ["probes"], "n", before, after)
    expected = {
        (
            key,
            time,
            sum(
                n for k, t, n in rows if k == key and time - before <= t <= time + after
            ),
        )
        for key, time, _ in rows
    }
    assert values(summed_df, "key", "time", "nearby") == sorted(expected)


@pytest.mark.parametrize("block", ["0", "position", "position DIV 7"])
def test_running_totals_are_independent_of_block_partitioning(spark, block):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, None]), rng.randrange(40), rng.randrange(-5, 9))
        for _ in range(200)
    ]
    df = make_df(spark, rows, "key bigint, position bigint, n bigint")
    totals = running_totals(df, ["key"], "position", expr(block), ["n"]).collect()
    assert len(totals) == len({row[:2] for row in rows})
    for actual in totals:
        group = [(position, n) for key, position, n in rows if key == actual.key]
        assert actual.n_so_far == sum(
            n for position, n in group if position <= actual.position
        )
        assert actual.n_overall == sum(n for _, n in group)


def test_order_statistics_handle_mixed_signs_and_magnitudes(spark):
    rng = random.Random(5)
    numbers = [
        rng.choice([-1, 0, 1, 1]) * 10.0 ** rng.randrange(-9, 12) for _ in range(101)
    ]
    df = make_df(
        spark, [(1, number) for number in [*numbers, None]], "key bigint, x double"
    )
    deciles = {f"d{n}": nearest_rank(n, 10) for n in range(1, 11)}
    stats = order_statistics(df, ["key"], "x", deciles)
    assert values(stats, "value_count", *deciles) == [(101, *sorted(numbers)[10::10])]


def test_apply_changes_reproduces_target_and_is_idempotent(spark):
    schema = "id bigint, x string, seen bigint"
    before_df = make_df(
        spark, [(1, None, 0), (2, "a", 0), (3, "b", 0), (4, "c", 0)], schema
    )
    after_df = make_df(
        spark, [(1, None, 0), (2, None, 0), (4, "c", 1), (5, "d", 1)], schema
    )
    changes = find_changes(before_df, after_df, ["id"], bookkeeping=["seen"])
    assert values(changes, "id", "x", "action") == [
        (2, None, "update"),
        (3, "b", "delete"),
        (4, "c", "touch"),
        (5, "d", "insert"),
    ]
    merged_df = apply_changes(before_df, changes, ["id"])
    assert_same_rows(merged_df, after_df)
    assert_same_rows(apply_changes(merged_df, changes, ["id"]), after_df)
