"""Test query plan properties that affect scalability on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.builders import get_executed_plan
from tests.comparison import assert_same_rows
from tripmill.catalog import named_queries
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.facts import read_fact
from tripmill.plans.revenue import monthly_zone_revenue
from tripmill.reports import queries as reports
from tripmill.session import session_settings
from tripmill.sinks.scratch import materialize, scratch_tables, get_scratch_root
from tripmill.sources import files
from tripmill.sources.dataset import read_zones

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REPORTS = {
    name: q for name, q in named_queries().items() if q.__module__ == reports.__name__
}


def test_revenue_shuffles_trips_once_and_aggregates_once(spark, small_dataset):
    with session_settings(spark, NO_AUTO_BROADCAST):
        plan = get_executed_plan(monthly_zone_revenue(read_fact(spark, small_dataset)))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("BroadcastHashJoin") == 2
    assert "md5" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, small_dataset):
    plan = get_executed_plan(read_fact(spark, small_dataset))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "PushedFilters: [IsNotNull(vendorid)" in plan


def test_zone_net_flow_prunes_amount_columns(spark, small_dataset):
    assert "amount" not in get_executed_plan(
        reports.zone_net_flow(spark, small_dataset)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_dataset, name
):
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        get_executed_plan(REPORTS[name](spark, small_dataset)),
    )


def test_lookup_above_size_limit_is_not_broadcast(spark, small_dataset):
    zones = read_zones(spark, small_dataset)
    trips = spark.range(300).toDF("locationid")
    with session_settings(spark, NO_AUTO_BROADCAST):
        broadcast_join_df = trips.join(broadcast_if_small(zones), "locationid")
        shuffle_join_df = trips.join(
            broadcast_if_small(zones, limit_bytes=10), "locationid"
        )
        assert "Broadcast" in get_executed_plan(
            broadcast_join_df
        ) and "Broadcast" not in get_executed_plan(shuffle_join_df)
        assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert path.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_scratch_tables_are_deleted_and_materialized_results_remain(spark):
    with scratch_tables(spark) as store:
        intermediate_df = store(spark.range(3))
        result_df = materialize(intermediate_df)
    assert not any(files.exists(spark, path) for path in intermediate_df.inputFiles())
    assert result_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
