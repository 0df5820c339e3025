"""Test shuffle volume and per-task sort size for the jobs that write fact rows."""

import re

import pytest

from tests.builders import records, make_trip, values, zones
from tests.writes import watched_writes
from tripmill.maintenance import delivery_log
from tripmill.maintenance.fact_store import FactStore
from tripmill.plans.queries import fact_trips
from tripmill.quality.queries import document_model_columns
from tripmill.session import session_settings
from tripmill.sinks import layout

JANUARY = "2019-01-15 08:30"
FEBRUARY = "2019-02-15 08:30"


def test_delivery_log_deduplicates_only_skewed_hours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery_log, "CROWDED_ROWS", 2)
    sparse_trips = [make_trip(JANUARY, total_amount=total) for total in (1.0, 2.0)]
    skewed_trips = [make_trip(FEBRUARY, total_amount=total) for total in (3.0, 4.0)]
    skewed_trips.append(make_trip(FEBRUARY, month="2019-03", total_amount=5.0))
    null_pickup_trips = [
        make_trip(None, month="2019-01", total_amount=total)
        for total in (6.0, 7.0, 8.0)
    ]
    store = FactStore(spark, str(tmp_path), zones(spark))
    store.merge_delivery(
        records(spark, *sparse_trips, *skewed_trips, *null_pickup_trips)
    )
    logged_df = spark.read.parquet(str(tmp_path / "deliveries/records"))
    assert values(logged_df, "total_amount") == [1, 2, 3, 5, 6]
    assert values(store.fact.read(), "total_amount") == [1, 3, 6]

    restated_revenue = store.apply_reissues(
        records(spark, make_trip(FEBRUARY, vendorid=None))
    ).revenue
    assert values(restated_revenue, "old_total", "new_total") == [(3, 5)]


@pytest.mark.parametrize(("own", "inside"), [("1g", layout.SPLIT_BYTES), ("1k", 1024)])
def test_short_scans_caps_and_restores_advisory_partition_size(spark, own, inside):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with session_settings(spark, {config_key: own}):
        with layout.short_scans(spark):
            assert spark.conf.get(config_key) == str(inside)
        assert spark.conf.get(config_key) == own


def min_upstream_shuffle_partitions(spark, query, dataset):
    with watched_writes() as writes:
        query(spark, dataset)
    (plan,) = writes.plans("/fact_trips/")
    return min(map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)))


def test_fact_write_scales_shuffle_partitions_with_input_size(
    spark, awkward_dataset, monkeypatch
):
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with monkeypatch.context() as patch:
        patch.setattr(layout, "SPLIT_BYTES", 4096)
        assert (
            min_upstream_shuffle_partitions(spark, fact_trips, awkward_dataset)
            > default_partitions
        )
    assert (
        min_upstream_shuffle_partitions(spark, fact_trips, awkward_dataset)
        == default_partitions
    )


def test_model_documentation_scales_shuffle_partitions_with_input_size(
    spark, awkward_dataset, monkeypatch
):
    monkeypatch.setattr(layout, "SPLIT_BYTES", 4096)
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        min_upstream_shuffle_partitions(spark, document_model_columns, awkward_dataset)
        > default_partitions
    )


def test_model_documentation_caps_input_split_size(spark, awkward_dataset, monkeypatch):
    split_sizes = []

    def record_split_size(df):
        split_sizes.append(int(spark.conf.get("spark.sql.files.maxPartitionBytes")))
        return df

    monkeypatch.setattr("tripmill.quality.queries.materialize", record_split_size)
    assert document_model_columns(spark, awkward_dataset).count() == 86
    assert split_sizes == [layout.SPLIT_BYTES]
