"""Test shuffle counts and per-task input sizes in the warehouse jobs."""

from datetime import date

from tests.builders import (
    make_df,
    get_executed_plan,
    write_monthly_file,
    records,
    make_trip,
    values,
    zones,
)
from tests.writes import watched_writes
from tripmill.ingest.build import build_warehouse
from tripmill.ingest.loading import consolidate_months
from tripmill.maintenance.fact_store import FactStore
from tripmill.maintenance.queries import refresh_selected_models
from tripmill.period import Period
from tripmill.plans.queries import fact_trips
from tripmill.quality import rules
from tripmill.quality.queries import document_model_columns
from tripmill.schemas import YELLOW
from tripmill.sinks import layout
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.replay import replay_monthly_files

JANUARY = "2019-01-15 08:30"
FEBRUARY = "2019-02-15 08:30"
SHUFFLE = "Exchange hashpartitioning"


def test_build_shuffles_no_fact_rows_and_only_out_of_month_trips_by_date(
    spark, tmp_path
):
    source_dir = tmp_path / "source"
    lookup_path = str(tmp_path / "zones")
    write_monthly_file(
        source_dir,
        YELLOW,
        "2019-02",
        make_trip(FEBRUARY),
        make_trip(JANUARY),
        make_trip(None, month="2019-02"),
    )
    zones(spark).write.parquet(lookup_path)
    warehouse = Warehouse.scratch(spark)
    period = Period(date(2019, 2, 1), date(2019, 3, 1))
    with watched_writes() as writes:
        build_warehouse(
            str(source_dir), lookup_path, Lake.scratch(spark), warehouse, period
        )
    (load_plan,) = writes.plans(warehouse.folder_of(YELLOW.table))
    (fact_plan,) = writes.plans(warehouse.folder_of("fact_trips"))
    assert "FileScan" in load_plan.partition(SHUFFLE)[0] and SHUFFLE not in fact_plan
    assert values(warehouse.table(YELLOW.table), "month(pickup_date)") == [1, 2, None]
    assert values(warehouse.table("fact_trips"), "tripid") == values(
        warehouse.table("stg_yellow_tripdata"), "tripid"
    )


def test_uniqueness_check_compares_only_duplicate_candidates(spark):
    df = make_df(spark, [("a",), ("b",), ("a",), (None,), (None,)], "id string")
    candidates_df = rules.find_duplicate_candidates(df, "id")
    assert "b" not in values(candidates_df, "id")
    assert values(rules.unique(candidates_df, "id"), "id", "n_records") == [("a", 2)]


def test_overlapping_short_scans_restore_config_after_last_exit(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original = spark.conf.get(conf_key)
    contexts = [layout.short_scans(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        assert spark.conf.get(conf_key) == str(layout.SPLIT_BYTES)
        context.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original


def test_build_and_refresh_each_deduplicate_once_per_service(spark, awkward_dataset):
    with watched_writes() as writes:
        report_df = refresh_selected_models(spark, awkward_dataset)
    assert (
        sum(
            plan.count("Window [row_number")
            for plan in [*writes.plans(), get_executed_plan(report_df)]
        )
        == 4
    )


def test_correction_copies_unchanged_trips_without_shuffle(spark, tmp_path):
    store = FactStore(spark, str(tmp_path), zones(spark))
    store.merge_delivery(
        records(
            spark,
            make_trip(JANUARY),
            make_trip(JANUARY, vendorid=2),
            make_trip(FEBRUARY),
        )
    )
    reissue_df = records(
        spark,
        make_trip(FEBRUARY, total_amount=3.0),
        make_trip(JANUARY, 5, "2019-02", total_amount=4.0),
    )
    with watched_writes() as writes:
        changes_df = store.apply_reissues(reissue_df).trips
    (rewrite_plan,) = writes.plans(store.fact.path)
    assert SHUFFLE not in rewrite_plan
    assert values(changes_df, "action", "total_amount") == [
        ("update", 3),
        ("update", 4),
    ]
    assert values(store.fact.read(), "total_amount") == [3, 4, 10]


def test_restatement_looks_up_only_late_arriving_keys_in_other_months(
    spark, tmp_path, monkeypatch
):
    store = FactStore(spark, str(tmp_path), zones(spark))
    key_counts = []
    store.merge_delivery(records(spark, make_trip(JANUARY), make_trip(FEBRUARY)))

    def record_key_count(keys_df):
        key_counts.append(keys_df.count())
        return keys_df

    monkeypatch.setattr(
        "tripmill.maintenance.fact_store.broadcast_if_small", record_key_count
    )
    on_time_trips = [make_trip(FEBRUARY, vendorid=vendor) for vendor in (1, 2, 3)]
    late_trip = make_trip(JANUARY, 5, "2019-02", total_amount=4.0)
    restated_df = store.apply_reissues(
        records(spark, *on_time_trips, late_trip)
    ).revenue
    # February has one key from the original file and three from the reissue.
    assert sorted(key_counts) == [1, 4]
    assert values(restated_df, "month(revenue_month)", "total_change") == [
        (1, -6),
        (2, 20),
    ]


def test_replays_monthly_files_from_unordered_rows_without_shuffle(spark, tmp_path):
    df = make_df(
        spark,
        [make_trip(JANUARY), make_trip(FEBRUARY), make_trip(JANUARY)],
        YELLOW.file_schema,
    )
    for _ in range(2):
        df.coalesce(1).write.parquet(
            str(tmp_path / "yellow_tripdata.parquet"), "append"
        )
    with watched_writes() as writes:
        source_dir = replay_monthly_files(spark, str(tmp_path), YELLOW)
    (plan,) = writes.plans()
    assert SHUFFLE not in plan
    for month, expected in (("2019-01", [1] * 4), ("2019-02", [2] * 2)):
        monthly_df = spark.read.parquet(f"{source_dir}/yellow_tripdata_{month}.parquet")
        assert values(monthly_df, "month(source_month)") == expected


def test_landing_and_consolidation_limit_input_size_per_task(
    spark, tmp_path, monkeypatch
):
    n_parts = 2 * spark.sparkContext.defaultParallelism
    for part in range(n_parts):
        write_monthly_file(
            tmp_path, YELLOW, str(part), make_trip(JANUARY, vendorid=part)
        )
    monkeypatch.setattr(
        layout, "SPLIT_BYTES", max(p.stat().st_size for p in tmp_path.iterdir())
    )
    df = spark.read.parquet(str(tmp_path)).selectExpr(
        "*", "DATE '2019-01-01' AS source_month"
    )
    lake = Lake.scratch(spark)
    lake.land_rows(df, YELLOW)
    for stored_df in (
        lake.read(YELLOW),
        spark.read.parquet(consolidate_months(lake, YELLOW)),
    ):
        assert len(stored_df.inputFiles()) == n_parts
        assert values(stored_df, "vendorid") == list(range(n_parts))


def test_delivery_log_write_uses_one_shuffle(spark, tmp_path):
    store = FactStore(spark, str(tmp_path), zones(spark))
    with watched_writes() as writes:
        store.merge_delivery(
            records(
                spark, make_trip(JANUARY), make_trip(JANUARY, 20), make_trip(FEBRUARY)
            )
        )
    (log_plan,) = writes.plans("deliveries/records")
    assert log_plan.count(SHUFFLE) == 1
    assert values(store.fact.read(), "month(pickup_month)") == [1, 2]


def test_fact_table_uses_one_shuffle_per_service(spark, awkward_dataset):
    with watched_writes() as writes:
        fact_trips(spark, awkward_dataset)
    (plan,) = writes.plans("/fact_trips/")
    assert plan.count(SHUFFLE) == 2


def test_documenting_models_does_not_shuffle_fact_rows(spark, awkward_dataset):
    with watched_writes() as writes:
        document_model_columns(spark, awkward_dataset)
    assert writes.plans("/fact_trips/") and "REBALANCE" not in "".join(writes.plans())
