"""Test merges and corrections: affected rows and partitions, idempotency and crash recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.awkward import ZONE_CSV_LINES
from tests.builders import (
    UNKNOWN_ZONE,
    list_data_files,
    make_df,
    records,
    make_trip,
    values,
    zones,
)
from tests.comparison import assert_same_rows
from tests.failures import SimulatedCrash, stop_at_write
from tripmill.maintenance.fact_store import FactStore
from tripmill.maintenance.reissues import overwrite_reissued_months
from tripmill.maintenance.zone_editions import upsert_zone_lookup
from tripmill.plans.staging import read_meter_records
from tripmill.schemas import YELLOW
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP

JANUARY = "2019-01-15 08:30"
FEBRUARY = "2019-02-15 08:30"


@pytest.fixture
def store(spark, tmp_path):
    """Return a fact store with one trip in January and one in February."""
    store = FactStore(spark, str(tmp_path), zones(spark))
    store.merge_delivery(records(spark, make_trip(JANUARY), make_trip(FEBRUARY)))
    return store


def get_monthly_totals(store):
    """Return the total amount by month, asserting that the fact and revenue tables agree."""
    fact_totals_df = (
        store.fact.read()
        .groupBy("pickup_month")
        .agg(F.sum("total_amount").alias("total"))
    )
    totals = values(fact_totals_df, "month(pickup_month)", "total")
    revenue_df = store.revenue.read()
    assert (
        values(revenue_df, "month(revenue_month)", "revenue_monthly_total_amount")
        == totals
    )
    return dict(totals)


def test_late_higher_priority_duplicate_replaces_trip_without_rewriting_other_months(
    spark, store, tmp_path
):
    february_files = {
        path
        for path in list_data_files(tmp_path)
        if "pickup_month=2019-02" in str(path)
    }
    late_df = records(spark, make_trip(JANUARY, 5, month="2019-03", total_amount=7.0))
    for _ in range(2):
        store.merge_delivery(late_df)
        assert get_monthly_totals(store) == {1: 7, 2: 10}
    assert values(store.fact.read(), "month(first_source_month)") == [1, 2]
    assert february_files and february_files <= list_data_files(tmp_path)


def test_late_lower_priority_duplicate_rewrites_no_fact_partitions(
    spark, store, tmp_path
):
    initial_files = list_data_files(tmp_path / "fact")
    store.merge_delivery(
        records(spark, make_trip(JANUARY, 20, month="2019-03", total_amount=7.0))
    )
    assert get_monthly_totals(store) == {1: 10, 2: 10}
    assert list_data_files(tmp_path / "fact") == initial_files


def test_stale_issue_does_not_revert_correction(spark, store):
    def make_reissue(issue_no, total_amount):
        df = records(spark, make_trip(JANUARY, total_amount=total_amount))
        return df.withColumn("issue_no", lit(issue_no))

    store.apply_reissues(make_reissue(2, 7.0))
    store.merge_delivery(records(spark, make_trip(JANUARY), make_trip(FEBRUARY)))
    assert store.apply_reissues(make_reissue(1, 8.0)).trips.isEmpty()
    assert get_monthly_totals(store) == {1: 7, 2: 10}


def test_trip_superseded_by_unknown_zone_record_stays_deleted(spark, store):
    store.merge_delivery(
        records(spark, make_trip(JANUARY, 5, "2019-03", pulocationid=UNKNOWN_ZONE))
    )
    assert get_monthly_totals(store) == {2: 10}
    store.merge_delivery(records(spark, make_trip(JANUARY, 7, "2019-04")))
    assert get_monthly_totals(store) == {2: 10}


def test_merge_handles_extreme_dates(spark, store):
    extreme_date_trips = [
        make_trip(time, 0, "2019-03")
        for time in ("0001-05-01 00:00", "9999-12-31 23:59")
    ]
    store.merge_delivery(records(spark, *extreme_date_trips))
    assert get_monthly_totals(store) == {1: 10, 2: 10, 5: 10, 12: 10}


def test_duplicate_from_another_file_replaces_trip_removed_by_reissue(spark, store):
    store.merge_delivery(
        records(spark, make_trip(JANUARY, 20, "2019-03", total_amount=4.0))
    )
    reissue_df = records(spark, make_trip("2019-04-01 00:00", month="2019-01"))
    correction = store.apply_reissues(reissue_df)
    assert values(correction.trips, "action", "total_amount") == [
        ("insert", 10),
        ("update", 4),
    ]
    assert values(correction.revenue, "month(revenue_month)", "total_change") == [
        (1, -6),
        (4, 10),
    ]

    rerun_correction = store.apply_reissues(reissue_df)
    assert rerun_correction.trips.isEmpty() and rerun_correction.revenue.isEmpty()
    assert get_monthly_totals(store) == {1: 4, 2: 10, 4: 10}


def test_reissue_with_only_null_vendor_ids_empties_its_month(spark, store):
    correction = store.apply_reissues(records(spark, make_trip(JANUARY, vendorid=None)))
    assert values(correction.trips, "action") == ["delete"]
    late_trip = make_trip("2019-01-20 10:00", month="2019-03", total_amount=1.0)
    store.merge_delivery(records(spark, late_trip))
    assert get_monthly_totals(store) == {1: 1, 2: 10}


@pytest.mark.parametrize("writes", [1, 2, 3])
@pytest.mark.parametrize(
    ("job", "month", "expected"),
    [
        (FactStore.merge_delivery, "2019-03", {1: 10, 2: 3}),
        (FactStore.apply_reissues, "2019-01", {2: 3}),
    ],
)
def test_job_can_be_rerun_after_crash(spark, store, job, month, expected, writes):
    records_df = records(spark, make_trip(FEBRUARY, 5, month, total_amount=3.0))
    with pytest.raises(SimulatedCrash), stop_at_write(after=writes):
        job(store, records_df)
    job(store, records_df)
    assert get_monthly_totals(store) == expected


def test_delivery_that_crashes_before_being_logged_has_no_effect(spark, store):
    with pytest.raises(SimulatedCrash), stop_at_write(after=1):
        store.merge_delivery(
            records(spark, make_trip(JANUARY, 5, "2019-03", total_amount=3.0))
        )
    store.merge_delivery(
        records(spark, make_trip(JANUARY, 7, "2019-04", total_amount=4.0))
    )
    assert get_monthly_totals(store) == {1: 4, 2: 10}


def test_corrected_tables_match_full_rebuild(spark, awkward_dataset, tmp_path):
    records_df = read_meter_records(spark, awkward_dataset)
    in_march = col("source_month") == date(2019, 3, 1)
    reissue_df = records_df.filter(in_march & (col("passenger_count") > 0)).withColumn(
        "extra", lit(9.0)
    )
    corrected, rebuilt = (
        FactStore(spark, str(tmp_path / name), zones(spark)) for name in "ab"
    )
    corrected.merge_delivery(records_df)
    corrected.apply_reissues(reissue_df)
    rebuilt.merge_delivery(records_df.filter(~in_march).unionByName(reissue_df))
    assert_same_rows(corrected.fact.read(), rebuilt.fact.read())
    assert_same_rows(corrected.revenue.read(), rebuilt.revenue.read())


def test_reissue_overwrite_keeps_latest_issue_and_preserves_other_files(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    lake.land_rows(
        make_df(spark, [make_trip(JANUARY), make_trip(FEBRUARY)], YELLOW.issue_schema),
        YELLOW,
    )
    february_files = list_data_files(
        tmp_path / "raw/yellow_tripdata/2019/file_month=2019-02"
    )
    reissues = [
        make_trip(FEBRUARY, month="2019-01", issue_no=issue_no)
        for issue_no in (10, 2, 10)
    ]
    for batch in (reissues, reissues, reissues[1:2]):
        overwrite_reissued_months(
            lake, YELLOW, make_df(spark, batch, YELLOW.issue_schema)
        )
    landed_rows = values(lake.read(YELLOW), "month(source_month)", "issue_no")
    assert landed_rows == [(1, 10), (1, 10), (2, None)]
    assert february_files and february_files <= list_data_files(tmp_path)


def test_reissue_overwrite_preserves_other_source_dates_in_same_month(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    original_trips = [
        make_trip(JANUARY),
        make_trip(JANUARY, source_month=date(2019, 1, 15)),
    ]
    lake.land_rows(make_df(spark, original_trips, YELLOW.file_schema), YELLOW)
    overwrite_reissued_months(
        lake,
        YELLOW,
        make_df(spark, [make_trip(JANUARY, issue_no=1)], YELLOW.issue_schema),
    )
    assert values(lake.read(YELLOW), "day(source_month)", "issue_no") == [
        (1, 1),
        (15, None),
    ]


def test_zone_lookup_upsert_is_idempotent(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.store(zones(spark), ZONE_LOOKUP)
    lines_df = make_df(
        spark, list(enumerate(ZONE_CSV_LINES)), "position bigint, line_text string"
    )
    changed_df = upsert_zone_lookup(warehouse, lines_df).filter(
        "action IN ('insert', 'update')"
    )
    assert values(changed_df, "locationid", "zone", "action") == [
        (2, " Birch ", "update"),
        (10, "Çédar\\", "insert"),
    ]
    snapshot = warehouse.table(ZONE_LOOKUP).toArrow()
    assert set(values(upsert_zone_lookup(warehouse, lines_df), "action")) == {
        "same",
        "absent",
    }
    assert_same_rows(warehouse.table(ZONE_LOOKUP), snapshot)
