"""Test streaming jobs across restarts, micro-batch boundaries and failures."""

import os
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    UNKNOWN_ZONE,
    list_data_files,
    write_monthly_file,
    make_trip,
    values,
    zones,
)
from tests.comparison import assert_same_rows, connect, run_sql
from tests.failures import stop_at_write
from tripmill.crosscheck import crosscheck_sql
from tripmill.ingest.loading import load_trip_table
from tripmill.schemas import FHV, GREEN, SERVICES, YELLOW
from tripmill.session import session_settings
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse
from tripmill.streaming import queries
from tripmill.streaming.arrivals import FileStream
from tripmill.streaming.catch_up import catch_up, catch_up_trip_tables
from tripmill.streaming.competition import track_competition
from tripmill.streaming.dedup import deduplicate_arrivals
from tripmill.streaming.monitor import monitor_quality
from tripmill.streaming.month_close import close_months
from tripmill.streaming.revenue import maintain_revenue
from tripmill.streaming.windows import base_sessions, zone_demand_windows

JANUARY = "2019-01-31 23:50"
FEBRUARY = "2019-02-01 00:20"


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def run(spark, source, tmp_path):
    """Return a function that runs a job over ``source`` with one file per micro-batch."""

    def run_job(job, folder="job", **inputs):
        return job(
            spark, str(source), str(tmp_path / folder), files_per_batch=1, **inputs
        )

    return run_job


def test_catch_up_ingests_each_file_once_regardless_of_age(run, source):
    ingest = partial(run, catch_up, service=FHV)
    assert ingest().count() == 0
    write_monthly_file(source, FHV, "2019-02", make_trip(FEBRUARY), make_trip(FEBRUARY))
    write_monthly_file(source, GREEN, "2019-02", make_trip(FEBRUARY))
    assert [ingest().count() for _ in range(2)] == [2, 2]
    os.utime(
        write_monthly_file(source, FHV, "2019-01", make_trip(None, month="2019-01")),
        (1e9, 1e9),
    )
    assert values(ingest(), "month(source_month)") == [1, 2, 2]


def test_deduplication_emits_one_source_row_per_key(spark, dataset):
    with connect(dataset) as connection:
        connection.register(
            "passed", queries.stream_dedup_trips(spark, dataset).toArrow()
        )
        columns = "tpep_dropoff_datetime, pulocationid, dolocationid, total_amount, source_month"
        keys = "DISTINCT vendorid, tpep_pickup_datetime AS pickup_datetime"
        source_sql = "FROM yellow_tripdata WHERE vendorid IS NOT NULL"
        assert (
            connection.sql(
                f"FROM passed EXCEPT SELECT {keys}, {columns} {source_sql}"
            ).fetchall()
            == []
        )
        assert (
            connection.sql(
                "SELECT vendorid, pickup_datetime FROM passed ORDER BY ALL"
            ).fetchall()
            == connection.sql(f"SELECT {keys} {source_sql} ORDER BY ALL").fetchall()
        )


def test_deduplication_never_updates_emitted_rows(run, source):
    write_monthly_file(
        source, YELLOW, "2019-01", make_trip(JANUARY), make_trip(None, month="2019-01")
    )
    run(deduplicate_arrivals, service=YELLOW)
    duplicates = [
        make_trip(JANUARY, 1, total_amount=1.0),
        make_trip(None, month="2020-12", total_amount=1.0),
    ]
    write_monthly_file(
        source,
        YELLOW,
        "2020-12",
        *duplicates,
        make_trip(JANUARY, vendorid=2, total_amount=2.0),
    )
    assert values(run(deduplicate_arrivals, service=YELLOW), "total_amount") == [
        2,
        10,
        10,
    ]


def test_revenue_is_retracted_when_late_record_changes_trip_zone(spark, run, source):
    def get_revenue_zones():
        return values(run(maintain_revenue, zones=zones(spark)), "revenue_zone")

    write_monthly_file(source, YELLOW, "2019-01", make_trip(JANUARY))
    assert get_revenue_zones() == ["Alder"]
    write_monthly_file(source, YELLOW, "2019-02", make_trip(JANUARY, 5, pulocationid=4))
    assert get_revenue_zones() == ["Boro Hill"]
    write_monthly_file(
        source, YELLOW, "2019-03", make_trip(JANUARY, 1, pulocationid=UNKNOWN_ZONE)
    )
    assert get_revenue_zones() == []


def test_invalid_rows_are_stored_with_violated_rules(spark, run, source, tmp_path):
    write_monthly_file(
        source,
        GREEN,
        "2019-01",
        make_trip(JANUARY),
        make_trip(JANUARY, vendorid=None, dolocationid=99),
    )
    write_monthly_file(
        source,
        YELLOW,
        "2019-01",
        make_trip(JANUARY, dolocationid=UNKNOWN_ZONE, payment_type=None),
    )
    report = run(monitor_quality, zones=zones(spark))
    assert values(report, "service_type", "status") == [
        ("Green", "error"),
        ("Yellow", "pass"),
    ]
    invalid_df = spark.read.parquet(str(tmp_path / "job/offenders"))
    assert values(invalid_df, "broken_rules") == ["null_vendor,orphan_dropoff"]


def test_month_closes_once_and_late_rows_become_adjustments(
    spark, run, source, tmp_path
):
    def get_january_summary():
        summary = run(close_months, service=YELLOW).filter(
            "pickup_month = '2019-01-01'"
        )
        return values(summary, "booked_rows", "late_rows", "is_closed")

    write_monthly_file(source, YELLOW, "2019-01", make_trip(JANUARY))
    assert get_january_summary() == [(1, 0, False)]
    for part in ("a", "b"):
        write_monthly_file(
            source / "yellow_tripdata_2019-02.parquet",
            YELLOW,
            f"2019-02{part}",
            make_trip(JANUARY),
        )
        assert get_january_summary() == [(2 + (part == "b"), 0, False)]
    (source / "yellow_tripdata_2019-02.parquet/_SUCCESS").touch()
    assert get_january_summary() == [(3, 0, True)]
    closed_month_files = list_data_files(tmp_path / "job/closed")
    write_monthly_file(source, YELLOW, "2019-03", make_trip(JANUARY))
    assert get_january_summary() == [(3, 1, True)]
    assert (
        closed_month_files
        and list_data_files(tmp_path / "job/closed") == closed_month_files
    )
    adjustments = spark.read.parquet(str(tmp_path / "job/adjustments"))
    assert values(adjustments, "source_month") == [date(2019, 3, 1)]


def test_out_of_order_file_is_recorded_as_adjustments(run, source):
    for month in ("2019-01", "2019-03", "2019-02"):
        write_monthly_file(source, YELLOW, month, make_trip(JANUARY))
        summary = run(close_months, service=YELLOW)
    assert values(summary, "booked_rows", "late_rows") == [(1, 2)]


def test_batches_contain_whole_months_in_order_regardless_of_part_files(
    spark, source, tmp_path
):
    for age, month in enumerate(["2019-01", "2019-02", "2019-03"]):
        month_dir = source / f"yellow_tripdata_{month}.parquet"
        for part in "abcdefghijkl":
            os.utime(
                write_monthly_file(month_dir, YELLOW, part, make_trip(JANUARY)),
                (1e9 - age, 1e9 - age),
            )
    pq.write_table(pa.table({"passenger_count": [2.5]}), month_dir / "drifted.parquet")
    batches = []
    FileStream(spark, str(source), str(tmp_path / "job"), [YELLOW]).consume(
        batches.append
    )
    assert [
        values(b.rows(YELLOW), "month(source_month)", "passenger_count")
        for b in batches
    ] == [
        [(1, None)] * 12 + [(2, None)] * 12,
        [(3, 3)] + [(3, None)] * 12,
    ]


def test_catch_up_rewrites_only_date_partitions_affected_by_corrections(
    spark, source, tmp_path
):
    lake = Lake.scratch(spark)
    warehouse = Warehouse(spark, str(tmp_path / "tables"), "caught_up")

    def run_catch_up():
        catch_up_trip_tables(str(source), lake, warehouse, [YELLOW])
        return values(
            warehouse.table(YELLOW.table), "day(pickup_date)", "passenger_count"
        )

    write_monthly_file(
        source,
        YELLOW,
        "2019-01",
        make_trip(JANUARY),
        make_trip(FEBRUARY),
        make_trip(None, month="2019-01"),
    )
    write_monthly_file(
        source,
        YELLOW,
        "2019-02",
        make_trip(FEBRUARY, passenger_count=7),
        make_trip("2019-02-09 10:00"),
    )
    assert run_catch_up() == [(1, 7), (1, None), (9, None), (31, None), (None, None)]
    unaffected_files = {
        path
        for path in list_data_files(tmp_path)
        if "pickup_date=2019-02-09" in str(path)
    }

    schema_drift_data = {
        YELLOW.pickup: [datetime(2019, 1, 5)],
        "passenger_count": [1.5],
    }
    pq.write_table(
        pa.table(schema_drift_data), source / "yellow_tripdata_2019-01_issue10.parquet"
    )
    assert run_catch_up() == [(1, 7), (5, 2), (9, None)]
    write_monthly_file(source, YELLOW, "2019-01_issue9", make_trip(JANUARY))
    assert run_catch_up() == [(1, 7), (5, 2), (9, None)]
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)
    full_load = load_trip_table(lake, Warehouse.scratch(spark), YELLOW)
    assert_same_rows(warehouse.table(YELLOW.table), full_load)


def test_late_pickup_merges_two_sessions(spark, run, source, tmp_path):
    write_monthly_file(
        source,
        FHV,
        "2019-01",
        make_trip("2019-01-01 00:00"),
        make_trip("2019-01-01 01:00"),
    )
    assert values(run(base_sessions), "pickups") == [1, 1]
    write_monthly_file(
        source,
        FHV,
        "2019-02",
        make_trip("2019-01-01 00:30", dispatching_base_num=" hx001"),
    )
    merged_session = (datetime(2019, 1, 1), datetime(2019, 1, 1, 1), 3)
    assert values(run(base_sessions), "session_start", "session_end", "pickups") == [
        merged_session
    ]
    write_monthly_file(source, FHV, "2019-05", make_trip("2019-05-01 00:00"))
    assert [values(run(base_sessions), "pickups") for _ in range(2)] == [[1, 3], [1, 3]]
    assert values(spark.read.parquet(str(tmp_path / "job/final")), "pickups") == [3]


def test_windows_reject_out_of_order_files(spark, run, source):
    write_monthly_file(source, YELLOW, "2019-09", make_trip("2019-09-01 00:00"))
    run_demand_job = partial(
        run, zone_demand_windows, service=YELLOW, zones=zones(spark)
    )
    assert run_demand_job().count() == 2
    late_file = write_monthly_file(source, YELLOW, "2019-01", make_trip(JANUARY))
    write_monthly_file(source, YELLOW, "2019-10", make_trip("2019-10-01 00:00"))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="out of month order"):
            run_demand_job()
    late_file.unlink()
    assert run_demand_job().count() == 4


def test_windows_do_not_depend_on_modification_times(spark, run, source):
    for age, month in enumerate(["2019-01", "2019-05", "2019-09"]):
        os.utime(
            write_monthly_file(source, YELLOW, month, make_trip(f"{month}-10 10:00")),
            (1e9 - age, 1e9 - age),
        )
    assert run(zone_demand_windows, service=YELLOW, zones=zones(spark)).count() == 6


def test_competition_counts_matches_when_one_stream_lags(run, source):
    write_monthly_file(source, GREEN, "2019-01", make_trip(JANUARY))
    write_monthly_file(source, GREEN, "2019-09", make_trip("2019-09-01 00:00"))
    assert values(run(track_competition, service=GREEN), "matches") == [0, 0]
    write_monthly_file(
        source,
        FHV,
        "2019-02",
        make_trip(FEBRUARY),
        make_trip(FEBRUARY),
        make_trip(f"{FEBRUARY}:00.000001"),
    )
    assert values(run(track_competition, service=GREEN), "matches") == [0, 2]


@pytest.mark.parametrize(
    ("job", "service", "writes"),
    [
        (deduplicate_arrivals, YELLOW, 1),
        (maintain_revenue, None, 3),
        (monitor_quality, None, 5),
        (close_months, YELLOW, 5),
        (track_competition, GREEN, 3),
    ],
)
def test_restart_after_mid_batch_failure_matches_uninterrupted_run(
    spark, run, source, job, service, writes
):
    for source_service in SERVICES:
        write_monthly_file(source, source_service, "2019-01", make_trip(JANUARY))
        write_monthly_file(
            source,
            source_service,
            "2019-02",
            make_trip(JANUARY, 5, payment_type=9),
            make_trip(FEBRUARY),
        )
    inputs = {"service": service} if service else {"zones": zones(spark)}
    with pytest.raises(StreamingQueryException, match="on purpose"), stop_at_write(
        after=writes
    ):
        run(job, **inputs)
    assert_same_rows(run(job, **inputs), run(job, folder="undisturbed", **inputs))


@pytest.mark.parametrize(
    ("job", "inputs"), [(catch_up, {"service": FHV}), (base_sessions, {})]
)
def test_stream_resumes_after_corrupt_file_is_repaired(run, source, job, inputs):
    write_monthly_file(source, FHV, "2019-01", make_trip(JANUARY))
    path = write_monthly_file(source, FHV, "2019-05", make_trip("2019-05-05 10:00"))
    original_bytes = path.read_bytes()
    mtime = path.stat().st_mtime
    # Corrupt the file to fail the stream, then restore it.
    path.write_bytes(bytes(len(original_bytes)))
    os.utime(path, (mtime, mtime))
    with pytest.raises(StreamingQueryException):
        run(job, **inputs)
    path.write_bytes(original_bytes)
    assert run(job, **inputs).count() == 2


@pytest.mark.parametrize("name", ["stream_base_sessions", "stream_zone_demand_windows"])
def test_watermark_drops_no_rows_when_months_span_multiple_files(
    spark, awkward_dataset, monkeypatch, name
):
    monkeypatch.setattr(queries, "REPLAY_MONTHS", 2)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        actual_df = getattr(queries, name)(spark, awkward_dataset)
    assert_same_rows(actual_df, run_sql(awkward_dataset, crosscheck_sql(name)))
