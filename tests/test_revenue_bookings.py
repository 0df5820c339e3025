"""Test that streaming revenue books only each micro-batch's changes and matches a batch build."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    UNKNOWN_ZONE,
    make_fact_df,
    write_monthly_file,
    records,
    make_trip,
    values,
    zones,
)
from tests.comparison import assert_same_rows
from tests.failures import stop_at_write
from tests.writes import watched_writes
from tripmill.maintenance.delivery_log import SERVICE_MONTH, select_candidate_records
from tripmill.plans.revenue import monthly_zone_revenue
from tripmill.schemas import TAXI_SERVICES, YELLOW
from tripmill.sinks.partitioned import BatchLedger
from tripmill.streaming.arrivals import FileStream
from tripmill.streaming.revenue import maintain_revenue

JANUARY = "2019-01-15 08:30"
FEBRUARY = "2019-02-15 08:30"
FIRST_BATCH = [
    make_trip(JANUARY, tip_amount=2.0, passenger_count=2**62, trip_distance=3.0),
    *(
        make_trip(JANUARY, vendorid=n, passenger_count=n, trip_distance=1 / n)
        for n in (2, 3, 4)
    ),
    make_trip(FEBRUARY, total_amount=0.000000001),
    make_trip(None, month="2019-01"),
]
SECOND_BATCH = [
    make_trip(JANUARY, 5, total_amount=7.0),
    make_trip(FEBRUARY, 5, pulocationid=UNKNOWN_ZONE),
    make_trip(FEBRUARY, vendorid=2),
    make_trip(None, month="2019-02", total_amount=-1.0),
]


@pytest.fixture
def stream(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    job_dir = str(tmp_path / "job")
    return lambda: maintain_revenue(
        spark, source_dir, job_dir, zones(spark), files_per_batch=1
    )


def test_late_trip_updates_revenue_without_recomputing_month(spark, tmp_path, stream):
    write_monthly_file(tmp_path / "source", YELLOW, "2019-01", *FIRST_BATCH)
    write_monthly_file(tmp_path / "source", YELLOW, "2019-02", *SECOND_BATCH)
    with watched_writes() as writes:
        revenue = stream()
    assert_same_rows(
        revenue, monthly_zone_revenue(make_fact_df(spark, FIRST_BATCH + SECOND_BATCH))
    )
    assert ["Exchange" in plan for plan in writes.plans("job/records")] == [
        False,
        False,
    ]
    bookings = spark.read.parquet(str(tmp_path / "job/bookings")).filter(
        "month(pickup_month) = 1"
    )
    actual = values(bookings, "batch_id", "withdrawn", "n_trips")
    assert actual == [(0, False, 4), (1, False, 1), (1, True, 1)]


@pytest.mark.parametrize("writes", [4, 5])
def test_retried_batch_is_not_double_counted(spark, tmp_path, stream, writes):
    write_monthly_file(tmp_path / "source", YELLOW, "2019-01", *FIRST_BATCH)
    write_monthly_file(tmp_path / "source", YELLOW, "2019-02", *SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="on purpose"), stop_at_write(
        after=writes
    ):
        stream()
    assert_same_rows(
        stream(), monthly_zone_revenue(make_fact_df(spark, FIRST_BATCH + SECOND_BATCH))
    )


def test_backfills_missing_bookings_for_existing_records(spark, tmp_path, stream):
    write_monthly_file(tmp_path / "source", YELLOW, "2019-01", *FIRST_BATCH)
    candidates = select_candidate_records(records(spark, *FIRST_BATCH))
    ledger = BatchLedger(
        spark, str(tmp_path / "job/records"), candidates.schema, SERVICE_MONTH
    )
    file_stream = FileStream(
        spark, str(tmp_path / "source"), str(tmp_path / "job"), TAXI_SERVICES
    )
    file_stream.consume(lambda batch: ledger.record(candidates, batch.number))
    write_monthly_file(tmp_path / "source", YELLOW, "2019-02", *SECOND_BATCH)
    assert_same_rows(
        stream(), monthly_zone_revenue(make_fact_df(spark, FIRST_BATCH + SECOND_BATCH))
    )
