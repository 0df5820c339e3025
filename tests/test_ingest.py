"""Test landing and loading: reruns, missing months, schema drift and malformed CSV lines."""

from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward import ZONE_CSV_LINES
from tests.builders import list_data_files, write_monthly_file, make_trip, values
from tripmill.ingest.landing import describe_months, land_months
from tripmill.ingest.loading import (
    consolidate_months,
    load_trip_table,
    read_pickup_range,
)
from tripmill.ingest.lookups import csv_to_parquet, land_zone_file, load_seed
from tripmill.period import Period
from tripmill.schemas import FHV, GREEN, YELLOW
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources import files
from tripmill.sources.parquet import read_conformed, read_declared

WINTER = Period(date(2019, 12, 1), date(2020, 3, 1))


@pytest.fixture
def source(tmp_path):
    """Write December and January files, each with a trip from the other month; omit February."""
    source_dir = tmp_path / "source"
    write_monthly_file(
        source_dir,
        YELLOW,
        "2019-12",
        make_trip("2019-12-24 18:00"),
        make_trip("2020-01-01 00:00"),
    )
    write_monthly_file(
        source_dir,
        YELLOW,
        "2020-01",
        make_trip("2020-01-05 09:00"),
        make_trip("2019-12-24 19:00"),
    )
    return source_dir


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_missing_month_does_not_block_other_months(source, lake):
    assert land_months(str(source), lake, YELLOW, WINTER) == [date(2020, 2, 1)]
    assert values(
        describe_months(lake, YELLOW, WINTER), "file_month", "status", "row_count"
    ) == [
        ("2019-12", "landed", 2),
        ("2020-01", "landed", 2),
        ("2020-02", "missing", 0),
    ]


def test_relanding_overwrites_only_the_target_month(source, lake):
    land_months(str(source), lake, YELLOW, WINTER)
    december_files = list_data_files(f"{lake.root}/raw/yellow_tripdata/2019")
    write_monthly_file(source, YELLOW, "2020-01", make_trip("2019-12-24 20:00"))
    land_months(str(source), lake, YELLOW, Period(date(2020, 1, 1), date(2020, 2, 1)))
    assert december_files and december_files <= list_data_files(lake.root)
    assert values(lake.read(YELLOW), "month(source_month)") == [1, 12, 12]


def test_landing_skips_unchanged_files(source, lake):
    land_months(str(source), lake, YELLOW, WINTER)
    landed_files = list_data_files(lake.root)
    assert land_months(str(source), lake, YELLOW, WINTER) == [date(2020, 2, 1)]
    assert list_data_files(lake.root) == landed_files


def test_empty_file_overwrites_its_month_and_is_reported_missing(source, lake):
    land_months(str(source), lake, YELLOW, WINTER)
    write_monthly_file(source, YELLOW, "2020-01")
    for _ in range(2):
        assert land_months(str(source), lake, YELLOW, WINTER) == WINTER.months()[1:]
    assert values(describe_months(lake, YELLOW, WINTER), "status") == [
        "landed",
        *["missing"] * 2,
    ]


def test_each_part_file_is_read_with_its_own_schema(spark, source, lake):
    month_dir = source / "yellow_tripdata_2020-02.parquet"
    month_dir.mkdir()
    pq.write_table(pa.table({"passenger_count": [1]}), month_dir / "a.parquet")
    drifted_columns = {"passenger_count": [2.0], "airport_fee": [1.25]}
    pq.write_table(pa.table(drifted_columns), month_dir / "b.parquet")
    land_months(str(source), lake, YELLOW, WINTER)
    source_df = read_conformed(spark, [str(month_dir)], YELLOW.schema)
    for df in (source_df, lake.read(YELLOW, [date(2020, 2, 1)])):
        assert values(df, "passenger_count", "airport_fee") == [(1, None), (2, 1.25)]


def test_footers_are_read_on_executors_for_many_part_files(spark, tmp_path):
    extra_columns_by_part = [{}] * 10 + [
        {"airport_fee": [1.25]},
        {"Airport_fee": [1.75]},
    ]
    for index, extra_columns in enumerate(extra_columns_by_part):
        part = pa.table({"passenger_count": [index], **extra_columns})
        pq.write_table(part, tmp_path / f"part-{index:02}.parquet")
    with mock.patch.object(files, "parquet_layout", side_effect=AssertionError):
        trips = read_conformed(spark, [str(tmp_path)], YELLOW.schema)
    expected_fees = [*[None] * 10, 1.25, 1.75]
    assert values(trips, "passenger_count", "airport_fee") == list(
        enumerate(expected_fees)
    )


@pytest.mark.parametrize(
    "first",
    [
        pa.nulls(1),
        pa.array([None], pa.decimal128(5, 2)),
        pa.array([None], pa.float32()),
    ],
    ids=["untyped", "narrower", "other type"],
)
def test_column_types_can_differ_between_part_files(spark, tmp_path, first):
    fees = [first, *[pa.array([Decimal("1.25")], pa.decimal128(30, 2))] * 19]
    for index, fee in enumerate(fees):
        pq.write_table(
            pa.table({"airport_fee": fee}), tmp_path / f"part-{index:02}.parquet"
        )
    trips = read_conformed(spark, [str(tmp_path)], YELLOW.schema)
    assert values(trips, "airport_fee") == [*[1.25] * 19, None]


def test_partition_columns_are_discovered_despite_schema_drift(spark, tmp_path):
    for vendor_id, passenger_count in ((1, 4), (2, 5.0)):
        partition_dir = tmp_path / f"vendorid={vendor_id}"
        partition_dir.mkdir()
        pq.write_table(
            pa.table({"passenger_count": [passenger_count]}),
            partition_dir / "part.parquet",
        )
    trips = read_conformed(spark, [str(tmp_path)], YELLOW.schema)
    assert values(trips, "vendorid", "passenger_count") == [(1, 4), (2, 5)]


def test_resume_after_failure_skips_landed_months(source, lake):
    # Simulate a truncated download.
    (source / "yellow_tripdata_2020-02.parquet").write_bytes(b"PAR1 and then nothing")
    with pytest.raises(Py4JJavaError):
        land_months(str(source), lake, YELLOW, WINTER)
    landed_files = list_data_files(lake.root)
    assert len(landed_files) == 2

    write_monthly_file(source, YELLOW, "2020-02", make_trip("2020-02-02 10:00"))
    assert land_months(str(source), lake, YELLOW, WINTER, resume=True) == []
    assert landed_files < list_data_files(lake.root)
    assert lake.read(YELLOW).count() == 5


def test_reload_overwrites_whole_table_and_isolates_services(spark, source, lake):
    warehouse = Warehouse.scratch(spark)
    write_monthly_file(source, GREEN, "2019-12", make_trip("2019-12-30 10:00"))
    for service in (YELLOW, GREEN):
        land_months(str(source), lake, service, WINTER)
    landed_files = list_data_files(lake.root)
    assert values(load_trip_table(lake, warehouse, YELLOW), "day(pickup_date)") == [
        1,
        5,
        24,
        24,
    ]
    assert landed_files <= list_data_files(lake.root)

    write_monthly_file(source, YELLOW, "2020-01", make_trip(None, month="2020-01"))
    land_months(str(source), lake, YELLOW, WINTER)
    assert values(load_trip_table(lake, warehouse, YELLOW), "day(pickup_date)") == [
        1,
        24,
        None,
    ]
    assert warehouse.table("yellow_tripdata_external_table").count() == 3
    assert load_trip_table(lake, warehouse, FHV).count() == 0


def test_consolidation_copies_only_new_months_and_drops_expired_ones(
    spark, source, lake
):
    def run_consolidation():
        output_dir = consolidate_months(lake, YELLOW)
        return (
            list_data_files(output_dir),
            read_declared(spark, output_dir, YELLOW.schema).count(),
        )

    land_months(str(source), lake, YELLOW, WINTER)
    initial_files, _ = run_consolidation()
    assert run_consolidation() == (initial_files, 4)

    write_monthly_file(source, YELLOW, "2020-02", make_trip("2020-02-02 10:00"))
    land_months(str(source), lake, YELLOW, WINTER, resume=True)
    updated_files, row_count = run_consolidation()
    assert initial_files < updated_files and row_count == 5

    retained_months = lake.landed_months(YELLOW)
    del retained_months[date(2019, 12, 1)]
    with mock.patch.object(Lake, "landed_months", return_value=retained_months):
        assert run_consolidation()[1] == 3


def test_load_handles_schema_drift_between_months(spark, source, lake):
    drifted_columns = {
        "Total_Amount": [Decimal("12.30")],
        "VendorID": pa.array([2], pa.int8()),
        "passenger_count": [2.5],
        "airport_fee": pa.nulls(1),
        "remark": ["not declared"],
    }
    pq.write_table(
        pa.table(drifted_columns), source / "yellow_tripdata_2020-02.parquet"
    )
    land_months(str(source), lake, YELLOW, WINTER)
    assert (
        "remark"
        in spark.read.parquet(lake.landed_months(YELLOW)[date(2020, 2, 1)]).columns
    )

    trips = load_trip_table(lake, Warehouse.scratch(spark), YELLOW)
    assert trips.drop("pickup_date").schema == YELLOW.schema
    conformed_df = trips.filter("vendorid = 2")
    assert values(conformed_df, "total_amount", "passenger_count", "airport_fee") == [
        (12.3, 3, None)
    ]


def test_glob_matches_are_conformed_per_file(spark, source):
    pq.write_table(
        pa.table({"VENDORID": [1.5]}), source / "yellow_tripdata_2020-02.parquet"
    )
    trips = read_conformed(spark, [f"{source}/*.parquet"], YELLOW.schema)
    assert values(trips, "vendorid", "total_amount") == [(1, 10.0)] * 4 + [(2, None)]


def test_read_pickup_range_prunes_partitions(spark, source, lake, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "ranges")
    land_months(str(source), lake, YELLOW, WINTER)
    load_trip_table(lake, warehouse, YELLOW)
    # Corrupt the partition just past the range so that scanning it would fail.
    (next_day_file,) = list_data_files(
        tmp_path / "warehouse/yellow_tripdata/a/pickup_date=2020-01-01"
    )
    next_day_file.write_bytes(b"not Parquet")
    trips = read_pickup_range(
        warehouse, YELLOW, datetime(2019, 12, 24, 19), datetime(2020, 1, 1)
    )
    assert values(trips, YELLOW.pickup) == [datetime(2019, 12, 24, 19)]


def test_zone_file_rejects_malformed_lines_and_preserves_valid_ones(
    spark, lake, tmp_path
):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        "".join(f"{line}\r\n" for line in ZONE_CSV_LINES).encode("utf-8-sig")
    )
    for _ in range(2):
        landed_df = land_zone_file(str(path), lake)
    assert landed_df.schema.simpleString().startswith(
        "struct<locationid:bigint,borough:string"
    )
    assert values(landed_df, "locationid", "zone", "service_zone") == [
        (1, "Alder", "Boro Sector"),
        (2, " Birch ", None),
        (2, 'Birch, "Old Side"', None),
        (5, None, "Airport"),
        (10, "Çédar\\", "None"),
        (10, "Çédar\\", "None"),
    ]
    rejected_df = spark.read.parquet(f"{lake.root}/raw/zone_lookup_rejected")
    assert values(rejected_df, "line_text") == sorted(ZONE_CSV_LINES[-5:])


def test_zone_file_rejects_duplicate_header_and_unclosed_quote(spark, lake, tmp_path):
    malformed_lines = [ZONE_CSV_LINES[0], '2,North,Birch,"open']
    (tmp_path / "zones.csv").write_text(
        "\n".join([*ZONE_CSV_LINES[:2], *malformed_lines])
    )
    assert values(land_zone_file(str(tmp_path / "zones.csv"), lake), "locationid") == [
        1
    ]
    rejected_df = spark.read.parquet(f"{lake.root}/raw/zone_lookup_rejected")
    assert values(rejected_df, "line_text") == malformed_lines


def test_data_row_identical_to_header_is_preserved(spark, lake, tmp_path):
    (tmp_path / "letters.csv").write_text("a,b\nx,y\na,b\nx,y,z\n")
    converted_df = csv_to_parquet(lake, str(tmp_path / "letters.csv"), "letters")
    assert values(converted_df, "a", "b") == [("a", "b"), ("x", "y")]
    assert values(
        spark.read.parquet(f"{lake.root}/raw/letters_rejected"), "line_text"
    ) == ["x,y,z"]


def test_non_csv_file_is_rejected(lake, tmp_path):
    with pytest.raises(ValueError, match=r"\.csv"):
        land_zone_file(str(tmp_path / "zones.txt"), lake)


def test_column_types_are_inferred_unless_overridden(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text(
        "A,b,c,d,e,f,g\n1,1,true,2019-03-10,2019-03-10 02:30:00,1,\n-2,2e3,,,,NA,\n"
    )
    converted_df = csv_to_parquet(Lake.scratch(spark), str(path), "mixed")
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "date",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert converted_df.dtypes == list(zip("abcdefg", expected_types))

    warehouse = Warehouse.scratch(spark)
    seed_df = load_seed(warehouse, str(path), "seed", {"A": "string", "f": "int"})
    assert values(seed_df, "a", "f") == [("1", 1)]
    with pytest.raises(ValueError, match="no column h"):
        load_seed(warehouse, str(path), "seed", {"h": "int"})
