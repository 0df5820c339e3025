"""Test warehouse rebuilds: failures, retries, model selection and model descriptions."""

from datetime import date

import pytest

from tests.builders import list_data_files, write_monthly_file, make_trip, values, zones
from tripmill.ingest.build import build_warehouse
from tripmill.period import Period
from tripmill.plans.facts import FACT_COLUMNS, read_stored_fact
from tripmill.plans.models import MODEL_INPUTS, build_models
from tripmill.quality.dictionary import build_data_dictionary
from tripmill.quality.queries import document_model_columns
from tripmill.schemas import GREEN, SERVICES, YELLOW
from tripmill.sinks.lake import Lake
from tripmill.sinks.warehouse import Warehouse

WINTER = Period(date(2019, 1, 1), date(2019, 3, 1))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), tmp_path.name)


@pytest.fixture
def build(spark, tmp_path, warehouse):
    """Load one January and one February trip per service and return a rebuild function."""

    def rebuild():
        source_path, lookup_path, lake_path = (
            str(tmp_path / name) for name in ("source", "zones", "lake")
        )
        return build_warehouse(
            source_path, lookup_path, Lake(spark, lake_path), warehouse, WINTER
        ).relations

    zones(spark).write.parquet(str(tmp_path / "zones"))
    for service in SERVICES:
        for month in ("2019-01", "2019-02"):
            write_monthly_file(
                tmp_path / "source", service, month, make_trip(f"{month}-15 08:30")
            )
    rebuild()
    return rebuild


def names_with_status(outcomes, status):
    return {name for name, outcome in outcomes.items() if outcome.status == status}


def test_failure_skips_only_downstream_models_and_retry_builds_them(
    build, warehouse, tmp_path
):
    write_monthly_file(
        tmp_path / "source",
        YELLOW,
        "2019-02",
        make_trip("2019-02-15 08:30", total_amount=1e35),
    )
    outcomes = build()
    assert names_with_status(outcomes, "kept") == {"green_tripdata", "fhv_tripdata"}
    assert names_with_status(outcomes, "failed") == {"fact_trips"}
    assert names_with_status(outcomes, "skipped") == {"dm_monthly_zone_revenue"}
    assert "NUMERIC_VALUE_OUT_OF_RANGE" in str(outcomes["fact_trips"].error)
    assert values(warehouse.table("fact_trips"), "total_amount") == [10] * 4

    write_monthly_file(
        tmp_path / "source",
        YELLOW,
        "2019-02",
        make_trip("2019-02-15 08:30", total_amount=5.0),
    )
    # Simulate a truncated download.
    (tmp_path / "source/green_tripdata_2019-02.parquet").write_bytes(
        b"PAR1 and then nothing"
    )
    outcomes = build()
    assert names_with_status(outcomes, "failed") == {"green_tripdata"}
    unaffected_relations = {"yellow_tripdata", "stg_yellow_tripdata", "dim_zones"}
    assert names_with_status(outcomes, "replaced") == unaffected_relations
    assert warehouse.table("green_tripdata").count() == 2

    write_monthly_file(
        tmp_path / "source",
        GREEN,
        "2019-02",
        make_trip("2019-02-15 08:30", total_amount=6.0),
    )
    assert names_with_status(build(), "kept") == {"yellow_tripdata", "fhv_tripdata"}
    assert values(warehouse.table("fact_trips"), "total_amount") == [5, 6, 10, 10]


def test_reopened_warehouse_rebuilds_selected_and_downstream_models(
    spark, build, warehouse, tmp_path
):
    existing_files = list_data_files(tmp_path)
    reopened_warehouse = Warehouse(spark, warehouse.root, "selective")
    outcomes = build_models(reopened_warehouse, ["fact_trips"])
    written_tables = {
        path.relative_to(tmp_path).parts[1]
        for path in list_data_files(tmp_path) - existing_files
    }
    assert (
        names_with_status(outcomes, "replaced")
        == written_tables
        == {"fact_trips", "dm_monthly_zone_revenue"}
    )
    assert all(
        spark.catalog.getTable(reopened_warehouse.qualified(name)).description
        for name in MODEL_INPUTS
    )
    assert all(values(build_data_dictionary(reopened_warehouse), "description"))
    with pytest.raises(ValueError, match="no model"):
        build_models(reopened_warehouse, ["facts"])


def test_read_stored_fact_prunes_month_partitions(build, warehouse, tmp_path):
    # Corrupt February's files so that any scan of them fails.
    for path in (tmp_path / "warehouse/fact_trips").glob(
        "*/*/pickup_month=2019-02-01/part-*"
    ):
        path.write_bytes(b"not Parquet")
    january_df = read_stored_fact(
        warehouse, Period(date(2019, 1, 10), date(2019, 2, 1))
    )
    assert (
        january_df.columns
        == warehouse.table("fact_trips").columns
        == list(FACT_COLUMNS)
    )
    assert values(january_df, "service_type") == ["Green", "Yellow"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_stored_fact(warehouse, WINTER).collect()
