"""End-to-end CLI tests, from source files to exit codes."""

import pytest

from tests.builders import write_monthly_file, make_trip, values, zones
from tripmill.catalog import STREAMS, named_queries
from tripmill.cli import main
from tripmill.plans.facts import read_fact, store_fact_trips
from tripmill.schemas import GREEN, SERVICES, YELLOW
from tripmill.sinks.warehouse import Warehouse

JANUARY_ARGS = "--months 2019-01 2019-01"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that takes a command and option names to point under ``tmp_path``."""
    for service in SERVICES:
        write_monthly_file(
            tmp_path / "source", service, "2019-01", make_trip("2019-01-15 08:30")
        )
    zones(spark).write.parquet(str(tmp_path / "zones"))
    return lambda command, *path_options: main(
        [*command.split(), *(f"--{p}={tmp_path / p}" for p in path_options)]
    )


def test_build_is_idempotent_and_fails_on_critical_check(spark, run, tmp_path):
    lookup_csv = tmp_path / "zones.csv"
    lookup_csv.write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Alder,\n4,South,Birch,\n"
    )
    build_args = (
        f"build {JANUARY_ARGS} --database built --zones {lookup_csv}",
        "source",
        "lake",
        "warehouse",
    )
    for _ in range(2):
        assert run(*build_args) == 0
        assert values(spark.table("built.fact_trips"), "service_type") == [
            "Green",
            "Yellow",
        ]

    write_monthly_file(
        tmp_path / "source",
        GREEN,
        "2019-01",
        make_trip("2019-01-15 08:30", dolocationid=99),
    )
    assert run(*build_args) == 1
    assert values(spark.table("built.dm_monthly_zone_revenue"), "service_type") == [
        "Yellow"
    ]


def test_build_rejects_duplicate_lookup_id_before_ingesting_trips(run, tmp_path):
    lookup_csv = tmp_path / "zones.csv"
    lookup_csv.write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Alder,\n1,South,Birch,\n"
    )
    with pytest.raises(ValueError, match="more than once"):
        run(
            f"build {JANUARY_ARGS} --database refused --zones {lookup_csv}",
            "source",
            "lake",
            "warehouse",
        )
    assert not (tmp_path / "lake").exists()
    assert not (tmp_path / "warehouse/zone_lookup").exists()


def test_rebuilds_warehouse_from_its_merged_lookup(spark, run, tmp_path, capsys):
    updates_csv = tmp_path / "edition.csv"
    updates_csv.write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Ash,\n1,North,Aspen,\n"
    )
    build_command = f"build {JANUARY_ARGS} --database edited"
    path_options = ("source", "lake", "warehouse")
    assert run(build_command, "zones", *path_options) == 0
    assert run(f"merge-zones --database edited --csv {updates_csv}", "warehouse") == 0
    assert (
        run(
            f"{build_command} --zones {tmp_path / 'warehouse/zone_lookup'}",
            *path_options,
        )
        == 0
    )
    assert run("build-fhv --database edited", "warehouse") == 0
    assert values(spark.table("edited.fact_fhv_trips"), "pickup_zone") == ["Aspen"]
    assert run("quarantine --database edited", "warehouse") == 0
    assert "bad_amount,bad_distance" in capsys.readouterr().out


def test_later_sessions_build_check_and_document_after_catch_up(
    spark, run, tmp_path, capsys
):
    Warehouse(spark, str(tmp_path / "warehouse"), "seeded").store(
        zones(spark), "zone_lookup"
    )
    assert run("catch-up --database arrived", "source", "lake", "warehouse") == 0
    assert run("models --database modelled", "warehouse") == 0
    assert values(spark.table("modelled.fact_trips"), "service_type") == [
        "Green",
        "Yellow",
    ]
    assert run("check --database checked", "warehouse") == 0
    assert run("document --database documented", "warehouse") == 0
    assert "4 out of town" in capsys.readouterr().out

    write_monthly_file(
        tmp_path / "source",
        GREEN,
        "2019-02",
        make_trip("2019-02-15 08:30", dolocationid=99),
    )
    assert run("catch-up --database arrived", "source", "lake", "warehouse") == 0
    assert run("check --database checked_again", "warehouse") == 1


def test_land_reports_missing_months_and_load_uses_available_data(spark, run):
    assert run(f"land {JANUARY_ARGS}", "source", "lake") == 0
    assert run("land --services fhv --months 2018-12 2019-01", "source", "lake") == 1
    assert run("load --services fhv --database loaded", "lake", "warehouse") == 0
    assert spark.table("loaded.fhv_tripdata").count() == 1


def test_corrected_file_restates_merged_revenue(run, tmp_path, capsys):
    path_options = ("source", "zones", "folder")
    assert run(f"merge {JANUARY_ARGS}", *path_options) == 0
    write_monthly_file(
        tmp_path / "source",
        YELLOW,
        "2019-01",
        make_trip("2019-01-15 08:30", total_amount=6.5),
    )
    assert run(f"correct {JANUARY_ARGS} --taxis yellow", *path_options) == 0
    assert "-3.500000000" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("merge --taxis fhv", *path_options)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_commands_print_results(run, capsys, name):
    _, inputs = STREAMS[name]
    service_option = "--service green" if "service" in inputs else ""
    assert (
        run(
            f"stream-{name} {service_option}",
            "source",
            "folder",
            *{"zones"} & set(inputs),
        )
        == 0
    )
    assert "2019-01-" in capsys.readouterr().out


def test_later_session_analyses_and_scores_stored_fact_table(
    spark, run, tmp_path, small_dataset
):
    fact_df = read_fact(spark, small_dataset)
    store_fact_trips(Warehouse(spark, str(tmp_path / "warehouse"), "earlier"), fact_df)
    assert run("analyse trips --database later", "warehouse", "output") == 0
    assert (
        sum(values(spark.read.parquet(str(tmp_path / "output")), "trips"))
        == fact_df.count()
    )

    assert (
        run(
            "train tip --database later --months 2019-02 2019-12", "warehouse", "folder"
        )
        == 0
    )
    predict_command = (
        f"predict tip --database later {JANUARY_ARGS} --output {tmp_path / 'scores'}"
    )
    assert run(predict_command, "warehouse", "folder") == 0
    assert values(spark.read.parquet(str(tmp_path / "scores")), "probability")


def test_query_command_writes_result(spark, run, tmp_path, small_dataset):
    assert run(f"query check_accepted_codes --dataset {small_dataset}", "output") == 0
    assert "bad_value" in spark.read.parquet(str(tmp_path / "output")).columns


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
