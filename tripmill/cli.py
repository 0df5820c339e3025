"""Command-line interface. Exits with 1 on a missing month, a failed table or a check error."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.catalog import ANALYSES, MODELS, STREAMS, named_queries
from tripmill.ingest.build import BUILD_REPORT, build_warehouse
from tripmill.ingest.landing import describe_months, land_months
from tripmill.ingest.loading import load_trip_table
from tripmill.ingest.lookups import land_zone_file
from tripmill.maintenance.fact_store import FactStore
from tripmill.maintenance.zone_editions import upsert_zone_lookup
from tripmill.operators.rows import union_all
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import FACT_TRIPS, read_stored_fact
from tripmill.plans.fhv import build_fact_fhv_trips
from tripmill.plans.models import (
    MODEL_INPUTS,
    Outcome,
    build_models,
    restore_staging_views,
)
from tripmill.plans.staging import meter_records
from tripmill.plans.zones import require_unique_ids
from tripmill.quality.dictionary import build_data_dictionary
from tripmill.quality.quarantine import quarantine_trips
from tripmill.quality.suite import check_staging, has_errors
from tripmill.schemas import SERVICES, TAXI_SERVICES, ZONE_SCHEMA, Service
from tripmill.session import build_session
from tripmill.sinks.lake import Lake
from tripmill.sinks.versions import resolve_data_path
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.delimited import read_lines
from tripmill.sources.monthly import read_months
from tripmill.sources.parquet import read_conformed
from tripmill.streaming.catch_up import catch_up_trip_tables

Args = argparse.Namespace

_MAX_DISPLAY_ROWS = 30
_SERVICES_BY_NAME = {service.name: service for service in SERVICES}
_TAXI_SERVICE_NAMES = [service.name for service in TAXI_SERVICES]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        _list_queries()
        return 0
    failed = args.job(build_session(), args)
    return 1 if failed else 0


def _list_queries() -> None:
    """List the named queries and their descriptions."""
    for name, query in named_queries().items():
        print(f"{name:<30}{query.__doc__.splitlines()[0].replace('``', '')}")


def _land(spark: SparkSession, args: Args) -> bool:
    """Land monthly trip files in the raw lake."""
    lake = Lake(spark, args.lake)
    period = _period(args)
    missing_months = []
    for service in _resolve_services(args.services):
        missing_months += land_months(args.source, lake, service, period, args.resume)
        _show(describe_months(lake, service, period))
    return bool(missing_months)


def _land_zones(spark: SparkSession, args: Args) -> None:
    """Convert the zone CSV file to Parquet in the raw lake."""
    _show(land_zone_file(args.csv, Lake(spark, args.lake)))


def _load(spark: SparkSession, args: Args) -> None:
    """Rebuild the date-partitioned trip tables from the lake."""
    lake = Lake(spark, args.lake)
    warehouse = _open_warehouse(spark, args)
    for service in _resolve_services(args.services):
        load_trip_table(lake, warehouse, service)


def _build(spark: SparkSession, args: Args) -> bool:
    """Land and load the source files, build all models and run the data quality checks."""
    lake = Lake(spark, args.lake)
    warehouse = _open_warehouse(spark, args)
    result = build_warehouse(
        args.source, args.zones, lake, warehouse, _period(args), args.test_run
    )
    if _report_outcomes(result.relations):
        return True
    _show(warehouse.table(BUILD_REPORT))
    return result.checks_failed or any(result.missing_months.values())


def _models(spark: SparkSession, args: Args) -> bool:
    """Rebuild all models from the stored tables, or only the selected and downstream models."""
    return _report_outcomes(
        build_models(_open_warehouse(spark, args), args.select, args.test_run)
    )


def _check(spark: SparkSession, args: Args) -> bool:
    """Run only the data quality checks on the staged trips."""
    report = check_staging(_open_warehouse(spark, args))
    _show(report)
    return has_errors(report)


def _document(spark: SparkSession, args: Args) -> None:
    """Generate a data dictionary with column types, descriptions, checks and missing values."""
    warehouse = _open_warehouse(spark, args)
    restore_staging_views(warehouse)
    _write_or_show(build_data_dictionary(warehouse), args)


def _build_fhv(spark: SparkSession, args: Args) -> None:
    """Rebuild the for-hire fact table in an existing warehouse."""
    build_fact_fhv_trips(_open_warehouse(spark, args))


def _quarantine(spark: SparkSession, args: Args) -> None:
    """Split the warehouse's fact table into valid and quarantined trips."""
    _show(
        quarantine_trips(_open_warehouse(spark, args), _period(args))
        .groupBy("reasons")
        .count()
    )


def _merge_zones(spark: SparkSession, args: Args) -> None:
    """Upsert a new version of the zone CSV file into the warehouse's lookup table."""
    merged = upsert_zone_lookup(
        _open_warehouse(spark, args), read_lines(spark, args.csv)
    )
    _show(merged.filter("action != 'same'"))


def _merge(spark: SparkSession, args: Args) -> None:
    """Merge new monthly files into the incremental fact and revenue tables."""
    FactStore(spark, args.folder, _zones(spark, args)).merge_delivery(
        _records(spark, args)
    )


def _correct(spark: SparkSession, args: Args) -> None:
    """Apply corrected monthly files to the incremental tables and show the restated revenue."""
    store = FactStore(spark, args.folder, _zones(spark, args))
    _show(store.apply_reissues(_records(spark, args)).revenue)


def _catch_up(spark: SparkSession, args: Args) -> None:
    """Ingest all unprocessed files into the lake and load them into the trip tables."""
    lake = Lake(spark, args.lake)
    warehouse = _open_warehouse(spark, args)
    services = _resolve_services(args.services)
    catch_up_trip_tables(args.source, lake, warehouse, services, args.files_per_batch)


def _stream(spark: SparkSession, args: Args) -> None:
    job, _ = STREAMS[args.command.removeprefix("stream-")]
    job_kwargs = {"files_per_batch": args.files_per_batch}
    if "service" in args:
        job_kwargs["service"] = _SERVICES_BY_NAME[args.service]
    if "zones" in args:
        job_kwargs["zones"] = _zones(spark, args)
    _show(job(spark, args.source, args.folder, **job_kwargs))


def _analyse(spark: SparkSession, args: Args) -> None:
    """Run a report, audit or analysis on the warehouse's fact table."""
    _write_or_show(
        ANALYSES[args.analysis](_open_warehouse(spark, args).table(FACT_TRIPS)), args
    )


def _train(spark: SparkSession, args: Args) -> None:
    """Train a model on the selected months of the warehouse's fact table and save it."""
    train, _ = MODELS[args.model]
    train(read_stored_fact(_open_warehouse(spark, args), _period(args)), args.folder)


def _predict(spark: SparkSession, args: Args) -> None:
    """Score the selected months of the warehouse's fact table with a saved model."""
    _, predict = MODELS[args.model]
    trips = read_stored_fact(_open_warehouse(spark, args), _period(args))
    _write_or_show(predict(trips, args.folder), args)


def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query on a dataset."""
    _write_or_show(named_queries()[args.query](spark, args.dataset), args)


def _build_parser() -> argparse.ArgumentParser:
    choices_help = "one of: %(choices)s"
    options = {
        "--source": dict(required=True, help="folder of the published monthly files"),
        "--zones": dict(
            required=True, help="the zone lookup as Parquet; build also takes CSV"
        ),
        "--csv": dict(required=True, help="the downloaded zone file"),
        "--lake": dict(required=True, help="root of the raw lake"),
        "--warehouse": dict(required=True, help="root of the warehouse's tables"),
        "--database": dict(default="trips", help="the warehouse's name in the catalog"),
        "--folder": dict(
            required=True, help="where the job keeps its tables, progress or model"
        ),
        "--services": dict(
            nargs="+", choices=_SERVICES_BY_NAME, default=list(_SERVICES_BY_NAME)
        ),
        "--taxis": dict(
            nargs="+", choices=_TAXI_SERVICE_NAMES, default=_TAXI_SERVICE_NAMES
        ),
        "--service": dict(required=True, choices=_TAXI_SERVICE_NAMES),
        "--months": dict(
            nargs=2,
            type=_parse_month,
            metavar="YYYY-MM",
            help="the first and last month",
        ),
        "--resume": dict(
            action="store_true", help="skip the months that are already landed"
        ),
        "--test-run": dict(
            action="store_true", help="stage only 100 trips per service"
        ),
        "--select": dict(nargs="+", choices=MODEL_INPUTS, default=list(MODEL_INPUTS)),
        "--files-per-batch": dict(
            type=int, help="how many whole months to take at a time"
        ),
        "--dataset": dict(required=True, help="folder with one Parquet table per feed"),
        "--output": dict(
            help="a new folder for the result; else its first rows are shown"
        ),
        "analysis": dict(choices=ANALYSES, metavar="ANALYSIS", help=choices_help),
        "model": dict(choices=MODELS),
        "query": dict(choices=named_queries(), metavar="QUERY", help=choices_help),
    }
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, option_names: str, doc: str | None = None
    ) -> None:
        doc = (doc or job.__doc__).splitlines()[0]
        subparser = subparsers.add_parser(name, help=doc, description=doc)
        subparser.set_defaults(job=job)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])

    add_command("land", _land, "--source --lake --services --months --resume")
    add_command("land-zones", _land_zones, "--csv --lake")
    add_command("load", _load, "--lake --warehouse --database --services")
    add_command(
        "build",
        _build,
        "--source --zones --lake --warehouse --database --months --test-run",
    )
    add_command("models", _models, "--warehouse --database --select --test-run")
    add_command("check", _check, "--warehouse --database")
    add_command("document", _document, "--warehouse --database --output")
    add_command("build-fhv", _build_fhv, "--warehouse --database")
    add_command("quarantine", _quarantine, "--warehouse --database --months")
    add_command("merge-zones", _merge_zones, "--csv --warehouse --database")
    add_command("merge", _merge, "--source --zones --folder --taxis --months")
    add_command("correct", _correct, "--source --zones --folder --taxis --months")
    location_options = "--source --lake --warehouse --database"
    add_command(
        "catch-up", _catch_up, f"{location_options} --services --files-per-batch"
    )
    for name, (job, inputs) in STREAMS.items():
        job_options = " ".join(f"--{option}" for option in inputs)
        add_command(
            f"stream-{name}",
            _stream,
            f"--source --folder --files-per-batch {job_options}",
            job.__doc__,
        )
    add_command("analyse", _analyse, "analysis --warehouse --database --output")
    add_command("train", _train, "model --warehouse --database --folder --months")
    add_command(
        "predict", _predict, "model --warehouse --database --folder --months --output"
    )
    add_command("list", _list_queries, "")
    add_command("query", _query, "query --dataset --output")
    return parser


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _period(args: Args) -> Period:
    if not args.months:
        return REPORTING_PERIOD
    first_month, last_month = args.months
    return Period(first_month, (last_month + timedelta(days=31)).replace(day=1))


def _resolve_services(names: Sequence[str]) -> list[Service]:
    return [_SERVICES_BY_NAME[name] for name in names]


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _zones(spark: SparkSession, args: Args) -> DataFrame:
    zones = read_conformed(spark, [resolve_data_path(spark, args.zones)], ZONE_SCHEMA)
    return require_unique_ids(zones)


def _records(spark: SparkSession, args: Args) -> DataFrame:
    period = _period(args)
    lineage_columns = ("source_month", "issue_no")
    return union_all(
        meter_records(
            read_months(spark, args.source, service, period), service, *lineage_columns
        )
        for service in _resolve_services(args.taxis)
    )


def _report_outcomes(outcomes: dict[str, Outcome]) -> bool:
    """Print each relation's build status and return whether any failed."""
    for name, outcome in outcomes.items():
        print(f"{name:<30}{outcome.status}")
    return any(outcome.error for outcome in outcomes.values())


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
