"""Staging: transform raw meter records into one typed, keyed row per trip.

Both taxi services are first normalized to a common schema, the *meter record*. A trip is identified
by its vendor and pickup time; duplicates are resolved by keeping the record that sorts first by all
other columns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions import macros
from tripmill.operators.rows import conform_to_schema, project, union_all
from tripmill.plans.descriptions import COLUMN_DESCRIPTIONS
from tripmill.schemas import PAYMENT_TYPES, STREET_HAIL, TAXI_SERVICES, Service
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import read_trips

TEST_RUN_TRIPS = 100

TRIP_KEY = ("pickup_datetime", "vendorid", "service_type")

# The non-key columns of a meter record, in tie-breaking order for deduplication.
DEDUP_ORDER = (
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "trip_type",
    "congestion_surcharge",
)

# The staged columns in their published order, as SQL expressions over a meter record.
STAGED_COLUMNS = {
    "tripid": macros.trip_key("vendorid", "pickup_datetime"),
    "vendorid": "vendorid",
    "ratecodeid": "ratecodeid",
    "pickup_locationid": "pulocationid",
    "dropoff_locationid": "dolocationid",
    "pickup_datetime": "pickup_datetime",
    "dropoff_datetime": "dropoff_datetime",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "passenger_count": "passenger_count",
    "trip_distance": macros.numeric("trip_distance"),
    "trip_type": "trip_type",
    "fare_amount": macros.numeric("fare_amount"),
    "extra": macros.numeric("extra"),
    "mta_tax": macros.numeric("mta_tax"),
    "tip_amount": macros.numeric("tip_amount"),
    "tolls_amount": macros.numeric("tolls_amount"),
    "improvement_surcharge": macros.numeric("improvement_surcharge"),
    "total_amount": macros.numeric("total_amount"),
    "payment_type": "payment_type",
    "payment_type_description": macros.decode("payment_type", PAYMENT_TYPES),
    "congestion_surcharge": macros.numeric("congestion_surcharge"),
}


def record_column_expressions(service: Service) -> dict[str, str]:
    """Map each meter record column to a SQL expression over the service's schema.

    A service without a ``trip_type`` column only takes street hails.
    """
    expressions = {name: name for name in (*TRIP_KEY, *DEDUP_ORDER)}
    expressions["service_type"] = macros.quote_literal(service.label)
    expressions["pickup_datetime"] = service.pickup
    expressions["dropoff_datetime"] = service.dropoff
    if "trip_type" not in service.schema.names:
        expressions["trip_type"] = f"CAST({STREET_HAIL} AS BIGINT)"
    return expressions


def meter_records(
    trips: DataFrame, service: Service, *passthrough_columns: str
) -> DataFrame:
    """Project a service's trips to the meter record schema, followed by ``passthrough_columns``."""
    return project(trips, record_column_expressions(service), *passthrough_columns)


def read_meter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows of both taxi services as meter records with ``source_month``."""
    return union_all(
        meter_records(read_trips(spark, data_dir, service), service, "source_month")
        for service in TAXI_SERVICES
    )


def get_required_dedup_order(columns: Collection[str]) -> Sequence[str]:
    """Return the prefix of ``DEDUP_ORDER`` needed to make the staged ``columns`` deterministic.

    Records that tie on a prefix are equal in all of its columns, so a query that reads only those
    columns gets the same values without scanning, sorting or shuffling the remaining ones.
    """
    tokens = {
        tok
        for name in columns
        for tok in re.findall(r"\w+", STAGED_COLUMNS.get(name, ""))
    }
    required_indices = [
        index for index, name in enumerate(DEDUP_ORDER) if name in tokens
    ]
    return DEDUP_ORDER[: max(required_indices, default=0) + 1]


def deduplicate_trips(
    records: DataFrame, order: Sequence[str] = DEDUP_ORDER, apart: Sequence[str] = ()
) -> DataFrame:
    """Return one record per trip, dropping records with a null vendor.

    Columns listed in ``apart`` are added to the deduplication key.
    """
    return _run(records, _dedup_sql_steps(order, apart))


def stage_records(
    records: DataFrame, order: Sequence[str] = DEDUP_ORDER, apart: Sequence[str] = ()
) -> DataFrame:
    """Stage any mix of services' records in one shuffle, keeping ``service_type`` and ``apart``."""
    return project(
        deduplicate_trips(records, order, apart), STAGED_COLUMNS, "service_type", *apart
    )


def read_staged(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stage both services' trips on the fly and return the selected ``columns``.

    Specifying the columns enables column pruning: deduplication would otherwise keep every raw
    column in the scan and the shuffle as a tie-breaker.
    """
    records = read_meter_records(spark, data_dir)
    return stage_records(records, get_required_dedup_order(columns)).selectExpr(
        *columns
    )


def stage_trips(
    raw_df: DataFrame, service: Service, test_run: bool = False
) -> DataFrame:
    """Cast one service's raw rows to its declared schema and stage them.

    A ``test_run`` keeps only the trips with the smallest ids, so the result is deterministic.
    """
    return _run(
        conform_to_schema(raw_df, service.schema), _staging_sql_steps(service, test_run)
    )


def staging_view_name(service: Service) -> str:
    """Return the name of a service's staging view."""
    return f"stg_{service.table}"


def publish_staging_view(
    warehouse: Warehouse, service: Service, test_run: bool = False
) -> DataFrame:
    """Publish and return a view equivalent to ``stage_trips`` on the service's warehouse table."""
    from_clause = f"FROM {warehouse.qualified(service.table)}"
    return warehouse.publish_view(
        "\n|> ".join([from_clause, *_staging_sql_steps(service, test_run)]),
        staging_view_name(service),
        description=f"{service.label} taxi trips, typed and keyed: one per vendor and pickup time.",
        comments={name: COLUMN_DESCRIPTIONS[name] for name in STAGED_COLUMNS},
    )


def _dedup_sql_steps(order: Sequence[str], apart: Sequence[str] = ()) -> list[str]:
    """Build the deduplication steps in SQL pipe syntax, shared by views and DataFrames.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles only one
    row per input partition.
    """
    partition_by = ", ".join([*TRIP_KEY, *apart])
    order_by = ", ".join(f"{name} NULLS LAST" for name in order)
    return [
        "WHERE vendorid IS NOT NULL",
        f"EXTEND row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) _place",
        "WHERE _place = 1",
        "DROP _place",
    ]


def _staging_sql_steps(service: Service, test_run: bool) -> list[str]:
    return [
        f"SELECT {', '.join(macros.select_list(record_column_expressions(service)))}",
        *_dedup_sql_steps(DEDUP_ORDER),
        f"SELECT {', '.join(macros.select_list(STAGED_COLUMNS))}",
        *(["ORDER BY tripid", f"LIMIT {TEST_RUN_TRIPS}"] if test_run else []),
    ]


def _run(df: DataFrame, steps: Sequence[str]) -> DataFrame:
    return df.sparkSession.sql("\n|> ".join(["FROM {rows}", *steps]), rows=df)
