"""Builders for trips and files, for tests that define their input explicitly."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward import ZONES
from tripmill.plans.facts import fact_trips
from tripmill.plans.staging import meter_records, stage_records
from tripmill.schemas import YELLOW, ZONE_SCHEMA, Service

UNKNOWN_ZONE = 8


def make_trip(
    pickup: str | None, minutes: float = 10, month: str | None = None, **overrides
) -> dict:
    """Build a raw row for any service. The source ``month`` defaults to the pickup month."""
    start = datetime.fromisoformat(pickup) if pickup else None
    end = start + timedelta(minutes=minutes) if start else None
    row = {
        "vendorid": 1,
        "dispatching_base_num": "HX001",
        "pulocationid": 1,
        "dolocationid": 4,
        "payment_type": 1,
        "total_amount": 10.0,
        "source_month": date.fromisoformat(f"{month or pickup[:7]}-01"),
    }
    for prefix in ("tpep_", "lpep_", ""):
        row |= {f"{prefix}pickup_datetime": start, f"{prefix}dropoff_datetime": end}
    return row | overrides


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def zones(spark: SparkSession) -> DataFrame:
    return make_df(spark, ZONES, ZONE_SCHEMA)


def records(spark: SparkSession, *trips: dict, service: Service = YELLOW) -> DataFrame:
    return meter_records(
        make_df(spark, list(trips), service.file_schema), service, "source_month"
    )


def make_fact_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return fact_trips(stage_records(records(spark, *trips)), zones(spark))


def write_monthly_file(
    output_dir: Path, service: Service, month: str, *trips: dict
) -> Path:
    """Write a monthly file in the publisher's schema, which has no ``source_month``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{service.table}_{month}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(trips), to_arrow_schema(service.schema)), path
    )
    return path


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row) for row in df.selectExpr(*columns).collect()), key=_nulls_last_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row]
