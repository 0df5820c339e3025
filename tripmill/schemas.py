"""Trip service definitions, their read schemas, and taximeter code tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Documented code values for taximeter records.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CREDIT_CARD = 1
RATE_CODES = (1, 2, 3, 4, 5, 6)
STANDARD_RATE = 1
AIRPORT_RATES = (2, 3)
STORE_AND_FORWARD_FLAGS = ("Y", "N")
STREET_HAIL = 1

# Charge columns that make up the billed total.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def _build_schema(*fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


@dataclass(frozen=True)
class Service:
    """A trip feed that publishes one Parquet file per month.

    ``schema`` declares the columns that are loaded into the warehouse and their target types.
    ``files_per_batch`` is the number of files a catch-up run processes per batch.
    """

    name: str
    pickup: str
    dropoff: str
    schema: StructType
    files_per_batch: int

    @property
    def label(self) -> str:
        """The service's ``service_type`` in the fact table."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        """The trip table name, which is also the prefix of the service's file names."""
        return f"{self.name}_tripdata"

    @property
    def file_schema(self) -> StructType:
        """``schema`` plus ``source_month``, the month of each row's source file."""
        return _build_schema(*self.schema, source_month=DateType())

    @property
    def issue_schema(self) -> StructType:
        """``file_schema`` plus ``issue_no``, the file's revision number (null for the original)."""
        return _build_schema(*self.file_schema, issue_no=IntegerType())


def _taxi_service(name: str, time_prefix: str, **extra_columns: DataType) -> Service:
    pickup = f"{time_prefix}_pickup_datetime"
    dropoff = f"{time_prefix}_dropoff_datetime"
    schema = _build_schema(
        vendorid=LongType(),
        **{pickup: TimestampNTZType(), dropoff: TimestampNTZType()},
        passenger_count=LongType(),
        trip_distance=DoubleType(),
        ratecodeid=LongType(),
        store_and_fwd_flag=StringType(),
        pulocationid=LongType(),
        dolocationid=LongType(),
        payment_type=LongType(),
        fare_amount=DoubleType(),
        extra=DoubleType(),
        mta_tax=DoubleType(),
        tip_amount=DoubleType(),
        tolls_amount=DoubleType(),
        improvement_surcharge=DoubleType(),
        total_amount=DoubleType(),
        **extra_columns,
    )
    return Service(name, pickup, dropoff, schema, files_per_batch=2)


YELLOW = _taxi_service(
    "yellow", "tpep", congestion_surcharge=DoubleType(), airport_fee=DoubleType()
)
GREEN = _taxi_service(
    "green", "lpep", trip_type=LongType(), congestion_surcharge=DoubleType()
)
FHV = Service(
    "fhv",
    "pickup_datetime",
    "dropoff_datetime",
    _build_schema(
        dispatching_base_num=StringType(),
        pickup_datetime=TimestampNTZType(),
        dropoff_datetime=TimestampNTZType(),
        pulocationid=LongType(),
        dolocationid=LongType(),
        sr_flag=LongType(),
    ),
    files_per_batch=3,
)

TAXI_SERVICES = (GREEN, YELLOW)
SERVICES = (YELLOW, GREEN, FHV)

ZONE_SCHEMA = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)
