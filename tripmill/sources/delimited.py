"""Readers for CSV files with a header and one record per line.

Fields may be quoted, and quotes are escaped by doubling them. Empty fields are null, whether quoted
or not. All other text, including ``NA`` and whitespace, is preserved. Column names are taken from
the header and lowercased.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    monotonically_increasing_id,
    struct,
    trim,
)
from pyspark.sql.types import DataType, StructField, StructType

from tripmill.schemas import ZONE_SCHEMA
from tripmill.session import session_settings
from tripmill.sinks.scratch import Materializer, materialize

_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_malformed"}
_INTEGER = r"[+-]?[0-9]+"
_PLAIN_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_FIELD = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'


@dataclass(frozen=True)
class ParsedCsv:
    """CSV parse result: typed ``rows`` and the ``line_text`` of ``rejected`` lines."""

    rows: DataFrame
    rejected: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    materializer: Materializer = materialize,
) -> ParsedCsv:
    """Read a file with Spark's CSV reader, inferring any types not given in ``column_types``.

    Integers are inferred as ``bigint`` and timestamps as ``timestamp_ntz``. A line is rejected if
    it has the wrong number of fields or a field doesn't match its type. The result is materialized
    with ``materializer`` so that records are parsed only once.
    """
    _require_csv_name(path)
    with session_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        inferred = spark.read.csv(
            path, header=True, inferSchema=True, **_OPTIONS
        ).dtypes
    types = {
        name.lower(): "bigint" if dtype == "int" else dtype for name, dtype in inferred
    }
    declared = {name.lower(): dtype for name, dtype in (column_types or {}).items()}
    if unknown_columns := sorted(declared.keys() - types.keys()):
        raise ValueError(f"the CSV file has no column {', '.join(unknown_columns)}")

    types |= declared | {"_malformed": "string"}
    schema = StructType(
        [StructField(name, DataType.fromDDL(dtype)) for name, dtype in types.items()]
    )
    records = materializer(spark.read.csv(path, schema, header=True, **_OPTIONS))
    return ParsedCsv(
        rows=records.filter("_malformed IS NULL").drop("_malformed"),
        rejected=records.filter("_malformed IS NOT NULL").selectExpr(
            "_malformed AS line_text"
        ),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as raw ``line_text``, with a ``position`` column that sorts in file order."""
    _require_csv_name(path)
    position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(position, "value").toDF("position", "line_text")


def parse_zone_lines(lines: DataFrame, id_type: str = "bigint") -> ParsedCsv:
    """Parse a zone file's ``line_text``, preserving each line's ``position``.

    This is stricter than ``read_csv`` because a misparsed zone assigns trips to the wrong location.
    Blank lines are skipped, and only the first line is treated as the header. Data lines are
    rejected unless they have exactly four fields, have no unclosed quotes, and start with a plain
    number of type ``id_type``.
    """
    lines = materialize(lines.filter(trim("line_text") != ""))
    header_df = lines.orderBy("position").limit(1)
    header = [
        name.lower()
        for row in header_df.collect()
        for name in next(csv.reader([row.line_text]))
    ]
    if header != ZONE_SCHEMA.names:
        raise ValueError(
            f"the zone file's header must name {', '.join(ZONE_SCHEMA.names)}"
        )

    schema_ddl = ", ".join(f"{name} STRING" for name in header)
    records = lines.join(header_df, "position", "left_anti").select(
        "position",
        "line_text",
        from_csv("line_text", schema_ddl, _OPTIONS).alias("record"),
    )
    id_text = col("record.locationid")
    is_valid = (
        col("line_text").rlike(rf"\A{','.join([_FIELD] * len(header))}\z")
        & id_text.try_cast(id_type).isNotNull()
        & id_text.rlike(rf"\A{_INTEGER if id_type == 'bigint' else _PLAIN_DECIMAL}\z")
    )
    valid_rows = records.filter(is_valid).select("record.*", "position")
    return ParsedCsv(
        rows=valid_rows.withColumn("locationid", col("locationid").try_cast(id_type)),
        rejected=records.filter(~is_valid).select("position", "line_text"),
    )


def _require_csv_name(path: str) -> None:
    if not path.endswith(".csv"):
        raise ValueError(f"{path} is not a CSV file: its name must end in .csv")
