"""Load CSV lookup tables, primarily the zone file, into the lake and the warehouse.

Each job overwrites any existing copy and writes rejected lines alongside it to ``<name>_rejected``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmill.functions.money import NUMERIC
from tripmill.schemas import ZONE_SCHEMA
from tripmill.sinks.lake import Lake, raw_folder
from tripmill.sinks.scratch import scratch_tables
from tripmill.sinks.versions import resolve_data_path
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP
from tripmill.sources.delimited import ParsedCsv, parse_zone_lines, read_csv, read_lines
from tripmill.sources.parquet import read_conformed

log = logging.getLogger(__name__)


def csv_to_parquet(
    lake: Lake, source: str, name: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse a CSV file with ``read_csv`` and write it to the lake's raw table ``name``."""
    target = f"{lake.root}/{raw_folder(name)}"
    with scratch_tables(lake.spark) as store:
        parsed = read_csv(lake.spark, source, column_types, store)
        return _overwrite_parquet(_get_valid_rows(parsed, source, target), target)


def load_seed(
    warehouse: Warehouse,
    source: str,
    name: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a CSV file with ``read_csv`` and write it to the warehouse table ``name``."""
    with scratch_tables(warehouse.spark) as store:
        parsed = read_csv(warehouse.spark, source, column_types, store)
        return warehouse.store(
            _get_valid_rows(parsed, source, warehouse.folder_of(name)), name
        )


def land_zone_file(source: str, lake: Lake) -> DataFrame:
    """Convert the downloaded zone file to Parquet in the raw lake."""
    target = f"{lake.root}/{raw_folder(ZONE_LOOKUP)}"
    parsed = parse_zone_lines(read_lines(lake.spark, source))
    return _overwrite_parquet(
        _get_valid_rows(parsed, source, target).drop("position"), target
    )


def read_zone_lookup(warehouse: Warehouse, source: str) -> DataFrame:
    """Read the zone lookup from a CSV file (with decimal IDs), Parquet files or a stored table."""
    spark = warehouse.spark
    if not source.endswith(".csv"):
        return read_conformed(spark, [resolve_data_path(spark, source)], ZONE_SCHEMA)
    parsed = parse_zone_lines(read_lines(spark, source), NUMERIC)
    return _get_valid_rows(parsed, source, warehouse.folder_of(ZONE_LOOKUP)).drop(
        "position"
    )


def load_zone_lookup(warehouse: Warehouse, source: str) -> DataFrame:
    """Write the result of ``read_zone_lookup`` to the warehouse's zone lookup table."""
    return warehouse.store(read_zone_lookup(warehouse, source), ZONE_LOOKUP)


def _get_valid_rows(parsed: ParsedCsv, source: str, target: str) -> DataFrame:
    folder = f"{target}_rejected"
    if count := _overwrite_parquet(parsed.rejected, folder).count():
        log.warning(
            "%d lines of %s were rejected; they are kept in %s", count, source, folder
        )
    return parsed.rows


def _overwrite_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
