"""Version manifests that track which of a warehouse table's two data folders is active.

A rebuild writes to the inactive folder, and only then commits a manifest that makes it active.
A failed rebuild commits no manifest, so the table is unchanged.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tripmill.sources import files


@dataclass(frozen=True)
class TableVersion:
    """A version manifest: the ``slot`` holding the table's files, plus its catalog metadata.

    ``inputs`` is writer-defined lineage metadata describing what the version was built from.
    """

    number: int
    slot: str
    schema: dict
    partition_by: list[str]
    hidden: list[str]
    description: str
    inputs: dict = field(default_factory=dict)


def read_current_version(spark: SparkSession, table_folder: str) -> TableVersion | None:
    """Read the table's latest manifest, or return ``None`` if it has none."""
    manifests = files.glob(spark, f"{table_folder}/_versions/*.json")
    return (
        TableVersion(**json.loads(files.read_bytes(spark, manifests[-1])))
        if manifests
        else None
    )


def commit_version(
    spark: SparkSession, table_folder: str, version: TableVersion
) -> None:
    """Commit a manifest by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{table_folder}/_versions/{uuid.uuid4().hex}.draft"
    files.write_bytes(spark, temp_path, json.dumps(asdict(version)).encode())
    files.rename(spark, temp_path, f"{table_folder}/_versions/{version.number:09}.json")


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the active data folder if ``path`` is a warehouse table, otherwise ``path`` itself."""
    version = read_current_version(spark, path)
    return f"{path}/{version.slot}" if version else path
