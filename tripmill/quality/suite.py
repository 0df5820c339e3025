"""Declarative data quality checks with severity levels, and the suite for the staging views."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, lit, max_by, when

from tripmill.operators.rows import union_all
from tripmill.plans.models import restore_staging_views
from tripmill.plans.staging import staging_view_name
from tripmill.quality import rules
from tripmill.schemas import GREEN, PAYMENT_TYPES, YELLOW, Service
from tripmill.session import run_concurrently
from tripmill.sinks.scratch import scratch_tables
from tripmill.sinks.warehouse import ReadTable, Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP

CHECK_REPORT = "check_report"
PASS, WARN, ERROR = STATUSES = ("pass", "warn", "error")


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule on one model column, with the severity to report if it fails."""

    name: ClassVar[str]
    model: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN} or {ERROR}, not {self.severity!r}"
            )

    @abstractmethod
    def violations(self, df: DataFrame, read_table: ReadTable) -> DataFrame:
        """Return one row per violation in ``df``; ``read_table`` loads other tables by name."""


class Unique(Check):
    """Reports one failure per duplicated value."""

    name = "unique"

    def violations(self, df: DataFrame, read_table: ReadTable) -> DataFrame:
        return rules.unique(
            rules.find_duplicate_candidates(df, self.column), self.column
        )


class NotNull(Check):
    """Reports one failure per row with a null value."""

    name = "not_null"

    def violations(self, df: DataFrame, read_table: ReadTable) -> DataFrame:
        return rules.not_null(df, [self.column])


@dataclass(frozen=True)
class Relationship(Check):
    """Reports one failure per row whose non-null foreign key has no match in the parent table."""

    name = "relationships"
    parent: str
    parent_column: str

    def violations(self, df: DataFrame, read_table: ReadTable) -> DataFrame:
        return rules.relationships(
            df, [self.column], read_table(self.parent), self.parent_column
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports one failure per distinct non-null value that is not in ``values``."""

    name = "accepted_values"
    values: Collection

    def violations(self, df: DataFrame, read_table: ReadTable) -> DataFrame:
        return rules.accepted_values(df, {self.column: self.values})


def _staging_checks(service: Service, stray_dropoff: str) -> list[Check]:
    model = staging_view_name(service)
    zone_ref = (ZONE_LOOKUP, "locationid")
    return [
        Unique(model, "tripid", severity=WARN),
        NotNull(model, "tripid", severity=WARN),
        Relationship(model, "pickup_locationid", *zone_ref, severity=WARN),
        Relationship(model, "dropoff_locationid", *zone_ref, severity=stray_dropoff),
        AcceptedValues(model, "payment_type", tuple(PAYMENT_TYPES), severity=WARN),
    ]


STAGING_CHECKS = (
    *_staging_checks(GREEN, stray_dropoff=ERROR),
    *_staging_checks(YELLOW, stray_dropoff=WARN),
)


def run_checks(
    read_table: ReadTable, checks: Sequence[Check] = STAGING_CHECKS
) -> DataFrame:
    """Run all checks and report each one's failure count and status."""

    def run_check(check: Check) -> DataFrame:
        failure_count = count("*")
        return check.violations(read_table(check.model), read_table).agg(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            lit(check.severity).alias("severity"),
            failure_count.alias("failures"),
            when(failure_count == 0, PASS).otherwise(check.severity).alias("status"),
        )

    return union_all(map(run_check, checks))


def check_staging(
    warehouse: Warehouse,
    checks: Sequence[Check] = STAGING_CHECKS,
    staged: ReadTable | None = None,
) -> DataFrame:
    """Validate the warehouse's staging views without modifying them, and store the report.

    The views are expensive to evaluate, so the checked columns are materialized once in temporary
    tables, unless the caller already provides them through ``staged``.
    """
    restore_staging_views(warehouse)
    if staged:
        return warehouse.store(run_checks(staged, checks), CHECK_REPORT)
    columns = defaultdict(set)
    for check in checks:
        columns[check.model].add(check.column)
    with scratch_tables(warehouse.spark) as store:
        projections = (
            warehouse.table(model).select(*sorted(columns[model])) for model in columns
        )
        materialized = dict(
            zip(columns, run_concurrently(warehouse.spark, store, projections))
        )

        def read_table(name: str) -> DataFrame:
            return materialized[name] if name in materialized else warehouse.table(name)

        return warehouse.store(run_checks(read_table, checks), CHECK_REPORT)


def has_errors(report: DataFrame) -> bool:
    """Return whether any check in the report has the status ``error``."""
    return not report.filter(col("status") == ERROR).isEmpty()


def worst_status_by_model(report: DataFrame) -> DataFrame:
    """Return the most severe check status for each model in the report."""
    severity_rank = array_position(lit(list(STATUSES)), col("status"))
    return report.groupBy("model").agg(max_by("status", severity_rank).alias("status"))
