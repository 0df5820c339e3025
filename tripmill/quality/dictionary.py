"""The warehouse data dictionary, generated from the published models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import StructField

from tripmill.operators.rows import union_all
from tripmill.plans.models import MODEL_INPUTS
from tripmill.quality.suite import STAGING_CHECKS, Check
from tripmill.sinks.warehouse import Warehouse


def build_data_dictionary(
    warehouse: Warehouse,
    models: Iterable[str] = tuple(MODEL_INPUTS),
    checks: Sequence[Check] = STAGING_CHECKS,
) -> DataFrame:
    """List each model column's position, type, description, checks, row count and null count.

    Each model is scanned once to compute the counts for all its columns.
    """

    def describe_column(model: str, position: int, field: StructField) -> Column:
        check_names = sorted(
            c.name for c in checks if (c.model, c.column) == (model, field.name)
        )
        attributes = {
            "model": lit(model),
            "column_name": lit(field.name),
            "column_position": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "description": lit(field.metadata.get("comment")).cast("string"),
            "checks": lit(",".join(check_names) or None).cast("string"),
            "row_count": count("*"),
            "null_count": count_if(isnull(field.name)),
        }
        return struct(*(value.alias(name) for name, value in attributes.items()))

    def describe_model(model: str) -> DataFrame:
        df = warehouse.table(model)
        entries = array(
            *(
                describe_column(model, *indexed_field)
                for indexed_field in enumerate(df.schema, 1)
            )
        )
        return df.agg(entries.alias("entries")).select(inline("entries"))

    return union_all(map(describe_model, models))
