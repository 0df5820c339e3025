"""Filters, projections and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tripmill.functions.casts import cast_to_declared_type
from tripmill.functions.columns import all_of
from tripmill.functions.macros import select_list


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(all_of(col(name).isNotNull() for name in columns))


def project(
    df: DataFrame, columns: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Select named SQL expressions, followed by ``passthrough_cols`` unchanged."""
    return df.selectExpr(*select_list(columns), *passthrough_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``.

    Columns are matched by name, regardless of case or position. Missing columns are filled with
    nulls, extra columns are dropped, and the rest are cast to their declared type.
    """
    if {(field.name, field.dataType.simpleString()) for field in schema} <= set(
        df.dtypes
    ):
        return df.selectExpr(*(f"`{name}`" for name in schema.names))
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return lit(None).cast(target_field.dataType)
        return cast_to_declared_type(
            col(f"`{source_field.name}`"), source_field.dataType, target_field.dataType
        )

    return df.select(*map(conform_column, schema)).toDF(*schema.names)
