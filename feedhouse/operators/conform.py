"""Conform DataFrames from different sources to a declared schema."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from feedhouse import schemas
from feedhouse.functions.numbers import counter, finite_or_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _cast_to_field(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return lit(None).cast(field.dataType)
    value = col(field.name)
    if source_type == schemas.DOUBLE:
        return (
            counter(value) if field.dataType == schemas.LONG else finite_or_null(value)
        )
    return value if source_type == field.dataType else value.cast(field.dataType)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in schema order.

    Missing columns and non-finite numbers become null, and doubles cast to bigint are floored, so
    a row's values never depend on which other channels were loaded with it.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *[
            _cast_to_field(field, source_types.get(field.name)).alias(field.name)
            for field in schema
        ]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimiser knows is empty."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal, independent of system and session time zones."""
    return lit(timestamp.isoformat()).cast(schemas.TIMESTAMP)


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few rows as a literal in the query plan, so reading them starts no Python workers."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def run_midnight() -> Column:
    """Return the default row timestamp: the start of ``run_date``, stable across retries."""
    return col("run_date").cast(schemas.TIMESTAMP)


def for_each_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Replicate each row of ``df`` for every distinct ``run_date`` in ``runs`` (one per day)."""
    run_dates = runs.agg(collect_set("run_date")).scalar()
    return df.withColumn("run_date", run_dates).withColumn(
        "run_date", explode("run_date")
    )


def move_after(df: DataFrame, anchor: str, column: str) -> DataFrame:
    """Reorder the columns of ``df`` so that ``column`` directly follows ``anchor``."""
    column_names = [name for name in df.columns if name != column]
    column_names.insert(column_names.index(anchor) + 1, column)
    return df.select(*column_names)
