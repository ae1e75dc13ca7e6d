"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse import schemas


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts (missing columns become null) or tuples in schema order.

    ``schema`` is a ``StructType``, the name of an input table or a DDL string.
    """
    if isinstance(schema, str):
        schema = schemas.INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert {name for record in records for name in record} <= set(schema.names)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def _row_sort_key(row):
    non_float_key = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), repr(row)


def rows_of(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def run_sql(query, data_dir):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame matches the query's columns and rows, ignoring row order."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    actual = [tuple(row) for row in df.collect()]
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{columns}\n{row}\n{expected_row}"


def read_folder_text(folder):
    """Return the contents of all files under ``folder`` as one string, decoding Parquet files."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return "".join(
        str(
            pq.read_table(path).to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in files
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_scratch_bytes(spark, folder, action):
    """Run ``action`` and return its result and the bytes of intermediate Parquet data it wrote."""
    with patch(
        "feedhouse.storage.scratch.shared_folder", lambda _: f"file:{folder}/measured"
    ):
        result = action()
    return result, sum(
        path.stat().st_size for path in (folder / "measured").rglob("*.parquet")
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
