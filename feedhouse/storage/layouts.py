"""Bucketed and hash-partitioned Parquet layouts for a single table write."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

NUM_PARTITIONS = 32
PARTITION_COLUMN = "section"


def write_bucketed(
    df: DataFrame, folder: str, key_columns: Sequence[str], buckets: int
) -> None:
    """Write ``df`` bucketed by ``key_columns``, with one file per bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(buckets, *key_columns)
            .write.format("parquet")
            .bucketBy(buckets, *key_columns)
        )
        writer.option("path", folder).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key_columns: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read the output of :func:`write_bucketed` so that joins on the key do not shuffle it."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(key_columns)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"feedhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def hash_partition_id(column: str) -> Column:
    """Hash ``column`` to the ID of its partition directory in a partitioned write."""
    return pmod(xxhash64(column), lit(NUM_PARTITIONS)).alias(PARTITION_COLUMN)


def write_partitioned(df: DataFrame, folder: str, column: str) -> None:
    """Write ``df`` partitioned by :func:`hash_partition_id`; large partitions span many files."""
    rebalanced_df = df.select("*", hash_partition_id(column)).hint(
        "rebalance", PARTITION_COLUMN
    )
    rebalanced_df.write.partitionBy(PARTITION_COLUMN).parquet(folder)
