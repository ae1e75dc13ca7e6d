"""Row ranking that avoids shuffling a whole group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedhouse.storage.scratch import materialize

Columns = Sequence[Column | str]


def top_rows(
    df: DataFrame, partition_by: Columns, order_by: Columns, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 in every map task before the shuffle (``WindowGroupLimit``
    in the plan), so a skewed group shuffles at most ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_rows(
    df: DataFrame, partition_by: Columns, order_by: Columns, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group, without a rank column; see :func:`top_rows`."""
    return top_rows(df, partition_by, order_by, limit, "_position").drop("_position")


def with_monotonic_ids(df: DataFrame, order_by: Columns, id_col: str) -> DataFrame:
    """Materialize ``df`` with a unique bigint ``id_col`` that increases, with gaps, by ``order_by``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id()), "rising-ids"
    )


def number_rows(df: DataFrame, order_by: Columns, output_col: str) -> DataFrame:
    """Number all rows consecutively from 1 by ``order_by``, in the bigint column ``output_col``.

    Range partitions are numbered in parallel, then offset by the row counts of the preceding
    partitions. Only those counts, one row per partition, are shuffled to a single task.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
        ),
        "numbered-ranges",
    )
    partition_sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_at").alias("start")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = partition_sizes.select(
        "_range", (preceding_rows - col("start") + 1).alias("_shift")
    )
    row_number = col("_at") + col("_shift")
    return sorted_df.join(offsets, "_range").select(
        *df.columns, row_number.alias(output_col)
    )
