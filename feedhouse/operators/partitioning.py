"""Partitioning and join helpers for CPU-heavy work and skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse.storage.scratch import materialize

TASKS_PER_CORE = 3
MIN_TASK_BYTES = 64 * 1024
SCANNED_BYTES_PER_TASK = 8 << 20
# Spark's default estimate for a source of unknown size.
UNKNOWN_BYTES = 2**63 - 1
HOT_KEY_ROWS = 128
MAX_HOT_KEYS = 20_000


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count that keeps every core busy, allowing for dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    n_partitions = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        n_partitions
        if uses_dynamic_allocation
        else min(n_partitions, TASKS_PER_CORE * cores)
    )


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate a partition count from source table sizes, at least :func:`default_partition_count`."""
    sizes = set()
    for df in dfs:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            # Other leaves, such as checkpoints, may inherit a join's unreliable size estimate.
            if leaf.nodeName() == "LogicalRelation":
                sizes.add(int(leaf.stats().sizeInBytes()))
    scanned_bytes = sum(size for size in sizes if size < UNKNOWN_BYTES)
    return max(
        default_partition_count(dfs[0].sparkSession),
        scanned_bytes // SCANNED_BYTES_PER_TASK,
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys``. Partitions scale with input size and are not coalesced by AQE."""
    return df.repartition(estimate_partition_count(df), *keys)


def copartition(dfs: Sequence[DataFrame], *keys: str) -> list[DataFrame]:
    """Hash-partition all ``dfs`` identically, so that combining them needs no second shuffle."""
    n_partitions = estimate_partition_count(*dfs)
    return [df.repartition(n_partitions, *keys) for df in dfs]


def repartition_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition ahead of a row fan-out, scaling the partition count with input size."""
    return df.repartitionByRange(estimate_partition_count(df), *order_by)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer files than cores; return any other DataFrame unchanged."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, _estimated_bytes(df) // MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions) if 0 < len(df.inputFiles()) < n_partitions else df
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def attach(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    is_written: bool = False,
) -> DataFrame:
    """Join a per-key ``summary`` to ``rows`` without sending a hot key to a single task.

    Spark broadcasts a summary that is estimated to be small. Any other is materialized, so that it
    is still broadcast if its actual size allows. Failing that, AQE splits the skewed partition, but
    only when no aggregation before or after the join shares its partitioning. Materializing prevents
    this upstream, and joining on a struct of the keys prevents it downstream. Set ``is_written`` if
    the summary is already materialized, to avoid writing it again.
    """
    join_keys = list(join_keys)
    if _is_small(summary):
        joined = rows.join(summary, join_keys, how)
    else:
        keyed = summary.dropna(subset=join_keys)
        materialized = keyed if is_written else materialize(keyed, "summary")
        left, right = (
            side.withColumn("_on", struct(*join_keys)) for side in (rows, materialized)
        )
        joined = left.join(right.drop(*join_keys), "_on", how).drop("_on")
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def look_up(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a skew-safe inner or left join of ``rows`` to a per-key ``summary``.

    ``summary`` must have narrow rows and a ``count`` column with the row count per key. Its most
    frequent keys, at most ``MAX_HOT_KEYS``, are broadcast, so that only rows with rarer keys are
    shuffled. Both DataFrames are read more than once and should be cheap to scan.
    """
    frequent_keys = summary.filter(col("count") > HOT_KEY_ROWS).orderBy(
        desc("count"), key
    )
    hot_keys = broadcast(frequent_keys.limit(MAX_HOT_KEYS))
    cold_key_rows = rows.join(hot_keys, key, "left_anti").join(summary, key, how)
    return rows.join(hot_keys, key).unionByName(cold_key_rows).drop("count")


def map_blocks(
    rows: DataFrame,
    shared: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    *,
    key: str,
    salt: str,
    block_rows: int,
    needs_shared: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func(block, shared)`` to blocks of about ``block_rows`` rows with the same ``key``.

    Each key is salted by the ``salt`` column into as many blocks as it needs. The key's ``shared``
    rows are replicated to every block, so the caller must bound their number. With ``needs_shared``,
    keys without shared rows are dropped. ``rows`` is read twice and should be cheap to scan, unless
    ``counted`` supplies a DataFrame with the same row count per key to size the blocks from.
    """
    n_blocks = ceil(count("*") / block_rows).alias("_blocks")
    block_counts = (rows if counted is None else counted).groupBy(key).agg(n_blocks)
    if needs_shared:
        block_counts = block_counts.join(shared.select(key).distinct(), key)
    if not _is_small(block_counts):
        block_counts = materialize(block_counts, "block-counts")
    left = rows.join(block_counts, key).withColumn(
        "_block", pmod(xxhash64(salt), "_blocks")
    )
    block_ids = explode(sequence(lit(0), col("_blocks") - 1))
    right = shared.join(block_counts, key).withColumn("_block", block_ids)
    return cogroup(
        left.drop("_blocks"), right.drop("_blocks"), [key, "_block"], func, schema
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to the cogrouped rows of each key in ``left``; each group must fit in a task."""
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group):
            return arrow_schema.empty_table()
        return (
            func(left_group, right_group).select(arrow_schema.names).cast(arrow_schema)
        )

    # toDF assigns new expression IDs, avoiding ambiguous columns when both sides share lineage.
    left, right = copartition(
        [side.toDF(*side.columns) for side in (left, right)], *keys
    )
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(apply_to_group, schema)
    )
