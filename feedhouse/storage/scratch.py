"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedhouse.storage.files import has_rows, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WRITE_OPTIONS = {
    # Vectors and hashes have high cardinality, so dictionary encoding would dominate the write cost.
    "parquet.enable.dictionary": "false",
    # Unlike Snappy, zstd also compresses non-repeating numbers and hex strings.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return qualify_path(spark, checkpoint_dir)
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/feedhouse-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch path and read it back, using the ``spark`` session if given.

    This truncates lineage and pins model and service outputs. Unlike ``checkpoint()``, it also
    gives downstream steps column pruning, predicate pushdown and accurate sizes for join planning.
    An empty result gets ``limit(0)``, so the optimiser prunes all work that depends on it.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**WRITE_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df if has_rows(spark, path) else materialized_df.limit(0)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return small aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, prefix), observation.get
