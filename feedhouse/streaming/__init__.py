"""Structured Streaming jobs that keep warehouse tables up to date.

Late data may restate any earlier day or post, so there are no watermarks. Every job's writes are
idempotent, and its checkpoint advances only after they succeed, so failures, restarts and replayed
deliveries neither lose nor duplicate input.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedhouse.storage.scratch import materialize
from feedhouse.storage.warehouse import Warehouse

Trigger = Mapping[str, Any]

# Process all available data and stop. Pass {"processingTime": "5 minutes"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# A running stream is the only writer to its tables, so it must compact them periodically.
BATCHES_PER_COMPACTION = 50


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``. Source files are never moved or deleted."""
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(folder)
    )


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    load_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``load_batch`` with each micro-batch and its batch ID.

    The query is checkpointed under ``name``. Each batch is materialized in the warehouse's session,
    so ``load_batch`` can scan it repeatedly and use adaptive query execution, which the stream's
    own session may have disabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(materialize(batch_df, name, warehouse.spark), batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            warehouse.compact(BATCHES_PER_COMPACTION // 2)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for a running query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
