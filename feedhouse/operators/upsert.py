"""Write modes for loading a batch into a table. Each is one atomic write and is safe to retry."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, raise_error, when

from feedhouse.operators.conform import timestamp_literal
from feedhouse.operators.partitioning import attach
from feedhouse.operators.ranking import Columns, first_rows
from feedhouse.storage.table import Table

TIMESTAMP_COLUMN = "updated_at"


class DuplicateKeyError(ValueError):
    """Raised when an append would create duplicate keys; ``keys`` holds the conflicting keys."""

    def __init__(self, table: Table, keys: DataFrame):
        super().__init__(
            f"Nothing was appended to {table.path}: some keys are already taken."
        )
        self.keys = keys


def deduplicate_latest(
    batch: DataFrame, key: Sequence[str], tie_break: Columns = ()
) -> DataFrame:
    """Return the row with the latest ``updated_at`` for each key, ordering ties by ``tie_break``.

    The key and timestamp are required: a missing column raises immediately, and a null value
    raises when the batch is written.
    """
    required = [*key, TIMESTAMP_COLUMN]
    missing = [name for name in required if name not in batch.columns]
    if missing:
        raise ValueError(f"The batch lacks the columns {missing}.")
    # The check is part of the sort key: as a filter it would be pushed down to rejected rows.
    is_complete = reduce(and_, [col(name).isNotNull() for name in required])
    null_error = raise_error(f"A row of the batch has a null in one of {required}.")
    latest_first = when(is_complete, col(TIMESTAMP_COLUMN)).otherwise(null_error).desc()
    return first_rows(batch, key, [latest_first, *tie_break])


def filter_conflict_candidates(
    stored: DataFrame, batch: DataFrame, min_timestamp: datetime | None = None
) -> DataFrame:
    """Return the stored rows that could block an update: those at or after ``min_timestamp``.

    The filter is pushed down to the Parquet scan, so a daily load skips nearly all of the table.
    ``min_timestamp`` defaults to the earliest timestamp in the batch.
    """
    min_timestamp = (
        min_timestamp or batch.agg(F.min(TIMESTAMP_COLUMN)).first()[0] or datetime.max
    )
    return stored.filter(col(TIMESTAMP_COLUMN) >= timestamp_literal(min_timestamp))


def select_rows_to_upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], tie_break: Columns = ()
) -> DataFrame:
    """Return the latest batch row per key, if it is new or strictly newer than the stored row."""
    incoming = deduplicate_latest(batch, key, tie_break).alias("incoming")
    stored = filter_conflict_candidates(stored, batch).alias("stored")
    same_key = [col(f"incoming.{name}") == col(f"stored.{name}") for name in key]
    is_stale = col(f"incoming.{TIMESTAMP_COLUMN}") <= col(f"stored.{TIMESTAMP_COLUMN}")
    return incoming.join(stored, [*same_key, is_stale], "left_anti")


def upsert(table: Table, batch: DataFrame, tie_break: Columns = ()) -> None:
    """Write the rows from :func:`select_rows_to_upsert`, overwriting all columns, even with nulls."""
    table.change(select_rows_to_upsert(table.read(), batch, table.key, tie_break))


def upsert_as_of(table: Table, rows: DataFrame, updated_at: datetime) -> None:
    """Upsert rows that are already unique by key, setting the same ``updated_at`` on all of them."""
    conflict_candidates = filter_conflict_candidates(table.read(), rows, updated_at)
    table.change(
        rows.withColumn(TIMESTAMP_COLUMN, timestamp_literal(updated_at)).join(
            conflict_candidates, table.key, "left_anti"
        )
    )


def upsert_outcomes(
    stored: DataFrame, batch: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the :func:`upsert` outcome of each batch row, breaking ties by lowest ``row_id``.

    ``outcome`` is ``superseded`` (by another row in the batch), ``inserted``, ``replaced`` or
    ``stale``. ``updated_before`` and ``updated_after`` are the key's pre- and post-write timestamps.
    """
    rows = batch.select(row_id, key, TIMESTAMP_COLUMN)
    latest_rows = deduplicate_latest(rows, [key], [row_id]).select(
        key, col(row_id).alias("winner"), col(TIMESTAMP_COLUMN).alias("offered")
    )
    existing = stored.select(
        key, col(TIMESTAMP_COLUMN).alias("updated_before"), lit(True).alias("held")
    )
    outcome = (
        when(col(row_id) != col("winner"), "superseded")
        .when(col("held").isNull(), "inserted")
        .when(col("offered") <= col("updated_before"), "stale")
        .otherwise("replaced")
    )
    return attach(rows, latest_rows.join(existing, key, "left"), [key]).select(
        row_id,
        key,
        outcome.alias("outcome"),
        "updated_before",
        greatest("offered", "updated_before").alias("updated_after"),
    )


def insert_missing(table: Table, rows: DataFrame) -> None:
    """Insert the rows whose key is not in the table. Rows that share a key must be identical."""
    group = table.sectioned_by
    existing = (
        table.read_groups(rows.select(group).distinct()) if group else table.read()
    )
    table.change(rows.dropDuplicates(table.key).join(existing, table.key, "left_anti"))


def append(table: Table, rows: DataFrame) -> None:
    """Append all ``rows``, or raise :class:`DuplicateKeyError` and write none on a key conflict."""
    key_counts = rows.groupBy(*table.key).count()
    existing_keys = table.read().select(*table.key, lit(True).alias("taken"))
    duplicate_keys = (
        key_counts.join(existing_keys, table.key, "left")
        .filter(col("taken") | (col("count") > 1))
        .select(*table.key)
    )
    if not duplicate_keys.isEmpty():
        raise DuplicateKeyError(table, duplicate_keys)
    table.change(rows)


def replace_groups(table: Table, rows: DataFrame, groups: DataFrame) -> None:
    """Overwrite the groups listed in ``groups`` with ``rows``, leaving other groups unchanged."""
    table.change(
        rows, removed=table.read_groups(groups).join(rows, table.key, "left_anti")
    )
