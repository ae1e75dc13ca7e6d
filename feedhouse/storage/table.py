"""Keyed tables on plain Parquet, which has neither ``MERGE`` nor atomic overwrites."""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from feedhouse import schemas
from feedhouse.operators.conform import empty_frame
from feedhouse.operators.partitioning import attach, default_partition_count
from feedhouse.operators.ranking import first_rows
from feedhouse.storage import layouts
from feedhouse.storage.files import (
    has_rows,
    resolve_hadoop_path,
    list_entry_names,
    qualify_path,
)

COMMITS_FOLDER = "_commits"
FOLDER_NAME_PATTERN = re.compile(r"\d{8}-(full|changes)-\d+-[0-9a-f]+")


class Table:
    """A merge-on-read table of versioned Parquet writes, each a full snapshot or a change set.

    Writes are atomic: they become visible only once their version's commit marker references them.
    Files are never overwritten or deleted, and a daily load writes only its own batch. A table
    supports any number of readers but only one writer at a time; a concurrent writer fails.

    Snapshots are bucketed by key, so reads merge in changes without shuffling the snapshot. A table
    that is mostly read through :meth:`read_groups` is instead hash-partitioned on the
    ``sectioned_by`` column, whose value must never change for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sectioned_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.sectioned_by = sectioned_by

    def history(self) -> list[str]:
        """Return the names of the committed writes, oldest first."""
        return sorted(self._newest_first())

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._next_number() > 0

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self._read(range(layouts.NUM_PARTITIONS))

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``groups_df``, pruning partitions where possible."""
        partition_ids = range(layouts.NUM_PARTITIONS)
        if self.sectioned_by in groups_df.columns:
            partitions_df = groups_df.select(
                layouts.hash_partition_id(self.sectioned_by)
            ).distinct()
            partition_ids = [
                partition_id for (partition_id,) in partitions_df.collect()
            ]
        return attach(
            self._read(partition_ids), groups_df, groups_df.columns, "left_semi"
        )

    def create(self, df: DataFrame | None = None, buckets: int | None = None) -> None:
        """Create the table if it does not exist, from ``df`` or empty with the table's schema."""
        if not self.exists():
            self.replace(
                empty_frame(self.spark, self.schema) if df is None else df, buckets
            )

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        """Replace the table's contents with ``df``. ``buckets`` defaults to enough for all cores.

        ``buckets=0`` skips the shuffle, which suits a table that never has changes to merge.
        """
        version = self._next_number()
        if self.sectioned_by:
            buckets = 0
        elif buckets is None:
            buckets = default_partition_count(self.spark)
        self._commit(self._write(df.to(self.schema), version, "full", buckets), version)

    def change(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete the keys in ``removed`` in a single commit.

        ``df`` must have at most one row per key. Nothing is committed if both inputs are empty.
        """
        version = self._next_number()
        changes_df = df.to(self.schema).withColumn("_removed", lit(False))
        if removed is not None:
            tombstone_columns = dict.fromkeys(
                [*self.key, self.sectioned_by or self.key[0]]
            )
            tombstones_df = removed.select(
                *tombstone_columns, lit(True).alias("_removed")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        name = self._write(
            changes_df.withColumn("_write", lit(version)), version, "changes"
        )
        if has_rows(self.spark, f"{self.path}/{name}"):
            self._commit(name, version)

    def change_count(self) -> int:
        """Return the number of change sets a read must merge into the latest snapshot."""
        return len(self._current_writes()[1])

    def compact(self, buckets: int | None = None) -> None:
        """Merge all change sets into a new snapshot that can be read without a join."""
        self.replace(self.read(), buckets)

    def _read(self, partition_ids: Collection[int]) -> DataFrame:
        snapshots, change_sets = self._current_writes()
        buckets = int(snapshots[0].split("-")[2]) if snapshots else 0
        if buckets and change_sets:
            folder = qualify_path(self.spark, f"{self.path}/{snapshots[0]}")
            snapshot_df = layouts.read_bucketed(
                self.spark, folder, self.schema, self.key, buckets
            )
        else:
            snapshot_df = self._scan(snapshots, self.schema, partition_ids)
        if not change_sets:
            return snapshot_df
        change_schema = schemas.schema(
            self.schema, _write=schemas.INT, _removed=schemas.BOOLEAN
        )
        changes_df = self._scan(change_sets, change_schema, partition_ids)
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        if len(change_sets) > 1:
            changes_df = first_rows(changes_df, self.key, [desc("_write")])
        return (
            changes_df.filter(~col("_removed"))
            .select(*self.schema.names)
            .unionByName(unchanged_df)
        )

    def _scan(
        self, write_names: list[str], schema: StructType, partition_ids: Collection[int]
    ) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in write_names]
        if self.sectioned_by:
            partition_names = {
                f"{layouts.PARTITION_COLUMN}={partition_id}"
                for partition_id in partition_ids
            }
            entries = [
                (folder, name)
                for folder in folders
                for name in list_entry_names(self.spark, folder)
            ]
            folders = [
                f"{folder}/{name}"
                for folder, name in entries
                if name in partition_names
            ]
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _numbers(self) -> list[str]:
        return sorted(
            filter(
                str.isdigit,
                list_entry_names(self.spark, f"{self.path}/{COMMITS_FOLDER}"),
            )
        )

    def _newest_first(self) -> Iterator[str]:
        for version in reversed(self._numbers()):
            marker_dir = f"{self.path}/{COMMITS_FOLDER}/{version}"
            yield from filter(
                FOLDER_NAME_PATTERN.fullmatch, list_entry_names(self.spark, marker_dir)
            )

    def _next_number(self) -> int:
        return max(map(int, self._numbers()), default=-1) + 1

    def _current_writes(self) -> tuple[list[str], list[str]]:
        """Return the names of the latest snapshot, if any, and the change sets committed since."""
        change_sets = []
        for name in self._newest_first():
            if "-full-" in name:
                return [name], change_sets
            change_sets.append(name)
        return [], change_sets

    def _write(
        self, df: DataFrame, version: int, write_type: str, buckets: int = 0
    ) -> str:
        name = f"{version:08d}-{write_type}-{buckets}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{name}"
        if self.sectioned_by:
            layouts.write_partitioned(df, folder, self.sectioned_by)
        elif buckets:
            layouts.write_bucketed(
                df, qualify_path(self.spark, folder), self.key, buckets
            )
        else:
            df.write.parquet(folder)
        return name

    def _commit(self, name: str, version: int) -> None:
        """Record the write's name in a staging directory and rename it to the version's marker.

        Only the first concurrent writer succeeds: a later rename fails or nests inside the marker.
        """
        staging_dir, marker_dir = (
            f"{self.path}/{COMMITS_FOLDER}/{subdir}"
            for subdir in (f"_{name}", f"{version:08d}")
        )
        hadoop_fs, entry_path = resolve_hadoop_path(self.spark, f"{staging_dir}/{name}")
        hadoop_fs.create(entry_path, False).close()
        hadoop_fs.rename(
            entry_path.getParent(), resolve_hadoop_path(self.spark, marker_dir)[1]
        )
        if name not in list_entry_names(self.spark, marker_dir):
            raise RuntimeError(
                f"Another job wrote to {self.path}; this write was not committed."
            )
