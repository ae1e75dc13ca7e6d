"""A streaming source for new and modified files in a folder.

Spark's built-in file stream source tracks files by path only, so it misses re-uploads. It also
skips empty files and certain names. This source uses a hash of the full listing (every path, size
and modification time) as its offset. Listing snapshots are stored by hash, and a micro-batch is the
anti-join of the end snapshot against the start snapshot, so replaying a batch yields the same rows.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse.sources.drop_folder import ENTRY, entries_to_listing, file_infos_to_batch
from feedhouse.storage.files import qualify_path, get_task_file_system

FILES_PER_TASK = 100_000


def stream_changed_files(spark: SparkSession, folder: str, listings: str) -> DataFrame:
    """Stream one row per new or modified file, with the same schema as :func:`list_files`.

    ``listings`` is the source's state folder. Retain it for as long as the stream's checkpoint.
    """
    spark.dataSource.register(ChangedFilesDataSource)
    options = {
        "folder": qualify_path(spark, folder),
        "listings": qualify_path(spark, listings),
    }
    entries_df = (
        spark.readStream.format(ChangedFilesDataSource.name()).options(**options).load()
    )
    return entries_to_listing(entries_df, options["folder"])


class ChangedFilesDataSource(DataSource):
    """Streaming data source for changed files. Requires the ``folder`` and ``listings`` options."""

    def schema(self) -> StructType:
        return ENTRY

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ChangedFilesStreamReader(
            self.options["folder"], self.options["listings"]
        )


def _hash_listing(listing: pa.Table) -> str:
    digest = hashlib.sha256()
    for start in range(0, len(listing), FILES_PER_TASK):
        chunk = listing.slice(start, FILES_PER_TASK)
        digest.update("\0".join([*chunk["path"].to_numpy(), ""]).encode())
        for col_name in ("file_bytes", "micros"):
            digest.update(chunk[col_name].to_numpy().tobytes())
    return digest.hexdigest()


@dataclass
class _ChangedFilesStreamReader(DataSourceStreamReader):
    folder: str
    listings: str

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        source_fs, root = get_task_file_system(self.folder)
        file_infos = source_fs.get_file_info(fs.FileSelector(root, recursive=True))
        chunks = batched((info for info in file_infos if info.is_file), FILES_PER_TASK)
        batches = [file_infos_to_batch(infos, root) for infos in chunks]
        listing = pa.Table.from_batches(batches, to_arrow_schema(ENTRY)).sort_by("path")
        digest = _hash_listing(listing)

        state_fs, path = self._place_of(digest)
        if not state_fs.get_file_info(path).is_file:
            state_fs.create_dir(path.rpartition("/")[0])
            temp_path = f"{path}.{uuid.uuid4().hex}"
            pq.write_table(
                listing, temp_path, filesystem=state_fs, row_group_size=FILES_PER_TASK
            )
            state_fs.move(temp_path, path)
        return {"listing": digest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        state_fs, path = self._place_of(end["listing"])
        row_groups = range(pq.read_metadata(path, filesystem=state_fs).num_row_groups)
        return [
            InputPartition((start["listing"], end["listing"], row_group))
            for row_group in row_groups
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Anti-join a row group of the end snapshot with that path range of the start snapshot."""
        start_digest, end_digest, row_group = partition.value
        state_fs, path = self._place_of(end_digest)
        with pq.ParquetFile(path, filesystem=state_fs) as listing:
            entries = listing.read_row_group(row_group)
        if start_digest and len(entries):
            min_path, max_path = (entries["path"][index].as_py() for index in (0, -1))
            path_filters = [("path", ">=", min_path), ("path", "<=", max_path)]
            previous_entries = pq.read_table(
                self._place_of(start_digest)[1],
                filesystem=state_fs,
                filters=path_filters,
            )
            entries = entries.join(previous_entries, ENTRY.names, join_type="left anti")
        yield from entries.to_batches()

    def _place_of(self, digest: str) -> tuple[fs.FileSystem, str]:
        return get_task_file_system(f"{self.listings}/{digest}.parquet")
