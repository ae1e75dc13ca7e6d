"""File system access for Spark paths, from the driver and from executor tasks."""

import io
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = hadoop_fs.listStatus(hadoop_path) if hadoop_fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def has_rows(spark: SparkSession, folder: str) -> bool:
    """Check the Parquet footers under ``folder`` for any rows, without running a Spark job."""
    parquet, (hadoop_fs, hadoop_path) = (
        spark._jvm.org.apache.parquet.hadoop,
        resolve_hadoop_path(spark, folder),
    )
    for entry in hadoop_fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if entry.isDirectory() and has_rows(spark, f"{folder}/{name}"):
            return True
        if name.endswith(".parquet"):
            input_file = parquet.util.HadoopInputFile.fromStatus(
                entry, hadoop_fs.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                if reader.getRecordCount():
                    return True
    return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so tasks resolve it the same way as the driver."""
    if ":/" in path:
        return path.rstrip("/")
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def get_task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Split a :func:`qualify_path` URI into a PyArrow file system and path, for use in a task."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


class ListedFileOpener:
    """Opens files in a task using the ``folder``, ``path`` and ``file_bytes`` of a listing row."""

    def __init__(self):
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    @contextmanager
    def open(self, file_info: dict) -> Iterator[BinaryIO]:
        """Open a seekable stream, raising ``OSError`` if the file's size changed since listing."""
        if file_info["folder"] not in self._systems:
            self._systems[file_info["folder"]] = get_task_file_system(
                file_info["folder"]
            )
        file_system, root = self._systems[file_info["folder"]]
        with file_system.open_input_file(f"{root}/{file_info['path']}") as stream:
            if stream.size() != file_info["file_bytes"]:
                raise OSError("The file has changed since it was listed.")
            yield io.BufferedReader(stream)
