"""Split large CSV files at record boundaries without reading a whole file in one task.

Quoted fields may contain line breaks, so a task starting mid-file cannot tell whether its first
line begins a record. It therefore scans its byte range twice, assuming an unquoted and a quoted
start (Ge et al., "Speculative distributed CSV data parsing", 2019). Cumulative sums over a file's
ranges then determine the actual quote state and the number of preceding records.
"""

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    last,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from feedhouse import schemas
from feedhouse.operators.partitioning import spread
from feedhouse.storage.files import ListedFileOpener

# Same record grammar as ``functions.csv_text``, but allows an unclosed quote at the end of a range.
_CELL_PATTERN = rb'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = re.compile(
    rb"(?!\r?\n|\Z)%b(?:,%b)*+" % (_CELL_PATTERN, _CELL_PATTERN)
)

SCAN_RESULT = schemas.schema(
    ends_quoted=schemas.INT,
    records=schemas.LONG,
    first=schemas.LONG,
    second=schemas.LONG,
)


def plan_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per record-aligned split of each file, covering bytes ``[start, end)``.

    ``rows_before`` is the number of data records in preceding splits. The first ``header_bytes``
    bytes of the file contain its header. An unreadable range produces a row with a ``read_error``.
    """
    if split_bytes <= len(codecs.BOM_UTF8):
        raise ValueError("A range must be longer than a byte-order mark.")
    file_window = Window.partitionBy("folder", "path")
    ordered_window = file_window.orderBy("offset")
    prior_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    # Each range either preserves the quote state, flips it, or resets it to a fixed value.
    plain_end = col("if_plain.ends_quoted")
    quoted_end = col("if_quoted.ends_quoted")
    reset_parity = last(
        when(plain_end == quoted_end, plain_end + col("flips")), True
    ).over(prior_window)
    is_quoted = (zeroifnull(reset_parity) + col("flips")) % 2 == 1
    prior_count = col("before")
    first_offset = col("reading.first")
    data_offset = when(prior_count == 0, col("reading.second")).when(
        prior_count == 1, first_offset
    )
    return (
        _scan_byte_ranges(files_df, split_bytes)
        .withColumn("flips", count_if(plain_end > quoted_end).over(prior_window))
        .withColumn(
            "reading", when(is_quoted, col("if_quoted")).otherwise(col("if_plain"))
        )
        .withColumn("before", zeroifnull(F.sum("reading.records").over(prior_window)))
        .withColumn("header_bytes", F.min(data_offset).over(file_window))
        .withColumn(
            "start", when(col("offset") == 0, 0).when(prior_count > 1, first_offset)
        )
        .dropna(how="all", subset=["start", "read_error"])
        .select(
            *files_df.columns,
            *["read_error", "header_bytes", "start"],
            coalesce(lead("start").over(ordered_window), "file_bytes").alias("end"),
            greatest(prior_count - 1, lit(0)).cast("int").alias("rows_before"),
        )
    )


def _scan_byte_ranges(files_df: DataFrame, split_bytes: int) -> DataFrame:
    offsets = sequence(lit(0), col("file_bytes") - 1, lit(split_bytes))
    ranges_df = files_df.withColumn("offset", explode(offsets))
    scan_fields = {
        "if_plain": SCAN_RESULT,
        "if_quoted": SCAN_RESULT,
        "read_error": schemas.STRING,
    }
    output_schema = schemas.schema(ranges_df.schema.toNullable(), **scan_fields)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = ListedFileOpener()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                try:
                    with opener.open(row) as stream:
                        start, lines = _read_lines(
                            stream, row["offset"], row["offset"] + split_bytes
                        )
                except OSError as error:
                    row["read_error"] = f"{type(error).__name__}: {error}"
                else:
                    row["if_plain"] = _scan_records(lines, start, is_quoted=False)
                    row["if_quoted"] = _scan_records(lines, start, is_quoted=True)
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(output_schema))

    return spread(ranges_df, "path", "offset").mapInArrow(scan_partition, output_schema)


def _read_lines(
    stream: BinaryIO, range_start: int, range_end: int
) -> tuple[int, bytes]:
    """Read the complete lines starting in ``[range_start, range_end)`` as ``(offset, data)``."""
    if range_start:
        stream.seek(range_start - 1)
        stream.readline(range_end - range_start + 1)
    elif stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    start = stream.tell()
    return start, (
        stream.read(range_end - start - 1) + stream.readline()
        if start < range_end
        else b""
    )


def _scan_records(lines: bytes, start: int, is_quoted: bool) -> dict:
    """Count records starting in ``lines``; include the first two offsets and final quote state."""
    text = b'"' + lines if is_quoted else lines
    offsets, count, end = [], 0, None
    for record in RECORD_PATTERN.finditer(text):
        end = record.end()
        if record.start() >= is_quoted:
            count += 1
            if count <= 2:
                offsets.append(start + record.start() - is_quoted)
    scan_result = {"ends_quoted": int(end == len(text)), "records": count}
    return scan_result | dict(zip(("first", "second"), offsets))
