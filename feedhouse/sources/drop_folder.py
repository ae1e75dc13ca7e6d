"""List and read the export files uploaded to the drop folder.

A file's run date comes from its parent folder if that is named like ``2026-03-02``, and otherwise
from its modification date. Tasks list and open files directly because Spark's file source skips
empty files and names starting with a dot or underscore, and fails on names containing a colon.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    substring_index,
    timestamp_micros,
    try_to_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from feedhouse import schemas
from feedhouse.channels import X
from feedhouse.channels.exports import skip_title_row, data_lines
from feedhouse.channels.routing import FILE_KEY, infer_channel, rows_before
from feedhouse.functions.csv_text import csv_cells, split_csv_records
from feedhouse.functions.dates import ISO_DAY, utc_time
from feedhouse.operators.conform import literal_rows, union_all
from feedhouse.operators.issues import as_issues
from feedhouse.operators.partitioning import spread
from feedhouse.operators.ranking import first_rows
from feedhouse.sources.csv_splits import plan_splits
from feedhouse.sources.xls import read_xls
from feedhouse.sources.xlsx import Cell, Sheet, iter_sheets
from feedhouse.storage.files import ListedFileOpener, qualify_path, get_task_file_system
from feedhouse.storage.scratch import materialize, materialize_with_metrics

Decoder = Callable[[bytes], list[Sheet]]

LISTING = schemas.schema(
    run_date=schemas.DATE,
    file_name=schemas.STRING,
    folder=schemas.STRING,
    path=schemas.STRING,
    file_bytes=schemas.LONG,
    modified_at=schemas.TIMESTAMP,
)
ENTRY = schemas.schema(
    path=schemas.STRING,
    is_folder=schemas.BOOLEAN,
    file_bytes=schemas.LONG,
    micros=schemas.LONG,
)
TYPED_CELL = schemas.schema(
    text=schemas.STRING, date=schemas.TIMESTAMP, number=schemas.DOUBLE
)
ZIP_SIGNATURE = b"PK\x03\x04"
ENTRIES_PER_BATCH = 4096
# A task flushes its buffer of decoded rows when it reaches approximately this size.
BYTES_PER_BATCH = 1 << 20
BYTES_PER_CELL = 16


class SplitSize(NamedTuple):
    """Approximate size of the file split in each output row. Does not affect the data read."""

    csv_bytes: int = 4 << 20
    sheet_rows: int = 2000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's run date, name, size, modification time and ``path`` relative to ``folder``.

    No files are opened. Subfolders are listed in parallel, and the listing is materialized so that
    all downstream steps see the same files.
    """
    folder = qualify_path(spark, folder)

    def expand_folders(df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = get_task_file_system(folder)
            for batch in batches:
                yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
                for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                    selector = fs.FileSelector(
                        f"{root}/{path}".rstrip("/"), recursive=recursive
                    )
                    for infos in batched(
                        filesystem.get_file_info(selector), ENTRIES_PER_BATCH
                    ):
                        yield file_infos_to_batch(infos, root).cast(batch.schema)

        return df.mapInArrow(list_entries, ENTRY)

    root_df = literal_rows(spark, ENTRY, [("", True, None, None)])
    entries_df = expand_folders(spread(expand_folders(root_df, False), "path"), True)
    return materialize(entries_to_listing(entries_df, folder), "listing")


def entries_to_listing(entries_df: DataFrame, folder: str) -> DataFrame:
    """Convert :func:`file_infos_to_batch` rows to a listing of files and their run dates."""
    modified_at = utc_time(timestamp_micros("micros"))
    full_path = concat(lit(f"{folder}/"), "path")
    folder_date = regexp_extract(full_path, rf"/({ISO_DAY})/[^/]+\z", 1)
    files_df = entries_df.filter(~col("is_folder")).select(
        coalesce(try_to_date(folder_date), modified_at.cast("date")),
        substring_index("path", "/", -1),
        lit(folder),
        "path",
        "file_bytes",
        modified_at,
    )
    return files_df.toDF(*LISTING.names)


def file_infos_to_batch(infos: Sequence[fs.FileInfo], root: str) -> pa.RecordBatch:
    """Convert file metadata to a batch of ``ENTRY`` rows with paths relative to ``root``."""
    columns = {
        "path": [info.path.removeprefix(root).lstrip("/") for info in infos],
        "is_folder": [
            not info.is_file and info.type == fs.FileType.Directory for info in infos
        ],
        "file_bytes": [info.size for info in infos],
        "micros": [max(info.mtime_ns or 0, 0) // 1000 for info in infos],
    }
    return pa.RecordBatch.from_pydict(columns, to_arrow_schema(ENTRY))


def read_files(
    listing_df: DataFrame,
    binary_decoder: Decoder = read_xls,
    typed: bool = False,
    size: SplitSize = SplitSize(),
) -> DataFrame:
    """Read the files from :func:`list_files`, adding ``csv_text``, ``sheets`` or ``read_error``.

    A large file produces multiple *splits*, each repeating the header, and a large CSV file is read
    by multiple tasks. ``rows_before`` is the number of data rows in preceding splits. The split
    where it is 0 holds the ``text_bytes`` and ``sheet_rows`` totals for the whole file.

    Invalid UTF-8 in a CSV file is replaced with U+FFFD. Workbook formats are detected from content,
    and anything other than ``.xlsx`` is passed to ``binary_decoder``. Cells are strings or, if
    ``typed``, structs that also hold the date or numeric value. A file that cannot be fully read
    produces only an error row and does not affect other files. The result is materialized, so
    downstream actions do not reopen the source files.
    """
    output_schema = schemas.schema(
        listing_df.schema.toNullable(),
        rows_before=schemas.INT,
        csv_text=schemas.STRING,
        sheets=ArrayType(ArrayType(ArrayType(TYPED_CELL if typed else schemas.STRING))),
        text_bytes=schemas.LONG,
        sheet_rows=schemas.LONG,
        read_error=schemas.STRING,
    )
    arrow_schema = to_arrow_schema(output_schema)

    def read_splits(opener: ListedFileOpener, file: dict) -> Iterator[dict]:
        name = file["file_name"]
        try:
            with opener.open(file) as stream:
                if (
                    stream.read(len(ZIP_SIGNATURE)) == ZIP_SIGNATURE
                    and file.get("start") is None
                ):
                    convert = (
                        (lambda cell: cell)
                        if typed
                        else (lambda cell: cell and cell.text)
                    )
                    yield from _iter_sheet_splits(
                        iter_sheets(stream), convert, name, size.sheet_rows
                    )
                elif ".csv" in name:
                    yield _read_csv_split(stream, file)
                elif ".xls" in name.lower():
                    stream.seek(0)
                    sheets, convert = binary_decoder(stream.read()), (
                        Cell if typed else lambda t: t
                    )
                    yield from _iter_sheet_splits(
                        sheets, convert, name, size.sheet_rows
                    )
                else:
                    yield {}
        except Exception as error:
            yield {"read_error": f"{type(error).__name__}: {error}"}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = ListedFileOpener()
        buffer = []
        buffer_bytes = 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            for split in read_splits(opener, file):
                buffer.append(file | split)
                n_cells = sum(
                    len(row) for rows in split.get("sheets", ()) for row in rows or ()
                )
                buffer_bytes += len(split.get("csv_text", "")) + BYTES_PER_CELL * (
                    n_cells + 1
                )
                if buffer_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    is_csv = infer_channel(col("file_name")).eqNullSafe(X)
    is_large_csv = is_csv & (col("file_bytes") > size.csv_bytes)
    splits_df = listing_df.filter(~is_large_csv).withColumn("rows_before", lit(0))
    if not listing_df.filter(is_large_csv).isEmpty():
        splits_df = union_all(
            [splits_df, plan_splits(listing_df.filter(is_large_csv), size.csv_bytes)]
        )
    return _discard_partial_reads(
        spread(splits_df, "path", "rows_before").mapInArrow(
            read_partition, output_schema
        ),
        listing_df,
    )


def _read_csv_split(stream: BinaryIO, split: dict) -> dict:
    start = split.get("start") or 0
    end = split.get("end") or split["file_bytes"]
    stream.seek(0)
    header = stream.read(split["header_bytes"]) if start else b""
    stream.seek(start)
    text = (header + stream.read(end - start)).decode(errors="replace")
    return {"csv_text": text, "text_bytes": split["file_bytes"]}


def _iter_sheet_splits(
    sheets: Iterable[Iterable[list]], convert: Callable, file_name: str, size: int
) -> Iterator[dict]:
    """Split sheets every ``size`` data rows, yielding all sheets' first splits together last."""
    first_splits = []
    n_rows = 0
    n_header_rows = 2 if "content" in file_name else 1
    for sheet in sheets:
        rows = ([convert(cell) for cell in row] for row in sheet)
        first_split = list(islice(rows, n_header_rows + size))
        for split_no, split_rows in enumerate(batched(rows, size), start=1):
            padded_sheets = [
                *[None] * len(first_splits),
                [*first_split[:n_header_rows], *split_rows],
            ]
            yield {"sheets": padded_sheets, "rows_before": split_no * size}
            n_rows += len(split_rows)
        first_splits.append(first_split)
    yield {"sheets": first_splits, "sheet_rows": n_rows + sum(map(len, first_splits))}


def _discard_partial_reads(splits_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    aggregations = {"errors": count("read_error"), "rows_before": F.max("rows_before")}
    splits_df, metrics = materialize_with_metrics(splits_df, "exports", **aggregations)
    if not all(metrics.values()):
        return splits_df
    failed_df = first_rows(
        splits_df.dropna(subset="read_error"), ["folder", "path"], ["rows_before"]
    )
    errors_df = failed_df.select(
        *listing_df.columns, "read_error", lit(0).alias("rows_before")
    )
    valid_df = splits_df.join(failed_df, ["folder", "path"], "left_anti")
    return materialize(
        union_all([valid_df, errors_df]).select(*splits_df.columns), "exports"
    )


def get_read_issues(files_df: DataFrame) -> DataFrame:
    """Return one issue per unreadable file."""
    unreadable_df = files_df.dropna(subset="read_error")
    return as_issues(
        unreadable_df, "read", "unreadable_file", "file_name", "read_error"
    )


def _explode_cells(
    tables_df: DataFrame,
    keep_cols: list[str],
    split_line: Callable[[Column], Column] = lambda line: line,
    text: Callable[[Column], Column] = lambda cell: cell,
) -> DataFrame:
    """Explode ``lines`` into one row per non-empty data ``cell``, with headers from line one."""
    return (
        tables_df.withColumn("headers", split_line(get("lines", 0)))
        .transform(data_lines, *keep_cols, "headers")
        .select("*", posexplode(split_line(col("line"))).alias("index", "cell"))
        .withColumn("cell_text", text(col("cell")))
        .filter(col("cell_text") != "")
        .withColumn("column_no", col("index") + 1)
        .withColumn("header", nullif(text(get("headers", "index")), lit("")))
    )


def extract_csv_cells(files_df: DataFrame) -> DataFrame:
    """Extract non-empty data cells from CSV files, ignoring cells past the last header column."""
    keep_cols = [*FILE_KEY, "file_bytes"]
    cells_df = _explode_cells(
        files_df.withColumn("lines", split_csv_records(col("csv_text"))),
        keep_cols,
        csv_cells,
    )
    in_bounds_df = cells_df.filter(col("index") < array_size("headers"))
    return in_bounds_df.select(*keep_cols, "row_no", "column_no", "header", "cell_text")


_SHEET_KEY = [*FILE_KEY, "sheet_no"]
_SHEET_CELL_COLUMNS = [*_SHEET_KEY, "row_no", "column_no", "header"]


def _select_data_sheets(files_df: DataFrame) -> DataFrame:
    data_sheets = F.slice(
        "sheets", 1, when(col("file_name").contains("content"), 2).otherwise(1)
    )
    exploded_sheets = posexplode(data_sheets).alias("sheet_index", "sheet")
    return files_df.select(
        *FILE_KEY, rows_before(files_df), exploded_sheets
    ).withColumns(
        {"sheet_no": col("sheet_index") + 1, "lines": skip_title_row(col("sheet"))}
    )


def extract_workbook_cells(files_df: DataFrame) -> DataFrame:
    """Extract non-empty data cells from the first sheet, or first two for content workbooks."""
    return _explode_cells(_select_data_sheets(files_df), _SHEET_KEY).select(
        *_SHEET_CELL_COLUMNS, "cell_text"
    )


def extract_typed_cells(files_df: DataFrame) -> DataFrame:
    """Extract date, number and text cells from typed files; see :func:`extract_workbook_cells`."""
    date = col("cell.date")
    number = col("cell.number")
    cell_type = (
        when(date.isNotNull(), "date")
        .when(number.isNotNull(), "number")
        .otherwise("text")
    )
    return _explode_cells(
        _select_data_sheets(files_df), _SHEET_KEY, text=lambda cell: cell["text"]
    ).select(
        *_SHEET_CELL_COLUMNS,
        cell_type.alias("cell_type"),
        date.alias("date_value"),
        number.alias("number_value"),
        when(cell_type == "text", col("cell_text")).alias("cell_text"),
    )
