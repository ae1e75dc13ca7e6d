"""Parse CSV export text into records and cells.

Spark's CSV source requires one schema per scan and does not expose record numbers. Export schemas
vary by file, and deduplication must keep the first record, so exports are parsed with regular
expressions instead. Possessive quantifiers prevent backtracking regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){CELL_PATTERN}(?:,{CELL_PATTERN})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first. Keep quoted line breaks and skip empty lines."""
    body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return regexp_extract_all(body, lit(RECORD_PATTERN), 0)


def _unquote(cell: Column) -> Column:
    unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells."""
    raw_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({CELL_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )
