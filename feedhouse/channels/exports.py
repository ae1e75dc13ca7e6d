"""Parse X and LinkedIn exports. Columns are resolved by header per file, so layouts may differ."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    rint,
    struct,
    transform,
    when,
)

from feedhouse.channels import ACCOUNT_RUN_KEY, ExtractResult
from feedhouse.channels.layouts import Layout
from feedhouse.channels.routing import FILE_KEY, infer_file_kind, rows_before
from feedhouse.functions.csv_text import csv_cells, split_csv_records
from feedhouse.functions.numbers import engagement_rate, parse_number
from feedhouse.operators.issues import as_issues, as_quarantine_records
from feedhouse.operators.partitioning import spread
from feedhouse.storage.scratch import materialize

ROWS_PER_BLOCK = 256


def skip_title_row(sheet: Column) -> Column:
    """Return a sheet's rows from the header on, skipping the title row in content workbooks."""
    header_row = when(col("file_name").contains("content"), 2).otherwise(1)
    return F.slice(sheet, header_row, array_size(sheet))


def data_lines(tables: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``lines`` into one row per non-header ``line``, with its ``row_no`` in the file."""
    lines = posexplode_outer("lines").alias("row_no", "line")
    return (
        tables.select(*keep_cols, rows_before(tables), lines)
        .filter(col("row_no") > 0)
        .select(
            *keep_cols, (col("rows_before") + col("row_no")).alias("row_no"), "line"
        )
    )


def _parse_cells(line: Column, layout: Layout) -> Column:
    return csv_cells(line) if layout.sheet is None else line


def _read_tables(files: DataFrame, manifest: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``header`` and ``lines`` (header included) per chosen file chunk and account."""
    if layout.sheet is None:
        content = col("csv_text")
        lines = split_csv_records(col("content"))
    else:
        content = get("sheets", layout.sheet)
        lines = skip_title_row(col("content"))
    candidates = files.filter(
        infer_file_kind(col("file_name")).isin(*layout.file_kinds)
    )
    chosen_files = manifest.filter("chosen").select(*FILE_KEY, "account_id")
    return (
        candidates.select(
            *FILE_KEY, "modified_at", rows_before(files), content.alias("content")
        )
        .join(chosen_files, FILE_KEY)
        .withColumn("lines", lines)
        .withColumn("header", coalesce(_parse_cells(get("lines", 0), layout), array()))
    )


def read_rows(files: DataFrame, manifest: DataFrame, layout: Layout) -> DataFrame:
    """Parse the data rows of the chosen files into typed columns. Invalid dates become null.

    ``positions`` holds the index of each layout header in the source file, or -1 if it is missing.
    Rows are repartitioned in blocks before parsing so a large export does not cause task skew.
    """
    positions = transform(
        lit(layout.headers),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    cells = {
        header: get("cells", get("positions", index))
        for index, header in enumerate(layout.headers)
    }
    metadata_cols = [*ACCOUNT_RUN_KEY, "file_name", "modified_at", "positions"]
    return (
        _read_tables(files, manifest, layout)
        .withColumn("positions", positions)
        .transform(data_lines, *metadata_cols)
        .transform(spread, *FILE_KEY, floor(col("row_no") / ROWS_PER_BLOCK))
        .withColumn("cells", _parse_cells(col("line"), layout))
        .select(
            *metadata_cols,
            "row_no",
            cells[layout.date_header].alias("date_text"),
            layout.parse_date(cells[layout.date_header]).alias(layout.date_column),
            *[
                nullif(cells[src], lit("")).alias(dst)
                for src, dst in layout.texts.items()
            ],
            *[
                parse_number(cells[src]).alias(dst)
                for src, dst in layout.measures.items()
            ],
        )
    )


def _select_feed_columns(rows: DataFrame, layout: Layout) -> DataFrame:
    value_cols = [layout.date_column, *layout.texts.values(), *layout.measures.values()]
    return rows.select(*ACCOUNT_RUN_KEY, "row_no", *value_cols)


def _with_engagement_rate(rows: DataFrame, layout: Layout) -> DataFrame:
    """Derive ``engagement_rate``, since X exports engagements but no rate."""
    rate = engagement_rate(col("engagements"), col("impressions"))
    return _select_feed_columns(rows, layout).withColumn("engagement_rate", rate)


def _with_engagements(rows: DataFrame, layout: Layout) -> DataFrame:
    """Derive post ``engagements``, rounded to one decimal, since LinkedIn exports only the rate."""
    tenths = rint(col("impressions") * col("engagement_rate") * 10)
    return _select_feed_columns(rows, layout).withColumn("engagements", tenths / 10)


def _merge_workbooks(rows: DataFrame, layout: Layout) -> DataFrame:
    """Merge workbooks into one row per account and day.

    Each measure comes from the latest workbook that has its column. This is equivalent to a full
    outer join of any number of workbooks, done in one aggregation.
    """
    precedence = struct("modified_at", "file_name", (-col("row_no")).alias("first_row"))
    measures = []
    for header, name in layout.measures.items():
        has_column = get("positions", layout.headers.index(header)) >= 0
        measures.append(max_by(name, when(has_column, col("precedence"))).alias(name))
    daily_metrics = (
        rows.withColumn("precedence", precedence)
        .groupBy(*ACCOUNT_RUN_KEY, layout.date_column)
        .agg(*measures)
        .withColumn("engagements", col("impressions") * col("engagement_rate"))
    )
    return materialize(daily_metrics, "linkedin-days")


_POSTPROCESSORS = {
    "x_metrics": _with_engagement_rate,
    "x_posts": _with_engagement_rate,
    "linkedin_metrics": _merge_workbooks,
    "linkedin_posts": _with_engagements,
}


def extract_export(
    files: DataFrame, manifest: DataFrame, layout: Layout
) -> ExtractResult:
    """Extract a feed from the chosen files, quarantining only the rows with invalid dates."""
    rows = materialize(read_rows(files, manifest, layout), layout.feed)
    has_valid_date = col(layout.date_column).isNotNull()
    invalid_rows = rows.filter(~has_valid_date).drop("positions")
    return ExtractResult(
        rows=_POSTPROCESSORS[layout.feed](rows.filter(has_valid_date), layout),
        issues=as_issues(
            invalid_rows.withColumn("feed", lit(layout.feed)),
            "extract",
            "bad_date",
            *["feed", "file_name", "row_no", "date_text"],
        ),
        held=as_quarantine_records(invalid_rows, layout.feed, "bad_date"),
    )


def _compare_headers(
    tables: DataFrame, actual: Column, layout: Layout, *keep_cols: str
) -> DataFrame:
    expected = lit(layout.headers)
    mismatches = create_map(
        lit("missing"),
        array_except(expected, actual),
        lit("unknown"),
        array_except(actual, expected),
    )
    return tables.select(*ACCOUNT_RUN_KEY, *keep_cols, explode(mismatches)).select(
        *ACCOUNT_RUN_KEY,
        lit(layout.feed).alias("feed"),
        explode("value").alias("header"),
        col("key").alias("problem"),
        *keep_cols,
    )


def detect_header_drift(
    files: DataFrame, manifest: DataFrame, layout: Layout
) -> DataFrame:
    """Report each chosen file's ``missing`` and ``unknown`` headers relative to the layout."""
    actual = F.filter("header", lambda name: name != "")
    return _compare_headers(
        _read_tables(files, manifest, layout), actual, layout, "file_name"
    )


def detect_daily_sheet_drift(
    files: DataFrame, manifest: DataFrame, layout: Layout
) -> DataFrame:
    """Like :func:`detect_header_drift`, for date and total columns across an account's sheets."""
    name = col("name")
    is_total_or_date = name.rlike("(?i)total") | (name == layout.date_header)
    headers = (
        _read_tables(files, manifest, layout)
        .select(*ACCOUNT_RUN_KEY, explode_outer("header").alias("name"))
        .groupBy(*ACCOUNT_RUN_KEY)
        .agg(collect_set(when(is_total_or_date, name)).alias("found"))
    )
    return _compare_headers(headers, col("found"), layout)
