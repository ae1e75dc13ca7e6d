"""Route incoming files to accounts by file name and select which uploads to load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    length,
    lit,
    md5,
    octet_length,
    sequence,
    to_json,
    transform,
    when,
    zeroifnull,
)

from feedhouse import schemas
from feedhouse.channels import ACCOUNT_RUN_KEY, LINKEDIN, X
from feedhouse.operators.issues import as_issues
from feedhouse.operators.partitioning import attach
from feedhouse.operators.ranking import first_rows
from feedhouse.storage.scratch import materialize

FILE_KEY = ["run_date", "file_name"]


def is_eligible_file(name: Column) -> Column:
    """Check whether a file is eligible for ingestion: it has an extension and is not hidden."""
    return name.contains(".") & ~name.startswith(".")


def infer_channel(name: Column) -> Column:
    """Infer the channel from a file name: LinkedIn for workbooks, X for CSV, otherwise null."""
    return when(name.contains(".xls"), LINKEDIN).when(name.contains(".csv"), X)


def infer_file_kind(name: Column) -> Column:
    """Classify workbooks as ``content`` or ``other`` and CSV files as ``overview`` or ``posts``."""
    workbook_kind = when(name.contains("content"), "content").otherwise("other")
    csv_kind = when(name.contains("overview"), "overview").otherwise("posts")
    return when(name.contains(".xls"), workbook_kind).when(
        name.contains(".csv"), csv_kind
    )


def rows_before(files: DataFrame) -> Column:
    """Return the number of data rows before a chunk in its file, or 0 if files are not chunked."""
    offset_col = "rows_before"
    return col(offset_col) if offset_col in files.columns else lit(0).alias(offset_col)


def select_first_chunks(files: DataFrame) -> DataFrame:
    """Keep only the first chunk of each file, giving one row per file."""
    return files.filter(rows_before(files) == 0)


def get_channel_accounts(accounts: DataFrame) -> DataFrame:
    """Return one account per brand and channel, using the lowest id if several are registered."""
    return accounts.groupBy("brand_id", "channel").agg(
        F.min("account_id").alias("account_id")
    )


def _classify_files(files: DataFrame) -> DataFrame:
    name = col("file_name")
    return files.filter(is_eligible_file(name)).withColumns(
        {"channel": infer_channel(name), "file_kind": infer_file_kind(name)}
    )


def match_brands(files: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one row per file and brand whose ``file_keyword`` occurs in the file name.

    To avoid a nested loop join, each name is exploded into its substrings of every keyword length,
    which are then equi-joined to the keywords.
    """
    keywords = brands.filter(col("file_keyword") != "").select(
        "file_keyword", "brand_id"
    )
    keyword_lengths = keywords.agg(collect_set(length("file_keyword"))).scalar()
    name, width = col("file_name"), col("width")
    starts = sequence(lit(1), length(name) - width + 1)
    substrings = array_distinct(
        transform(starts, lambda start: name.substr(start, width))
    )
    return (
        files.select(*FILE_KEY, keyword_lengths.alias("widths"))
        .select(*FILE_KEY, explode("widths").alias("width"))
        .filter(width <= length(name))
        .select(*FILE_KEY, explode(substrings).alias("file_keyword"))
        .join(keywords, "file_keyword")
        .select(*FILE_KEY, "brand_id")
    )


def build_manifest(
    files: DataFrame, brands: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the manifest of each file's brands, channel, kind, account and ``chosen`` flag.

    The latest upload of each kind is chosen per run and account. Followers and visitors workbooks
    share the kind ``other`` and are distinguished by a hash of their header row.
    """
    files = select_first_chunks(files)
    header = coalesce(get(get("sheets", 0), 0), array())
    header_hash = when(col("file_kind") == "other", md5(to_json(header)))
    routed = (
        _classify_files(files)
        .withColumn("slot", coalesce(header_hash, "file_kind"))
        .select(*FILE_KEY, "modified_at", "channel", "file_kind", "slot")
        .join(match_brands(files, brands), FILE_KEY, "left")
    )
    routed = attach(
        routed, get_channel_accounts(accounts), ["brand_id", "channel"], "left"
    )
    order_by = [desc("modified_at"), desc("file_name")]
    latest = first_rows(
        routed.dropna(subset="account_id"), [*ACCOUNT_RUN_KEY, "slot"], order_by
    )
    chosen = latest.select(*FILE_KEY, "account_id", lit(True).alias("chosen"))
    manifest = routed.join(chosen, [*FILE_KEY, "account_id"], "left").fillna(
        {"chosen": False}
    )
    return materialize(manifest.select(*schemas.ROUTE.names), "manifest")


def filter_unregistered(manifest: DataFrame) -> DataFrame:
    """Return manifest rows whose brand has no registered account on the export's channel."""
    return manifest.dropna(subset=["brand_id", "channel"]).filter(
        col("account_id").isNull()
    )


def get_routing_issues(manifest: DataFrame) -> DataFrame:
    """Return an issue for each file that could not be routed to an account."""
    is_unrouted = col("brand_id").isNull() | col("channel").isNull()
    code = when(is_unrouted, "unrouted_file").otherwise("unknown_account")
    return as_issues(
        manifest.filter(col("account_id").isNull()), "route", code, "file_name"
    )


def build_ledger_rows(files: DataFrame, brands: DataFrame) -> DataFrame:
    """Build one file ledger row per eligible file."""
    files = select_first_chunks(files)
    brand_counts = match_brands(files, brands).groupBy(*FILE_KEY).count()
    sheet_rows = aggregate(
        "sheets", lit(0), lambda acc, sheet: acc + zeroifnull(array_size(sheet))
    )
    size_cols = {
        name: zeroifnull(name if name in files.columns else size)
        for name, size in (
            ("text_bytes", octet_length("csv_text")),
            ("sheet_rows", sheet_rows),
        )
    }
    return (
        _classify_files(files)
        .withColumns(size_cols)
        .join(brand_counts, FILE_KEY, "left")
        .withColumn("brand_count", zeroifnull("count"))
        .to(schemas.FILE_LEDGER)
    )
