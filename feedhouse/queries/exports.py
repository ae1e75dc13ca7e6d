"""Route, extract and validate the X and LinkedIn exports in the drop folder."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.channels import layouts, routing
from feedhouse.channels.exports import detect_daily_sheet_drift, detect_header_drift
from feedhouse.operators.conform import move_after, union_all
from feedhouse.plans.extraction import (
    LINKEDIN_FEEDS,
    Extraction,
    Inputs,
    record_manifest,
)
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.warehouse import Warehouse


def manifest_of(data: Dataset) -> DataFrame:
    """Build the routing manifest for the dataset's export files."""
    return routing.build_manifest(
        data["export_files"], data["brands"], data["social_accounts"]
    )


def _extract(
    spark: SparkSession, data_dir: str, location: str | None, feed: str
) -> DataFrame:
    extraction = Extraction(Inputs.of(Dataset(spark, data_dir)), [feed])
    extraction.record(Warehouse(spark, location))
    return extraction.feeds[feed].rows


def route_exports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the manifest: each file's brand, channel, kind, account and whether it was selected."""
    warehouse = Warehouse(spark, location)
    record_manifest(warehouse, manifest_of(Dataset(spark, data_dir)))
    return warehouse.manifest.read().select(*schemas.ROUTE.names)


def extract_x_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract daily metrics from X overview exports; record invalid rows and files as issues."""
    return _extract(spark, data_dir, location, "x_metrics")


def extract_x_posts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract posts from X exports with text unchanged; record invalid rows and files as issues."""
    return move_after(
        _extract(spark, data_dir, location, "x_posts"), "row_no", "platform_post_id"
    )


def extract_linkedin_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each account's content, followers and visitors workbooks into one row per day."""
    daily_metrics = _extract(spark, data_dir, location, "linkedin_metrics")
    return move_after(daily_metrics, "engagement_rate", "engagements")


def extract_linkedin_posts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract posts from LinkedIn content workbooks; record invalid rows and files as issues."""
    return _extract(spark, data_dir, location, "linkedin_posts")


def detect_corrupt_exports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find LinkedIn feeds that are mostly zeros and quarantine both feeds of affected accounts."""
    extraction = Extraction(Inputs.of(Dataset(spark, data_dir)), LINKEDIN_FEEDS)
    extraction.record(Warehouse(spark, location))
    return extraction.verdicts


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in exports: missing or unexpected headers.

    LinkedIn daily sheets each contain only a subset of the columns and are checked separately.
    """
    data = Dataset(spark, data_dir)
    manifest = manifest_of(data)
    export_layouts = (layouts.X_METRICS, layouts.X_POSTS, layouts.LINKEDIN_POSTS)
    return union_all(
        detect_header_drift(data["export_files"], manifest, layout)
        for layout in export_layouts
    )


def check_daily_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily measures lost to a changed or missing workbook, per LinkedIn account and run.

    A header is ``missing`` if none of the account's daily sheets has it. An unmapped header is
    ``unknown`` only if it contains "total", because the other columns are unused breakdowns.
    """
    data = Dataset(spark, data_dir)
    return detect_daily_sheet_drift(
        data["export_files"], manifest_of(data), layouts.LINKEDIN_METRICS
    )
