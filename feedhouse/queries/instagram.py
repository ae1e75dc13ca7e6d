"""Queries over the Instagram API log: requests, pagination, posts and daily metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedhouse.channels import ACCOUNT_RUN_KEY, ExtractResult, api_log, instagram
from feedhouse.operators.issues import record_issues
from feedhouse.sources.dataset import Dataset
from feedhouse.sources.graph_api import GraphApi
from feedhouse.storage.warehouse import Warehouse


def _account_runs(data: Dataset) -> DataFrame:
    return instagram.get_expected_account_runs(
        data["social_accounts"], data["api_responses"]
    )


def _extract(
    data: Dataset,
    location: str | None,
    extract_fn: Callable[[DataFrame, DataFrame], ExtractResult],
) -> DataFrame:
    result = extract_fn(data["api_responses"], _account_runs(data))
    record_issues(
        Warehouse(data.spark, location), data["social_accounts"], result.issues
    )
    return result.rows


def fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    api: GraphApi | None = None,
) -> DataFrame:
    """Log each request's final outcome after up to three attempts, omitting access tokens.

    If ``api`` is given, today's requests are sent through its transport. Otherwise, the attempts
    recorded in the dataset are replayed. Requests that ultimately fail are recorded as issues.
    """
    data = Dataset(spark, data_dir)
    attempts = api.fetch_run(data["social_accounts"]) if api else data["api_responses"]
    request_log = api_log.build_request_log(attempts)
    warehouse = Warehouse(spark, location)
    table = warehouse.table("api_requests", request_log.schema, "response_id")
    table.change(request_log)
    record_issues(
        warehouse, data["social_accounts"], api_log.get_request_issues(table.read())
    )
    return table.read()


def walk_media_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page sequence of each account's post listing and whether pagination completed."""
    data = Dataset(spark, data_dir)
    pages = instagram.resolve_pagination(data["api_responses"], _account_runs(data))
    return pages.select(
        *ACCOUNT_RUN_KEY, "page_no", "response_id", "post_count", "listing_complete"
    )


def plan_insight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listed post's insights request and flag those already answered in the same run."""
    data = Dataset(spark, data_dir)
    pages = instagram.resolve_pagination(data["api_responses"], _account_runs(data))
    requests = instagram.build_insight_requests(instagram.extract_listed_posts(pages))
    insights = instagram.post_insights(data["api_responses"])
    return (
        requests.join(insights, ["run_date", "platform_post_id"], "left")
        .select(*requests.columns, "answered")
        .fillna(False)
    )


def extract_instagram_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract daily account metrics from series and totals responses; record failures as issues."""
    return _extract(Dataset(spark, data_dir), location, instagram.extract_metrics)


def extract_instagram_posts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract listed posts with their insights, keeping posts whose insights request failed."""
    return _extract(Dataset(spark, data_dir), location, instagram.extract_posts)
