"""Extract Instagram daily account insights and paginated post listings from the API log.

Bodies are parsed and page URLs hashed before any write, so access tokens are never persisted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    lit,
    map_contains_key,
    map_values,
    max_by,
    min_by,
    posexplode,
    sha2,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from feedhouse.channels import ACCOUNT_RUN_KEY, INSTAGRAM, ExtractResult
from feedhouse.channels.api_log import (
    select_final_attempts,
    classify_attempts,
    get_successful_responses,
)
from feedhouse.functions.dates import parse_iso_day, parse_iso_time
from feedhouse.functions.numbers import engagement_rate, finite_or_null
from feedhouse.operators.chains import follow_chains
from feedhouse.operators.conform import for_each_run, move_after, union_all
from feedhouse.operators.issues import as_issues
from feedhouse.operators.partitioning import attach
from feedhouse.storage.scratch import materialize

# Mappings from API metric names to output column names.
ACCOUNT_METRICS = {
    "follower_count": "followers_gained",
    "accounts_engaged": "accounts_engaged",
    "total_interactions": "engagements",
    "views": "impressions",
}
POST_METRICS = {
    "views": "impressions",
    "total_interactions": "engagements",
    "saved": "saves",
    "shares": "shares",
    "ig_reels_avg_watch_time": "avg_watch_time_ms",
    "ig_reels_video_view_total_time": "watch_time_ms",
}
# Metrics to request per post. The API rejects watch-time metrics for anything but a reel.
POST_REQUEST_METRICS = "reach,total_interactions,saved,views"
REEL_REQUEST_METRICS = (
    "reach,saved,shares,total_interactions,views,"
    "ig_reels_avg_watch_time,ig_reels_video_view_total_time"
)

# An account metric value is a number or an object of numbers, so it is read as a JSON string.
ACCOUNT_RESPONSE_SCHEMA = """data array<struct<
    name: string,
    values: array<struct<value: string, end_time: string>>,
    total_value: map<string, string>>>"""
MEDIA_RESPONSE_SCHEMA = """data array<struct<
    id: string, timestamp: string, caption: string, permalink: string, media_type: string,
    media_product_type: string, like_count: double, comments_count: double>>,
    paging struct<next: string>"""
INSIGHTS_RESPONSE_SCHEMA = """data array<struct<
    name: string, values: array<struct<value: double>>, value: double>>"""

ACCOUNT_ENDPOINTS = ("account_series", "account_totals")
OBJECT_RUN_KEY = ["run_date", "object_id"]
FIRST_PAGE, NO_MORE_PAGES = "first", "end"


def get_connected_accounts(accounts: DataFrame) -> DataFrame:
    """Return Instagram accounts with an API user id and token, renaming the id to ``object_id``."""
    has_credentials = (col("api_user_id") != "") & (col("api_token") != "")
    connected = accounts.filter((col("channel") == INSTAGRAM) & has_credentials)
    return connected.withColumnRenamed("api_user_id", "object_id")


def get_expected_account_runs(accounts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every (connected account, run) pair, each of which is expected in the API log."""
    return for_each_run(
        get_connected_accounts(accounts).select("account_id", "object_id"), runs
    )


def filter_initial_requests(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the attempts at ``endpoints`` that have no pagination URL."""
    return responses.filter(col("endpoint").isin(*endpoints) & col("page_url").isNull())


def _last_metric_values(
    entries: Column, metric_cols: Mapping[str, str]
) -> dict[str, Column]:
    """Map each output column to the last value of its metric in ``entries``."""

    def get_last_value(metric: str) -> Column:
        matches = F.filter(entries, lambda entry: entry["name"] == metric)
        return try_element_at(matches, lit(-1))["value"]

    return {column: get_last_value(metric) for metric, column in metric_cols.items()}


def _with_engagement_rate(df: DataFrame) -> DataFrame:
    rate = engagement_rate(col("engagements"), col("impressions"))
    return df.withColumn("engagement_rate", rate)


def _parse_point_value(text: Column) -> Column:
    breakdown_sum = aggregate(
        map_values(from_json(text, "map<string, string>")),
        lit(0.0),
        lambda acc, x: acc + zeroifnull(finite_or_null(x.try_cast("double"))),
    )
    return when(text.startswith("{"), breakdown_sum).otherwise(
        finite_or_null(text.try_cast("double"))
    )


def parse_account_points(body: Column) -> Column:
    """Parse a series or totals response into ``(name, end_time, value)`` points, preserving order.

    For totals, a missing ``end_time`` defaults to the run date and a missing value defaults to 0.
    """

    def make_point(name: Column, end_time: Column, value: Column) -> Column:
        return struct(
            name.alias("name"), end_time.alias("end_time"), value.alias("value")
        )

    def parse_entry(entry: Column) -> Column:
        name, total = entry["name"], entry["total_value"]
        day = coalesce(total["end_time"], col("run_date").cast("string"))
        value = when(map_contains_key(total, "value"), total["value"]).otherwise("0")
        series = transform(
            entry["values"], lambda x: make_point(name, x["end_time"], x["value"])
        )
        return when(total.isNotNull(), array(make_point(name, day, value))).otherwise(
            series
        )

    entries = from_json(body, ACCOUNT_RESPONSE_SCHEMA)["data"]
    return flatten(array_compact(transform(entries, parse_entry)))


def combine_account_responses(responses: DataFrame) -> DataFrame:
    """Concatenate series then totals ``points`` per account and run if both requests succeeded."""
    sorted_responses = array_sort(collect_list(struct("endpoint", "points")))
    return (
        responses.groupBy(*OBJECT_RUN_KEY)
        .agg(sorted_responses.alias("answers"))
        .filter(array_size("answers") == len(ACCOUNT_ENDPOINTS))
        .select(
            *OBJECT_RUN_KEY, flatten(array_compact("answers.points")).alias("points")
        )
    )


def pivot_daily_metrics(account_points: DataFrame) -> DataFrame:
    """Pivot each account's ``points`` to one row per day, keeping the last of any duplicates."""
    measures = [
        max_by("value", when(col("point.name") == metric, col("position"))).alias(
            column
        )
        for metric, column in ACCOUNT_METRICS.items()
    ]
    return _with_engagement_rate(
        account_points.select(
            *ACCOUNT_RUN_KEY, posexplode("points").alias("position", "point")
        )
        .withColumn("metric_date", parse_iso_day(col("point.end_time")))
        .withColumn("value", _parse_point_value(col("point.value")))
        .dropna(subset="metric_date")
        .groupBy(*ACCOUNT_RUN_KEY, "metric_date")
        .agg(*measures)
    )


def extract_metrics(responses: DataFrame, expected: DataFrame) -> ExtractResult:
    """Extract daily metrics for ``expected``, the output of :func:`get_expected_account_runs`.

    If either request fails, that account's metrics are dropped for the run and an issue is reported.
    """
    successful = get_successful_responses(
        filter_initial_requests(responses, *ACCOUNT_ENDPOINTS)
    )
    points = combine_account_responses(
        successful.withColumn("points", parse_account_points(col("body")))
    )
    points = materialize(
        expected.join(points, OBJECT_RUN_KEY, "left"), "instagram-points"
    )
    failed = points.filter(col("points").isNull())
    return ExtractResult(
        pivot_daily_metrics(points),
        as_issues(failed, "fetch", "metrics_failed", "object_id"),
    )


def _page_link_key(url_col: str, default: str) -> Column:
    return coalesce(sha2(url_col, 256), lit(default))


def resolve_pagination(responses: DataFrame, expected: DataFrame) -> DataFrame:
    """Follow each listing's pagination links and return the reachable pages with their ``entries``.

    A failed page has a null ``response_id``. ``listing_complete`` is true if pagination reached a
    page with no next link, and ``offset`` is the number of entries on preceding pages.
    """
    pages = (
        get_successful_responses(responses.filter(col("endpoint") == "media"))
        .withColumn("body", from_json("body", MEDIA_RESPONSE_SCHEMA))
        .select(
            *OBJECT_RUN_KEY,
            "response_id",
            _page_link_key("page_url", FIRST_PAGE).alias("link"),
            _page_link_key("body.paging.next", NO_MORE_PAGES).alias("next_link"),
            zeroifnull(array_size("body.data")).alias("size"),
            col("body.data").alias("entries"),
        )
    )
    pages = materialize(pages, "instagram-pages")
    visited = materialize(
        follow_chains(pages, OBJECT_RUN_KEY, FIRST_PAGE), "instagram-walks"
    )
    is_end = col("link") == NO_MORE_PAGES
    complete = visited.filter(is_end).select(
        *OBJECT_RUN_KEY, lit(True).alias("listing_complete")
    )
    listings = expected.join(complete, OBJECT_RUN_KEY, "left").fillna(
        {"listing_complete": False}
    )
    first_pages = listings.withColumns(
        {"link": lit(FIRST_PAGE), "position": lit(1), "offset": lit(0)}
    )
    later_pages = attach(
        visited.filter(~is_end & (col("position") > 1)), listings, OBJECT_RUN_KEY
    )
    return (
        first_pages.unionByName(later_pages)
        .join(pages, [*OBJECT_RUN_KEY, "link"], "left")
        .withColumnsRenamed({"position": "page_no", "size": "post_count"})
    )


def extract_listed_posts(pages: DataFrame) -> DataFrame:
    """Explode complete listings into one row per entry, numbered consecutively across pages."""
    row_no = (col("offset") + col("index") + 1).cast("int")
    return (
        pages.filter("listing_complete")
        .select(
            *ACCOUNT_RUN_KEY, "offset", posexplode("entries").alias("index", "entry")
        )
        .select(*ACCOUNT_RUN_KEY, row_no.alias("row_no"), "entry.*")
        .withColumnRenamed("id", "platform_post_id")
    )


def build_insight_requests(posts: DataFrame) -> DataFrame:
    """Return the ``metrics`` to request for each post from :func:`extract_listed_posts`.

    If a post is listed more than once, its first entry determines whether it is a reel.
    """
    is_reel = min_by("media_product_type", "row_no").eqNullSafe("REELS")
    metrics = when(col("is_reel"), REEL_REQUEST_METRICS).otherwise(POST_REQUEST_METRICS)
    return (
        posts.dropna(subset="platform_post_id")
        .groupBy(*ACCOUNT_RUN_KEY, "platform_post_id")
        .agg(is_reel.alias("is_reel"))
        .withColumn("metrics", metrics)
    )


def build_fetch_report(responses: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the final attempt of each logged request for the ``expected`` account runs.

    ``expected`` is the output of :func:`get_expected_account_runs`. A request shared by several
    accounts appears once per account. ``page_no`` is its position in the listing (1 if not
    paginated), and ``entry_count`` is the length of a successful response's ``data`` array.
    """
    pages = resolve_pagination(responses, expected).withColumn("endpoint", lit("media"))
    posts = build_insight_requests(extract_listed_posts(pages)).withColumnRenamed(
        "platform_post_id", "object_id"
    )
    account_requests = expected.withColumn(
        "endpoint", explode(lit(list(ACCOUNT_ENDPOINTS)))
    )
    join_keys = [*OBJECT_RUN_KEY, "endpoint", "link"]
    expected_requests = (
        union_all(
            [
                account_requests,
                pages,
                posts.withColumn("endpoint", lit("post_insights")),
            ]
        )
        .select(*join_keys, "account_id", "page_no")
        .fillna({"link": FIRST_PAGE, "page_no": 1})
    )
    entry_count = zeroifnull(
        array_size(from_json("body", "data array<string>")["data"])
    )
    final_attempts = select_final_attempts(classify_attempts(responses)).withColumns(
        {
            "link": _page_link_key("page_url", FIRST_PAGE),
            "entry_count": when(col("succeeded"), entry_count),
        }
    )
    return expected_requests.join(final_attempts.drop("body"), join_keys)


def post_insights(responses: DataFrame) -> DataFrame:
    """Extract metrics per run and post from successful insights requests, flagged ``answered``."""

    def parse_insight(entry: Column) -> Column:
        value = when(
            array_size(entry["values"]) > 0, entry["values"][0]["value"]
        ).otherwise(zeroifnull(entry["value"]))
        return struct(entry["name"].alias("name"), value.alias("value"))

    return (
        get_successful_responses(filter_initial_requests(responses, "post_insights"))
        .withColumn(
            "insights",
            transform(
                from_json("body", INSIGHTS_RESPONSE_SCHEMA)["data"], parse_insight
            ),
        )
        .withColumns(
            {
                **_last_metric_values(col("insights"), POST_METRICS),
                "answered": lit(True),
            }
        )
        .withColumnRenamed("object_id", "platform_post_id")
        .select("run_date", "platform_post_id", "answered", *POST_METRICS.values())
    )


def extract_posts(responses: DataFrame, expected: DataFrame) -> ExtractResult:
    """Extract posts for ``expected``, the output of :func:`get_expected_account_runs`.

    An incomplete listing drops all of the account's posts for that run. A failed insights request
    only leaves that post's insight metrics null.
    """
    pages = resolve_pagination(responses, expected)
    listed_posts = extract_listed_posts(pages).select(
        *ACCOUNT_RUN_KEY,
        "row_no",
        "platform_post_id",
        parse_iso_time(col("timestamp")).alias("posted_at"),
        coalesce("caption", lit("")).alias("post_text"),
        coalesce("permalink", lit("")).alias("post_url"),
        coalesce("media_type", lit("IMAGE")).alias("post_type"),
        zeroifnull("like_count").alias("reactions"),
        zeroifnull("comments_count").alias("comments"),
    )
    posts = attach(
        listed_posts, post_insights(responses), ["run_date", "platform_post_id"], "left"
    )
    posts = move_after(
        posts.withColumn("views", col("impressions")), "impressions", "views"
    )
    posts = materialize(posts, "instagram-posts")
    incomplete_listings = pages.filter(~col("listing_complete") & (col("page_no") == 1))
    missing_insights = posts.filter(col("answered").isNull())
    issues = as_issues(
        incomplete_listings, "fetch", "listing_failed", "object_id"
    ).unionByName(
        as_issues(
            missing_insights, "fetch", "insights_failed", "row_no", "platform_post_id"
        )
    )
    return ExtractResult(_with_engagement_rate(posts.drop("answered")), issues)
