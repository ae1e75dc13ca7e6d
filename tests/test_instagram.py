"""Tests for the API log, pagination and live fetching. Responses and tokens are synthetic."""

import json
import random
import time
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from feedhouse.channels import api_log, instagram
from feedhouse.operators.chains import follow_chains
from feedhouse.operators.issues import failure_causes
from feedhouse.queries.instagram import fetch_with_retries
from feedhouse.sources.graph_api import GraphApi
from feedhouse.sources.token_bucket import TokenBucket
from tests.samples import (
    ACCOUNTS,
    RUN_DATE,
    TOKEN,
    make_api_response,
    make_media_page,
    make_series_entry,
)
from tests.support import make_df, rows_of, write_dataset, read_folder_text


def make_log_and_accounts(spark, attempts, *object_ids):
    log_df = make_df(spark, "api_responses", attempts)
    extra_accounts = [
        (int(object_id), 2, "Instagram", object_id, TOKEN) for object_id in object_ids
    ]
    accounts_df = make_df(
        spark,
        "social_accounts",
        [*ACCOUNTS, *extra_accounts, (8, 2, "Instagram", "8", "")],
    )
    return log_df, instagram.get_expected_account_runs(accounts_df, log_df)


def test_request_log_uses_first_success_or_last_attempt(spark):
    attempts = [
        make_api_response("media", None, "recovers", status=None),
        make_api_response("media", '{"data": [', "recovers", number=2),
        make_api_response("media", {}, "recovers", number=3),
        make_api_response("media", f"no access_token={TOKEN}", "twice", status=500),
        make_api_response("media", {}, "twice"),
        make_api_response("media", {}, "twice", number=4),
        make_api_response("media", {}, "early"),
        make_api_response("media", "late", "early", number=2, status=500),
    ]
    log_df = api_log.build_request_log(make_df(spark, "api_responses", attempts))
    assert rows_of(
        log_df, "object_id", "attempts", "succeeded", "backoff_seconds", "error_body"
    ) == [
        ("early", 1, True, 0, None),
        ("recovers", 3, True, 6, None),
        ("twice", 1, False, 0, "no access_token=REDACTED"),
    ]


def test_extracts_account_metrics(spark):
    follower_series = make_series_entry(
        "follower_count",
        ("2026-02-27", {"a": 1, "b": 2}),
        ("2026-02-28", 5),
        ("2026-02-28", None),
        ("2026-03-01", {}),
        ("2026-02-30", 9),
    )
    totals = [
        {"name": "views", "total_value": {}},
        {"name": "total_interactions", "total_value": {"value": 4}},
        {"name": "accounts_engaged"},
    ]
    attempts = [
        make_api_response("account_totals", {"data": totals}),
        make_api_response(
            "account_series",
            {"data": [follower_series, make_series_entry("views", ("2026-03-02", 50))]},
        ),
        make_api_response("account_series", {"data": [follower_series]}, "7"),
    ]
    result = instagram.extract_metrics(*make_log_and_accounts(spark, attempts, "7"))
    assert rows_of(result.rows.drop("run_date")) == [
        (3, datetime(2026, 2, 27), 3.0, None, None, None, None),
        (3, datetime(2026, 2, 28), None, None, None, None, None),
        (3, datetime(2026, 3, 1), 0.0, None, None, None, None),
        (3, datetime(2026, 3, 2), None, None, 4.0, 0.0, 0.0),
    ]
    assert rows_of(result.issues, "code", "account_id") == [("metrics_failed", 7)]


def test_extracts_paginated_posts_with_insights(spark):
    insights = [
        {"name": "views", "value": 1},
        {"name": "views", "values": [{"value": 4}, {"value": 9}]},
        {"name": "total_interactions", "values": [], "value": 6},
        {"name": "saved"},
    ]
    attempts = [
        make_media_page([{"id": "a", "caption": "hi"}, {"id": "b"}], next_page="2"),
        make_media_page([], "2", "3"),
        make_media_page([{"id": "a", "like_count": 2}], "3"),
        make_media_page([{"id": "unreached"}], "9"),
        make_api_response("post_insights", {"data": insights}, "a"),
        make_media_page([{"id": "c"}], next_page="loop", object_id="5"),
        make_media_page([{"id": "d"}], "loop", "loop", object_id="5"),
        make_media_page([{"id": "e"}], next_page="lost", object_id="6"),
    ]
    inputs = make_log_and_accounts(spark, attempts, "5", "6", "7")
    pages_df = instagram.resolve_pagination(*inputs)
    assert rows_of(
        pages_df, "account_id", "page_no", "post_count", "listing_complete"
    ) == [
        *[(3, 1, 2, True), (3, 2, 0, True), (3, 3, 1, True)],
        *[(5, 1, 1, False), (5, 2, 1, False)],
        *[(6, 1, 1, False), (6, 2, None, False)],
        (7, 1, None, False),
    ]
    result = instagram.extract_posts(*inputs)
    columns = (
        "row_no",
        "post_text",
        "reactions",
        "views",
        "saves",
        "shares",
        "engagement_rate",
    )
    assert rows_of(result.rows, *columns) == [
        (1, "hi", 0.0, 4.0, 0.0, None, 1.5),
        (2, "", 0.0, None, None, None, None),
        (3, "", 2.0, 4.0, 0.0, None, 1.5),
    ]
    listing_issues = [("listing_failed", account) for account in (5, 6, 7)]
    assert rows_of(result.issues, "code", "account_id") == [
        ("insights_failed", 3),
        *listing_issues,
    ]


@pytest.mark.parametrize("short_chain", [3, 1000])
def test_follow_chains_matches_sequential_traversal(spark, short_chain):
    rng = random.Random(0)
    links, expected = [], []
    for chain_id, length in enumerate([1, 2, 7, 8, 15, 16, 17, 40]):
        last_link = rng.choice(["end", str(rng.randrange(length))])
        link_ids = [*map(str, range(length)), last_link]
        edges = {
            link_ids[i]: (link_ids[i + 1], rng.randrange(5)) for i in range(length)
        }
        links += [
            (chain_id, link, *edge)
            for link, edge in {**edges, "stray": ("0", 1)}.items()
        ]
        link, offset, visited = "0", 0, []
        while link not in visited:
            visited.append(link)
            expected.append((chain_id, link, len(visited), offset))
            link, size = edges.get(link, (link, 0))
            offset += size
    links_df = make_df(
        spark, "chain int, link string, next_link string, size int", links
    )
    assert rows_of(follow_chains(links_df, ["chain"], "0", short_chain)) == sorted(
        expected
    )


def test_fetch_retries_paginates_and_does_not_log_token(spark, tmp_path):
    wait_log, access_token = tmp_path / "waits", TOKEN
    follower_series = make_series_entry("follower_count", ("2026-03-01", 7))
    failures = [TimeoutError(), (500, f"bad token {access_token}")]

    def record_wait(seconds):
        with wait_log.open("a") as file:
            file.write(str(seconds))

    def fake_transport(url, timeout):
        parsed_url = urlsplit(url)
        query = {name: value for name, (value,) in parse_qs(parsed_url.query).items()}
        if (
            timeout != 30
            or query["access_token"] != access_token
            or parsed_url.path.startswith("/7/")
        ):
            return 400, "{}"
        if parsed_url.path == "/900/media" and "after" not in query:
            reel = {"id": "reel", "media_product_type": "REELS"}
            body = {"data": [reel], "paging": {"next": f"{url}&after=1"}}
        elif parsed_url.path == "/900/media":
            if failures and isinstance(failures[0], Exception):
                raise failures.pop(0)
            if failures:
                return failures.pop(0)
            body = {"data": [{"id": "photo"}]}
        elif parsed_url.path == "/900/insights":
            body = {"data": [] if "metric_type" in query else [follower_series]}
        else:
            body = {
                "data": [{"name": "views", "value": len(query["metric"].split(","))}]
            }
        return 200, json.dumps(body)

    accounts_df = make_df(
        spark, "social_accounts", [*ACCOUNTS, (7, 2, "Instagram", "7", TOKEN)]
    )
    log_df = GraphApi(fake_transport, "https://api.example", 1, record_wait).fetch_run(
        accounts_df, RUN_DATE
    )
    account_runs_df = instagram.get_expected_account_runs(accounts_df, log_df)

    posts = instagram.extract_posts(log_df, account_runs_df)
    assert rows_of(posts.rows, "platform_post_id", "views") == [
        ("photo", 4.0),
        ("reel", 7.0),
    ]
    assert rows_of(posts.issues, "code", "account_id") == [("listing_failed", 7)]
    assert rows_of(
        instagram.extract_metrics(log_df, account_runs_df).rows, "followers_gained"
    ) == [(7.0,)]
    assert wait_log.read_text() == "24" * 3
    assert TOKEN not in str(log_df.collect())


def test_token_bucket_enforces_rate_and_burst_limits():
    clock_times, acquire_times = [0.0], []
    bucket = TokenBucket(
        4,
        lambda: clock_times[-1],
        lambda seconds: clock_times.append(clock_times[-1] + seconds),
        burst=2,
    )
    for idle_seconds in (0, 0, 9.5, 0, 0, 0):
        clock_times.append(clock_times[-1] + idle_seconds)
        bucket.take()
        acquire_times.append(clock_times[-1])
    assert acquire_times == [0.25, 0.5, 10, 10, 10.25, 10.5]


def test_failed_task_refetches_only_its_chunk_and_tasks_share_rate_limit(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    crash_marker = tmp_path / "crashed"
    listing = json.dumps({"data": [{"id": f"post-{i}"} for i in range(60)]})

    def flaky_transport(url, timeout):
        if "/post-7/" in url and not crash_marker.exists():
            crash_marker.touch()
            time.sleep(5)
            raise KeyboardInterrupt
        with call_log.open("a") as file:
            file.write(f"{time.time()} {url}\n")
        return 200, listing if "/media" in url else "{}"

    client = GraphApi(flaky_transport, concurrency=3, rate=40, chunk=7)
    checkpoint_dir = str(tmp_path / "saved")
    accounts_df = make_df(spark, "social_accounts", ACCOUNTS)
    with pytest.raises((Py4JError, PySparkException)):
        client.fetch_run(accounts_df, RUN_DATE, checkpoint_dir)
    for _ in range(2):
        assert client.fetch_run(accounts_df, RUN_DATE, checkpoint_dir).count() == 63

    timestamps, urls = zip(
        *map(str.split, call_log.read_text().splitlines()), strict=True
    )
    assert len(set(urls)) == 63 and len(urls) - 63 <= 10
    timestamps = sorted(map(float, timestamps))
    assert all(end - start > 0.25 for start, end in zip(timestamps, timestamps[16:]))
    assert TOKEN not in read_folder_text(checkpoint_dir)


def test_builds_request_log_from_injected_transport(spark, tmp_path):
    client = GraphApi(
        lambda url, timeout: (503, url), concurrency=2, wait=lambda seconds: None
    )
    log_df = fetch_with_retries(
        spark, write_dataset(tmp_path, social_accounts=ACCOUNTS), api=client
    )
    assert (
        rows_of(log_df, "attempts", "http_status", "succeeded") == [(3, 503, False)] * 2
    )
    assert all(
        row.error_body.endswith("access_token=REDACTED") for row in log_df.collect()
    )


def test_records_cause_of_connection_failure(spark, tmp_path, warehouse):
    def refuse_connection(url, timeout):
        raise ConnectionRefusedError(url)

    client = GraphApi(refuse_connection, concurrency=2, wait=lambda seconds: None)
    dataset = write_dataset(tmp_path, social_accounts=ACCOUNTS)
    fetch_with_retries(spark, dataset, warehouse.location, client)
    causes = failure_causes(warehouse.issues.read()).collect()
    assert [row.detail.partition(":")[0] for row in causes] == [
        "ConnectionRefusedError"
    ] * 2
    assert TOKEN not in str(causes)
