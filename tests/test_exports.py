"""Tests for routing, parsing and validating X and LinkedIn exports. Corrupt files are synthetic."""

import json
from datetime import datetime

import pytest

from feedhouse.channels import layouts, routing
from feedhouse.channels.checks import flag_corrupt_exports
from feedhouse.plans.extraction import Extraction, Inputs
from feedhouse.queries.exports import check_export_headers
from tests.samples import (
    ACCOUNTS,
    BRANDS,
    RUN_DATE,
    make_content_sheets,
    make_export_row,
)
from tests.support import make_df, rows_of, write_dataset

FOLLOWERS_HEADER = ["Fecha", "Total de seguidores"]


def inputs(spark, files, brands=BRANDS, accounts=ACCOUNTS):
    tables = {"export_files": files, "brands": brands, "social_accounts": accounts}
    return Inputs(*[make_df(spark, name, rows) for name, rows in tables.items()])


def test_manifest_routes_files_to_brands_and_accounts(spark):
    brands = [
        *BRANDS,
        (3, "Short", "al"),
        (4, "Blank", ""),
        (5, "None"),
        (6, "Pattern", "a.*r"),
    ]
    files = [
        make_export_row("alder_overview.csv", "", hour=1),
        make_export_row("alder_overview (1).csv", "", hour=1),
        make_export_row("birch_overview.csv"),
        make_export_row("birch_birch_a.xls", [[FOLLOWERS_HEADER]], hour=2),
        make_export_row("birch_b.xls", [[FOLLOWERS_HEADER]], hour=1),
        make_export_row("birch_c.csv.xlsx", [[FOLLOWERS_HEADER[::-1]]]),
        make_export_row("birch_d.xls"),
        make_export_row("Birch_content.xls"),
        make_export_row("birch.txt"),
        make_export_row("birch_readme"),
        make_export_row(".birch.csv"),
    ]
    input_tables = inputs(spark, files, brands, [*ACCOUNTS, (9, 2, "LinkedIn")])
    manifest_df = routing.build_manifest(
        input_tables.files, input_tables.brands, input_tables.accounts
    )
    assert rows_of(manifest_df.drop("run_date")) == [
        ("Birch_content.xls", None, "LinkedIn", "content", None, False),
        ("alder_overview (1).csv", 1, "X", "overview", 1, False),
        ("alder_overview (1).csv", 3, "X", "overview", None, False),
        ("alder_overview.csv", 1, "X", "overview", 1, True),
        ("alder_overview.csv", 3, "X", "overview", None, False),
        ("birch.txt", 2, None, None, None, False),
        ("birch_b.xls", 2, "LinkedIn", "other", 4, False),
        ("birch_birch_a.xls", 2, "LinkedIn", "other", 4, True),
        ("birch_c.csv.xlsx", 2, "LinkedIn", "other", 4, True),
        ("birch_d.xls", 2, "LinkedIn", "other", 4, True),
        ("birch_overview.csv", 2, "X", "overview", None, False),
    ]


@pytest.fixture(scope="module")
def extraction(spark):
    overview_csv = (
        "Shares,Reposts,Date,Impressions,Engagements,Impressions\r\n"
        '1,2,"Mon, Jan 5, 2026",100,5,7\r\n\r\n'
        '1,2,"Mon, Feb 30, 2026",100,5\r\n'
        '9,9,"Mon, Jan 5, 2026",0,N/A\r\n'
        '"1,204", 2.9 ,"Tue, Jan 6, 2026"'
    )
    posts_csv = (
        "Post id,Date,Post text\n"
        '00123,"Mon, Jan 5, 2026"," a ""b""\r\nc\\"\n'
        '"","Mon, Jan 5, 2026"'
    )
    daily_rows = [["1/5/2026", "100", "0.29"], ["1/5/2026", "1", "1"], ["Total"], None]
    files = [
        make_export_row("alder_overview.csv", overview_csv),
        make_export_row("alder_posts.csv", posts_csv),
        make_export_row(
            "alder_content.xls",
            make_content_sheets(daily_rows, [["1/5/2026", "hola", "100", "0.29"]]),
        ),
        make_export_row(
            "alder_old.xls",
            [[[*FOLLOWERS_HEADER, "x"], ["1/5/2026", "3"], ["1/6/2026", "4"]]],
        ),
        make_export_row(
            "alder_new.xls", [[FOLLOWERS_HEADER, ["01/05/2026", "-"]]], hour=5
        ),
        make_export_row(
            "birch_content.xls",
            make_content_sheets([["1/5/2026", "9"]], [["1/5/2026", "a", "0"]]),
        ),
        make_export_row("birch_posts.csv", posts_csv),
    ]
    return Extraction(inputs(spark, files))


def test_x_columns_are_mapped_by_header(extraction):
    columns = (
        "row_no",
        "times_sent",
        "shares",
        "impressions",
        "engagement_rate",
        "bookmarks",
    )
    assert rows_of(extraction.feeds["x_metrics"].rows, *columns) == [
        (1, 1.0, 2.0, 100.0, 0.05, None),
        (3, 9.0, 9.0, 0.0, 0.0, None),
        (4, None, 2.9, None, None, None),
    ]
    assert rows_of(
        extraction.feeds["x_posts"].rows, "row_no", "platform_post_id", "post_text"
    ) == [
        (1, "00123", ' a "b"\r\nc\\'),
        (2, None, None),
    ]


def test_latest_workbook_with_column_takes_precedence_even_if_null(extraction):
    metrics_df = extraction.feeds["linkedin_metrics"].rows.filter("account_id = 2")
    assert rows_of(metrics_df, "metric_date", "impressions", "followers_gained") == [
        (datetime(2026, 1, 5), 100.0, None),
        (datetime(2026, 1, 6), None, 4.0),
    ]


def test_warehouse_rows_exclude_only_the_corrupt_account(extraction):
    assert rows_of(extraction.metrics, "account_id", "shares", "engagements") == [
        (1, 2, None),
        (1, 2, 5),
        (2, None, None),
        (2, None, 28),
    ]
    assert rows_of(extraction.posts, "account_id", "engagements") == [
        (1, None),
        (1, None),
        (2, 29),
    ]


def test_recording_issues_and_quarantined_rows_is_idempotent(extraction, warehouse):
    extraction.record(warehouse)
    extraction.record(warehouse)
    assert rows_of(warehouse.issues.read(), "code", "brand_id", "channel") == [
        ("bad_date", 1, "LinkedIn"),
        ("bad_date", 1, "LinkedIn"),
        ("bad_date", 1, "X"),
        ("corrupt_export", 2, "LinkedIn"),
        ("unknown_account", 2, "X"),
    ]
    quarantined_rows = rows_of(
        warehouse.quarantine.read(), "reason", "source", "record"
    )
    assert [row[:2] for row in quarantined_rows] == [
        ("bad_date", "linkedin_metrics"),
        ("bad_date", "linkedin_metrics"),
        ("bad_date", "x_metrics"),
        ("corrupt_export", "linkedin_metrics"),
        ("corrupt_export", "linkedin_posts"),
        ("unknown_account", "export_files"),
    ]
    assert json.loads(quarantined_rows[2][2])["date_text"] == "Mon, Feb 30, 2026"


def test_export_is_corrupt_when_over_60_percent_of_rows_have_zero_impressions(spark):
    impressions_by_account = {
        1: [0, 0, 0, 1, 1],
        2: [0, 0, 0, 0, 1],
        3: [0, 0, 0, None, None],
    }
    rows = [
        (RUN_DATE, account, value)
        for account, values in impressions_by_account.items()
        for value in values
    ]
    metrics_df = make_df(
        spark, "run_date date, account_id long, impressions double", rows
    )
    flagged_df = flag_corrupt_exports(metrics_df, metrics_df.limit(0))
    assert rows_of(flagged_df, "account_id", "corrupt") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_detects_header_drift(spark, tmp_path):
    drifted_headers = [
        name.replace("Likes", "likes") for name in layouts.X_METRICS.headers
    ]
    files = [
        make_export_row(
            "alder_overview.csv", ",".join([*drifted_headers, "", "likes"])
        ),
        make_export_row("alder_posts.csv", ",".join(layouts.X_POSTS.headers[::-1])),
        make_export_row("alder_content.xls", [[["one sheet only"]]]),
    ]
    dataset = write_dataset(
        tmp_path, export_files=files, brands=BRANDS, social_accounts=ACCOUNTS
    )
    assert rows_of(
        check_export_headers(spark, dataset), "feed", "problem", "header"
    ) == [
        *sorted(
            ("linkedin_posts", "missing", name)
            for name in layouts.LINKEDIN_POSTS.headers
        ),
        ("x_metrics", "missing", "Likes"),
        ("x_metrics", "unknown", "likes"),
    ]
    assert [len(layout.headers) for layout in layouts.LAYOUTS.values()] == [
        19,
        17,
        20,
        20,
    ]
