"""Streaming tests for restarts, replays and out-of-order data. Responses and the token are fake."""

import os
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feedhouse import schemas
from feedhouse.functions.keys import post_key
from feedhouse.operators.terms import TermRules
from feedhouse.storage.table import Table
from feedhouse.streaming import (
    AVAILABLE_NOW_TRIGGER,
    drain_and_stop,
    exports,
    instagram,
    posts,
    read_parquet_stream,
    start,
)
from feedhouse.streaming.history import with_history
from tests import samples
from tests.samples import (
    NEXT_RUN_DATE,
    RUN_DATE,
    TOKEN,
    make_api_response,
    make_export_row,
    make_series_entry,
)
from tests.support import make_df, rows_of, settings, read_folder_text

EARLY = datetime(2020, 1, 1)
LATE = datetime(2026, 1, 2)


@pytest.fixture(scope="module")
def accounts(spark):
    return make_df(spark, "social_accounts", samples.ACCOUNTS)


@pytest.fixture(scope="module")
def brands(spark):
    return make_df(spark, "brands", samples.BRANDS)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that appends input rows and restarts the job to process all available data."""
    input_dir = str(tmp_path / "inbox")

    def append_and_run(job, table_name, rows):
        make_df(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        stream_df = read_parquet_stream(
            spark, input_dir, schemas.INPUT_TABLES[table_name]
        )
        job(stream_df, warehouse=warehouse).awaitTermination()

    return append_and_run


def make_post(post_id, text="a", updated_at=LATE, account_id=1, **extra_fields):
    key_fields = {"post_id": post_id, "account_id": account_id}
    return {**key_fields, "post_text": text, "updated_at": updated_at, **extra_fields}


def test_files_are_reprocessed_after_arrivals_commit_fails(
    deliver, brands, warehouse, monkeypatch
):
    def fail_commit(*_):
        raise OSError("No space left.")

    job = partial(exports.keep_ledger, brands=brands)
    first_batch = [
        make_export_row("alder_birch.csv", "é"),
        make_export_row(".hidden.csv", ""),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", fail_commit)
        deliver(job, "export_files", first_batch)
    assert exports.get_arrivals_table(warehouse).read().isEmpty()

    deliver(
        job, "export_files", [make_export_row("other.xls", [[["a"], None], None, [[]]])]
    )
    deliver(job, "export_files", first_batch * 2)
    arrivals_df = exports.get_arrivals_table(warehouse).read()
    assert rows_of(
        arrivals_df, "file_name", "brand_count", "text_bytes", "sheet_rows"
    ) == [
        ("alder_birch.csv", 2, 2, 0),
        ("other.xls", 0, 0, 3),
    ]


def test_drop_folder_stream_ingests_modified_files_across_restarts(
    spark, tmp_path, brands, accounts, warehouse, monkeypatch
):
    run_dir = tmp_path / "drop" / str(RUN_DATE)
    run_dir.mkdir(parents=True)

    def ingest_file(name, content, mtime):
        (run_dir / name).write_bytes(content)
        os.utime(run_dir / name, (0, mtime))
        drain_and_stop(
            exports.watch_drop_folder(str(run_dir.parent), brands, accounts, warehouse)
        )
        return rows_of(warehouse.metrics.read(), "impressions")

    def make_overview_csv(impressions):
        return f'Date,Impressions\n"Mon, Jan 5, 2026",{impressions}'.encode()

    def fail_uploads_commit(self, *args):
        if self.path == exports.get_uploads_table(warehouse).path:
            raise OSError("No space left.")
        original_commit(self, *args)

    for name in ("_b 08:30.csv", ".hidden.csv", "alder_broken.xls"):
        (run_dir / name).touch()
    sheets = samples.make_content_sheets([["1/5/2026", "4"]])
    (run_dir / "alder_content.xlsx").write_bytes(samples.make_xlsx(sheets))
    assert ingest_file("alder_overview.csv", make_overview_csv(10), 5000) == [
        (4,),
        (10,),
    ]
    assert ingest_file("alder_overview.csv", make_overview_csv(999), 5000) == [
        (4,),
        (999,),
    ]

    original_commit = Table._commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", fail_uploads_commit)
        ingest_file("alder_overview.csv", make_overview_csv(777), 4000)
    for _ in range(2):
        assert ingest_file("alder_overview.csv", make_overview_csv(777), 4000) == [
            (4,),
            (777,),
        ]
    assert len(warehouse.metrics.history()) == 3
    assert rows_of(
        exports.get_uploads_table(warehouse).read(), "file_name", "upload_no"
    ) == [
        *[
            (name, 1)
            for name in ("_b 08:30.csv", "alder_broken.xls", "alder_content.xlsx")
        ],
        *[("alder_overview.csv", upload_no) for upload_no in (1, 2, 3)],
    ]
    assert rows_of(warehouse.quarantine.read(), "reason") == [("unreadable_file",)]


def test_with_history_emits_full_history_only_for_groups_in_batch(deliver):
    batches = []

    def start_query(stream_df, warehouse):
        df = stream_df.select("account_id", "post_id", "updated_at", "engagement_rate")
        history_df = with_history(df, "account_id", "post_id", slices=3)
        return start(
            "seen",
            history_df,
            warehouse,
            lambda batch, _: batches.append(batch),
            AVAILABLE_NOW_TRIGGER,
        )

    first_batch = [
        make_post(post_id, account_id=post_id % 20, engagement_rate=1 / 3)
        for post_id in range(200)
    ]
    deliver(start_query, "post_feed", first_batch)
    deliver(
        start_query,
        "post_feed",
        [first_batch[3], make_post(-15, account_id=5, engagement_rate=1 / 3)],
    )
    expected_ids = [*range(3, 200, 20), *range(-15, 200, 20)]
    assert rows_of(batches[-1]) == [
        (post_id % 20, post_id, LATE, 1 / 3) for post_id in expected_ids
    ]


def test_with_history_bounds_state_keys_and_emits_only_affected_accounts(deliver):
    batches, queries = [], []

    def start_query(stream_df, warehouse):
        df = stream_df.select("account_id", "post_id")
        history_df = with_history(df, "account_id", "post_id", slices=3, buckets=2)
        query = start(
            "seen",
            history_df,
            warehouse,
            lambda batch, _: batches.append(batch),
            AVAILABLE_NOW_TRIGGER,
        )
        queries.append(query)
        return query

    deliver(
        start_query,
        "post_feed",
        [make_post(post_id, account_id=post_id % 100) for post_id in range(400)],
    )
    deliver(
        start_query,
        "post_feed",
        [make_post(7, account_id=7), make_post(407, account_id=7)],
    )
    assert rows_of(batches[-1]) == [(7, post_id) for post_id in range(7, 500, 100)]
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 6


def test_late_run_inserts_missing_days_without_overwriting_newer_metrics(
    deliver, brands, accounts, warehouse
):
    job = partial(exports.keep_metrics, brands=brands, accounts=accounts)
    header = "Date,Impressions\n"
    monday = '"Mon, Jan 5, 2026",'
    newer_export = make_export_row(
        "alder_overview.csv", f"{header}{monday}20\nTotal,20", NEXT_RUN_DATE
    )
    older_export = make_export_row(
        "alder_overview.csv", f'{header}{monday}10\n"Sun, Jan 4, 2026",9'
    )
    deliver(job, "export_files", [newer_export])
    deliver(job, "export_files", [older_export, newer_export, newer_export])
    assert rows_of(warehouse.metrics.read(), "impressions") == [(9,), (20,)]
    assert rows_of(warehouse.quarantine.read(), "reason", "copies") == [("bad_date", 1)]


def test_timestamp_ties_across_batches_prefer_existing_row_then_lowest_post_id(
    spark, deliver, accounts, warehouse
):
    existing_df = make_df(
        spark,
        "post_feed",
        [make_post(0, "stored", views=1.0), make_post(0, "unstamped", None)],
    )
    keyed_df = existing_df.withColumn("row_hash", post_key()).drop("post_id")
    posts.get_live_posts_table(warehouse).create(keyed_df)

    job = partial(posts.keep_posts, accounts=accounts)
    invalid_posts = [make_post(20, updated_at=None), make_post(21, account_id=77)]
    deliver(
        job,
        "post_feed",
        [
            make_post(9, "tied", views=9.0),
            make_post(1, "stored", views=2.0),
            *invalid_posts,
        ],
    )
    second_batch = [
        make_post(5, "tied", views=5.9),
        make_post(2, "tied", EARLY),
        make_post(3, "unstamped", EARLY),
    ]
    deliver(job, "post_feed", [*second_batch, *invalid_posts, *invalid_posts])
    assert rows_of(
        posts.get_live_posts_table(warehouse).read(), "post_text", "views", "updated_at"
    ) == [
        ("stored", 1, LATE),
        ("tied", 5, LATE),
        ("unstamped", None, EARLY),
    ]
    quarantined_rows = rows_of(warehouse.quarantine.read(), "reason", "copies")
    assert quarantined_rows == [("no_stamp", 1), ("unknown_account", 1)]


def test_live_terms_require_three_posts_and_are_removed_when_outscored(
    deliver, warehouse
):
    def ingest_and_get_scores(*post_specs):
        rows = [
            make_post(post_id, text, None, engagement_rate=rate)
            for post_id, text, rate in post_specs
        ]
        deliver(partial(posts.keep_terms, rules=TermRules()), "post_feed", rows)
        return rows_of(
            posts.get_live_terms_table(warehouse).read(), "term", "engagement_score"
        )

    assert (
        ingest_and_get_scores((1, "oak", 0.1), (2, "oak", 0.1), (2, "oak", 0.1)) == []
    )
    assert ingest_and_get_scores((2, "oak", 0.1), (3, "elm", 9.0)) == [("oak", 1.0)]
    assert ingest_and_get_scores((4, "elm", 9.0)) == [("elm", 1.0)]
    assert ingest_and_get_scores((5, "oak elm", -99.0)) == []


def test_label_failure_counts_include_late_posts_and_ignore_replays(
    spark, deliver, accounts, warehouse
):
    labels_df = make_df(spark, "label_options", samples.LABELS)
    job = partial(posts.monitor_labels, accounts=accounts, labels=labels_df)
    valid_reply = '{"format_id": 1, "content_pillar_id": 1, "strategy_pillar_id": 1}'
    first_batch = [
        make_post(1, label_reply=valid_reply),
        make_post(2),
        make_post(3, updated_at=None),
    ]
    deliver(job, "post_feed", first_batch)
    second_batch = [
        make_post(4, label_reply="{}"),
        make_post(5, label_reply="?"),
        make_post(6, updated_at=EARLY),
    ]
    deliver(job, "post_feed", [*first_batch, *second_batch])
    assert rows_of(posts.get_label_failures_table(warehouse).read()) == [
        (EARLY.date(), 1, 1, 1, 0, 0, 1.0),
        (LATE.date(), 1, 4, 1, 1, 1, 0.75),
    ]


def test_label_failures_are_counted_once_after_partial_write_with_broadcast_disabled(
    spark, deliver, accounts, warehouse, monkeypatch
):
    failures_table = posts.get_label_failures_table(warehouse)
    original_commit = Table._commit

    def fail_target_commit(self, *args):
        if self.path == failures_table.path:
            raise OSError("No space left.")
        original_commit(self, *args)

    labels_df = make_df(spark, "label_options", samples.LABELS)
    job = partial(posts.monitor_labels, accounts=accounts, labels=labels_df)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", fail_target_commit)
        deliver(job, "post_feed", [make_post(2), make_post(3, label_reply="?")])
    valid_reply = '{"format_id": 1, "content_pillar_id": 1, "strategy_pillar_id": 1}'
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deliver(
            job,
            "post_feed",
            [make_post(1, label_reply=valid_reply), make_post(2), make_post(4)],
        )
    assert rows_of(failures_table.read()) == [(LATE.date(), 1, 4, 2, 1, 0, 0.75)]


def test_instagram_responses_are_paired_and_late_attempt_can_invalidate_run(
    deliver, accounts, warehouse
):
    def ingest_and_get_metrics(*responses):
        deliver(
            partial(instagram.keep_account_days, accounts=accounts),
            "api_responses",
            responses,
        )
        account_days_df = instagram.get_account_days_table(warehouse).read()
        return rows_of(account_days_df, "run_date", "followers_gained", "impressions")

    def make_series_response(metric, run_date):
        body = {
            "data": [make_series_entry(metric, ("2026-03-01", 7))],
            "next": f"?access_token={TOKEN}",
        }
        return make_api_response("account_series", body, run=run_date)

    late_failure = make_api_response(
        "account_totals", f"access_token={TOKEN}", status=500, run=NEXT_RUN_DATE
    )
    pair = (
        make_series_response("views", RUN_DATE),
        make_api_response("account_totals", {}),
    )
    assert ingest_and_get_metrics(
        *pair, make_series_response("follower_count", NEXT_RUN_DATE)
    ) == [(RUN_DATE, None, 7.0)]
    assert ingest_and_get_metrics(
        *pair, make_api_response("account_totals", {}, run=NEXT_RUN_DATE)
    ) == [(NEXT_RUN_DATE, 7.0, None)]
    assert ingest_and_get_metrics(late_failure) == [(RUN_DATE, None, 7.0)]
    assert TOKEN not in read_folder_text(warehouse.location)
