"""Tests for term scoring."""

import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from feedhouse.operators.terms import TermModel, TermRules
from feedhouse.queries import sql, terms
from feedhouse.sources.dataset import Dataset
from tests.support import make_df, rows_of, settings

EXAMPLE_POSTS = [
    ("robot data data", 0.1),
    ("robot and data", 0.2),
    ("robot team", 0.05),
    ("team día", 0.0),
]


def model(spark, accounts, **rules):
    rows = [
        (account_id, *post) for account_id, posts in accounts.items() for post in posts
    ]
    schema = "post_id long, account_id long, post_text string, engagement_rate double"
    posts_df = make_df(
        spark, schema, [(post_id, *row) for post_id, row in enumerate(rows)]
    )
    return TermModel(posts_df, ["account_id"], TermRules(["and"], **rules))


def test_scores_match_worked_example_ignoring_unscorable_posts_and_other_accounts(
    spark,
):
    unscorable_posts = [(None, 0.5), (" \n", 0.5), ("robot", None), ("robot", math.nan)]
    accounts = {
        1: [*EXAMPLE_POSTS, *unscorable_posts, ("robot", math.inf)],
        2: [*EXAMPLE_POSTS[:2], *unscorable_posts],
        3: [(text, 0.0) for text, _ in EXAMPLE_POSTS],
        4: [(text, -1.0) for text, _ in EXAMPLE_POSTS],
        5: [("one", 0.1), ("two", 0.1), ("three", 0.1)],
        None: EXAMPLE_POSTS,
    }
    assert rows_of(
        model(spark, accounts).scores, "account_id", "term", "engagement_score"
    ) == [
        (1, "data", 1.0),
        (1, "robot", 0.7971),
        (1, "robot data", 0.7967),
        (1, "team", 0.1879),
    ]


def test_rare_terms_are_filtered_before_vocabulary_limit_and_idf_counts_empty_posts(
    spark,
):
    posts = [
        ("zz zz zz zz ábaco", 0.1),
        ("ábaco pino", 0.1),
        ("pino", 0.1),
        ("123", 0.1),
    ]
    vocabulary_df = model(spark, {1: posts}, vocabulary_size=1).vocabulary
    ((term, idf),) = rows_of(vocabulary_df, "term", "idf")
    assert term == "pino" and math.isclose(idf, math.log(5 / 3) + 1)


def test_long_text_is_not_truncated(spark):
    counts_df = model(spark, {1: [("filler " * 100_000 + "needle", 0.1)]}).counts
    assert dict(rows_of(counts_df, "term", "occurrences")) == {
        "filler": 100_000,
        "filler filler": 99_999,
        "filler needle": 1,
        "needle": 1,
    }


def test_approximate_vocabulary_sizes_are_close_to_exact_counts(spark, medium_data):
    account_by_post = dict(
        rows_of(Dataset(spark, medium_data)["post_feed"], "post_id", "account_id")
    )
    rows = [
        row
        for row in terms.count_post_terms(spark, medium_data).collect()
        if account_by_post[row.post_id]
    ]
    exact_sizes = Counter(
        account_id
        for account_id, _ in {(account_by_post[row.post_id], row.term) for row in rows}
    )
    post_counts = Counter(
        account_by_post[post_id] for post_id in {row.post_id for row in rows}
    )

    estimates = terms.vocabulary_size_approx(spark, medium_data).collect()
    assert {row.account_id: row.posts_with_terms for row in estimates} == post_counts
    assert sum(row.term_occurrences for row in estimates) == sum(
        row.occurrences for row in rows
    )
    for row in estimates:
        assert (
            abs(row.distinct_terms - exact_sizes[row.account_id])
            <= 0.05 * exact_sizes[row.account_id]
        )


def test_splitting_large_account_across_partitions_preserves_results(
    spark, monkeypatch
):
    accounts = {
        1: [*EXAMPLE_POSTS * 20, ("rare", 0.9), ("rare pair", 0.8), ("once", 0.7)],
        2: EXAMPLE_POSTS,
    }

    def collect_top_posts():
        top_posts_df = model(spark, accounts).top_posts(3)
        return rows_of(
            top_posts_df.withColumn("score_share", F.round("score_share", 9))
        )

    expected = collect_top_posts()
    monkeypatch.setattr("feedhouse.operators.terms.POSTS_PER_BLOCK", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_top_posts() == expected
        weights_df = model(spark, accounts).weights.withColumn(
            "task", spark_partition_id()
        )
        assert len(set(rows_of(weights_df.filter("account_id = 1"), "task"))) > 3
