"""Engagement term queries: text cleaning, TF-IDF scoring and monthly trends."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    posexplode_outer,
    when,
)

from feedhouse.functions.dates import month_start
from feedhouse.functions.text import clean_text
from feedhouse.operators import terms
from feedhouse.operators.conform import timestamp_literal
from feedhouse.operators.partitioning import attach, repartition_small_scan
from feedhouse.operators.terms import TermModel, TermRules
from feedhouse.queries import FEED_RUN_TIME
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.warehouse import Warehouse


def fit_account_term_model(data: Dataset) -> TermModel:
    """Fit the term model on the post feed, grouped by account."""
    return TermModel(data["post_feed"], ["account_id"], TermRules(data.stop_words()))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize post text for term scoring: lowercase, no links or mentions, letters only."""
    posts = repartition_small_scan(
        Dataset(spark, data_dir)["post_feed"].select("post_id", "post_text")
    )
    return posts.select("post_id", clean_text(col("post_text")).alias("clean_text"))


def count_post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each post."""
    data = Dataset(spark, data_dir)
    word_count = when(col("term").contains(" "), 2).otherwise(1)
    return terms.count_terms(data["post_feed"], data.stop_words()).select(
        "post_id", "term", word_count.alias("word_count"), "occurrences"
    )


def eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accounts have enough posts for term scoring and why posts were excluded."""
    return terms.eligibility(
        Dataset(spark, data_dir)["post_feed"], ["account_id"], TermRules()
    )


def account_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 500 most frequent terms that appear in at least two posts."""
    return fit_account_term_model(Dataset(spark, data_dir)).vocabulary


def tfidf_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each post, fitted per account."""
    weights = fit_account_term_model(Dataset(spark, data_dir)).weights
    return weights.select("post_id", "account_id", "term", "weight")


def top_engagement_terms(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Overwrite the terms table with each account's top unigrams and bigrams by engagement."""
    table = Warehouse(spark, location).terms
    table.replace(
        terms.term_rows(
            fit_account_term_model(Dataset(spark, data_dir)).scores,
            timestamp_literal(run_time),
        )
    )
    return table.read()


def term_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three posts that contribute most to each term's engagement score."""
    return fit_account_term_model(Dataset(spark, data_dir)).top_posts(3)


def terms_by_content_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score engagement terms in stored posts by brand and content pillar, across channels."""
    data = Dataset(spark, data_dir)
    pillars = (
        data["label_options"]
        .filter(col("label_kind") == "content_pillar")
        .select(col("label_id").alias("content_pillar_id"), "label_name")
    )
    posts = (
        data["stored_posts"]
        .transform(
            attach,
            data["social_accounts"].select("account_id", "brand_id"),
            ["account_id"],
        )
        .join(pillars, "content_pillar_id", "left_semi")
        .withColumnRenamed("row_hash", "post_id")
    )
    model = TermModel(
        posts, ["brand_id", "content_pillar_id"], TermRules(data.stop_words())
    )
    return model.scores.join(pillars, "content_pillar_id").select(
        "brand_id",
        "content_pillar_id",
        "label_name",
        "term",
        "engagement_score",
        "post_count",
    )


def monthly_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's new, retained and dropped engagement terms month over month."""
    data = Dataset(spark, data_dir)
    posts = data["post_feed"].withColumn("month_start", month_start(col("posted_at")))
    model = TermModel(
        posts, ["account_id", "month_start"], TermRules(data.stop_words())
    )
    return terms.monthly_changes(model.scores)


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per account using HyperLogLog with 2% relative standard deviation.

    Shuffles only one sketch per account and partition instead of the terms themselves.
    """
    data = Dataset(spark, data_dir)
    posts = repartition_small_scan(
        data["post_feed"].select("post_id", "account_id", "post_text").dropna()
    )
    return (
        terms.with_terms(posts, data.stop_words())
        .select("account_id", posexplode_outer("terms").alias("position", "term"))
        .filter(col("term").isNotNull())
        .groupBy("account_id")
        .agg(
            count_if(col("position") == 0).alias("posts_with_terms"),
            count("*").alias("term_occurrences"),
            approx_count_distinct("term", rsd=0.02).alias("distinct_terms"),
        )
    )
