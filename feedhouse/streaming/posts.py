"""Streaming jobs for posts with standardized column names and a unique ``post_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from feedhouse import schemas
from feedhouse.operators.conform import conform_to_schema
from feedhouse.operators.labelling import parse_replies
from feedhouse.operators.terms import TermModel, TermRules, filter_scorable_posts
from feedhouse.operators.upsert import (
    deduplicate_latest,
    replace_groups,
    filter_conflict_candidates,
)
from feedhouse.plans import deliveries
from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse
from feedhouse.streaming import AVAILABLE_NOW_TRIGGER, Trigger, start
from feedhouse.streaming.history import with_history

LABEL_ERRORS = ("no_reply", "invalid_json", "bad_label")
LABEL_FAILURES = schemas.schema(
    batch_day=schemas.DATE,
    account_id=schemas.LONG,
    post_count=schemas.LONG,
    **dict.fromkeys(LABEL_ERRORS, schemas.LONG),
    failure_share=schemas.DOUBLE,
)
LABEL_COUNTS = schemas.schema(
    schemas.drop_fields(LABEL_FAILURES, "failure_share"), post_id=schemas.LONG
)
ACCOUNT_SLICES = 8


def get_live_posts_table(warehouse: Warehouse) -> Table:
    """Return the table of posts with their source ``post_id``, which is null for pre-existing rows."""
    return warehouse.table("live_posts", deliveries.NUMBERED_POSTS, "row_hash")


def get_live_terms_table(warehouse: Warehouse) -> Table:
    """Return the table of engagement terms per account, scored over all posts received so far."""
    schema = schemas.drop_fields(schemas.TERMS, "row_hash", "updated_at")
    return warehouse.table(
        "live_terms", schema, "account_id", "term", sectioned_by="account_id"
    )


def get_label_failures_table(warehouse: Warehouse) -> Table:
    """Return the table of failed model response counts per day and account."""
    return warehouse.table("label_failures", LABEL_FAILURES, "batch_day", "account_id")


def keep_posts(
    feed: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert incoming posts into the live posts table (:func:`get_live_posts_table`).

    The result matches a single batch upsert. The table stores each row's ``post_id``, so ties on
    ``updated_at`` go to the lowest ID even when the tied rows arrive in different micro-batches.
    """
    table = get_live_posts_table(warehouse)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = deliveries.validate_feed(batch_df, accounts)
        accepted_df = conform_to_schema(
            deliveries.accepted_rows(validated_df), table.schema
        )
        incoming_df = deduplicate_latest(accepted_df, table.key, ["post_id"]).alias(
            "incoming"
        )
        incoming_ts = col("incoming.updated_at")
        existing_ts = col("held.updated_at")
        existing_wins_tie = coalesce(
            col("held.post_id") <= col("incoming.post_id"), lit(True)
        )
        keep_existing_conditions = [
            col("held.row_hash") == col("incoming.row_hash"),
            (existing_ts > incoming_ts)
            | ((existing_ts == incoming_ts) & existing_wins_tie),
        ]
        existing_df = filter_conflict_candidates(table.read(), batch_df).alias("held")
        rejected_df = deliveries.rejected_rows(validated_df).dropDuplicates(["post_id"])
        run_concurrently(
            warehouse.spark,
            lambda: table.change(
                incoming_df.join(existing_df, keep_existing_conditions, "left_anti")
            ),
            lambda: deliveries.quarantine_rejected(warehouse, rejected_df),
        )

    return start("posts", feed, warehouse, load_batch, trigger)


def keep_terms(
    feed: DataFrame,
    rules: TermRules,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    slices: int = ACCOUNT_SLICES,
) -> StreamingQuery:
    """Update term scores (:func:`get_live_terms_table`) as posts arrive.

    A new post changes the weights of all posts in its account, so posts are kept as keyed state and
    each micro-batch rescores only the affected accounts. State holds the post text, which is a third
    the size of the extracted terms.
    Set ``slices`` high enough for one slice of the largest account to fit in a task.
    """

    def load_batch(history_df: DataFrame, _: int) -> None:
        scores_df = materialize(
            TermModel(history_df, ["account_id"], rules).scores, "term-scores"
        )
        replace_groups(
            get_live_terms_table(warehouse),
            scores_df,
            history_df.select("account_id").distinct(),
        )

    texts_df = feed.select("post_id", "account_id", "post_text", "engagement_rate")
    scorable_df = filter_scorable_posts(texts_df, ["account_id"])
    history_stream_df = with_history(scorable_df, "account_id", "post_id", slices)
    return start("terms", history_stream_df, warehouse, load_batch, trigger)


def monitor_labels(
    feed: DataFrame,
    accounts: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Update label failure counts (:func:`get_label_failures_table`) as posts arrive.

    Spark's state store holds every ``post_id`` seen, so replays are dropped however late they
    arrive. New posts are validated in batch mode, where a skewed account's join to its labels can be
    split, producing one partial aggregate per day and account. Totals are then recomputed for the
    affected days.
    """
    table = get_label_failures_table(warehouse)
    partial_counts_table = warehouse.table(
        "label_tallies", LABEL_COUNTS, "post_id", sectioned_by="batch_day"
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        grouped_replies = parse_replies(batch_df, accounts, labels).groupBy(*table.key)
        error_counts = [
            count_if(col("label_error") == name).alias(name) for name in LABEL_ERRORS
        ]
        # Key each partial aggregate by its lowest post ID, so a retry overwrites it.
        min_post_id = F.min("post_id").alias("post_id")
        partial_counts_table.change(
            grouped_replies.agg(
                min_post_id, count("*").alias("post_count"), *error_counts
            )
        )

        affected_groups = partial_counts_table.read_groups(
            batch_df.select(*table.key).distinct()
        ).groupBy(*table.key)
        totals_df = affected_groups.agg(
            *[F.sum(name).alias(name) for name in ("post_count", *LABEL_ERRORS)]
        )
        failure_share = sum(map(col, LABEL_ERRORS)) / col("post_count")
        table.change(totals_df.withColumn("failure_share", failure_share))

    new_posts_df = (
        feed.dropna(subset=["updated_at", "account_id"])
        .select(
            "post_id",
            "account_id",
            "label_reply",
            to_date("updated_at").alias("batch_day"),
        )
        .dropDuplicates(["post_id"])
    )
    return start("label-tallies", new_posts_df, warehouse, load_batch, trigger)
