"""Streaming ingestion of Instagram API request attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when
from pyspark.sql.streaming import StreamingQuery

from feedhouse import schemas
from feedhouse.channels import api_log, instagram
from feedhouse.operators.ranking import first_rows
from feedhouse.operators.upsert import replace_groups
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse
from feedhouse.streaming import AVAILABLE_NOW_TRIGGER, Trigger, start
from feedhouse.streaming.history import with_history

ACCOUNT_DAYS = schemas.schema(
    account_id=schemas.LONG,
    metric_date=schemas.TIMESTAMP,
    run_date=schemas.DATE,
    **dict.fromkeys(instagram.ACCOUNT_METRICS.values(), schemas.DOUBLE),
    engagement_rate=schemas.DOUBLE,
)


def get_account_days_table(warehouse: Warehouse) -> Table:
    """Return the table of daily Instagram account metrics, from the latest run to report each day."""
    key_columns = ("account_id", "metric_date")
    return warehouse.table(
        "instagram_metrics", ACCOUNT_DAYS, *key_columns, sectioned_by="account_id"
    )


def keep_account_days(
    responses_df: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Update daily metrics (:func:`get_account_days_table`) as attempts arrive in any order.

    A late attempt can complete a run's response pair or supersede the selected response, so parsed
    attempts are kept as keyed state. Response bodies are dropped, which keeps tokens out of state.
    Each micro-batch reads state and recomputes metrics only for the affected accounts.
    """
    attempts_df = (
        api_log.classify_attempts(
            instagram.filter_initial_requests(
                responses_df, *instagram.ACCOUNT_ENDPOINTS
            )
        )
        .withColumn(
            "points",
            instagram.parse_account_points(when(col("succeeded"), col("body"))),
        )
        .drop("body")
    )
    connected_accounts_df = instagram.get_connected_accounts(accounts).select(
        "account_id", "object_id"
    )
    table = get_account_days_table(warehouse)

    def load_batch(history_df: DataFrame, _: int) -> None:
        affected_accounts_df = connected_accounts_df.join(
            history_df, "object_id", "left_semi"
        )
        paired_df = instagram.combine_account_responses(
            api_log.select_final_attempts(history_df).filter("succeeded")
        )
        daily_metrics_df = instagram.pivot_daily_metrics(
            paired_df.join(affected_accounts_df, "object_id")
        )
        latest_df = materialize(
            first_rows(daily_metrics_df, table.key, [desc("run_date")]), "account-days"
        )
        replace_groups(table, latest_df, affected_accounts_df.select("account_id"))

    history_stream_df = with_history(attempts_df, "object_id", "response_id")
    return start("instagram", history_stream_df, warehouse, load_batch, trigger)
