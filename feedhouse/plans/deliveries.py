"""Load post feeds that use the common column names and may have duplicate, updated or late rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedhouse import schemas
from feedhouse.functions.keys import post_key
from feedhouse.operators.conform import conform_to_schema
from feedhouse.operators.issues import as_quarantine_records, quarantine
from feedhouse.operators.partitioning import attach
from feedhouse.operators.upsert import upsert
from feedhouse.session import run_concurrently
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse

NUMBERED_POSTS = schemas.schema(schemas.BASE_POSTS, post_id=schemas.LONG)


def validate_feed(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``row_hash`` to ``feed``, and a ``rejection`` reason for rows that cannot be loaded."""
    registered = accounts.select("account_id", lit(True).alias("registered"))
    rejection = when(col("registered").isNull(), "unknown_account").when(
        col("updated_at").isNull(), "no_stamp"
    )
    return attach(feed, registered, ["account_id"], "left").select(
        *feed.columns, post_key().alias("row_hash"), rejection.alias("rejection")
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_feed`."""
    return validated.filter(col("rejection").isNull()).drop("rejection")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`validate_feed`."""
    return validated.dropna(subset="rejection")


def quarantine_rejected(warehouse: Warehouse, validated: DataFrame) -> None:
    """Write the rejected rows to the quarantine table."""
    quarantine(
        warehouse,
        as_quarantine_records(rejected_rows(validated), "post_feed", col("rejection")),
    )


def merge_delivery(
    warehouse: Warehouse, table: Table, feed: DataFrame, accounts: DataFrame
) -> None:
    """Upsert ``feed`` into ``table``, keeping the first row to arrive when timestamps tie."""
    validated = validate_feed(feed, accounts)
    run_concurrently(
        warehouse.spark,
        lambda: upsert(
            table,
            conform_to_schema(accepted_rows(validated), NUMBERED_POSTS),
            ["post_id"],
        ),
        lambda: quarantine_rejected(warehouse, validated),
    )
