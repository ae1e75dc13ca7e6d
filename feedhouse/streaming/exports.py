"""Streaming ingestion of export files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from feedhouse import schemas
from feedhouse.channels import routing
from feedhouse.operators.conform import timestamp_literal
from feedhouse.operators.ranking import first_rows
from feedhouse.operators.upsert import insert_missing, upsert_as_of
from feedhouse.plans import daily
from feedhouse.plans.extraction import EXPORTED_METRIC_FEEDS, Extraction, Inputs
from feedhouse.session import run_concurrently
from feedhouse.sources import drop_folder
from feedhouse.sources.folder_stream import stream_changed_files
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse
from feedhouse.streaming import AVAILABLE_NOW_TRIGGER, Trigger, start

UPLOADS = schemas.schema(
    drop_folder.LISTING,
    batch_no=schemas.LONG,
    upload_no=schemas.INT,
    stamp=schemas.TIMESTAMP,
)


def get_arrivals_table(warehouse: Warehouse) -> Table:
    """Return the ledger of received files, including those not yet loaded."""
    return warehouse.table("arrivals", schemas.FILE_LEDGER, *routing.FILE_KEY)


def keep_ledger(
    files: DataFrame,
    brands: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Record each incoming file once in the arrivals table (:func:`get_arrivals_table`)."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        ledger_df = routing.build_ledger_rows(
            batch_df.dropDuplicates(routing.FILE_KEY), brands
        )
        insert_missing(get_arrivals_table(warehouse), ledger_df)

    return start("arrivals", files, warehouse, load_batch, trigger)


def keep_metrics(
    files: DataFrame,
    brands: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert incoming X and LinkedIn metrics, timestamped by run date rather than processing time.

    Runs may arrive in any order, but all files of a run must arrive in the same batch: they are
    compared to decide which upload to use and whether an export is corrupt.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        inputs = Inputs(
            materialize(batch_df.dropDuplicates(routing.FILE_KEY), "files"),
            brands,
            accounts,
        )
        daily.load_metrics(Extraction(inputs, EXPORTED_METRIC_FEEDS), warehouse)

    return start("metrics", files, warehouse, load_batch, trigger)


def get_uploads_table(warehouse: Warehouse) -> Table:
    """Return the ledger of file change events, each with its upload's number and timestamp."""
    return warehouse.table("uploads", UPLOADS, "batch_no", "path")


def watch_drop_folder(
    folder: str,
    brands: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    poll_seconds: int = 0,
) -> StreamingQuery:
    """Continuously load X and LinkedIn metrics from new and modified files in ``folder``.

    The folder is polled every ``poll_seconds``, and the changes found by one poll form one upload.
    An upload's timestamp is its latest file modification time, but always later than the previous
    upload's, so a corrected file takes precedence even if it is dated earlier. The timestamp is
    derived from the ledger, so it is stable across retries.
    """
    ledger = get_uploads_table(warehouse)
    spark = warehouse.spark

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (max_modified_at := batch_df.agg(F.max("modified_at")).first()[0]) is None:
            return
        previous_uploads_df = ledger.read().filter(col("batch_no") < batch_id)
        last_upload_no, last_upload_ts = previous_uploads_df.agg(
            F.max("upload_no"), F.max("stamp")
        ).first()
        upload_ts = max(
            max_modified_at, (last_upload_ts or datetime.min) + daily.CORRECTION_STEP
        )

        files_df = first_rows(batch_df, routing.FILE_KEY, [desc("modified_at"), "path"])
        inputs = Inputs(drop_folder.read_files(files_df), brands, accounts)
        extraction = Extraction(inputs, EXPORTED_METRIC_FEEDS)
        latest_df = first_rows(extraction.metrics, ["row_hash"], [desc("run_date")])
        run_concurrently(
            spark,
            lambda: upsert_as_of(warehouse.metrics, latest_df, upload_ts),
            lambda: extraction.record(warehouse),
        )
        sequence_columns = {
            "batch_no": lit(batch_id),
            "upload_no": lit((last_upload_no or 0) + 1),
        }
        ledger.change(
            batch_df.withColumns(
                {**sequence_columns, "stamp": timestamp_literal(upload_ts)}
            )
        )

    changed_files_df = stream_changed_files(
        spark, folder, warehouse.path("checkpoints/upload-listings")
    )
    eligible_files_df = changed_files_df.filter(
        routing.is_eligible_file(col("file_name"))
    )
    return start(
        "uploads",
        eligible_files_df,
        warehouse,
        load_batch,
        {"processingTime": f"{poll_seconds} seconds"},
    )
