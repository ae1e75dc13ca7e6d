"""Ingest the daily load's inputs from the live drop folder and API."""

from datetime import datetime

from pyspark.sql.functions import col, desc

from feedhouse.channels.routing import FILE_KEY, is_eligible_file
from feedhouse.operators.ranking import first_rows
from feedhouse.plans.daily import pending_runs, unconsumed
from feedhouse.plans.extraction import Inputs
from feedhouse.plans.lookups import Lookups
from feedhouse.sources import drop_folder
from feedhouse.sources.graph_api import GraphApi
from feedhouse.storage.warehouse import Warehouse


def gather(
    folder: str,
    lookups: Lookups,
    warehouse: Warehouse,
    api: GraphApi | None = None,
    run_time: datetime | None = None,
) -> Inputs:
    """Read the folder's unconsumed files and fetch Instagram data for the latest pending run.

    The API only returns current data, so responses are logged in the warehouse without tokens.
    A rerun replays the original responses, and an interrupted fetch resumes where it stopped.
    """
    listing = drop_folder.list_files(warehouse.spark, folder).filter(
        is_eligible_file(col("file_name"))
    )
    # Deduplicate, as two subfolders may contain a file with the same name and run.
    listing = first_rows(listing, FILE_KEY, [desc("modified_at"), "path"])
    pending_dates = pending_runs(listing, warehouse, run_time)
    pending_files = unconsumed(
        listing.filter(col("run_date").isin(*pending_dates)), warehouse
    )
    files = drop_folder.read_files(pending_files)

    api_log = warehouse.api_log
    if (
        api
        and pending_dates
        and api_log.read().filter(col("run_date") == max(pending_dates)).isEmpty()
    ):
        api_log.change(
            api.fetch_run(
                lookups.accounts, max(pending_dates), warehouse.path("fetches")
            )
        )
    return Inputs(files, lookups.brands, lookups.accounts, api_log.read())
