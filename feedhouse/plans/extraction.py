"""Extraction stage of a load: parse export files and API responses into validated, keyed rows.

All brands and all runs of the input go through the same few Spark jobs.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, lit

from feedhouse import schemas
from feedhouse.channels import (
    ACCOUNT_RUN_KEY,
    LINKEDIN,
    ExtractResult,
    checks,
    instagram,
    routing,
)
from feedhouse.channels.exports import extract_export
from feedhouse.channels.layouts import LAYOUTS
from feedhouse.functions.keys import metric_key, post_key, row_hash
from feedhouse.operators.conform import conform_to_schema, run_midnight, union_all
from feedhouse.operators.issues import (
    as_issues,
    as_quarantine_records,
    quarantine,
    record_issues,
)
from feedhouse.operators.partitioning import attach
from feedhouse.operators.ranking import first_rows
from feedhouse.operators.upsert import replace_groups
from feedhouse.session import run_concurrently
from feedhouse.sources.dataset import Dataset
from feedhouse.sources.drop_folder import get_read_issues
from feedhouse.storage.scratch import materialize
from feedhouse.storage.warehouse import Warehouse

API_FEEDS = {
    "instagram_metrics": instagram.extract_metrics,
    "instagram_posts": instagram.extract_posts,
}
# Either LinkedIn feed can invalidate the other, so loading one requires reading both.
LINKEDIN_FEEDS = ("linkedin_metrics", "linkedin_posts")
EXPORTED_METRIC_FEEDS = ("x_metrics", *LINKEDIN_FEEDS)
METRIC_FEEDS = (*EXPORTED_METRIC_FEEDS, "instagram_metrics")
POST_FEEDS = ("x_posts", *LINKEDIN_FEEDS, "instagram_posts")
ALL_FEEDS = (*LAYOUTS, *API_FEEDS)

RUN_ROW = schemas.schema(run_date=schemas.DATE, row_no=schemas.INT)
RUN_METRICS = schemas.schema(RUN_ROW, schemas.METRICS)
RUN_POSTS = schemas.schema(
    RUN_ROW, schemas.drop_fields(schemas.BASE_POSTS, "updated_at")
)


@dataclass(frozen=True)
class Inputs:
    """Input DataFrames for a load. The run dates in ``files`` define the set of runs."""

    files: DataFrame
    brands: DataFrame
    accounts: DataFrame
    responses: DataFrame | None = None

    @classmethod
    def of(cls, dataset: Dataset) -> "Inputs":
        """Build inputs from a dataset's recorded exports and API responses."""
        tables = ("export_files", "brands", "social_accounts", "api_responses")
        return cls(*[dataset[name] for name in tables])


class Extraction:
    """Parse the selected ``feeds`` once, concurrently, and expose the derived DataFrames.

    ``manifest`` records how each file was routed and ``feeds`` holds each feed's extract result.
    If both LinkedIn feeds were read, ``verdicts`` flags the corrupt exports.
    """

    def __init__(self, inputs: Inputs, feeds: Collection[str] = ALL_FEEDS):
        self.inputs = inputs
        self.spark = inputs.files.sparkSession
        self.runs = inputs.files.select("run_date").distinct()
        api_feeds = [
            feed for feed in feeds if feed in API_FEEDS and inputs.responses is not None
        ]
        (self.manifest, self.feeds, self.verdicts), *extracts = run_concurrently(
            self.spark,
            partial(self._read_exports, [feed for feed in feeds if feed in LAYOUTS]),
            *[partial(self._read_replies, feed) for feed in api_feeds],
        )
        self.feeds.update(zip(api_feeds, extracts, strict=True))

    def _read_exports(
        self, feeds: list[str]
    ) -> tuple[DataFrame, dict[str, ExtractResult], DataFrame | None]:
        files = self.inputs.files
        manifest = routing.build_manifest(
            files, self.inputs.brands, self.inputs.accounts
        )
        jobs = [
            partial(extract_export, files, manifest, LAYOUTS[feed]) for feed in feeds
        ]
        extracts = dict(zip(feeds, run_concurrently(self.spark, *jobs), strict=True))
        if not extracts.keys() >= set(LINKEDIN_FEEDS):
            return manifest, extracts, None
        corruption_flags = checks.flag_corrupt_exports(
            *[extracts[feed].rows for feed in LINKEDIN_FEEDS]
        )
        return manifest, extracts, materialize(corruption_flags, "verdicts")

    def _read_replies(self, feed: str) -> ExtractResult:
        expected = instagram.get_expected_account_runs(self.inputs.accounts, self.runs)
        return API_FEEDS[feed](self.inputs.responses, expected)

    @property
    def _discarded(self) -> DataFrame:
        return self.verdicts.filter("discarded").select(*ACCOUNT_RUN_KEY)

    def _usable(self, feed_suffix: str) -> DataFrame:
        feeds = [
            extract.rows
            for feed, extract in self.feeds.items()
            if feed.endswith(feed_suffix)
        ]
        return attach(union_all(feeds), self._discarded, ACCOUNT_RUN_KEY, "left_anti")

    @cached_property
    def metrics(self) -> DataFrame:
        """Warehouse metrics rows with their ``run_date``: one per run, account and day."""
        keyed = self._usable("metrics").withColumns(
            {"row_hash": metric_key(), "updated_at": run_midnight()}
        )
        deduplicated = first_rows(
            conform_to_schema(keyed, RUN_METRICS), ["run_date", "row_hash"], ["row_no"]
        )
        return deduplicated.drop("row_no")

    @cached_property
    def posts(self) -> DataFrame:
        """Keyed posts from all channels, including duplicates, ready for enrichment."""
        return conform_to_schema(
            self._usable("posts").withColumn("row_hash", post_key()), RUN_POSTS
        )

    @cached_property
    def linkedin_status(self) -> DataFrame:
        """The delivery status of the LinkedIn feeds for each run and brand."""
        brands = self.inputs.brands
        accounts = self.inputs.accounts
        return checks.linkedin_status(self.verdicts, brands, accounts, self.runs)

    def issues(self) -> DataFrame:
        """Return all routing, read, extraction and validation issues for the feeds that were read."""
        issue_dfs = [routing.get_routing_issues(self.manifest)]
        if "read_error" in self.inputs.files.columns:
            issue_dfs.append(get_read_issues(self.inputs.files))
        issue_dfs += [extract.issues for extract in self.feeds.values()]
        if self.verdicts is not None:
            corrupt = self.verdicts.filter("corrupt").groupBy(*ACCOUNT_RUN_KEY)
            corrupt = corrupt.agg(array_sort(collect_list("feed")).alias("feeds"))
            missing = self.linkedin_status.filter(
                col("linkedin_status").startswith("no_")
            )
            missing = missing.withColumn("channel", lit(LINKEDIN))
            issue_dfs.append(as_issues(corrupt, "check", "corrupt_export", "feeds"))
            issue_dfs.append(
                as_issues(missing, "check", "missing_feed", "linkedin_status")
            )
        return union_all(issue_dfs)

    def held(self) -> DataFrame:
        """Return quarantine records: unreadable files, unknown accounts, bad dates, discarded feeds."""
        quarantine_dfs = [
            as_quarantine_records(
                routing.filter_unregistered(self.manifest),
                "export_files",
                "unknown_account",
            )
        ]
        if "read_error" in self.inputs.files.columns:
            errors = self.inputs.files.select(
                *routing.FILE_KEY, "path", "modified_at", "read_error"
            )
            quarantine_dfs.append(
                as_quarantine_records(
                    errors.dropna(), "export_files", "unreadable_file"
                )
            )
        quarantine_dfs += [
            extract.held for extract in self.feeds.values() if extract.held is not None
        ]
        if self.verdicts is not None:
            for feed in LINKEDIN_FEEDS:
                rows = self.feeds[feed].rows.join(
                    self._discarded, ACCOUNT_RUN_KEY, "left_semi"
                )
                quarantine_dfs.append(
                    as_quarantine_records(rows, feed, "corrupt_export")
                )
        return union_all(quarantine_dfs)

    def record(self, warehouse: Warehouse, *extra_issues: DataFrame) -> None:
        """Write the issues and quarantine records to the warehouse."""
        run_concurrently(
            self.spark,
            partial(
                record_issues,
                warehouse,
                self.inputs.accounts,
                self.issues(),
                *extra_issues,
            ),
            partial(quarantine, warehouse, self.held()),
        )


def record_manifest(warehouse: Warehouse, manifest: DataFrame) -> None:
    """Overwrite the warehouse's file routing records for the runs in ``manifest``."""
    route_id = row_hash(col("run_date"), col("brand_id"), col("file_name"))
    runs = manifest.select("run_date").distinct()
    replace_groups(warehouse.manifest, manifest.withColumn("route_id", route_id), runs)
