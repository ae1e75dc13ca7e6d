"""The warehouse: seven lookup tables, three fact tables and the load audit tables."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedhouse import schemas
from feedhouse.storage.answers import ModelOutputCache
from feedhouse.storage.scratch import new_scratch_path
from feedhouse.storage.table import Table


class Warehouse:
    """The tables stored under ``location``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            location.rstrip("/") if location else new_scratch_path(spark, "warehouse")
        )
        self._opened: dict[str, Table] = {}

        self.brands = self.table("brands", schemas.BRANDS, "brand_id")
        self.accounts = self.table("accounts", schemas.ACCOUNTS, "account_id")
        self.formats = self.table("formats", schemas.SHARED_LABELS, "label_id")
        self.content_pillars = self.table(
            "content_pillars", schemas.SHARED_LABELS, "label_id"
        )
        self.strategy_pillars = self.table(
            "strategy_pillars", schemas.STRATEGY_PILLARS, "label_id"
        )
        self.traffic_sources = self.table(
            "traffic_sources", schemas.TRAFFIC_SOURCES, "source_id"
        )
        self.websites = self.table("websites", schemas.WEBSITES, "website_id")

        self.metrics = self.table("metrics", schemas.METRICS, "row_hash")
        self.posts = self.table("posts", schemas.POSTS, "row_hash")
        self.terms = self.table("terms", schemas.TERMS, "row_hash")

        self.issues = self.table("issues", schemas.ISSUES, "issue_id")
        self.quarantine = self.table("quarantine", schemas.QUARANTINE, "record_id")
        self.runs = self.table("runs", schemas.RUNS, "run_date")
        self.run_report = self.table(
            "run_report", schemas.RUN_REPORT, "run_date", "code"
        )
        self.api_log = self.table("api_log", schemas.API_RESPONSES, "response_id")
        self.manifest = self.table("manifest", schemas.MANIFEST, "route_id")
        self.file_ledger = self.table(
            "file_ledger", schemas.FILE_LEDGER, "run_date", "file_name"
        )
        # Status and issues of loads that were superseded by a correction of the same run.
        self.earlier_loads = self.table("earlier_loads", schemas.RUNS, "stamp")
        earlier_issues_schema = schemas.schema(schemas.ISSUES, stamp=schemas.TIMESTAMP)
        self.earlier_issues = self.table(
            "earlier_issues", earlier_issues_schema, "stamp", "issue_id"
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.location}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        *key_columns: str,
        sectioned_by: str | None = None,
    ) -> Table:
        """Open the table ``name``, which reads as empty until its first write."""
        self._opened[name] = Table(
            self.spark, self.path(name), schema, key_columns, sectioned_by
        )
        return self._opened[name]

    def answers(self, run_id: object) -> ModelOutputCache:
        """Return the model output cache for use by the given run."""
        return ModelOutputCache(self.path("answers"), str(run_id))

    def compact(self, min_changes: int = 1) -> None:
        """Compact each opened table that has at least ``min_changes`` change sets.

        Loads do not run compaction themselves.
        """
        for table in self._opened.values():
            if table.change_count() >= min_changes:
                table.compact()

    @property
    def lookups(self) -> dict[str, Table]:
        """The lookup tables by name."""
        return {
            "brands": self.brands,
            "accounts": self.accounts,
            **{f"{kind}s": table for kind, table in self.label_tables.items()},
            "traffic_sources": self.traffic_sources,
            "websites": self.websites,
        }

    @property
    def facts(self) -> dict[str, Table]:
        """The fact tables by name."""
        return {"metrics": self.metrics, "posts": self.posts, "terms": self.terms}

    @property
    def label_tables(self) -> dict[str, Table]:
        """The three label tables by label kind."""
        tables = (self.formats, self.content_pillars, self.strategy_pillars)
        return dict(zip(schemas.LABEL_KINDS, tables, strict=True))
