"""Migrate the legacy tables to the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.models import Models
from feedhouse.operators.conform import timestamp_literal
from feedhouse.operators.terms import term_rows
from feedhouse.operators.upsert import replace_groups
from feedhouse.plans.lookups import Lookups
from feedhouse.plans.migration import migrate
from feedhouse.queries import FEED_RUN_TIME, MIGRATION_RUN_TIME, RECORDED_ANSWERS
from feedhouse.queries.terms import fit_account_term_model
from feedhouse.session import run_concurrently
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse


def _migrate_table(
    data: Dataset,
    location: str | None,
    target: str,
    run_time: datetime,
    models: Models | None = None,
) -> Table:
    warehouse = Warehouse(data.spark, location)
    migrate(
        {target: data[f"legacy_{target}"]},
        Lookups.of(data),
        warehouse,
        run_time,
        models,
    )
    return warehouse.facts[target]


def migrate_metrics(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = MIGRATION_RUN_TIME,
) -> DataFrame:
    """Migrate legacy daily metrics with new account ids and keys; return the metrics table."""
    return _migrate_table(
        Dataset(spark, data_dir), location, "metrics", run_time
    ).read()


def migrate_posts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = MIGRATION_RUN_TIME,
    models: Models = RECORDED_ANSWERS,
) -> DataFrame:
    """Migrate and relabel legacy posts, keeping their map coordinates; return the posts table."""
    return _migrate_table(
        Dataset(spark, data_dir), location, "posts", run_time, models
    ).read()


def migrate_terms(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = MIGRATION_RUN_TIME,
) -> DataFrame:
    """Migrate legacy term scores with new account ids and keys; return the terms table."""
    return _migrate_table(Dataset(spark, data_dir), location, "terms", run_time).read()


def migrate_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = MIGRATION_RUN_TIME,
    models: Models = RECORDED_ANSWERS,
) -> DataFrame:
    """Migrate all three legacy tables and reconcile source row counts per legacy account."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    legacy_tables = {target: data[f"legacy_{target}"] for target in warehouse.facts}
    return migrate(legacy_tables, Lookups.of(data), warehouse, run_time, models)


def replace_account_terms(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = FEED_RUN_TIME,
) -> DataFrame:
    """Replace the terms of every account rescored from the feed, removing stale terms.

    If the terms table does not exist, it is first seeded by migrating the legacy terms.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)

    def seed_from_legacy() -> None:
        if not warehouse.terms.exists():
            _migrate_table(data, warehouse.location, "terms", MIGRATION_RUN_TIME)

    scores = term_rows(fit_account_term_model(data).scores, timestamp_literal(run_time))
    batch, _ = run_concurrently(
        spark, lambda: materialize(scores, "term-batch"), seed_from_legacy
    )
    replace_groups(warehouse.terms, batch, batch.select("account_id").distinct())
    return warehouse.terms.read()
