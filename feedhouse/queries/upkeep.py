"""Warehouse setup, integrity checks and lookup table maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from feedhouse.channels.routing import filter_unregistered
from feedhouse.operators.conform import union_all
from feedhouse.operators.issues import quarantine
from feedhouse.plans import audit, lookups, setup, web_lookups
from feedhouse.plans.lookups import Lookups
from feedhouse.queries.exports import manifest_of
from feedhouse.session import run_concurrently
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.warehouse import Warehouse

LOOKUP_TABLES = ("brands", "social_accounts", "label_options")
KEYED_TABLES = (*LOOKUP_TABLES, "stored_metrics", "stored_posts", "post_feed")
INCOMING_TABLES = (*LOOKUP_TABLES, "post_feed", "legacy_posts", "legacy_terms")


def _load_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    data = Dataset(spark, data_dir)
    return {name: data[name] for name in names}


def create_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the ten warehouse tables, then load and return the valid lookup rows."""
    warehouse = Warehouse(spark, location)
    setup.create_warehouse(warehouse, Lookups.of(Dataset(spark, data_dir)))
    lookup_specs = {
        "brands": (warehouse.brands, "brand_name"),
        "accounts": (warehouse.accounts, "channel", "brand_id"),
        "formats": (warehouse.formats, "label_name"),
        "content_pillars": (warehouse.content_pillars, "label_name"),
        "strategy_pillars": (warehouse.strategy_pillars, "label_name", "brand_id"),
    }
    return union_all(
        table.read().select(
            lit(table_name).alias("table_name"),
            col(table.key[0]).alias("member_id"),
            col(name_col).alias("member_name"),
            *foreign_keys,
        )
        for table_name, (table, name_col, *foreign_keys) in lookup_specs.items()
    )


def load_web_lookups(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the brands' traffic sources and websites, and return the outcome of each input row."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    display_names = {"traffic_sources": "sources", "websites": "websites"}
    setup.load_brands(warehouse, data["brands"])
    web_lookups.load_web_lookups(
        warehouse, {name: data[name] for name in display_names}
    )
    outcomes = union_all(
        web_lookups.outcomes(warehouse, name).withColumn(
            "table_name", lit(display_name)
        )
        for name, display_name in display_names.items()
    )
    member_id = coalesce("source_id", "website_id").alias("member_id")
    value_cols = ["brand_id", *audit.UTM_TAGS, "site_url", "page_name", "property_id"]
    return outcomes.select("table_name", member_id, *value_cols, "outcome", "kept_id")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and posts labelled with another brand's strategy pillar."""
    return audit.check_foreign_keys(_load_tables(spark, data_dir, KEYED_TABLES))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the lookup tables, stored tables and incoming feed."""
    return audit.check_unique_keys(_load_tables(spark, data_dir, KEYED_TABLES))


def check_row_constraints(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count and quarantine input rows violating each not-null, non-empty or length constraint."""
    tables = _load_tables(spark, data_dir, INCOMING_TABLES)
    quarantine(Warehouse(spark, location), audit.offending_rows(tables))
    return audit.check_rows(tables)


def check_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Audit all ten warehouse tables and return one finding per row and violated constraint.

    Missing tables are first copied from the dataset without validation or a shuffle;
    they are bucketed on their first compaction.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    seed_data = [
        (warehouse.brands, data["brands"]),
        (warehouse.accounts, data["social_accounts"]),
        (warehouse.traffic_sources, data["traffic_sources"]),
        (warehouse.websites, data["websites"]),
        *[(table, data[f"stored_{name}"]) for name, table in warehouse.facts.items()],
    ]
    for kind, table in warehouse.label_tables.items():
        seed_data.append(
            (table, data["label_options"].filter(col("label_kind") == kind))
        )
    run_concurrently(
        spark, *[partial(table.create, df, buckets=0) for table, df in seed_data]
    )
    return audit.record_findings(warehouse)


def cascade_brand_delete(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    brands: DataFrame | None = None,
) -> DataFrame:
    """Cascade-delete ``brands`` from the lookup tables unless metrics or posts depend on them.

    Defaults to all brands, which prunes the unused ones. Returns each brand's deletion outcome
    and remaining row count.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    remaining_lookups, outcomes = lookups.delete_brands(
        Lookups.of(data),
        data["brands"] if brands is None else brands,
        metrics=data["stored_metrics"],
        posts=data["stored_posts"],
    )
    remaining_lookups.write(warehouse)
    remaining_by_brand = Lookups.read(warehouse).members().groupBy("brand_id")
    remaining_by_brand = remaining_by_brand.agg(count("*").alias("rows_left"))
    return outcomes.join(remaining_by_brand, "brand_id", "left").fillna(
        {"rows_left": 0}
    )


def register_new_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Register an account for each brand and channel that has exports but no account yet."""
    data = Dataset(spark, data_dir)
    table = Warehouse(spark, location).accounts
    manifest, _ = run_concurrently(
        spark,
        partial(manifest_of, data),
        partial(table.create, data["social_accounts"]),
    )
    existing_accounts = table.read()
    table.change(lookups.new_accounts(existing_accounts, filter_unregistered(manifest)))
    existing_ids = existing_accounts.select("account_id", lit(False).alias("is_new"))
    return (
        table.read().join(existing_ids, "account_id", "left").fillna({"is_new": True})
    )


def rehash_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite stored metrics and posts with recomputed hash keys; return each row's outcome."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    jobs = [
        partial(setup.rehash, warehouse, target, data[f"stored_{target}"])
        for target in ("metrics", "posts")
    ]
    return union_all(run_concurrently(spark, *jobs))
