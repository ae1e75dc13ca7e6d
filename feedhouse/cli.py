"""The command line: create, fill, check and publish a warehouse."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedhouse.models import Models, offline
from feedhouse.models.ollama import ollama_models
from feedhouse.plans import (
    audit,
    daily,
    database,
    migration,
    relational,
    setup,
    web_lookups,
)
from feedhouse.plans.extraction import Inputs
from feedhouse.plans.intake import gather
from feedhouse.plans.lookups import Lookups
from feedhouse.session import build_session
from feedhouse.sources.dataset import Dataset
from feedhouse.sources.graph_api import GraphApi
from feedhouse.sources.jdbc import Database
from feedhouse.storage.warehouse import Warehouse
from feedhouse.streaming import drain_and_stop
from feedhouse.streaming.exports import watch_drop_folder

MAX_DISPLAY_ROWS = 50
PASSWORD_ENV_VAR = "FEEDHOUSE_DB_PASSWORD"

Command = Callable[[argparse.Namespace, Warehouse], bool]


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.orderBy(*rows.columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_models(options: argparse.Namespace) -> Models:
    if options.stand_in_models:
        models = offline.STAND_INS
    else:
        names = (options.embedding_model, options.chat_model)
        models = ollama_models(
            options.model_server, *names, embedding_size=options.embedding_size
        )
    return replace(models, exact_context=not options.approximate_context)


def _build_database(options: argparse.Namespace, warehouse: Warehouse) -> Database:
    login = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    given = {name: value for name, value in login.items() if value}
    return Database(warehouse.spark, options.url, given)


def create(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Create the tables and load brands, accounts, labels, traffic sources and websites."""
    data = Dataset(warehouse.spark, options.data)
    setup.create_warehouse(warehouse, Lookups.of(data))
    if web := {
        name: data[name] for name in ("traffic_sources", "websites") if name in data
    }:
        web_lookups.load_web_lookups(warehouse, web)
    _show(
        "In quarantine", warehouse.quarantine.read().groupBy("source", "reason").count()
    )
    return True


def migrate(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Move the legacy metrics, posts and terms in, from the input tables or a database."""
    data = Dataset(warehouse.spark, options.data)
    if options.url:
        legacy = relational.read_legacy(_build_database(options, warehouse))
    else:
        legacy = {target: data[f"legacy_{target}"] for target in warehouse.facts}
    run_time = options.run_time or _utc_now()
    lookups = Lookups.of(data).registered_in(warehouse)
    outcome = migration.migrate(
        legacy, lookups, warehouse, run_time, _build_models(options)
    )
    totals = [
        F.sum(name).alias(name) for name in outcome.columns if name.endswith("_rows")
    ]
    _show("Legacy rows", outcome.groupBy("target").agg(*totals))
    return True


def adopt(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Fill the empty fact tables from a relational warehouse, under freshly computed keys."""
    if not all(table.read().isEmpty() for table in warehouse.facts.values()):
        print("Nothing was adopted: the warehouse already holds facts.")
        return False
    relational.adopt(_build_database(options, warehouse), warehouse)
    keys = relational.adopted_keys(warehouse).read()
    _show("Stored rows", keys.groupBy("target", "outcome").count())
    return True


def sync(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Load every pending daily run."""
    data = Dataset(warehouse.spark, options.data)
    lookups = Lookups.of(data).registered_in(warehouse)
    models = _build_models(options)
    if options.drop_folder:
        api = GraphApi() if options.fetch_instagram else None
        inputs = gather(options.drop_folder, lookups, warehouse, api, options.run_time)
    else:
        inputs = replace(Inputs.of(data), accounts=lookups.accounts)
    runs = daily.run_daily_sync(
        inputs, lookups.labels, data.stop_words(), warehouse, models, options.run_time
    )
    issues = warehouse.run_report.read().join(runs, "run_date", "left_semi")
    _show("Runs", runs)
    _show("Issues", issues.filter(col("issue_count") > 0))
    return runs.filter(~col("loaded")).isEmpty()


def watch(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Stream the metrics of a drop folder's new and changed exports into the warehouse."""
    data = Dataset(warehouse.spark, options.data)
    brands, accounts, _ = Lookups.of(data).registered_in(warehouse)
    query = watch_drop_folder(
        options.drop_folder, brands, accounts, warehouse, options.every
    )
    if options.every:
        query.awaitTermination()
    else:
        drain_and_stop(query)
    return True


def check(_: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Check row rules, unique keys and foreign keys, and write the findings table."""
    findings = audit.record_findings(warehouse)
    _show(
        "Findings by rule",
        findings.groupBy("table_name", "column_name", "rule_name").count(),
    )
    _show(f"The first findings; all are in {warehouse.path('findings')}", findings)
    return findings.isEmpty()


def compact(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Fold the changes of past loads in, leaving each table as one folder of plain Parquet."""
    for table in warehouse.facts.values():
        table.compact(options.buckets)
        print(f"{table.path}/{table.history()[-1]}")
    warehouse.compact()
    return True


def publish(options: argparse.Namespace, warehouse: Warehouse) -> bool:
    """Update a relational warehouse in its own columns, or else keep a plain copy there."""
    target = _build_database(options, warehouse)
    update = relational.publish if relational.is_declared(target) else database.publish
    update(target, warehouse, options.since)
    return True


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _utc_time(text: str) -> datetime:
    if text == "now":
        return _utc_now()
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        own.add_argument("--warehouse", required=True, help="folder of the warehouse")
        own.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
        )
        return own

    creating, migrating, adopting, syncing, watching, _, compacting, publishing = map(
        add, (create, migrate, adopt, sync, watch, check, compact, publish)
    )
    for own in (creating, migrating, syncing, watching):
        own.add_argument("--data", required=True, help="folder of the input tables")
    for own in (migrating, syncing):
        own.add_argument("--run-time", type=_utc_time, help="ISO time in UTC, or 'now'")
        models = own.add_mutually_exclusive_group(required=True)
        models.add_argument("--model-server", help="address of an Ollama server")
        models.add_argument(
            "--stand-in-models", action="store_true", help="for dry runs only"
        )
        own.add_argument("--embedding-model", default="nomic-embed-text")
        own.add_argument(
            "--embedding-size", type=int, help="lets a load start during an outage"
        )
        own.add_argument("--chat-model", default="qwen2.5:7b")
        own.add_argument(
            "--approximate-context", action="store_true", help="for huge accounts"
        )
    watching.add_argument("--drop-folder", required=True, help="the folder to watch")
    watching.add_argument(
        "--every", type=int, default=0, help="seconds between looks; else once"
    )
    compacting.add_argument("--buckets", type=int, help="files per fact table")
    syncing.add_argument(
        "--drop-folder", help="read these files, not the recorded input tables"
    )
    syncing.add_argument(
        "--fetch-instagram", action="store_true", help="needs --drop-folder"
    )
    for own in (migrating, adopting, publishing):
        own.add_argument(
            "--url", required=own is not migrating, help="JDBC address of a database"
        )
        own.add_argument(
            "--user", help=f"the password is taken from ${PASSWORD_ENV_VAR}"
        )
    publishing.add_argument(
        "--since", type=_utc_time, help="send only facts stamped since then"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a write failed or a check found something."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is sync and options.fetch_instagram and not options.drop_folder:
        parser.error("--fetch-instagram needs --drop-folder")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(dict(setting.split("=", 1) for setting in options.conf))
    warehouse = Warehouse(spark, options.warehouse)
    if options.command is not create and not warehouse.accounts.exists():
        parser.error(
            f"there is no warehouse at {warehouse.location}; run 'create' first"
        )
    return 0 if options.command(options, warehouse) else 1
