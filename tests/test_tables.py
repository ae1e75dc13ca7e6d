"""Tests for Parquet tables and their batch write operations."""

import glob
import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from feedhouse import schemas
from feedhouse.operators.upsert import (
    DuplicateKeyError,
    append,
    insert_missing,
    replace_groups,
    upsert,
)
from feedhouse.storage import scratch
from tests.support import get_executed_plan, make_df, rows_of, settings

ROW_SCHEMA = schemas.schema(
    row_hash=schemas.STRING, value=schemas.INT, updated_at=schemas.TIMESTAMP
)
EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", ROW_SCHEMA, "row_hash")


def test_new_table_is_empty_and_create_is_idempotent(table):
    assert table.read().schema == ROW_SCHEMA and table.read().isEmpty()
    table.create()
    table.create()
    assert len(table.history()) == 1 and table.read().isEmpty()


def test_upsert_keeps_latest_row_per_key(spark, table):
    cases = {
        "new": ([], [(5, EARLY)], (5, EARLY)),
        "untouched": ([(5, EARLY)], [], (5, EARLY)),
        "later": ([(5, EARLY)], [(7, LATE)], (7, LATE)),
        "later null": ([(5, EARLY)], [(None, LATE)], (None, LATE)),
        "equal": ([(5, EARLY)], [(7, EARLY)], (5, EARLY)),
        "earlier": ([(5, LATE)], [(7, EARLY)], (5, LATE)),
        "tied in batch": ([], [(7, EARLY), (5, EARLY)], (5, EARLY)),
        "never stamped": ([(5, None)], [(7, EARLY)], (7, EARLY)),
    }
    existing_df, batch_df = (
        make_df(
            spark,
            ROW_SCHEMA,
            [(key, *row) for key, case in cases.items() for row in case[side]],
        )
        for side in (0, 1)
    )
    table.create(existing_df)
    upsert(table, batch_df, ["value"])
    assert rows_of(table.read()) == sorted(
        (key, *case[2]) for key, case in cases.items()
    )

    history = table.history()
    upsert(table, batch_df, ["value"])
    upsert(table, batch_df.limit(0))
    assert table.history() == history


def test_upsert_is_independent_of_batch_order(spark, table):
    rows = [
        (f"key {n % 30}", n, datetime(2026, 1, 1, n // 60, n % 60)) for n in range(200)
    ]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    for offset in range(5):
        upsert(table, make_df(spark, ROW_SCHEMA, shuffled_rows[offset::5]))
        if table.change_count() == 3:
            table.compact(buckets=3)
    assert rows_of(table.read()) == sorted(rows[-30:])
    assert [name.split("-")[1] for name in table.history()][2:5] == [
        "changes",
        "full",
        "changes",
    ]


def test_upsert_rejects_entire_batch_with_missing_key_or_timestamp(spark, table):
    batch_df = make_df(spark, ROW_SCHEMA, [("a", 1, EARLY), ("b", 2, None)])
    for column in ("row_hash", "updated_at"):
        with pytest.raises(ValueError, match=column):
            upsert(table, batch_df.drop(column))
    with pytest.raises(PySparkException, match="has a null"):
        upsert(table, batch_df)
    assert table.read().isEmpty()


def test_read_ignores_uncommitted_writes(spark, table, monkeypatch):
    table.create(make_df(spark, ROW_SCHEMA, [("a", 1, EARLY)]))
    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", lambda *_: None)
        table.change(make_df(spark, ROW_SCHEMA, [("a", 2, LATE)]))
    assert len(glob.glob(f"{table.path}/0*")) == 2
    table.change(make_df(spark, ROW_SCHEMA, [("b", 3, LATE)]))
    assert rows_of(table.read(), "value") == [(1,), (3,)]


def test_concurrent_write_conflict_is_detected(spark, warehouse, table, monkeypatch):
    concurrent_writer = warehouse.table("things", ROW_SCHEMA, "row_hash")
    original_write = table._write

    def write_after_concurrent_commit(*args):
        concurrent_writer.change(make_df(spark, ROW_SCHEMA, [("a", 1, EARLY)]))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        table.change(make_df(spark, ROW_SCHEMA, [("a", 2, EARLY)]))
    assert rows_of(table.read(), "value") == [(1,)]


def test_exactly_one_concurrent_commit_succeeds(table):
    for version in range(5):
        names = [f"{version:08d}-changes-0-{writer_id}" for writer_id in range(6)]
        with ThreadPoolExecutor(len(names)) as pool:
            futures = {
                name: pool.submit(table._commit, name, version) for name in names
            }
        committed = [name for name, future in futures.items() if not future.exception()]
        assert len(committed) == 1 and table.history()[version:] == committed


def test_read_merges_changes_without_shuffling_bucketed_snapshot(spark, table):
    def make_batch(num_rows, value):
        return spark.range(num_rows).selectExpr(
            "string(id) AS row_hash", f"{value} AS value"
        )

    table.create(make_batch(1000, 0))
    table.change(make_batch(30, 1))
    table.change(make_batch(10, 2))
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    with settings(spark, large_data_conf):
        plan = get_executed_plan(table.read())
        assert rows_of(table.read().groupBy("value").count()) == [
            (0, 970),
            (1, 20),
            (2, 10),
        ]
    join_to_scan_plan = re.search(r"LeftAnti(.*?)Bucketed: true", plan, re.DOTALL)[1]
    assert "Exchange" not in join_to_scan_plan


def test_unbucketed_table_accepts_changes_and_is_bucketed_by_compaction(spark, table):
    table.create(make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2)]), buckets=0)
    table.change(make_df(spark, ROW_SCHEMA, [("b", 3)]))
    assert "Bucketed: true" not in get_executed_plan(table.read())
    assert rows_of(table.read(), "row_hash", "value") == [("a", 1), ("b", 3)]
    table.compact()
    table.change(make_df(spark, ROW_SCHEMA, [("c", 4)]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Bucketed: true" in get_executed_plan(table.read())
    assert rows_of(table.read(), "row_hash", "value") == [("a", 1), ("b", 3), ("c", 4)]


def test_read_groups_prunes_unrelated_partitions(spark, warehouse):
    table = warehouse.table("things", ROW_SCHEMA, "row_hash", sectioned_by="value")
    table.create(make_df(spark, ROW_SCHEMA, [(f"old {n}", n % 40) for n in range(80)]))
    insert_missing(
        table,
        make_df(
            spark, ROW_SCHEMA, [("old 7", 7), *[(f"new {n}", n) for n in range(40)]]
        ),
    )
    group_keys_df = make_df(spark, "value int", [(7,)])
    group_df = table.read_groups(group_keys_df)
    assert rows_of(group_df, "row_hash") == [("new 7",), ("old 47",), ("old 7",)]
    assert len(group_df.inputFiles()) == 2 < len(table.read().inputFiles())
    replace_groups(table, make_df(spark, ROW_SCHEMA, [("only", 7)]), group_keys_df)
    assert rows_of(table.read_groups(group_keys_df), "row_hash") == [("only",)]
    assert table.read().count() == 118


def test_append_is_atomic(spark, table):
    table.create(make_df(spark, ROW_SCHEMA, [("a", 1)]))
    with pytest.raises(DuplicateKeyError) as exc_info:
        append(
            table, make_df(spark, ROW_SCHEMA, [("a", 2), ("b", 2), ("c", 3), ("c", 4)])
        )
    assert rows_of(exc_info.value.keys) == [("a",), ("c",)]
    append(table, make_df(spark, ROW_SCHEMA, [("d", 5)]))
    insert_missing(table, make_df(spark, ROW_SCHEMA, [("d", 6), ("e", 7), ("e", 7)]))
    assert rows_of(table.read(), "row_hash", "value") == [("a", 1), ("d", 5), ("e", 7)]


def test_replace_groups_preserves_other_groups_and_earlier_snapshots(spark, table):
    table.create(make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 1), ("c", 2), ("d", 3)]))
    snapshot_df = table.read()
    group_keys_df = make_df(spark, "value int", [(1,), (3,)])
    replace_groups(
        table, make_df(spark, ROW_SCHEMA, [("b", 1, LATE), ("e", 1)]), group_keys_df
    )
    assert rows_of(table.read()) == [("b", 1, LATE), ("c", 2, None), ("e", 1, None)]
    table.change(make_df(spark, ROW_SCHEMA, [("a", 9)]))
    assert table.read().filter(col("row_hash") == "a").count() == 1
    assert snapshot_df.count() == 4


def make_fake_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///scratch"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(make_fake_session(master, {}))
