"""Tests for query plan properties that affect scalability on a cluster."""

import os
import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id, timestamp_seconds
from pyspark.sql.types import StructType

from feedhouse.channels.routing import match_brands
from feedhouse.operators.partitioning import (
    attach,
    cogroup,
    look_up,
    map_blocks,
    spread,
)
from feedhouse.operators.ranking import first_rows, number_rows
from feedhouse.operators.upsert import deduplicate_latest, select_rows_to_upsert
from feedhouse.queries import terms
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.scratch import materialize
from tests.support import (
    get_executed_plan,
    make_df,
    rows_of,
    measure_scratch_bytes,
    settings,
)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key"
    )


def test_attach_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark, skewed):
    agg_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(attach(skewed, agg_df, ["key"]))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(attach(skewed, agg_df, ["key"]))


def test_lookup_keeps_hot_key_rows_distributed_across_partitions(spark, skewed):
    agg_df = (
        skewed.filter("key != 5")
        .groupBy("key")
        .agg(F.count("*").alias("count"), F.max("id"))
    )
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = look_up(skewed, agg_df, "key")
        assert rows_of(joined_df) == rows_of(skewed.join(agg_df, "key").drop("count"))
        assert max(
            rows_of(joined_df.groupBy(spark_partition_id()).count(), "count")
        ) < (10_000,)


def test_window_group_limit_is_applied_before_shuffle(skewed):
    batch_df = skewed.withColumn("updated_at", timestamp_seconds("id"))
    for df in (
        first_rows(skewed, ["key"], ["id"], 5),
        deduplicate_latest(batch_df, ["key"]),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(df))


def test_upsert_pushes_down_timestamp_filter_and_prunes_columns(spark, small_data):
    target_df = Dataset(spark, small_data)["stored_posts"]
    batch_df = make_df(
        spark,
        "row_hash string, updated_at timestamp_ntz",
        [("a", datetime(2026, 3, 1))],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            select_rows_to_upsert(target_df, batch_df, ["row_hash"])
        )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(updated_at", plan)
    assert "post_text" not in plan


def test_map_blocks_bounds_block_size_and_preserves_row_count(skewed):
    def count_rows(block, shared):
        return pa.table({"rows": [len(block)], "shared": [len(shared)]})

    df = skewed.filter("key < 3")
    shared_df = first_rows(df, ["key"], ["id"], 2)
    schema = StructType.fromDDL("rows long, shared long")
    block_sizes = rows_of(
        map_blocks(
            df, shared_df, count_rows, schema, key="key", salt="id", block_rows=1000
        )
    )
    assert sum(size for size, _ in block_sizes) == df.count()
    assert max(block_sizes)[0] < 1200 and {count for _, count in block_sizes} == {2}


def test_partition_count_scales_with_table_size(spark, skewed, tmp_path, monkeypatch):
    skewed.write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    size_bytes = sum(path.stat().st_size for path in tmp_path.glob("rows/*.parquet"))
    monkeypatch.setattr(
        "feedhouse.operators.partitioning.SCANNED_BYTES_PER_TASK", size_bytes // 20
    )
    assert spread(df, "key").rdd.getNumPartitions() == 20

    keys_df = spark.range(3).toDF("key")
    first_rows_df = cogroup(
        df.filter("key < 3"), keys_df, ["key"], lambda left, _: left[:1], df.schema
    )
    assert re.findall(
        r"hashpartitioning\(key#\w+, (\d+)\)", get_executed_plan(first_rows_df)
    ) == ["20", "20"]


def test_materialize_compresses_hex_hashes(spark, tmp_path):
    hashes_df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS row_hash")
    result_df, size_bytes = measure_scratch_bytes(
        spark, tmp_path, lambda: materialize(hashes_df, "hashes")
    )
    assert rows_of(result_df) == rows_of(hashes_df) and size_bytes < 0.7 * 32 * 20_000


def test_rows_are_numbered_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(skewed, [desc("id")], "number")
        assert (
            numbered_df.filter("id + number = 60000").count()
            == numbered_df.count()
            == 60_000
        )


def test_brand_matching_avoids_nested_loop_join(spark, small_data):
    dataset = Dataset(spark, small_data)
    plan = get_executed_plan(match_brands(dataset["export_files"], dataset["brands"]))
    assert not re.search("NestedLoop|Cartesian|csv_text|sheets", plan)


def get_shuffle_keys(plan):
    """Return the set of partitioning columns for each hash exchange in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [set(re.findall(r"(\w+)#", keys)) for keys in matches]


def test_monthly_term_changes_avoids_post_id_shuffle_and_term_join(spark, small_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(terms.monthly_term_changes(spark, small_data))
    assert {"post_id"} not in get_shuffle_keys(plan) and not re.search(
        r"Join \[[^]]*term#", plan
    )


def test_tokenization_parallelism_scales_with_input_size(
    spark, small_data, monkeypatch
):
    size_bytes = os.path.getsize(f"{small_data}/post_feed.parquet")
    monkeypatch.setattr(
        "feedhouse.operators.partitioning.SCANNED_BYTES_PER_TASK", size_bytes // 40
    )
    plan = get_executed_plan(terms.account_vocabulary(spark, small_data))
    assert re.search(r"rangepartitioning\(account_id.*, 40\)", plan)


def test_rare_account_terms_are_filtered_before_term_shuffle(spark, small_data):
    plan = get_executed_plan(terms.account_vocabulary(spark, small_data))
    upstream_plan = re.split(r"Exchange hashpartitioning\(account_id#\w+, term#", plan)[
        1
    ]
    assert re.search(
        r"Filter .* >= 2\) OR \(_block#", upstream_plan.split("Exchange")[0]
    )
    assert upstream_plan.split("Exchange")[1].startswith(" rangepartitioning")


def test_term_scoring_runs_in_jvm_and_prunes_columns(spark, small_data):
    plan = get_executed_plan(
        terms.fit_account_term_model(Dataset(spark, small_data)).scores
    )
    assert not re.search("Python|Arrow|SinglePartition|embedding|label_reply", plan)
