import json
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from feedhouse.llm import queries
from feedhouse.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    add_shard,
    place,
)
from tests.llm.samples import documents, sort_rows, edge_case_rows, read_table_rows
from tests.support import get_executed_plan, rows_of

TREE = build_uniform_tree(2, 3, 4)
NUM_KEYS = 24_000


def places(spark, *trees):
    return (
        spark.range(NUM_KEYS)
        .select(*(place(col("id"), tree) for tree in trees))
        .collect()
    )


def assert_contiguous_slots(manifest_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows_of(manifest_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def expected_checksums(rows):
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return sort_rows(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in payloads
    )


def brute_force_shard(doc_id, tree):
    seed = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
    )
    weights = {(shard.region, shard.rack, shard.number): shard.weight for shard in tree}
    path = ()
    for depth in (1, 2, 3):
        scores = {}
        for child in {leaf[:depth] for leaf in weights if leaf[: depth - 1] == path}:
            uniform_hash = (
                (xxhash.xxh64_intdigest(json.dumps(child).encode(), seed) >> 12) + 0.5
            ) / 2**52
            scores[child] = math.log(uniform_hash) / sum(
                weights[leaf] for leaf in weights if leaf[:depth] == child
            )
        path = max(scores, key=scores.get)
    return path


def test_shard_assignment_matches_brute_force(spark):
    tree = [shard._replace(weight=1 + shard.number % 5) for shard in TREE]
    rows = [(doc_id, "x") for doc_id in [None, *range(500)]]
    manifest_df = assign_shards(documents(spark, rows), tree)
    expected = [(doc_id, *brute_force_shard(doc_id, tree)) for doc_id, _ in rows]
    assert rows_of(manifest_df, "doc_id", "region", "rack", "shard") == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [shard._replace(weight=shard.number % 5) for shard in TREE]
    counts = Counter(placement.shard for (placement,) in places(spark, tree))
    for shard in tree:
        expected = NUM_KEYS * shard.weight / sum(other.weight for other in tree)
        assert abs(counts[shard.number] - expected) <= 4 * expected**0.5


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    placements = places(spark, TREE, add_shard(TREE), add_shard(add_shard(TREE)))
    for step, new_shard in enumerate((24, 25)):
        destinations = [
            row[step + 1].shard for row in placements if row[step] != row[step + 1]
        ]
        assert set(destinations) == {new_shard}
        assert len(destinations) == pytest.approx(NUM_KEYS / (new_shard + 1), rel=0.15)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_tree = [TREE[0]._replace(weight=3), *TREE[1:]]
    moves = [
        (old, new) for old, new in places(spark, TREE, reweighted_tree) if old != new
    ]
    assert moves
    for old, new in moves:
        if old.region != new.region:
            assert new.region == TREE[0].region
        elif old.rack != new.rack:
            assert new.rack == TREE[0].rack
        else:
            assert new.shard == 0


def test_assigns_slots_to_edge_case_rows_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [(doc_id, "same") for doc_id in range(300)]
    docs_df = documents(spark, rows)
    manifest_df = assign_shards(docs_df, TREE, lanes=4)
    assert rows_of(manifest_df, "doc_id", "size", "text_crc32") == expected_checksums(
        rows
    )
    assert_contiguous_slots(manifest_df)
    assert rows_of(
        assign_shards(docs_df.repartition(5), TREE[::-1], lanes=4)
    ) == rows_of(manifest_df)
    sharded_by_text_df = assign_shards(
        docs_df.filter("text = 'same'"), TREE, key="text"
    )
    assert sharded_by_text_df.select("shard").distinct().count() == 1


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), TREE).collect() == []


@pytest.mark.parametrize("tree", [[], [Shard(0, "a", "a", -1)], [TREE[0], TREE[0]]])
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        place(lit(1), tree)


def test_shard_manifest_query_satisfies_consistent_hashing_invariants(
    spark, medium_data
):
    manifest_df = queries.shard_manifest(spark, medium_data)
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    assert rows_of(manifest_df, "doc_id", "size", "text_crc32") == expected_checksums(
        rows
    )
    assert_contiguous_slots(manifest_df)
    moves = set(rows_of(manifest_df, "shard", "grown_shard"))
    assert {shard for shard, _ in moves} == set(range(24))
    assert {new_shard for old_shard, new_shard in moves if new_shard != old_shard} == {
        24
    }
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(manifest_df))
