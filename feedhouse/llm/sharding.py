"""Assign documents to shards using hierarchical weighted rendezvous hashing.

The tree has regions, racks and shards, and a node's weight is the total weight of its shards. At
each level, a row scores every child by hashing its key with the child's name and scaling by the
child's weight, then selects the highest score (the straw buckets of Weil et al., "CRUSH", 2006).
Scores are independent of siblings, so rows move only into or out of subtrees whose weight changed.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    length,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from feedhouse.llm.frames import let
from feedhouse.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 8
LANES_PER_SHARD = 1024

_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, {}>>"
_SHARDS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    "place: struct<shard: int, region: string, rack: string>"
)
_REGIONS_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    "children: " + _NODES_SCHEMA_TEMPLATE.format("children: " + _SHARDS_SCHEMA)
)


class Shard(NamedTuple):
    """A leaf of the placement tree. Its expected row count is proportional to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Build equal-weight shards numbered from 0, with ``shards`` per rack, ``racks`` per region."""
    return [
        Shard(
            shard_id,
            f"region-{shard_id // (racks * shards)}",
            f"rack-{shard_id // shards}",
        )
        for shard_id in range(regions * racks * shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with one more shard. Rows move only to it, never between existing shards.

    The new shard gets its own region, so no existing weight changes. Adding it to an existing rack
    would raise the weight of that rack and its region, so their other shards would gain rows too.
    """
    shard_id = max(shard.number for shard in tree) + 1
    return [
        *tree,
        Shard(shard_id, f"region-of-{shard_id}", f"rack-of-{shard_id}", weight),
    ]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """Return a struct of the key's ``shard``, ``region`` and ``rack``. Null is a valid key."""

    def score_node(node: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, node["name"]), 12) + 0.5) / 2.0**52
        return struct(
            (log(uniform) / node["weight"]).alias("length"), index.alias("index")
        )

    def select_node(nodes: Column) -> Column:
        return get(nodes, array_max(transform(nodes, score_node))["index"])

    region = let(from_json(lit(_serialize_tree(tree)), _REGIONS_SCHEMA), select_node)
    rack = let(region["children"], select_node)
    return let(rack["children"], select_node)["place"]


def _serialize_tree(tree: Sequence[Shard]) -> str:
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique.")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError("Shard weights must be finite and not negative.")
    active_shards = sorted(
        (s.region, s.rack, s.number, s.weight) for s in tree if s.weight > 0
    )
    if not active_shards:
        raise ValueError("At least one shard needs a positive weight.")

    def build_nodes(leaves: list[tuple], depth: int) -> list[dict]:
        nodes = []
        for path, members in groupby(leaves, key=lambda leaf: leaf[:depth]):
            members = list(members)
            node = {
                "name": json.dumps(path),
                "weight": math.fsum(leaf[-1] for leaf in members),
            }
            if depth < 3:
                node["children"] = build_nodes(members, depth + 1)
            else:
                node["place"] = dict(zip(("region", "rack", "shard"), path))
            nodes.append(node)
        return nodes

    return json.dumps(build_nodes(active_shards, 1))


def assign_shards(
    documents: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    lanes: int = LANES_PER_SHARD,
) -> DataFrame:
    """Build the shard manifest: ``doc_id, size, text_crc32, shard, region, rack, slot`` per row.

    The shard depends only on the ``key`` column and the tree; ``key="text"`` co-locates identical
    texts. ``size`` is the text's UTF-8 byte length plus 8, and a null text has length 0 and
    checksum 0. Rows with equal or null keys share a shard, and every row gets its own slot,
    including duplicates. Long texts are not truncated. Extra columns are ignored, and empty input
    returns no rows.

    ``slot`` numbers a shard's rows consecutively from 0. Each shard is hash-partitioned into
    ``lanes`` that are numbered in parallel and then offset by their cumulative row counts, so no
    task processes a whole shard and slots are independent of the input partitioning.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    assigned = documents.select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        place(col(key), tree).alias("place"),
        pmod(xxhash64("doc_id", text_bytes), lit(lanes)).alias("lane"),
    )
    assigned = materialize(
        assigned.select("*", "place.*").drop("place"), "shard-places"
    )

    lane_keys = ["shard", "lane"]
    row_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    offsets = (
        assigned.groupBy(lane_keys)
        .count()
        .select(*lane_keys, row_offset.alias("lane_start"))
    )
    row_num = row_number().over(
        Window.partitionBy(lane_keys).orderBy("doc_id", "size", "text_crc32")
    )
    manifest = assigned.join(offsets, lane_keys).withColumn(
        "slot", col("lane_start") + row_num - 1
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", "shard", "region", "rack", "slot"
    )
