"""Iterative graph algorithms. Each pass is materialised to truncate lineage and allow recovery."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    mode,
    pmod,
    xxhash64,
)

from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import attach
from feedhouse.storage.scratch import materialize

BLOCK_EDGES = 500_000


def connected_components(
    edges: DataFrame, partition_key: str, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Assign a ``component`` to each ``node`` of the undirected bigint edges (``left``, ``right``).

    No component may span two values of ``partition_key``. Each partition's edges are split into
    blocks, and each block is contracted to one node per local component, repeating until no edges
    remain. A partition that fits in one block takes one pass. Larger ones shrink geometrically
    regardless of diameter, because the representative nodes are chosen at random (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). A component's id is the id of one
    of its nodes.
    """
    edges = materialize(edges.select(partition_key, "left", "right"), "component-edges")
    components = None
    for seed in itertools.count():
        block_counts = edges.groupBy(partition_key).agg(
            ceil(count("*") / block_edges).alias("blocks")
        )
        local_roots = (
            attach(edges, block_counts, [partition_key])
            .withColumn("block", pmod(xxhash64("left", "right"), "blocks"))
            .withColumn("seed", lit(seed))
            .groupBy(partition_key, "block")
            .applyInArrow(_contract, "node bigint, root bigint, priority bigint")
        )
        roots = local_roots.groupBy("node").agg(
            min_by("root", "priority").alias("root")
        )
        roots = materialize(roots, "component-roots")
        if components is None:
            components = roots.toDF("node", "component")
        else:
            relabelled = components.join(
                roots.toDF("component", "root"), "component", "left"
            )
            relabelled = relabelled.select(
                "node", coalesce("root", "component").alias("component")
            )
            components = materialize(relabelled, "components")

        root_columns = ["left_root", "right_root"]
        remaining = (
            edges.join(roots.toDF("left", "left_root"), "left")
            .join(roots.toDF("right", "right_root"), "right")
            .select(
                partition_key,
                least(*root_columns).alias("left"),
                greatest(*root_columns).alias("right"),
            )
            .filter(col("left") != col("right"))
        )
        edges = materialize(remaining.distinct(), "component-edges")
        if edges.isEmpty():
            return components


def _contract(edges: pa.Table) -> pa.Table:
    """Map each node in a block to the node with the lowest random priority in its component."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    hashes = pd.util.hash_array(
        pd.util.hash_array(endpoints) + edges["seed"][0].as_py()
    )
    priority, first_idx, inverse_idx = np.unique(
        hashes.view(np.int64), return_index=True, return_inverse=True
    )
    left, right = inverse_idx.reshape(2, -1)
    root = np.arange(len(priority))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints[first_idx]
    return pa.table({"node": nodes, "root": nodes[root], "priority": priority[root]})


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate the ``label`` of ``seeds`` breadth-first to every reachable ``post_id``.

    In each iteration (``wave``, from 1), every unlabelled post with a labelled ``neighbour_id``
    takes its neighbours' most frequent label, with ties broken by the lowest label. A post is
    labelled as soon as any neighbour is, so only the previous frontier can vote, and the edges of
    labelled posts are dropped at each iteration.
    """
    frontier = materialize(seeds.select("post_id", "label"), "label-wave")
    edges = edges.select("post_id", "neighbour_id")
    frontiers = [frontier.withColumn("wave", lit(0))]
    while not frontier.isEmpty():
        edges = materialize(edges.join(frontier, "post_id", "left_anti"), "open-edges")
        votes = edges.join(frontier.toDF("neighbour_id", "label"), "neighbour_id")
        new_labels = votes.groupBy("post_id").agg(
            mode("label", deterministic=True).alias("label")
        )
        frontier = materialize(new_labels, "label-wave")
        frontiers.append(frontier.withColumn("wave", lit(len(frontiers))))
    return union_all(frontiers)
