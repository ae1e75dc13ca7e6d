"""Approximate nearest-neighbour search by cosine distance, with roughly linear cost.

1. Identical points are deduplicated into one *node*.
2. Large groups are partitioned into *regions*. A node searches the nearest part of its own region
   and, if it is near a border, of a few others. This bounds its replication regardless of how many
   nodes it is compared with. Small groups are searched exactly.
3. Recall is estimated by checking a sample of the neighbour lists against all nodes. If it meets
   the target, the lists are final.

Embeddings with little structure fail that check and are searched with NN-Descent:

4. Nodes are shuffled as compact codes (see ``quantisation``) and get their initial *links* by
   probing a fixed number of the nearest small cells.
5. A neighbour's neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient k-nearest
   neighbor graph construction", 2011). A local join therefore compares each node's forward and
   reverse neighbours, its *neighbourhood*, with each other, and repeats until the lists converge.
6. While the sampled recall is below the target, the lists are widened and step 5 is repeated.
7. The best links are reranked on the full vectors, which are sent only to the linked cells.

The exact search is the fallback for points with too few neighbours, for points whose neighbours
are too close together for the codes to distinguish, and for all points if even the widest lists
fail the recall check. A task holds one region, or one cell and the neighbourhoods of its nodes, all
of bounded size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedhouse import schemas
from feedhouse.functions.arrays import unit_rows
from feedhouse.functions.keys import fingerprint, group_key
from feedhouse.operators import links
from feedhouse.operators.cells import probe_cells
from feedhouse.operators.conform import union_all
from feedhouse.operators.neighbours import HIT_COLUMNS, nearest, pack_neighbours, unpack
from feedhouse.operators.partitioning import attach, cogroup, map_blocks, spread
from feedhouse.operators.quantisation import fit_codebook
from feedhouse.operators.ranking import first_rows
from feedhouse.operators.tiles import DECIMALS, PRECISION
from feedhouse.session import BroadcastTuple
from feedhouse.storage.scratch import materialize, materialize_with_metrics

# A cell is split again when it exceeds this multiple of its target size.
CELL_SIZE_FACTOR = 8
REGION_SIZE_FACTOR = 3
# Region size scales with the input, from MIN_REGION_CELLS cells up to the task size limit. Smaller
# regions would be fully scanned, so a node near many borders would be compared with almost all nodes.
WANTED_REGIONS, MIN_REGION_CELLS = 64, 160
MIN_TASKS = 8
# Number of candidates scanned per node within a region, as a multiple of the cell size.
SCANNED_CELLS = 48
QUERIES_PER_BLOCK = 4096
NODES_PER_MERGE = 1024
RECALL_SAMPLE_NODES = 256
WIDENING, MAX_WIDTH = 1.5, 160


@dataclass(frozen=True)
class DescentConfig:
    """Tuning parameters for the approximate search.

    A node initially probes ``probes`` cells of about ``cell_size`` nodes and keeps ``width`` links.
    The neighbour lists have converged when an iteration updates at most ``settled_share`` of the
    links. They are then widened until they reach ``min_recall``, which is expensive for embeddings
    with little structure. Groups of at most ``exact_size`` points are searched exactly. A region
    holds up to about ``region_values`` vector elements in total, and a node searches at most
    ``probes`` regions.
    """

    probes: int = 8
    cell_size: int = 256
    width: int = 30
    settled_share: float = 0.02
    min_recall: float = 0.92
    exact_size: int = 2048
    region_values: int = 2**21


APPROXIMATE = DescentConfig()


def nearest_by_descent(
    points: DataFrame,
    k: int,
    *,
    within: Sequence[str] = (),
    differing_in: Column | None = None,
    search: DescentConfig = APPROXIMATE,
    distinct: bool = False,
) -> DataFrame:
    """Approximate :func:`nearest`, using ``points`` as both queries and candidates.

    A few neighbours may differ, but every list is as long as the exact one and all distances are
    exact. Set ``distinct`` if the points are cheap to scan and their vectors are unique within each
    group, to skip deduplicating and materialising them.
    """
    exact_search = partial(nearest, k=k, within=within, differing_in=differing_in)
    grouped = points.withColumn("_root", group_key(within))
    dimensions = F.max(array_size("vector")).alias("dimensions")
    group_sizes = grouped.groupBy("_root").agg(F.count("*").alias("count"), dimensions)
    large_group_rows = F.sum(
        when(col("count") > search.exact_size, col("count"))
    ).alias("large")
    stats = group_sizes.agg(
        large_group_rows, F.max("dimensions").alias("dimensions")
    ).first()
    if not stats["large"]:
        return exact_search(points, points)

    counts_itself = differing_in is None
    dedup_keys = (
        ["_root", "vector"] if counts_itself else ["_root", "vector", differing_in]
    )
    keyed = grouped.withColumn("_key", fingerprint(*dedup_keys)).withColumn(
        "_node", xxhash64("_key")
    )
    family = col("_node") if counts_itself else xxhash64(differing_in)
    nodes = _deduplicate_points(keyed.withColumn("_family", family), k, distinct)
    region_size = max(
        stats["large"] // WANTED_REGIONS, MIN_REGION_CELLS * search.cell_size
    )
    region_size = min(region_size, search.region_values // stats["dimensions"])
    region_size = max(region_size, search.exact_size)
    rows_per_task = max(stats["large"] // MIN_TASKS, QUERIES_PER_BLOCK)
    hits = _search_by_region(
        nodes, k, counts_itself, region_size, rows_per_task, search
    )

    n_links = max(k - counts_itself, 1)
    link_distances = F.slice("neighbours.distance", k - n_links + 1, n_links).alias(
        "distances"
    )
    approximate_hits = hits.filter("NOT is_whole").select("node", link_distances)
    # Lists whose miss rate is within the convergence threshold would not benefit from NN-Descent.
    target_recall = search.min_recall or 1 - search.settled_share
    if _estimate_recall(approximate_hits, nodes, None, n_links) < target_recall:
        nodes = materialize(
            nodes.join(approximate_hits, "node", "left_semi"), "search-nodes"
        )
        knn_graph = _settled_lists(
            nodes, math.ceil(stats["large"] / NODES_PER_MERGE), k, search
        )
        if knn_graph is None:
            return exact_search(points, points)
        reranked = materialize(
            _rerank_exact(nodes, knn_graph, k, counts_itself), "neighbours"
        )
        hits = hits.filter("is_whole").drop("is_whole").unionByName(reranked)

    accepted = hits.filter("is_sure").select(
        col("node").alias("_node"), "cell", "neighbours"
    )
    resolved = unpack(
        attach(keyed, pack_neighbours(accepted), ["_node"], is_written=True)
    )
    resolved = resolved.select(*points.columns, "cell", "neighbours")
    if hits.filter("NOT is_sure").isEmpty():
        return resolved
    unresolved = attach(
        keyed, accepted.select("_node"), ["_node"], "left_anti", is_written=True
    )
    unresolved = materialize(unresolved, "open-points")
    candidates = attach(
        grouped, unresolved.select("_root").distinct(), ["_root"], "left_semi"
    )
    return resolved.unionByName(
        exact_search(unresolved.select(*points.columns), candidates)
    )


def _deduplicate_points(points: DataFrame, k: int, distinct: bool) -> DataFrame:
    """Deduplicate identical points into one ``node``, keeping their k lowest ``ids``."""
    aliases = {"_root": "cell", "_family": "family", "vector": "vector"}
    if distinct:
        singletons = points.select(
            "_node", "_node", array_compact(array("id")), *aliases
        )
        return singletons.toDF("node", "key", "ids", *aliases.values())
    ids = sort_array(collect_list("id")).alias("ids")
    nodes = (
        first_rows(points.select("_node", "id", *aliases), ["_node"], ["id"], k)
        .groupBy(col("_node").alias("node"))
        .agg(ids, *[first(name).alias(alias) for name, alias in aliases.items()])
    )
    return materialize(nodes, "search-nodes").withColumn("key", col("node"))


def _search_by_region(
    nodes: DataFrame,
    k: int,
    counts_itself: bool,
    size: int,
    rows_per_task: int,
    search: DescentConfig,
) -> DataFrame:
    """Find each node's k nearest ids in its regions; ``is_whole`` marks a full-group search."""
    points = nodes.withColumnRenamed("node", "id").withColumn("root", col("cell"))
    max_size = REGION_SIZE_FACTOR * size
    family_columns = [] if counts_itself else ["family"]
    points = points.select(
        "cell", "root", "key", "id", "ids", "vector", *family_columns
    )
    assigned = probe_cells(
        points, unit_rows, search.probes, size, max_size, borders=True
    )
    is_exhaustive = (col("cell") == col("root")).alias("is_whole")
    columns = ["cell", col("key").alias("node"), *family_columns]
    replica_vector = when(~col("is_home"), col("vector")).alias("vector")
    queries = assigned.select(*columns, replica_vector, "is_home", is_exhaustive)
    candidates = assigned.filter("is_home").select(*columns, "vector", "ids")
    hits_schema = schemas.schema(
        node=schemas.LONG,
        cell=schemas.STRING,
        is_whole=schemas.BOOLEAN,
        distance=ArrayType(schemas.INT),
        neighbour_id=nodes.schema["ids"].dataType,
    )
    scan_size = max(SCANNED_CELLS * search.cell_size, search.exact_size)
    search_fn = partial(
        links.search_region, k=k, scanned=scan_size, counts_itself=counts_itself
    )
    block_options = {
        "key": "cell",
        "salt": "node",
        "block_rows": min(rows_per_task, max_size),
    }
    hits = map_blocks(queries, candidates, search_fn, hits_schema, **block_options)

    metadata_aggs = [F.max(name).alias(name) for name in ("cell", "is_whole")]
    hits = (
        spread(hits, "node")
        .groupBy("node")
        .agg(*metadata_aggs, _best_hits(k).alias("best"))
    )
    is_reliable = (col("is_whole") | (F.size("best") == k)).alias("is_sure")
    hits = hits.select(
        "*", is_reliable, *[col("best")[name].alias(name) for name in HIT_COLUMNS]
    )
    distances = transform("distance", lambda scaled: scaled / 10**DECIMALS)
    hits = materialize(hits.drop("best"), "neighbours").withColumn(
        "distance", distances
    )
    return hits.withColumn("neighbours", arrays_zip(*HIT_COLUMNS)).drop(*HIT_COLUMNS)


def _best_hits(k: int) -> Column:
    """Aggregate lists of hits into the overall top k by distance."""
    return F.slice(sort_array(flatten(collect_list(arrays_zip(*HIT_COLUMNS)))), 1, k)


def _settled_lists(
    nodes: DataFrame, n_buckets: int, k: int, search: DescentConfig
) -> DataFrame | None:
    """Return the converged neighbour lists, or None if no width reaches the target recall."""
    book = BroadcastTuple(nodes.sparkSession, fit_codebook(nodes))
    width, iterations = max(search.width, k), count()

    def merge_candidates(
        existing: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, float]:
        combined = union_all([existing, candidates]).withColumn(
            "part", pmod("node", lit(n_buckets))
        )
        buckets = spread(combined, "part").groupBy("part")
        knn_graph = buckets.applyInArrow(
            lambda bucket: links.merge_links(bucket, book, width),
            links.NEIGHBOUR_LISTS_SCHEMA,
        )
        new_link_ratio = try_divide(F.sum("n_new"), F.sum(F.size("others")))
        knn_graph, metrics = materialize_with_metrics(
            knn_graph, "neighbour-lists", renewed=new_link_ratio
        )
        return knn_graph, metrics["renewed"] or 0

    knn_graph, update_rate = merge_candidates(
        *_build_initial_links(nodes, book, width, search)
    )
    while width <= max(MAX_WIDTH, search.width, k):
        while update_rate > search.settled_share:
            existing = knn_graph.select(
                *links.CANDIDATE_LINKS_SCHEMA.names, "group", "family", "code"
            )
            knn_graph, update_rate = merge_candidates(
                existing, _run_local_join(knn_graph, book, width, next(iterations))
            )
        if (
            not search.min_recall
            or _estimate_recall(knn_graph, knn_graph, book, k) >= search.min_recall
        ):
            return knn_graph
        knn_graph = knn_graph.withColumn(
            "is_new", array_repeat(lit(True), F.size("others"))
        )
        width, update_rate = math.ceil(WIDENING * width), math.inf
    return None


def _estimate_recall(
    knn_graph: DataFrame, nodes: DataFrame, book: BroadcastTuple | None, k: int
) -> float:
    """Estimate recall@k by checking a sample of neighbour lists against all ``nodes``.

    Only the third of a random sample with the most uniform neighbour distances is checked. Those
    nodes lie where the data has the least structure, so easy topics cannot mask low recall on a
    hard one.
    """
    sample = (
        knn_graph.filter(F.size("distances") >= k)
        .orderBy("node")
        .limit(3 * RECALL_SAMPLE_NODES)
    )
    distance_ratio = try_divide(array_min("distances"), array_max("distances"))
    hardest = sample.orderBy(distance_ratio.desc(), "node").limit(RECALL_SAMPLE_NODES)
    top_k_distances = F.slice("distances", 1, k).alias("distances")
    search_columns = (
        ["group", "code"] if book else [xxhash64("cell").alias("group"), "vector"]
    )
    candidates = nodes.select("node", "family", *search_columns)
    queries = candidates.join(
        broadcast(hardest.select("node", top_k_distances)), "node"
    ).toArrow()
    if not len(queries):
        return 1.0

    def count_closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries) * k, np.int64)
        for batch in batches:
            counts += links.count_closer_nodes(queries, pa.table(batch), book).ravel()
        yield pa.record_batch(
            {"link": np.flatnonzero(counts), "closer": counts[counts > 0]}
        )

    counts_by_link = candidates.mapInArrow(
        count_closer, "link bigint, closer bigint"
    ).groupBy("link")
    misses = (
        counts_by_link.agg(F.sum("closer").alias("closer"))
        .filter(col("closer") >= k)
        .count()
    )
    return 1 - misses / (len(queries) * k)


def _build_initial_links(
    nodes: DataFrame, book: BroadcastTuple, width: int, search: DescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``code`` and ``block``, and the candidate links from its nearest cells."""

    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        return book.value.encode(vectors)

    group = xxhash64("cell").alias("group")
    encoded = nodes.select(
        "cell", "node", group, "family", encode("vector").alias("vector")
    )
    # Emit each node twice: as a candidate (with an id) and as a query (with a null id).
    points = materialize(encoded, "codes").withColumn(
        "id", explode(array("node", lit(None)))
    )
    assigned = probe_cells(
        points.withColumn("key", xxhash64("node", "id")),
        lambda codes: book.value.decode(codes),
        search.probes,
        search.cell_size,
        CELL_SIZE_FACTOR * search.cell_size,
    )
    columns = ["cell", "node", "group", "family", col("vector").alias("code")]
    candidates = assigned.filter("id IS NOT NULL").select(
        *columns, F.hash("cell").alias("block")
    )
    queries = assigned.filter("id IS NULL").select(*columns)
    block_options = {"key": "cell", "salt": "node", "block_rows": QUERIES_PER_BLOCK}
    probe_fn = partial(links.probe, book=book, width=width)
    return candidates.drop("cell"), map_blocks(
        queries, candidates, probe_fn, links.CANDIDATE_LINKS_SCHEMA, **block_options
    )


def _run_local_join(
    knn_graph: DataFrame, book: BroadcastTuple, width: int, number: int
) -> DataFrame:
    """Run one NN-Descent local join and return the improved links found in each neighbourhood.

    A hub node may be linked to by most other nodes, so reverse neighbours are capped at ``width``.
    New links take priority, and the rest are resampled using the iteration ``number`` as the seed.
    """
    exploded_links = inline(arrays_zip("others", "blocks", "is_new"))
    edges = knn_graph.select("node", "block", exploded_links).toDF(
        "node", "home", "other", "block", "is_new"
    )
    sample_order = [desc("is_new"), xxhash64("node", "other", lit(number))]
    incoming = first_rows(edges, ["other"], sample_order, width).select(
        "block", "other", "node", "is_new"
    )
    neighbourhoods = incoming.union(edges.select("home", "node", "other", "is_new"))
    neighbourhoods = neighbourhoods.withColumnRenamed("other", "centre")

    max_distance = coalesce(
        get("distances", width - 1), lit(math.inf).cast("float")
    ).alias("limit")
    node_attributes = knn_graph.select(
        "node", "family", "code", col("block").alias("home"), max_distance
    )
    members = (
        neighbourhoods.select("block", "node").distinct().join(node_attributes, "node")
    )
    join_fn = partial(links.join_circles, book=book, width=width)
    return cogroup(
        neighbourhoods, members, ["block"], join_fn, links.CANDIDATE_LINKS_SCHEMA
    )


def _rerank_exact(
    nodes: DataFrame, knn_graph: DataFrame, k: int, counts_itself: bool
) -> DataFrame:
    """Rerank each node's best links by exact distance and return the k nearest ids.

    ``is_sure`` is false for nodes that need the exact-search fallback.
    """
    top_neighbours, blocks = (
        F.slice(name, 1, 2 * k + 4) for name in ("others", "blocks")
    )
    shortlist = (
        array_append(top_neighbours, col("node")) if counts_itself else top_neighbours
    )
    target_block = explode(array_distinct(array_append(blocks, col("block"))))
    query_blocks = knn_graph.select(
        "node", shortlist.alias("others"), target_block.alias("block")
    )
    candidates = knn_graph.select("node", "block").join(
        nodes.select("node", "vector", "ids"), "node"
    )
    queries = query_blocks.join(nodes.select("node", "vector"), "node")
    hits_schema = schemas.schema(
        node=schemas.LONG,
        distance=ArrayType(schemas.DOUBLE),
        neighbour_id=nodes.schema["ids"].dataType,
    )
    block_options = {"key": "block", "salt": "node", "block_rows": QUERIES_PER_BLOCK}
    hits = map_blocks(
        queries,
        candidates,
        links.measure,
        hits_schema,
        counted=query_blocks,
        **block_options,
    )
    hits = spread(hits, "node").groupBy("node").agg(_best_hits(k).alias("neighbours"))

    all_tied = array_max("neighbours.distance") <= PRECISION
    is_reliable = (F.size("neighbours") == k) & (all_tied | ~col("is_blurred"))
    cell = col("block").cast("string").alias("cell")
    return hits.join(knn_graph, "node").select(
        "node", cell, "neighbours", is_reliable.alias("is_sure")
    )
