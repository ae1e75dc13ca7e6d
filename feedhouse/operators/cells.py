"""Partition vectors into cells of bounded size and find the cells near a query vector.

This is the Voronoi partitioning of Lu, Shen, Chen and Ooi, "Efficient processing of k nearest
neighbor joins using MapReduce" (2012), applied recursively to every oversized cell. Centroids stay
in a DataFrame and are cogrouped with their points, so there is no limit on their number.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from feedhouse import schemas
from feedhouse.functions.arrays import to_list_array, matrix_of
from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import attach, map_blocks, spread
from feedhouse.storage.scratch import materialize

# The first split targets small cells to separate topics; later splits only need to bound the size.
FIRST_SPLIT_FACTOR = 12
LATER_SPLIT_FACTOR = 3
MAX_FAN_OUT = 256
# Bundle size scales with the input, up to the task size limit, to keep query replication constant.
TARGET_BUNDLES = 32
LLOYD_STEPS = 6
BLOCK_ROWS = 8192
# A cell is split when it exceeds this multiple of its target size.
SLACK = 1.5
# The border width covers this fraction of the nearest-neighbour links of a sample of points.
BORDER_SHARE = 0.99
BORDER_SAMPLE = 256
BORDER_LINKS = 8

PositionFn = Callable[[pa.ChunkedArray], np.ndarray]
_PROBE_STEP_SCHEMA = schemas.schema(
    cell=schemas.STRING, probes=schemas.LONG, is_home=schemas.BOOLEAN
)
_SEARCH_TARGET_SCHEMA = schemas.schema(
    cell=schemas.STRING, seats=ArrayType(schemas.INT)
)
_CENTROID_SCHEMA = "cell string, block long, fan_out long, key string, vector array<double>, size long, turn long"


def split_cells(
    points: DataFrame, place: PositionFn, cell_size: int, task_size: int = 0
) -> tuple[DataFrame, list[DataFrame]]:
    """Recursively partition ``points`` into cells of at most ``cell_size`` candidates.

    Points have an initial ``cell``, a unique ``key``, a ``vector`` and, if they are candidates, an
    ``id``. ``place`` maps vectors to Euclidean positions. Returns all points with their leaf cells,
    and the centroids of each level. A child cell with up to ``task_size`` candidates is not split
    again, since a query would have to be replicated to most of the resulting cells.
    """
    leaf_dfs: list[DataFrame] = []
    levels: list[DataFrame] = []
    split_factor = FIRST_SPLIT_FACTOR
    limit = cell_size
    while (max_count := _max_cell_size(points)) > limit:
        fan_out = ceil(col("count") / (limit / split_factor))
        centroids = _fit_level(points, place, limit, fan_out, max_count)
        output_schema = schemas.schema(points.schema, margins=ArrayType(schemas.DOUBLE))
        unsplit, assigned = _descend_level(
            points, centroids, partial(_assign_to_children, place=place), output_schema
        )
        points = assigned.dropna(subset="key").drop("margins")
        split_factor = LATER_SPLIT_FACTOR
        leaf_dfs.append(unsplit)
        limit = max(cell_size, task_size)
        bundle_size = (
            limit if levels else min(max(max_count // TARGET_BUNDLES, cell_size), limit)
        )
        centroids = _with_bundles(
            _with_margins(centroids, assigned), points, bundle_size
        )
        levels.append(materialize(centroids, "cell-margins"))
    return union_all([*leaf_dfs, points]), levels


def probe_cells(
    points: DataFrame,
    place: PositionFn,
    probes: int,
    probed_size: int,
    cell_size: int,
    levels: list[DataFrame] | None = None,
    borders: bool = False,
) -> DataFrame:
    """Assign each candidate to its nearest cell and each query to its ``probes`` nearest cells.

    ``points`` is as for :func:`split_cells`. Cells are split evenly until they hold about
    ``probed_size`` candidates, and never more than ``cell_size``. A query's probe budget is divided
    among the branches it follows, so it is assigned to at most ``probes`` cells at any depth.
    ``is_home`` marks its row in the nearest cell. If ``levels`` is given, the centroids of each
    level are appended to it so that :func:`find_candidate_bundles` can find the unprobed cells.

    With ``borders``, candidates also act as queries. Only those near the border with another cell
    are replicated to that cell, as a row with a null ``id``.
    """
    points = points.withColumns(
        {"probes": lit(probes).cast("long"), "is_home": lit(True)}
    )
    base_schema = schemas.drop_fields(
        points.schema.toNullable(), *_PROBE_STEP_SCHEMA.names
    )
    output_schema = schemas.schema(
        base_schema,
        steps=ArrayType(_PROBE_STEP_SCHEMA),
        margins=ArrayType(schemas.DOUBLE),
    )
    assign_fn = partial(
        _choose_children, place=place, cell_size=cell_size, borders=borders
    )
    leaf_dfs = []
    limit = min(SLACK * probed_size, cell_size)
    target_cells = greatest(col("count") / probed_size, lit(2))
    fan_out = ceil(target_cells ** (1 / ceil(log(float(MAX_FAN_OUT), target_cells))))
    max_count = _max_cell_size(points)
    while max_count > limit:
        centroids = _fit_level(points, place, limit, fan_out, max_count)
        unsplit, assigned = _descend_level(points, centroids, assign_fn, output_schema)
        assigned = assigned.select("*", inline("steps")).drop("steps")
        assigned = assigned.withColumn("id", when(col("is_home"), col("id")))
        points = assigned.dropna(subset="key").drop("margins")
        limit = cell_size
        leaf_dfs.append(unsplit)
        if levels is not None:
            centroids = _with_bundles(
                _with_margins(centroids, assigned), points, cell_size
            )
            levels.append(materialize(centroids, "cell-margins"))
        if max_count > limit:  # No child can be larger than its parent.
            max_count = _max_cell_size(points)
    return union_all([*leaf_dfs, points])


def _cell_sizes(points: DataFrame) -> DataFrame:
    return points.filter(col("id").isNotNull()).groupBy("cell").count()


def _max_cell_size(points: DataFrame) -> int:
    largest_cell = _cell_sizes(points).orderBy(desc("count")).first()
    return largest_cell["count"] if largest_cell else 0


def _fit_level(
    points: DataFrame, place: PositionFn, limit: float, fan_out: Column, max_count: int
) -> DataFrame:
    """Fit ``fan_out`` child centroids for every cell whose ``count`` exceeds ``limit``.

    All candidates are used: k-means reduces each block to weighted means, and the means of several
    blocks are reclustered until one set remains (Guha et al., "Clustering data streams", 2000).
    """
    candidates = points.filter(col("id").isNotNull())
    oversized_cells = _cell_sizes(points).filter(col("count") > limit)
    fan_out = least(greatest(fan_out, lit(2)), lit(MAX_FAN_OUT))
    means = attach(candidates, oversized_cells, ["cell"]).select(
        "cell",
        pmod(xxhash64("key"), ceil(col("count") / BLOCK_ROWS)).alias("block"),
        fan_out.alias("fan_out"),
        "vector",
        lit(1).alias("size"),
    )
    means = _reduce_blocks(means, place)
    rows_covered = BLOCK_ROWS
    fan_in = BLOCK_ROWS // MAX_FAN_OUT
    while rows_covered < max_count:
        means = _reduce_blocks(
            means.withColumn("block", expr(f"block DIV {fan_in}")), matrix_of
        )
        rows_covered *= fan_in
    centroids = means.withColumnsRenamed({"key": "child", "vector": "centre"})
    return materialize(centroids.drop("block", "fan_out"), "cell-centres")


def _reduce_blocks(df: DataFrame, place: PositionFn) -> DataFrame:
    blocks = spread(df, "cell", "block").groupBy("cell", "block")
    return blocks.applyInArrow(
        lambda block: _fit_centroids(block, place), _CENTROID_SCHEMA
    )


def find_candidate_bundles(
    queries: DataFrame, levels: list[DataFrame], place: PositionFn
) -> DataFrame:
    """Return one row per query and bundle of leaf cells that may hold a point within its ``reach``.

    ``cell`` identifies the bundle and ``seats`` lists the cells to search in it, excluding the
    query's ``home`` and any cells in its optional ``probed`` column. Input ``queries`` must have
    their original, pre-split ``cell``. Queries whose cell was never split have no other cells to
    search and produce no rows.
    """
    output_schema = schemas.schema(
        schemas.drop_fields(queries.schema, "cell"),
        stops=ArrayType(_SEARCH_TARGET_SCHEMA),
    )
    leaf_dfs = []
    for centroids in levels:
        unsplit, routed = _descend_level(
            queries, centroids, partial(_route_queries, place=place), output_schema
        )
        leaf_dfs.append(unsplit)
        queries = routed.select("*", inline("stops")).drop("stops")
    return union_all([*leaf_dfs[1:], queries])


def assign_bundles(points: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the points of split cells, with the bundle as ``cell`` and cell index as ``seat``."""
    bundle_lookups = [
        centroids.select(col("child").alias("cell"), "bundle", "seat")
        for centroids in levels
    ]
    return (
        points.join(union_all(bundle_lookups), "cell")
        .drop("cell")
        .withColumnRenamed("bundle", "cell")
    )


def _descend_level(
    df: DataFrame,
    centroids: DataFrame,
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of cells with no ``centroids``, and ``block_fn`` applied to the rest."""
    block_options = {
        "key": "cell",
        "salt": "key",
        "block_rows": BLOCK_ROWS,
        "needs_shared": True,
    }
    mapped = map_blocks(df, centroids, block_fn, schema, **block_options)
    return df.join(centroids, "cell", "left_anti"), materialize(mapped, "cell-step")


def _with_margins(centroids: DataFrame, assigned: DataFrame) -> DataFrame:
    """Add each child's ``margins`` to ``centroids``, as the element-wise minimum across blocks."""
    sorted_margins = sort_array(collect_list(struct("sibling", "margin")))
    margins = (
        assigned.select(col("cell").alias("child"), posexplode("margins"))
        .groupBy("child", col("pos").alias("sibling"))
        .agg(F.min("col").alias("margin"))
        .groupBy("child")
        .agg(sorted_margins["margin"].alias("margins"))
    )
    return centroids.join(margins, "child", "left")


def _with_bundles(centroids: DataFrame, points: DataFrame, cell_size: int) -> DataFrame:
    """Add each child's search ``bundle`` and its sibling index, ``seat``, to ``centroids``.

    Small cells prune well, but a query would have to be replicated to each one. Sibling leaf cells
    are therefore packed into bundles of about ``cell_size`` candidates, always under twice that. A
    larger child, which may be split further, forms its own bundle and keeps its name. Siblings are
    packed in tour order (``turn``), so cells within a query's search radius tend to share a bundle.
    """
    sizes = _cell_sizes(points).withColumnRenamed("cell", "child")
    sibling_window = Window.partitionBy("cell").orderBy("turn", "child")
    is_leaf = col("count") <= cell_size
    offset = F.sum(when(is_leaf, col("count"))).over(sibling_window) - col("count")
    leaf_bundle = concat_ws("+", "cell", floor(offset / cell_size))
    bundle = when(is_leaf, leaf_bundle).otherwise(col("child"))
    with_counts = centroids.join(sizes, "child", "left").fillna({"count": 0})
    return with_counts.withColumns(
        {"bundle": bundle, "seat": row_number().over(sibling_window)}
    )


def _centroid_distances(positions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus a constant per position."""
    return (centroids * centroids).sum(axis=1) - 2 * positions @ centroids.T


def _tie_tolerance(centroids: np.ndarray) -> float:
    """Return the tolerance within which squared distances tie and either centroid may be chosen."""
    return 1e-12 * (1 + (centroids * centroids).sum(axis=1).max())


def _fit_centroids(block: pa.Table, place: PositionFn) -> pa.Table:
    """Run weighted k-means. Empty clusters are kept so that tied points can be spread over them."""
    positions, weights = place(block["vector"]), block["size"].to_numpy()
    # Sort by value hash for a deterministic order that is uncorrelated with position.
    order = (
        pd.util.hash_pandas_object(pd.DataFrame(positions, weights))
        .to_numpy()
        .argsort()
    )
    positions, weights = positions[order], weights[order]
    centroids = positions[: block["fan_out"][0].as_py()].copy()
    for _ in range(LLOYD_STEPS):
        nearest = _centroid_distances(positions, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, weights, len(centroids))
        sums = [
            np.bincount(nearest, weights * axis, len(centroids)) for axis in positions.T
        ]
        np.divide(
            np.transpose(sums), sizes[:, None], out=centroids, where=sizes[:, None] > 0
        )
    metadata = block.select(["cell", "block", "fan_out"]).take(
        np.zeros(len(centroids), int)
    )
    child_names = [f"{block['cell'][0]}/{index}" for index in range(len(centroids))]
    centroid_columns = {
        "key": child_names,
        "vector": centroids.tolist(),
        "size": sizes.astype(np.int64),
    }
    centroid_columns["turn"] = _greedy_tour_order(centroids)
    return pa.table(
        dict(zip(metadata.column_names, metadata.columns, strict=True))
        | centroid_columns
    )


def _greedy_tour_order(centroids: np.ndarray) -> np.ndarray:
    """Return each centroid's rank in a greedy nearest-neighbour tour."""
    distances = _centroid_distances(centroids, centroids)
    ranks = np.zeros(len(centroids), np.int64)
    current = 0
    for rank in range(1, len(centroids)):
        distances[:, current] = np.inf
        current = distances[current].argmin()
        ranks[current] = rank
    return ranks


def _jittered_distances(
    points: pa.Table, children: pa.Table, place: PositionFn
) -> tuple[np.ndarray, ...]:
    """Return :func:`_centroid_distances` and a copy with seeded jitter.

    The jitter spreads tied points across centroids, so every split makes progress.
    """
    centroids = matrix_of(children["centre"])
    distances = _centroid_distances(place(points["vector"]), centroids)
    rng = np.random.default_rng(list(children["child"][0].as_py().encode()))
    return distances, distances + rng.random(distances.shape) * _tie_tolerance(
        centroids
    )


def _choose_children(
    points: pa.Table,
    children: pa.Table,
    place: PositionFn,
    cell_size: int,
    borders: bool,
) -> pa.Table:
    """Add ``steps``: the child cells each point probes, nearest first, up to its probe budget.

    A leaf cell uses one probe, and a cell that will be split uses half of the remaining probes.
    ``margins`` rows are appended as in :func:`_assign_to_children`, each with a single step
    pointing to its child.
    """
    points = points.sort_by("key")
    children = children.sort_by("child")
    is_query = points["id"].is_null().to_numpy() | borders
    budget = np.where(is_query, points["probes"].to_numpy(), 1)
    distances, jittered = _jittered_distances(points, children, place)
    if borders:
        jittered[_far_from_border(place(points["vector"]), children, jittered)] = np.inf
    nearest = jittered.argsort(axis=1)[:, : budget.max()]
    is_near = np.isfinite(np.take_along_axis(jittered, nearest, axis=1))
    allocations = np.zeros_like(nearest)
    for rank, is_oversized in enumerate(
        children["size"].to_numpy()[nearest.T] > cell_size
    ):
        allocations[:, rank] = (
            np.where(is_oversized, (budget + 1) // 2, np.minimum(budget, 1))
            * is_near[:, rank]
        )
        budget = budget - allocations[:, rank]
    if borders:
        allocations[:, 0] += budget
    rows, ranks = allocations.nonzero()
    child_names = children["child"].combine_chunks().take(nearest[rows, ranks])
    is_home = points["is_home"].to_numpy()[rows] & (ranks == 0)
    steps = pa.StructArray.from_arrays(
        [child_names, allocations[rows, ranks], is_home], _PROBE_STEP_SCHEMA.names
    )
    assigned = points.append_column(
        "steps", to_list_array(steps, np.count_nonzero(allocations, axis=1))
    )

    margins = _measure_margins(points, children, distances, nearest[:, 0])
    margin_steps = pa.array(
        [[{"cell": name}] for name in margins["cell"].to_pylist()], assigned[-1].type
    )
    margins = margins.append_column("steps", margin_steps)
    return pa.concat_tables([assigned, margins], promote_options="default")


def _far_from_border(
    positions: np.ndarray, children: pa.Table, distances: np.ndarray
) -> np.ndarray:
    """Flag point-child pairs where the point is too far from the border to have neighbours there.

    The threshold is estimated from nearest-neighbour links among the given points. They are a
    random sample of their cell, so the links in the full cell are shorter.
    """
    centroids = matrix_of(children["centre"])
    nearest = distances.argmin(axis=1)
    pairwise_distances = np.stack(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    border_distances = (distances - distances.min(axis=1, keepdims=True)) / (
        2 * pairwise_distances[nearest] + _tie_tolerance(centroids)
    )
    k = min(BORDER_LINKS, len(positions) - 1)
    neighbours = _centroid_distances(positions[:BORDER_SAMPLE], positions).argpartition(
        k
    )[:, : k + 1]
    crossing_distances = np.take_along_axis(
        border_distances[:BORDER_SAMPLE], nearest[neighbours], axis=1
    )
    return border_distances > np.quantile(crossing_distances, BORDER_SHARE)


def _assign_to_children(
    points: pa.Table, children: pa.Table, place: PositionFn
) -> pa.Table:
    """Assign points to their nearest child and append a ``margins`` row per child with candidates.

    A margin is the minimum, over a child's candidates, of the squared distance to a sibling's
    centroid minus the squared distance to the child's centroid.
    """
    points = points.sort_by("key")
    children = children.sort_by("child")
    distances, jittered = _jittered_distances(points, children, place)
    nearest = jittered.argmin(axis=1)
    assigned = points.drop_columns("cell").append_column(
        "cell", children["child"].take(nearest)
    )
    margins = _measure_margins(points, children, distances, nearest)
    return pa.concat_tables([assigned, margins], promote_options="default")


def _measure_margins(
    points: pa.Table, children: pa.Table, distances: np.ndarray, nearest: np.ndarray
) -> pa.Table:
    is_candidate = points["id"].is_valid().to_numpy()
    non_empty_children = np.unique(nearest[is_candidate])
    deltas = distances - np.take_along_axis(distances, nearest[:, None], axis=1)
    margins = [
        deltas[is_candidate & (nearest == child)].min(axis=0)
        for child in non_empty_children
    ]
    return pa.table(
        {"cell": children["child"].take(non_empty_children), "margins": margins}
    )


def _route_queries(
    queries: pa.Table, children: pa.Table, place: PositionFn
) -> pa.Table:
    """Add ``stops``: the child cells within each query's search radius, grouped by bundle.

    Queries with no cells to search are dropped. Pruning relies on a child's candidates lying at
    least their margin beyond the hyperplane bisecting its centroid and the query's nearest one.
    """
    children = children.sort_by("child")
    centroids = matrix_of(children["centre"])
    default_margins = [np.inf] * len(centroids)
    margins = np.array(
        [row or default_margins for row in children["margins"].to_pylist()]
    )
    pairwise_distances = np.stack(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )

    distances = _centroid_distances(place(queries["vector"]), centroids)
    nearest = distances.argmin(axis=1)
    deltas = (
        distances - distances.min(axis=1, keepdims=True) - 2 * _tie_tolerance(centroids)
    )
    slope = 2 * pairwise_distances[nearest] + _tie_tolerance(centroids)
    radius = queries["reach"].to_numpy()[:, None]
    within = ~((deltas + margins.T[nearest]) / slope > radius)
    child_names = children["child"].combine_chunks()
    home_idx = pc.index_in(queries["home"], child_names).fill_null(-1)
    within &= home_idx.to_numpy()[:, None] != np.arange(len(children))
    if "probed" in queries.column_names:
        probed = queries["probed"].combine_chunks()
        probed_idx = pc.index_in(probed.flatten(), child_names).fill_null(-1).to_numpy()
        within[
            pc.list_parent_indices(probed).to_numpy()[probed_idx >= 0],
            probed_idx[probed_idx >= 0],
        ] = False
    return queries.append_column(
        "stops", _build_search_targets(within, children)
    ).filter(within.any(axis=1))


def _build_search_targets(within: np.ndarray, children: pa.Table) -> pa.ListArray:
    """Convert each row of a mask over ``children`` to a list of bundles and their ``seats``."""
    bundles = children["bundle"].combine_chunks().dictionary_encode()
    bundle_idx = bundles.indices.to_numpy()
    bundle_order = bundle_idx.argsort()
    rows, columns = within[:, bundle_order].nonzero()
    child_idx = bundle_order[columns]
    group_starts = np.flatnonzero(
        np.diff(rows * len(children) + bundle_idx[child_idx], prepend=-1)
    )
    seats = to_list_array(
        children["seat"].take(child_idx), np.diff(group_starts, append=len(child_idx))
    )
    bundle_names = bundles.dictionary.take(bundle_idx[child_idx[group_starts]])
    targets = pa.StructArray.from_arrays(
        [bundle_names, seats], _SEARCH_TARGET_SCHEMA.names
    )
    return to_list_array(
        targets, np.bincount(rows[group_starts], minlength=len(within))
    )
