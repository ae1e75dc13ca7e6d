"""A k-nearest-neighbour join that never forms all pairs and never gathers a large group.

1. Copies collapse: equal queries are searched once, and of equal candidates only the few with
   the lowest ids can ever be returned. A point that is both query and candidate is a single row.
2. Groups with many candidates are split into cells of nearby vectors (see ``cells``).
3. Each query searches its own cell. Its k-th distance there bounds how far it has to look.
4. It then visits only the cells within that reach, and the best of all its visits are kept.
   Sibling cells are bundled, and a query's vector is sent once to a bundle, not to each cell.

Step 4 is exact, but reaches ever more cells where vectors have no structure. A probing search
uses smaller cells and visits several of the nearest in step 3, so that step 4 is left only with
the queries whose k-th distance still reaches a cell they have not seen.

A task holds one cell or bundle and one block of queries, and emits at most k neighbours per query
and cell.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from feedhouse import schemas
from feedhouse.functions.arrays import filled_from, lists_of, matrix_of, unit_rows
from feedhouse.functions.keys import digest, group_key
from feedhouse.functions.vectors import is_zero
from feedhouse.operators.cells import (
    Place,
    bundles_in_reach,
    in_bundles,
    probe_cells,
    split_cells,
)
from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import attach, map_blocks, spread
from feedhouse.operators.ranking import first_rows, top_rows
from feedhouse.operators.tiles import (
    DECIMALS,
    NO_HITS,
    PRECISION,
    UNLIMITED,
    Hits,
    choose,
    search_tiles,
)
from feedhouse.storage.scratch import materialize

HOME_BLOCK_ROWS = 2048
FAR_BLOCK_ROWS = 16384
MAX_TASK_ROWS = 2**18
DISTANCES_IN_CACHE = 2**19
# Up to so many candidates, measuring every pair is less work than cutting them into tiles.
UNTILED_ROWS = 4096
# Equal vectors of different families all stay candidates, unless they are more than so many.
MAX_COPIES = 256
HIT = ["distance", "neighbour_id"]
TRAITS = ["vector", "family"]


@dataclass(frozen=True)
class Metric:
    """A distance, and how far apart two Euclidean positions at that distance can lie."""

    place: Place
    between: Callable[[np.ndarray, np.ndarray], np.ndarray]
    span: Callable


def _cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    similarity = left @ right.T
    return np.subtract(1, similarity, out=similarity)


def _euclidean(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T, strict=True))
    )


COSINE = Metric(unit_rows, _cosine, lambda distance: (2 * distance) ** 0.5)
EUCLIDEAN = Metric(matrix_of, _euclidean, lambda distance: distance)


@dataclass(frozen=True)
class Search:
    """Where to search first, and how many candidates one task may hold.

    With ``probes``, groups are cut into cells of about ``probed_size`` candidates, and a query
    starts in so many of the nearest instead of its own alone. Either way it goes on to every other
    cell in its reach, so these settings decide the cost and never the neighbours.

    Without probes, a search by cosine lets the cells and bundles of a very large group outgrow
    ``cell_size``, until their vectors have ``task_values`` coordinates in all.
    """

    probes: int | None = None
    probed_size: int = 160
    cell_size: int = 8192
    task_values: int = 0


EXACT = Search(task_values=2**23)


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    within: Sequence[str] = (),
    differing_in: Column | None = None,
    metric: Metric = COSINE,
    search: Search = EXACT,
) -> DataFrame:
    """``queries`` with ``neighbours``: up to k ``(distance, neighbour_id)``, nearest first.

    Both sides have a ``vector`` of finite numbers and the ``within`` columns, on which they must
    agree; candidates also have a unique ``id``. A candidate on which ``differing_in`` has the
    query's own value is passed over. ``cell`` names the bounded group of nearby vectors that the
    query fell into.
    """
    exclusive = differing_in is not None
    has_twins = exclusive and metric is COSINE
    family = digest(differing_in) if exclusive else lit(None).cast("binary")
    root = group_key(within)
    asked = queries.withColumns(
        {"_root": root, "_family": family, "_vector": col("vector")}
    )
    if has_twins:
        asked = _in_twin(asked, is_zero(col("vector")), "_root", "_vector")
    asked = asked.withColumn("_key", digest("_root", "_family", "_vector"))

    offered = candidates.select(
        root.alias("cell"), family.alias("family"), "vector", "id"
    )
    if queries is candidates and not search.probes:
        points = _joint_points(offered, k, exclusive, has_twins)
    else:
        points = _separate_points(asked, offered, k, exclusive, has_twins)
    method = _search_probes if search.probes else _search_exactly
    found = method(points.withColumn("root", col("cell")), k, metric, search)
    answered = attach(
        asked, found.withColumnRenamed("key", "_key"), ["_key"], is_written=True
    )
    return answered.select(*queries.columns, "cell", "neighbours")


def to_steps(distance: Column) -> Column:
    """A cosine distance as a whole number of its last decimal, which loses nothing."""
    return rint(distance * 10**DECIMALS).cast("int")


def from_steps(steps: Column) -> Column:
    """Undo :func:`to_steps`."""
    return steps / 10**DECIMALS


def pack(lists: DataFrame) -> DataFrame:
    """``lists`` with their ``neighbours`` by cosine as two plain arrays, which travel lighter."""
    steps = transform("neighbours.distance", to_steps).alias("distance")
    ids = col("neighbours.neighbour_id").alias("neighbour_id")
    return lists.withColumn("neighbours", struct(steps, ids))


def unpack(lists: DataFrame) -> DataFrame:
    """Undo :func:`pack`."""

    def hit(steps: Column, neighbour: Column) -> Column:
        return struct(
            from_steps(steps).alias("distance"), neighbour.alias("neighbour_id")
        )

    hits = zip_with("neighbours.distance", "neighbours.neighbour_id", hit)
    return lists.withColumn("neighbours", hits)


def _in_twin(
    points: DataFrame, moves: Column, group: str = "cell", vector: str = "vector"
) -> DataFrame:
    """A zero vector is equally far from everything and would visit every cell of its group.

    It gets a twin of the group instead in which all vectors are zero and so collapse as copies.
    """
    origin = array(lit(0)).cast(points.schema[vector].dataType)
    return points.withColumns(
        {
            group: when(moves, concat(group, lit("zero"))).otherwise(col(group)),
            vector: when(moves, origin).otherwise(col(vector)),
        }
    )


def _separate_points(
    asked: DataFrame, offered: DataFrame, k: int, exclusive: bool, has_twins: bool
) -> DataFrame:
    """A row that ``asks`` for each distinct query, and one with an ``id`` for each candidate."""
    distinct = first_rows(
        asked.select("_root", "_family", "_vector", "_key"), ["_key"], ["_root"]
    )
    distinct = distinct.toDF("cell", "family", "vector", "key").withColumn(
        "asks", lit(True)
    )
    if has_twins:
        offered = offered.unionByName(_in_twin(offered, lit(True)))
    return materialize(
        union_all([distinct, _thin(offered, k, exclusive)]), "search-points"
    )


def _joint_points(
    offered: DataFrame, k: int, exclusive: bool, has_twins: bool
) -> DataFrame:
    """:func:`_separate_points` for a search among the candidates: the first of equal ones asks."""
    key = digest("cell", "family", "vector")
    is_first = col("copy") == 1
    kept = materialize(top_rows(offered, [key], ["id"], k, "copy"), "search-points")
    own_key = when(is_first, key).otherwise(digest("cell", "family", "vector", "copy"))
    points = kept.withColumns({"key": own_key, "asks": is_first}).drop("copy")
    if not exclusive:
        return points

    zero, twins = is_zero(col("vector")), []
    if has_twins:
        asking = _in_twin(points.filter(col("asks") & zero), lit(True)).withColumn(
            "key", key
        )
        answering = _thin(_in_twin(kept.drop("copy"), lit(True)), k, exclusive)
        twins = [materialize(union_all([asking.drop("id"), answering]), "search-twins")]
        points = points.withColumn("asks", col("asks") & ~zero)
    same = digest("cell", "vector").alias("same")
    most = max(MAX_COPIES, 2 * k)
    copies = top_rows(
        kept.select(same, col("id").alias("last")), ["same"], ["last"], most, "at"
    )
    crowds = materialize(copies.filter(col("at") == most).drop("at"), "crowded-vectors")
    points = points.select("*", same).join(broadcast(crowds), "same", "left")
    needed = when(col("last").isNull() | (col("id") <= col("last")), col("id"))
    return union_all([points.withColumn("id", needed).drop("same", "last"), *twins])


def _thin(candidates: DataFrame, k: int, exclusive: bool) -> DataFrame:
    """Of equal vectors, the lowest ids: enough to leave k whichever family is passed over."""
    copies = candidates.withColumn("key", digest("cell", "vector"))
    if exclusive:
        copies = first_rows(copies, ["key", "family"], ["id"], k)
    kept = top_rows(copies, ["key"], ["id"], 2 * k if exclusive else k, "copy")
    return kept.withColumn("key", digest("key", "copy")).drop("copy")


def _visit(
    visitors: DataFrame,
    candidates: DataFrame,
    work: Callable,
    block_rows: int,
    *keep: str,
) -> DataFrame:
    """What each visitor finds in its ``cell``, as an array of ``hits``."""
    found = schemas.schema(
        visitors.select(*keep).schema,
        distance=ArrayType(schemas.DOUBLE),
        neighbour_id=ArrayType(candidates.schema["id"].dataType),
    )
    candidates = candidates.drop("root", "asks", "probes", "is_home")
    blocks = {"key": "cell", "salt": "key", "block_rows": block_rows}
    lists = map_blocks(visitors, candidates, work, found, **blocks)
    return lists.select(*keep, arrays_zip(*HIT).alias("hits"))


def _search_exactly(
    points: DataFrame, k: int, metric: Metric, search: Search
) -> DataFrame:
    # Only cosines are searched by tiles, which a large cell needs.
    sample = points.select(array_size("vector")).filter(~is_zero(col("vector"))).first()
    task_size = search.task_values // sample[0] if sample and metric is COSINE else 0
    task_size = min(task_size, MAX_TASK_ROWS)
    points, levels = split_cells(points, metric.place, search.cell_size, task_size)
    candidates = points.filter(col("id").isNotNull())
    # A query that is a candidate too finds its vector in its cell.
    brought = {name: when(col("id").isNull(), col(name)) for name in TRAITS}
    queries = points.filter("asks").withColumns(brought).drop("id", "asks")

    def near(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        return _search_cell(
            filled_from(visitors, residents, "key", *TRAITS), residents, k, metric
        )

    unlimited = queries.withColumn("limit", lit(UNLIMITED))
    if not levels:
        at_home = _visit(unlimited, candidates, near, HOME_BLOCK_ROWS, "key", "cell")
        return materialize(_as_lists(at_home), "neighbours")

    # Every block of queries gets a copy of its cell, so blocks have to grow with the cells.
    home_rows, far_rows = (
        max(rows, task_size // 2) for rows in (HOME_BLOCK_ROWS, FAR_BLOCK_ROWS)
    )
    at_home = _visit(unlimited, candidates, near, home_rows, *queries.columns)
    return _search_in_reach(at_home, candidates, levels, k, metric, far_rows)


def _as_lists(found: DataFrame) -> DataFrame:
    return found.select("key", "cell", sort_array("hits").alias("neighbours"))


def _search_in_reach(
    at_home: DataFrame,
    candidates: DataFrame,
    levels: list[DataFrame],
    k: int,
    metric: Metric,
    block_rows: int = FAR_BLOCK_ROWS,
) -> DataFrame:
    """Complete each query's first ``hits`` from the other cells that could hold a nearer one."""
    is_split = col("cell") != col("root")
    needed = {name: when(is_split, col(name)) for name in TRAITS}
    at_home = materialize(at_home.withColumns(needed), "search-home")
    whole = at_home.filter(~is_split)
    at_home = at_home.filter(is_split)
    worst = when(array_size("hits") == k, array_max("hits.distance") + PRECISION)
    travellers = (
        at_home.withColumn("limit", worst.otherwise(UNLIMITED))
        .withColumn("reach", metric.span(col("limit")))
        .withColumns({"home": col("cell"), "cell": col("root")})
        .drop("root", "hits")
    )
    visits = bundles_in_reach(travellers, levels, metric.place).drop(
        "home", "probed", "reach"
    )
    far = partial(_search_bundle, k=k, metric=metric)
    abroad = _visit(
        visits, in_bundles(candidates.drop("key"), levels), far, block_rows, "key"
    )
    abroad = (
        first_rows(abroad.select("key", inline("hits")), ["key"], HIT, k)
        .groupBy("key")
        .agg(collect_list(struct(*HIT)).alias("abroad"))
    )
    merged = sort_array(concat("hits", coalesce("abroad", array())))
    completed = at_home.join(abroad, "key", "left").select(
        "key", "cell", F.slice(merged, 1, k).alias("neighbours")
    )
    return materialize(completed, "neighbours").unionByName(_as_lists(whole))


def _search_probes(
    points: DataFrame, k: int, metric: Metric, search: Search
) -> DataFrame:
    levels: list[DataFrame] = []
    sizes = (search.probed_size, search.cell_size)
    points = probe_cells(
        points.drop("asks"), metric.place, search.probes, *sizes, levels
    )
    candidates = points.filter(col("id").isNotNull()).drop("key")
    queries = points.filter(col("id").isNull()).drop("id", "probes")

    visitors = queries.drop("root", "is_home").withColumn("limit", lit(UNLIMITED))
    work = partial(_search_cell, k=k, metric=metric)
    found = _visit(visitors, candidates, work, FAR_BLOCK_ROWS, "key", "cell")
    if not levels:
        return materialize(_as_lists(found), "neighbours")

    best = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
    found = (
        spread(found, "key")
        .groupBy("key")
        .agg(collect_list("cell").alias("probed"), best.alias("hits"))
    )
    at_home = queries.filter("is_home").drop("is_home").join(found, "key")
    return _search_in_reach(at_home, candidates, levels, k, metric)


def strips(queries: int, candidates: int) -> list[slice]:
    """Runs of queries whose distances to all candidates fit the processor's cache."""
    step = max(1, DISTANCES_IN_CACHE // candidates)
    return [slice(start, start + step) for start in range(0, queries, step)]


def _search_bundle(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """Search each cell of a bundle for the queries that list its seat."""
    seats = queries["seats"].combine_chunks()
    held = candidates["seat"].to_numpy()
    visitors = pc.list_parent_indices(seats).to_numpy()
    wanted = seats.flatten().to_numpy()
    queries = queries.drop_columns("seats").combine_chunks()
    cells = (
        (queries.take(visitors[wanted == seat]), candidates.filter(held == seat))
        for seat in np.unique(wanted)
    )
    return pa.concat_tables(_search_far_cell(*cell, k, metric) for cell in cells)


def _search_far_cell(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """Most visitors find nothing, so a quick pass in single precision sends those away first."""
    if _is_tiled(metric, len(candidates)):
        return _search_cell(queries, candidates, k, metric)
    hopeful = np.zeros(len(queries), bool)
    if len(candidates):
        asking = metric.place(queries["vector"])
        offered = metric.place(candidates["vector"])
        own = (asking**2).sum(axis=1)
        theirs = (offered**2).sum(axis=1)
        left = np.column_stack([asking, np.ones(len(asking))]).astype(np.float32)
        right = np.vstack([-2 * offered.T, theirs]).astype(np.float32)
        least = [
            (left[rows] @ right).min(axis=1)
            for rows in strips(len(asking), len(offered))
        ]
        error = 4 * len(right) * np.finfo(np.float32).eps * (own + theirs.max())
        closest = np.sqrt(np.maximum(own + np.concatenate(least) - error, 0))
        hopeful = ~(closest > metric.span(queries["limit"].to_numpy())) | np.isinf(
            closest
        )
    return _search_cell(queries.filter(hopeful), candidates, k, metric)


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """``queries`` with the k nearest of the candidates that lie within their ``limit``."""
    candidates = candidates.sort_by("id")
    rows, columns, distances = NO_HITS
    if len(queries) and len(candidates):
        asking = metric.place(queries["vector"])
        offered = metric.place(candidates["vector"])
        names = candidates["family"].drop_null().unique()
        own = pc.index_in(queries["family"], names).fill_null(-1).to_numpy()
        theirs = pc.index_in(candidates["family"], names).fill_null(-2).to_numpy()
        limits = queries["limit"].to_numpy()
        families = (own, theirs) if len(names) else None
        rows, columns, distances = nearest_rows(
            asking, offered, limits, k, families, metric
        )

    counts = np.bincount(rows, minlength=len(queries))
    return queries.append_column("distance", lists_of(distances, counts)).append_column(
        "neighbour_id", lists_of(candidates["id"].take(columns), counts)
    )


def _is_tiled(metric: Metric, n_candidates: int) -> bool:
    return metric.between is _cosine and n_candidates > UNTILED_ROWS


def nearest_rows(
    asking: np.ndarray,
    offered: np.ndarray,
    limits: np.ndarray,
    k: int,
    families: tuple[np.ndarray, np.ndarray] | None,
    metric: Metric = COSINE,
) -> Hits:
    """For each row of ``asking``, the k nearest ``offered`` of other families within its limit."""
    if _is_tiled(metric, len(offered)):
        return search_tiles(asking, offered, limits, k, families)
    found = []
    for strip in strips(len(asking), len(offered)):
        between = metric.between(asking[strip], offered)
        if families:
            between[families[0][strip, None] == families[1]] = np.inf
        rows, columns, distances = choose(between, limits[strip], k)
        found.append((rows + strip.start, columns, distances))
    return tuple(map(np.concatenate, zip(*found, strict=True)))
