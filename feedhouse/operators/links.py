"""Per-block kernels run by each task of the approximate neighbour search; see ``descent``."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType, BinaryType

from feedhouse import schemas
from feedhouse.functions.arrays import (
    left_join_columns,
    to_list_array,
    matrix_of,
    concat_ranges,
    unit_rows,
)
from feedhouse.operators.neighbours import (
    HIT_COLUMNS,
    UNTILED_ROWS,
    nearest_rows,
    cache_sized_slices,
)
from feedhouse.operators.tiles import DECIMALS, PRECISION, UNLIMITED, search_tiles
from feedhouse.session import BroadcastTuple

# Quantised codes cannot rank cosine distances below this fraction of their residual's squared norm.
RESOLUTION = 0.1
MAX_PENDING_LINKS = 1 << 21
# Minimum fraction of a region that each node is compared with. Region size is bounded.
MIN_SCANNED_SHARE = 0.3

# A node's links: the target nodes, their blocks and the quantised distances to them.
CANDIDATE_LINKS_SCHEMA = schemas.schema(
    node=schemas.LONG,
    block=schemas.INT,
    others=ArrayType(schemas.LONG),
    blocks=ArrayType(schemas.INT),
    distances=schemas.VECTOR,
)
NEIGHBOUR_LISTS_SCHEMA = schemas.schema(
    CANDIDATE_LINKS_SCHEMA,
    group=schemas.LONG,
    family=schemas.LONG,
    code=BinaryType(),
    is_new=ArrayType(schemas.BOOLEAN),
    n_new=schemas.LONG,
    is_blurred=schemas.BOOLEAN,
)


class _Links(NamedTuple):
    """Edge list from source row indices (``owners``) to target row indices, with distances."""

    owners: np.ndarray
    targets: np.ndarray
    distances: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return self.owners << 32 | self.targets

    def best(self, width: int) -> "_Links":
        """Deduplicate, keeping the first, and return each source's ``width`` nearest in order."""
        unique_idx = np.flatnonzero(~pd.Index(self.pairs).duplicated())
        distances = np.maximum(self.distances[unique_idx], 0, dtype=np.float32)
        order = (
            self.owners[unique_idx] << 32 | np.abs(distances).view(np.int32)
        ).argsort()
        order = order[concat_ranges(0, np.bincount(self.owners[unique_idx])) < width]
        return _Links(
            self.owners[unique_idx[order]],
            self.targets[unique_idx[order]],
            distances[order],
        )

    def as_columns(self, n_sources: int, nodes: np.ndarray, blocks: np.ndarray) -> dict:
        sizes = np.bincount(self.owners, minlength=n_sources)
        values = [nodes[self.targets], blocks[self.targets], self.distances]
        return {
            name: to_list_array(value, sizes)
            for name, value in zip(CANDIDATE_LINKS_SCHEMA.names[2:], values)
        }


def _augment_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two augmented matrices whose row dot products are half the squared distances."""
    centred = positions - positions.mean(axis=0)
    half_sq_norms = (centred * centred).sum(axis=1) / 2
    ones = np.ones(len(centred))
    left = [centred, half_sq_norms, ones]
    right = [-centred, ones, half_sq_norms]
    return np.column_stack(left).astype(np.float32), np.column_stack(right).astype(
        np.float32
    )


def code_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise distances from :func:`_augment_positions` matrices, optionally batched."""
    return left @ right.swapaxes(-1, -2)


def _quantised_distances(
    queries: pa.Table, candidates: pa.Table, book: BroadcastTuple
) -> np.ndarray:
    """Compute pairwise distances from quantised codes, with infinity for excluded pairs."""
    codes = pa.chunked_array([*queries["code"].chunks, *candidates["code"].chunks])
    left, right = _augment_positions(book.value.decode(codes))
    distances = code_distances(left[: len(queries)], right[len(queries) :])
    return _mask_excluded_pairs(distances, queries, candidates)


def _mask_excluded_pairs(
    distances: np.ndarray, queries: pa.Table, candidates: pa.Table
) -> np.ndarray:
    same_group, same_family = (
        queries[name].to_numpy()[:, None] == candidates[name].to_numpy()
        for name in ("group", "family")
    )
    distances[same_family | ~same_group] = np.inf
    return distances


def _exact_distances(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Compute pairwise cosine distances from full vectors, with infinity for excluded pairs."""
    distances = 1 - unit_rows(queries["vector"]) @ unit_rows(candidates["vector"]).T
    return _mask_excluded_pairs(distances, queries, candidates)


def count_closer_nodes(
    queries: pa.Table, others: pa.Table, book: BroadcastTuple | None
) -> np.ndarray:
    """For each link of the query nodes, count the ``others`` that are closer than its target.

    Compares nodes by ``code`` if the codebook ``book`` is given, and by ``vector`` otherwise.
    """
    distances = (
        _quantised_distances(queries, others, book)
        if book
        else _exact_distances(queries, others)
    )
    thresholds = matrix_of(queries["distances"]) - PRECISION
    rows, columns = (distances < thresholds[:, -1:]).nonzero()
    counts = np.zeros(thresholds.shape, np.int64)
    np.add.at(counts, rows, distances[rows, columns, None] < thresholds[rows])
    return counts


def search_region(
    queries: pa.Table, candidates: pa.Table, k: int, scanned: int, counts_itself: bool
) -> pa.Table:
    """Find each query's k nearest ids among roughly the ``scanned`` closest candidates.

    Distances are exact, and encoded as fixed-point integers to reduce shuffle size.
    A query that is also a candidate arrives without its vector.
    """
    if not len(candidates):
        return pa.table(dict.fromkeys(["node", "cell", "is_whole", *HIT_COLUMNS], []))
    queries = left_join_columns(queries.sort_by("node"), candidates, "node", "vector")
    candidates = candidates.take(pc.sort_indices(pc.list_element(candidates["ids"], 0)))
    tables = (queries, candidates)
    families = (
        None if counts_itself else tuple(table["family"].to_numpy() for table in tables)
    )
    search_args = (
        *(unit_rows(table["vector"]) for table in tables),
        np.full(len(queries), UNLIMITED),
        k,
    )
    scan_fraction = max(scanned / len(candidates), MIN_SCANNED_SHARE)
    if len(candidates) <= min(scanned, UNTILED_ROWS):
        query_idx, candidate_idx, distances = nearest_rows(*search_args, families)
    else:
        query_idx, candidate_idx, distances = search_tiles(
            *search_args, families, scan_fraction, code_distances
        )

    ids = candidates["ids"].take(candidate_idx)
    link_idx = pc.list_parent_indices(ids).to_numpy()
    scaled_distances = np.rint(distances * 10**DECIMALS).astype(np.int32)
    hits = pa.table(
        [query_idx[link_idx], scaled_distances[link_idx], pc.list_flatten(ids)],
        ["row", *HIT_COLUMNS],
    )
    sizes = np.bincount(query_idx[link_idx], minlength=len(queries))
    hits = hits.sort_by([(name, "ascending") for name in hits.column_names])
    hits = hits.filter(concat_ranges(0, sizes) < k)
    query_cols = {
        "node": queries["node"],
        "cell": pc.if_else(queries["is_home"], queries["cell"], None),
        "is_whole": pc.and_(queries["is_whole"], scan_fraction >= 1),
    }
    return pa.table(
        query_cols
        | {
            name: to_list_array(hits[name], np.minimum(sizes, k))
            for name in HIT_COLUMNS
        }
    )


def probe(
    queries: pa.Table, candidates: pa.Table, book: BroadcastTuple, width: int
) -> pa.Table:
    """Return unsorted links from each query to its ``width`` nearest candidates in a cell."""
    if not len(candidates):
        return pa.table(dict.fromkeys(CANDIDATE_LINKS_SCHEMA.names, []))
    queries, candidates = queries.sort_by("node"), candidates.sort_by("node")
    distance_matrix = _quantised_distances(queries, candidates, book)
    nearest_idx = distance_matrix.argpartition(min(width, len(candidates)) - 1, axis=1)[
        :, :width
    ]
    distances = np.take_along_axis(distance_matrix, nearest_idx, axis=1)
    is_allowed = np.isfinite(distances)
    links = _Links(
        is_allowed.nonzero()[0], nearest_idx[is_allowed], distances[is_allowed]
    )
    nodes, blocks = (candidates[name].to_numpy() for name in ("node", "block"))
    query_cols = {"node": queries["node"], "block": np.full(len(queries), blocks[0])}
    return pa.table(query_cols | links.as_columns(len(queries), nodes, blocks))


def join_circles(
    neighbourhoods: pa.Table, members: pa.Table, book: BroadcastTuple, width: int
) -> pa.Table:
    """Run the NN-Descent local join, comparing each neighbourhood's new members with all members.

    Only links closer than the source node's ``limit`` are kept.
    """
    members = members.sort_by("node")
    nodes, families, home_blocks = (
        members[name].to_numpy() for name in ("node", "family", "home")
    )
    candidate_matrix, n_new = _build_candidate_matrix(neighbourhoods, nodes)
    left, right = _augment_positions(book.value.decode(members["code"]))
    thresholds = members["limit"].to_numpy() - PRECISION / 10

    def select_best_links(batches: list[tuple]) -> _Links:
        sources, targets, distances = map(np.concatenate, zip(*batches, strict=True))
        is_valid = (
            (sources >= 0) & (targets >= 0) & (families[sources] != families[targets])
        )
        return _Links(sources[is_valid], targets[is_valid], distances[is_valid]).best(
            width
        )

    pending_links = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for chunk in cache_sized_slices(
        len(candidate_matrix),
        candidate_matrix.shape[1] * max(candidate_matrix.shape[1], left.shape[1]),
    ):
        candidates = candidate_matrix[chunk]
        max_new = n_new[chunk].max()
        new = candidates[:, :max_new]
        old = candidates[:, max_new:]
        pairwise = code_distances(left[new], right[candidates])
        for sources, targets, distances in (
            (new, candidates, pairwise),
            (old, new, pairwise[:, :, max_new:].mT),
        ):
            closer_idx = np.flatnonzero(distances < thresholds[sources][:, :, None])
            centre, row, column = np.unravel_index(
                closer_idx, np.maximum(distances.shape, 1)
            )
            pending_links.append(
                (
                    sources[centre, row],
                    targets[centre, column],
                    distances[centre, row, column],
                )
            )
        if sum(len(batch[0]) for batch in pending_links[1:]) > MAX_PENDING_LINKS:
            pending_links = [select_best_links(pending_links)]

    links = select_best_links(pending_links)
    source_cols = {"node": nodes, "block": members["block"]}
    candidate_links = pa.table(
        source_cols | links.as_columns(len(nodes), nodes, home_blocks)
    )
    return candidate_links.take(np.flatnonzero(np.bincount(links.owners)))


def _build_candidate_matrix(
    neighbourhoods: pa.Table, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbourhoods with new members, sorted by new-member count, and those counts.

    Each neighbourhood is a row of indices into ``nodes``, new members first, padded with -1.
    """
    centres = pd.factorize(neighbourhoods["centre"].to_numpy(), sort=True)[0]
    member_idx = pd.Index(nodes).get_indexer(neighbourhoods["node"].to_numpy())
    packed_keys = np.sort(
        (2 * centres + ~neighbourhoods["is_new"].to_numpy()) << 32 | member_idx
    )
    # Deduplicate members that are both forward and reverse neighbours.
    packed_keys = packed_keys[~pd.Index(packed_keys | 1 << 32).duplicated()]
    centres, is_old = np.divmod(packed_keys >> 32, 2)
    sizes = np.bincount(centres)
    candidate_matrix = np.full((len(sizes), sizes.max()), -1)
    candidate_matrix[centres, concat_ranges(0, sizes)] = packed_keys.astype(np.int32)
    n_new = np.bincount(centres[is_old == 0], minlength=len(sizes))
    order = n_new.argsort(kind="stable")[np.count_nonzero(n_new == 0) :]
    return candidate_matrix[order], n_new[order]


def merge_links(rows: pa.Table, book: BroadcastTuple, width: int) -> pa.Table:
    """Merge candidate links into each node's neighbour list, keeping the ``width`` nearest.

    A node's existing list is in the row with a non-null ``code``; its other rows are candidates.
    """
    rows = rows.sort_by([(name, "ascending") for name in ("node", "family", "block")])
    is_existing = rows["code"].is_valid().to_numpy()
    existing = rows.filter(is_existing)
    row_idx = pc.list_parent_indices(rows["others"]).to_numpy()
    target_nodes, blocks, distances = (
        pc.list_flatten(rows[n]).to_numpy() for n in CANDIDATE_LINKS_SCHEMA.names[2:]
    )
    targets, nodes = pd.factorize(target_nodes)
    home_blocks = np.empty(len(nodes), np.int32)
    home_blocks[targets] = blocks

    all_links = _Links((np.cumsum(is_existing) - 1)[row_idx], targets, distances)
    links = all_links.best(width)
    is_new = ~pd.Index(links.pairs).isin(all_links.pairs[is_existing[row_idx]])
    sizes = np.bincount(links.owners, minlength=len(existing))
    max_distances = np.append(0, links.distances)[np.cumsum(sizes)]
    resolution_limits = RESOLUTION * book.value.unpack(existing["code"])["length"] ** 2
    columns = {
        name: existing[name] for name in ("node", "block", "group", "family", "code")
    } | {
        **links.as_columns(len(existing), nodes, home_blocks),
        "is_new": to_list_array(is_new, sizes),
        "n_new": np.bincount(links.owners[is_new], minlength=len(existing)),
        "is_blurred": (sizes == width) & (max_distances < resolution_limits),
    }
    return pa.table(columns).select(NEIGHBOUR_LISTS_SCHEMA.names)


def measure(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Compute exact distances from each query to every id of its ``others`` in ``candidates``."""
    candidate_idx = pc.index_in(
        pc.list_flatten(queries["others"]), candidates["node"].combine_chunks()
    )
    query_idx = (
        pc.list_parent_indices(queries["others"])
        .filter(candidate_idx.is_valid())
        .to_numpy()
    )
    candidate_idx = candidate_idx.drop_null().to_numpy()
    query_vectors = unit_rows(queries["vector"])
    candidate_vectors = unit_rows(candidates["vector"])
    cosines = np.empty(len(query_idx))
    for chunk in cache_sized_slices(len(query_idx), query_vectors.shape[1]):
        cosines[chunk] = np.einsum(
            "ij,ij->i",
            query_vectors[query_idx[chunk]],
            candidate_vectors[candidate_idx[chunk]],
        )

    ids = candidates["ids"].take(candidate_idx)
    link_idx = pc.list_parent_indices(ids).to_numpy()
    sizes = np.bincount(query_idx[link_idx], minlength=len(queries))
    hits = [np.abs((1 - cosines).round(DECIMALS))[link_idx], pc.list_flatten(ids)]
    return pa.table(
        [queries["node"], *(to_list_array(column, sizes) for column in hits)],
        ["node", *HIT_COLUMNS],
    )
