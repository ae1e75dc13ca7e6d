"""How one task finds the nearest of many candidates by cosine, without measuring every pair.

The candidates are cut into *tiles* of nearby vectors. A quick pass in single precision takes each
query's least distance to each tile in its reach. The k-th least of those bounds its k-th distance,
so only the few tiles under that bound are measured in double precision.
"""

from collections.abc import Callable

import numpy as np

# Distances are compared at this precision, so that ties fall to the lowest id on any hardware.
DECIMALS = 6
PRECISION = 10.0**-DECIMALS
UNLIMITED = 1e300
TILE_ROWS = 128
STRIP_ROWS = 4096
LLOYD_STEPS = 4
MAX_PENDING_HITS = 1 << 20

# Rows, columns and distances.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
NO_HITS = (np.empty(0, int), np.empty(0, int), np.empty(0))


def search_tiles(
    asking: np.ndarray,
    offered: np.ndarray,
    limits: np.ndarray,
    k: int,
    families: tuple[np.ndarray, np.ndarray] | None = None,
    share: float = 1.0,
    products: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.inner,
) -> Hits:
    """For each unit or zero row of ``asking``, the k nearest ``offered`` within its limit.

    Rows of equal ``families``, given for both sides, are never paired. The result is exact unless
    a row is to look only into the nearest ``share`` of the tiles.
    """
    tiles = _cut(offered.astype(np.float32))
    centres = np.stack([offered[tile].mean(axis=0) for tile in tiles])
    radii = [
        np.linalg.norm(offered[tile] - at, axis=1).max()
        for tile, at in zip(tiles, centres)
    ]
    opposed = [-offered[tile].astype(np.float32) for tile in tiles]
    error = 4 * offered.shape[1] * np.finfo(np.float32).eps

    def unrelated(
        between: np.ndarray, rows: np.ndarray, tile: np.ndarray
    ) -> np.ndarray:
        if families:
            between[families[0][rows, None] == families[1][tile]] = np.inf
        return between

    found = []
    for start in range(0, len(asking), STRIP_ROWS):
        strip, bounds = (
            whole[start : start + STRIP_ROWS] for whole in (asking, limits)
        )
        wanted = _in_reach(strip, bounds, centres, np.array(radii), share)
        rough = strip.astype(np.float32)
        least = np.full(wanted.shape, np.inf, np.float32)
        for number in np.flatnonzero(wanted.any(axis=1)):
            rows = np.flatnonzero(wanted[number])
            between = products(opposed[number], rough.take(rows, axis=0)).T
            least[number, rows] = 1 + unrelated(
                between, start + rows, tiles[number]
            ).min(axis=1)
        if len(tiles) >= k:
            bounds = np.minimum(
                bounds, np.partition(least.T, k - 1)[:, k - 1] + error + PRECISION
            )

        hopeful = least <= bounds + error
        hits = [NO_HITS]
        pending = 0
        for number in np.flatnonzero(hopeful.any(axis=1)):
            rows, tile = np.flatnonzero(hopeful[number]), tiles[number]
            between = unrelated(1 - strip[rows] @ offered[tile].T, start + rows, tile)
            chosen, columns, distances = choose(between, bounds[rows], k)
            hits.append((start + rows[chosen], tile[columns], distances))
            if (pending := pending + len(chosen)) > MAX_PENDING_HITS:
                hits, pending = [_best(hits, k)], 0
        found.append(_best(hits, k))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _cut(vectors: np.ndarray) -> list[np.ndarray]:
    """The ascending row numbers of each tile: a k-means cluster, or a part of a large one."""
    centres = vectors[::TILE_ROWS].copy()
    strips = np.array_split(vectors, len(vectors) // (4 * TILE_ROWS) + 1)
    for _ in range(LLOYD_STEPS):
        halves = (centres * centres).sum(axis=1) / 2
        nearest = np.concatenate(
            [(rows @ centres.T - halves).argmax(axis=1) for rows in strips]
        )
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.transpose(
            [np.bincount(nearest, axis, len(centres)) for axis in vectors.T]
        )
        np.divide(sums, sizes[:, None], out=centres, where=sizes[:, None] > 0)
    clusters = np.split(nearest.argsort(kind="stable"), np.cumsum(sizes))
    most = 4 * TILE_ROWS
    return [
        rows[at : at + most] for rows in clusters for at in range(0, len(rows), most)
    ]


def _in_reach(
    queries: np.ndarray,
    limits: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    share: float,
) -> np.ndarray:
    """For each tile, a mask of the queries that have to look into it."""
    squared = queries @ (-2 * centres.T)
    squared += (centres * centres).sum(axis=1)
    wanted = np.ones(squared.shape, bool)
    if share < 1:
        last = int(share * len(centres))
        wanted = squared <= np.partition(squared, last)[:, [last]]
    if limits.min() < UNLIMITED:
        squared += (queries * queries).sum(axis=1, keepdims=True)
        wanted &= squared <= (np.sqrt(2 * limits)[:, None] + radii) ** 2 + PRECISION
    return np.ascontiguousarray(wanted.T)


def _best(hits: list[Hits], k: int) -> Hits:
    rows, columns, distances = map(np.concatenate, zip(*hits, strict=True))
    order = np.lexsort((columns, distances, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], columns[order], distances[order]


def choose(between: np.ndarray, limits: np.ndarray, k: int) -> Hits:
    """Row, column and rounded value of each row's k smallest entries; ties go to the left."""
    width, lanes = between.shape[1], 8 * k
    if width >= lanes and (width > 4 * TILE_ROWS or limits.max() >= UNLIMITED):
        # Each lane's minimum is a different entry, so the k-th of them bounds the row's k-th.
        minima = (
            between[:, : width - width % lanes]
            .reshape(len(between), -1, lanes)
            .min(axis=1)
        )
        limits = np.minimum(limits, np.partition(minima, k - 1)[:, k - 1] + PRECISION)
    close = between <= limits[:, None]
    if np.count_nonzero(close) > lanes * len(between):
        # Near-copies tie in droves; cut those before sorting, with the column as the last digits.
        order = np.rint(between * 10**DECIMALS) + np.arange(width) / width
        close &= order <= np.partition(order, k - 1)[:, [k - 1]]
    rows, columns = np.divmod(np.flatnonzero(close), width)
    values = np.abs(between[rows, columns].round(DECIMALS))
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    best = np.lexsort((values, rows))[rank < k]
    return rows[best], columns[best], values[best]
