"""Tests comparing the per-task tiled nearest-neighbour search with brute force."""

import numpy as np
import pytest

from feedhouse.operators import tiles
from tests import brute_force
from tests.samples import make_clustered_vectors


@pytest.mark.parametrize("limit", [tiles.UNLIMITED, 0.02])
def test_tiled_search_matches_brute_force_with_ties_zero_vectors_and_group_exclusion(
    limit, monkeypatch
):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 700)
    monkeypatch.setattr(tiles, "MAX_PENDING_HITS", 1000)
    vectors = make_clustered_vectors(2400)
    group_ids = np.arange(2400) % 7
    vectors[::3] = vectors[0] * np.random.default_rng(0).uniform(0.5, 2, size=(800, 1))
    vectors[1:90:3] = 0
    unit_vectors = brute_force.l2_normalize(vectors)
    max_distances = np.full(2400, limit)
    actual = tiles.search_tiles(
        unit_vectors, unit_vectors, max_distances, 5, (group_ids, group_ids)
    )

    distances = brute_force.cosine_distances(vectors)
    distances[
        (group_ids[:, None] == group_ids) | (1 - unit_vectors @ unit_vectors.T > limit)
    ] = np.inf
    top_k = distances.argsort(axis=1, kind="stable")[:, :5]
    expected = [
        (row, neighbour, distances[row, neighbour])
        for (row, _), neighbour in np.ndenumerate(top_k)
    ]
    assert list(zip(*actual, strict=True)) == [
        hit for hit in expected if hit[2] < np.inf
    ]
