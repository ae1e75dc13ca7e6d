"""Tests for fuzzy graph weights, PCA, the 2-D layout and topic clustering."""

import math
from dataclasses import replace

import numpy as np
import pytest

from feedhouse.operators import learning
from feedhouse.queries import maps
from tests import brute_force, support
from tests.samples import make_clustered_vectors
from tests.support import rows_of


def strengths_by_bisection(distances):
    rho = min((d for d in distances if d > 0), default=0)

    def strengths(sigma):
        return [1.0 if d <= rho else math.exp((rho - d) / sigma) for d in distances]

    low, high = 1e-12, 1e6
    solvable = sum(strengths(low)) < math.log2(15) < sum(strengths(high))
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(strengths(mid)) < math.log2(15) else (low, mid)
    return strengths(
        max(high if solvable else 0, 0.001 * sum(distances) / (len(distances) + 1))
    )


@pytest.mark.parametrize("rows", [3, 120])
def test_fuzzy_weights(spark, tmp_path, rows):
    vectors = make_clustered_vectors(rows, 32)
    vectors[10:18], vectors[30:50], vectors[60:62] = vectors[0], vectors[1], 0
    distances = brute_force.cosine_distances(vectors)
    directed_weights = {
        (src, dst): strength
        for src, neighbour_ids in enumerate(
            brute_force.nearest_neighbours(distances, 14)
        )
        for dst, strength in zip(
            neighbour_ids, strengths_by_bisection(distances[src, neighbour_ids])
        )
    }
    feed = [
        {"post_id": i, "embedding": vector} for i, vector in enumerate(vectors.tolist())
    ]
    edges = rows_of(
        maps.fuzzy_graph(spark, support.write_dataset(tmp_path, post_feed=feed))
    )
    assert [edge[:2] for edge in edges] == sorted(
        {tuple(sorted(pair)) for pair in directed_weights}
    )
    for src, dst, weight, is_mutual in edges:
        forward = directed_weights.get((src, dst), 0)
        reverse = directed_weights.get((dst, src), 0)
        assert weight == pytest.approx(forward + reverse - forward * reverse, abs=1e-6)
        assert is_mutual == (
            (src, dst) in directed_weights and (dst, src) in directed_weights
        )


def pca_coordinates(vectors):
    unit_vectors = brute_force.l2_normalize(vectors)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    return centred @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes]).T


def test_pca_layout_matches_numpy_svd(spark, small_data):
    ids, vectors = brute_force.load_post_embeddings(small_data)
    actual = np.array(rows_of(maps.layout_principal_axes(spark, small_data)))
    np.testing.assert_allclose(
        actual, np.column_stack([ids, pca_coordinates(vectors)]), atol=1e-9
    )


def recall_and_edge_length(coords, vectors):
    neighbours = brute_force.nearest_neighbours(
        brute_force.cosine_distances(vectors), 14
    )
    layout_distances = brute_force.euclidean_distances(coords)
    pairs = zip(
        neighbours, brute_force.nearest_neighbours(layout_distances, 14), strict=True
    )
    recall = np.mean(
        [len(set(expected) & set(actual)) / 14 for expected, actual in pairs]
    )
    edge_length = np.median(np.take_along_axis(layout_distances, neighbours, axis=1))
    return recall, edge_length / math.sqrt(coords.var(axis=0).sum())


def assert_beats_pca(coords, vectors):
    recall, edge_length = recall_and_edge_length(coords, vectors)
    pca_recall, pca_edge_length = recall_and_edge_length(
        pca_coordinates(vectors), vectors
    )
    assert recall > pca_recall and edge_length <= pca_edge_length / 2


def test_layout_beats_pca_baseline(spark, small_data):
    ids, vectors = brute_force.load_post_embeddings(small_data)
    layout = np.array(rows_of(maps.layout_2d(spark, small_data)))
    assert (layout[:, 0] == ids).all()
    assert_beats_pca(layout[:, 1:], vectors)


def test_new_posts_are_placed_without_copying_row_hash_per_edge(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = make_clustered_vectors(1500, 32)
    vectors[1:30] = vectors[-1] = vectors[0]
    hashes = [rng.bytes(1000).hex() for _ in range(500)]
    coords = rng.normal(size=(500, 2))
    feed = [
        {"post_id": i, "account_id": 1, "post_text": str(i), "embedding": vector}
        for i, vector in enumerate(vectors.tolist())
    ]
    stored_posts = [
        {
            "row_hash": hashes[i],
            "account_id": 1,
            "post_text": str(i),
            "umap_x": x,
            "umap_y": y,
        }
        for i, (x, y) in enumerate(coords.tolist())
    ]
    data = support.write_dataset(tmp_path, post_feed=feed, stored_posts=stored_posts)
    new_posts, bytes_written = support.measure_scratch_bytes(
        spark, tmp_path, lambda: maps.place_new_posts(spark, data)
    )
    assert bytes_written < 4 * sum(map(len, hashes))

    distances = brute_force.cosine_distances(vectors)
    rows = rows_of(new_posts)
    assert [row[0] for row in rows] == list(range(500, 1500))
    for post_id, x, y, nearest_hash, distance in rows:
        top_k = sorted(
            range(500), key=lambda anchor: (distances[post_id, anchor], hashes[anchor])
        )[:15]
        assert (nearest_hash, distance) == (
            hashes[top_k[0]],
            distances[post_id, top_k[0]],
        )
        assert [x, y] == pytest.approx(coords[top_k].mean(axis=0))


@pytest.mark.parametrize("steps", [1, learning.OPENING_STEPS])
def test_topic_clusters_are_compact_converged_and_deterministic(
    spark, medium_data, warehouse, monkeypatch, steps
):
    monkeypatch.setattr(learning, "OPENING_STEPS", steps)
    ids, vectors = brute_force.load_post_embeddings(medium_data)
    ids = ids[vectors.any(axis=1)]
    unit_vectors = brute_force.l2_normalize(vectors[vectors.any(axis=1)])
    rows = rows_of(maps.topic_clusters(spark, medium_data, warehouse.location))
    post_ids, clusters, distances, sizes = map(np.array, zip(*rows, strict=True))
    assert (post_ids == ids).all() and set(clusters) == set(range(20))
    assert (sizes == np.bincount(clusters)[clusters]).all()

    centroids = np.array(
        [unit_vectors[clusters == topic].mean(axis=0) for topic in range(20)]
    )
    centroid_distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(unit_vectors)), clusters], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98
    assert (distances**2).mean() <= 0.65 * unit_vectors.var(axis=0).sum()

    saved_centroids = spark.read.parquet(warehouse.path("topic_centres/0*")).orderBy(
        "cluster_id"
    )
    np.testing.assert_allclose(
        [row.centre for row in saved_centroids.collect()], centroids
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = rows_of(
            maps.topic_clusters(spark, medium_data), "post_id", "cluster_id"
        )
    assert rerun_rows == [row[:2] for row in rows]


def test_topic_terms_come_from_posts_in_the_cluster(spark, tmp_path):
    topics = {"oak": (0, 3), "elm": (1, 4), "fir": (2, 2)}
    feed = [
        {
            "post_text": word,
            "engagement_rate": 0.1,
            "embedding": np.eye(32)[axis].tolist(),
        }
        for word, (axis, post_count) in topics.items()
        for _ in range(post_count)
    ]
    feed = [{"post_id": post_id, **post} for post_id, post in enumerate(feed)]
    terms = maps.get_topic_terms(spark, support.write_dataset(tmp_path, post_feed=feed))
    assert rows_of(terms.drop("cluster_id")) == [
        (3, 1, "oak", 1.0, 3),
        (4, 1, "elm", 1.0, 4),
    ]
