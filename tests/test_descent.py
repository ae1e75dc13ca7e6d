"""Tests for approximate nearest neighbour search and vector quantisation against brute force."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, inline, lit, struct

from feedhouse.functions.arrays import to_list_array
from feedhouse.operators import descent, links, similarity
from feedhouse.operators.descent import APPROXIMATE, DescentConfig
from feedhouse.operators.quantisation import fit_codebook
from feedhouse.queries.similarity import knn_graph_recall
from feedhouse.storage.scratch import materialize
from tests import brute_force
from tests.samples import make_clustered_vectors
from tests.support import rows_of, measure_scratch_bytes

SMALL_DESCENT = DescentConfig(probes=4, cell_size=40, width=20, exact_size=160)


def make_posts_df(spark, vectors, texts=None, accounts=None):
    num_rows, dim = vectors.shape
    columns = {
        "post_id": np.arange(num_rows),
        "account_id": accounts or [1] * num_rows,
        "post_text": texts or [str(row) for row in range(num_rows)],
        "embedding": to_list_array(
            vectors.astype(np.float32).ravel(), np.full(num_rows, dim)
        ),
    }
    return materialize(spark.createDataFrame(pa.table(columns)), "posts")


def recall_per_post(edges_df, vectors, k, every=100):
    """Return recall@k per sampled post, counting ties with the true k-th neighbour as hits."""
    unit_vectors = brute_force.l2_normalize(vectors)
    sample_ids = np.arange(0, len(vectors), every)
    distances = 1 - unit_vectors[sample_ids] @ unit_vectors.T
    distances[np.arange(len(sample_ids)), sample_ids] = np.inf
    sample_edges = rows_of(
        edges_df.filter(col("post_id") % every == 0), "post_id", "neighbour_id"
    )
    neighbour_distances = np.take_along_axis(
        distances, np.array(sample_edges)[:, 1].reshape(len(sample_ids), k), axis=1
    )
    return (neighbour_distances <= np.sort(distances)[:, [k - 1]] + 1e-6).mean(axis=1)


def build_knn_edges(spark, vectors, config=APPROXIMATE):
    neighbours_df = similarity.neighbourhoods(
        make_posts_df(spark, vectors), vectors.shape[1], config
    )
    return neighbours_df.select("post_id", inline("neighbours"))


@pytest.mark.parametrize("size", [7, 256])
def test_quantised_codes_are_compact_and_preserve_cosine_distances(spark, size):
    vectors = np.vstack([make_clustered_vectors(999, size), np.zeros((1, size))])
    codebook = fit_codebook(
        make_posts_df(spark, vectors).toDF("key", "account", "text", "vector"), 500
    )
    codes = pa.chunked_array([codebook.encode(pa.array(vectors.tolist()))])
    assert len(codes[0].as_py()) <= size / 2 + 6
    decoded = codebook.decode(codes)
    estimates = ((decoded[-50:, None] - decoded[:-50]) ** 2).sum(axis=2) / 2
    errors = np.abs(estimates - brute_force.cosine_distances(vectors)[-50:, :-50])
    # Quantisation errors average out as the number of subvectors grows.
    assert errors.mean() < 0.06 / size**0.5


def test_4x_points_need_at_most_6x_distance_computations(spark, monkeypatch):
    distance_count = spark.sparkContext.accumulator(0)
    original_code_distances = links.code_distances

    def counting_code_distances(left, right):
        distances = original_code_distances(left, right)
        distance_count.add(distances.size)
        return distances

    monkeypatch.setattr(links, "code_distances", counting_code_distances)
    monkeypatch.setattr(
        descent, "nearest", lambda *_, **__: pytest.fail("Searched exactly.")
    )
    counts = []
    for num_rows in (10_000, 40_000):
        distance_count.value, vectors = 0, np.random.default_rng(0).normal(
            size=(num_rows, 32)
        )
        assert (
            recall_per_post(build_knn_edges(spark, vectors), vectors, 14).mean() >= 0.9
        )
        counts.append(distance_count.value)
    assert counts[1] <= 6 * counts[0]


def test_clustered_vectors_have_bounded_write_amplification(spark, tmp_path):
    vectors = make_clustered_vectors(12_000, 32, 20)
    edges_df, bytes_written = measure_scratch_bytes(
        spark, tmp_path, lambda: build_knn_edges(spark, vectors)
    )
    assert recall_per_post(edges_df, vectors, 14).mean() >= 0.9
    assert bytes_written < 6 * vectors.astype(np.float32).nbytes


def test_distinct_option_returns_same_neighbours_and_writes_fewer_bytes(
    spark, tmp_path
):
    vectors = make_clustered_vectors(1000, 32)
    points_df = similarity.with_vectors(make_posts_df(spark, vectors), 32)

    def run_search(**options):
        neighbours_df = similarity.with_nearest_neighbours(
            points_df, 5, search=SMALL_DESCENT, **options
        )
        return rows_of(neighbours_df, "post_id", "neighbours")

    expected, baseline_bytes = measure_scratch_bytes(
        spark, tmp_path / "usual", run_search
    )
    actual, bytes_written = measure_scratch_bytes(
        spark, tmp_path, lambda: run_search(distinct=True)
    )
    assert (
        actual == expected
        and bytes_written < baseline_bytes - vectors.astype(np.float32).nbytes / 2
    )


def test_finds_neighbours_across_multi_level_region_boundaries(spark, monkeypatch):
    monkeypatch.setattr("feedhouse.operators.cells.MAX_FAN_OUT", 5)
    monkeypatch.setattr(
        descent, "_settled_lists", lambda *_: pytest.fail("Needed a descent.")
    )
    vectors = np.random.default_rng(0).normal(size=(4000, 4))
    edges_df = build_knn_edges(
        spark, vectors, replace(SMALL_DESCENT, probes=8, region_values=4 * 160)
    )
    assert recall_per_post(edges_df, vectors, 14, every=4).mean() >= 0.95


def test_descent_in_one_account_preserves_exact_neighbours_in_others(
    spark, monkeypatch
):
    original_descent = descent._settled_lists
    descent_calls = []
    monkeypatch.setattr(
        descent,
        "_settled_lists",
        lambda *args: descent_calls.append(args) or original_descent(*args),
    )
    monkeypatch.setattr(descent, "SCANNED_CELLS", 1)
    vectors = np.random.default_rng(0).normal(size=(900, 32)).astype(np.float32)
    vectors[800:860] = vectors[800] + vectors[800:860] / 200
    vectors[860:880], vectors[880:] = vectors[860], 0
    posts_df = make_posts_df(spark, vectors, accounts=[1] * 50 + [2] * 850)
    actual = np.array(
        rows_of(similarity.similar_posts(posts_df, 32, search=SMALL_DESCENT))
    )
    actual_ids = actual[:, 3].astype(int).reshape(900, 5)
    cosines = actual[:, 4].reshape(900, 5)

    distances = brute_force.cosine_distances(vectors)
    distances[:50, 50:] = distances[50:, :50] = np.inf
    expected_ids = brute_force.nearest_neighbours(distances, 5)
    actual_distances, expected_distances = (
        np.take_along_axis(distances, ids, axis=1) for ids in (actual_ids, expected_ids)
    )
    assert descent_calls and (actual_ids[:50] == expected_ids[:50]).all()
    assert (cosines == (1 - actual_distances).round(6)).all() and (
        actual_distances <= expected_distances[:, -1:]
    ).mean() >= 0.9


def test_recall_with_account_and_cluster_skew_in_high_dimensions(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(3000, 256, 1),
            make_clustered_vectors(6000, 256, 20, seed=1),
        ]
    )
    edges_df = similarity.similar_posts(
        make_posts_df(spark, vectors), 256, search=APPROXIMATE
    )
    recalls = recall_per_post(edges_df, vectors, 5, every=20)
    assert recalls.mean() >= 0.9 and recalls[:150].mean() >= 0.9


def test_neighbour_lists_widen_until_min_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(
        descent, "nearest", lambda *_, **__: pytest.fail("Searched exactly.")
    )
    vectors = np.random.default_rng(0).normal(size=(3000, 256))
    narrow_config = replace(SMALL_DESCENT, width=16)
    recalls = [
        recall_per_post(
            build_knn_edges(spark, vectors, config), vectors, 14, every=5
        ).mean()
        for config in (replace(narrow_config, min_recall=0), narrow_config)
    ]
    assert recalls[0] < 0.9 <= recalls[1]


def test_recall_with_multi_level_cells_hub_and_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("feedhouse.operators.cells.MAX_FAN_OUT", 16)
    rng = np.random.default_rng(0)
    cluster = rng.normal(1, 0.3, size=(1500, 16))
    near_duplicates = cluster[1] + rng.normal(0, 0.005, size=(60, 16))
    vectors = np.vstack(
        [
            near_duplicates,
            np.ones((1, 16)),
            cluster,
            make_clustered_vectors(3000, 16, 30),
        ]
    )
    recalls = recall_per_post(
        build_knn_edges(spark, vectors, SMALL_DESCENT),
        vectors.astype(np.float32),
        14,
        every=1,
    )
    assert (
        min(recalls[:60].mean(), recalls[60:1561].mean(), recalls[1561:].mean()) >= 0.9
    )


def test_edge_case_posts_get_full_neighbour_lists_with_exact_distances(spark):
    vectors = np.vstack(
        [make_clustered_vectors(900), make_clustered_vectors(303, topics=1, seed=1)]
    )
    vectors[:900:3], vectors[1:120:3], vectors[-3:] = vectors[0], 0, -vectors[-3:]
    texts = [[None, "", "same", "same", str(row)][row % 5] for row in range(900)]
    # In account 5, all posts near a "common" post have the same text, so they are ineligible.
    texts += ["common"] * 300 + ["a", "b", "b"]
    accounts = [1] * 850 + [2] * 47 + [3, 3, 4] + [5] * 303
    distances = brute_force.cosine_distances(vectors)
    neighbours = defaultdict(list)
    edges_df = similarity.similar_posts(
        make_posts_df(spark, vectors, texts, accounts), 8, search=SMALL_DESCENT
    )
    for post_id, _, _, neighbour_id, cosine in rows_of(edges_df):
        assert cosine == round(1 - distances[post_id, neighbour_id], 6)
        neighbours[post_id].append(neighbour_id)

    hits = []
    posts = list(zip(accounts, [text or "" for text in texts], strict=True))
    for post_id, (account, text) in enumerate(posts):
        candidates = [
            i
            for i, other in enumerate(posts)
            if other[0] == account and other[1] != text
        ]
        assert (
            len(neighbours[post_id])
            == len(set(neighbours[post_id]) & set(candidates))
            == min(5, len(candidates))
        )
        assert neighbours[post_id] == sorted(
            neighbours[post_id], key=lambda i: (distances[post_id, i], i)
        )
        kth_distance = np.sort(distances[post_id, candidates])[:5].max(initial=0)
        hits.extend(distances[post_id, neighbours[post_id]] <= kth_distance)
    assert np.mean(hits) >= 0.9


def test_recall_report_counts_true_neighbours_per_sampled_post(spark, medium_data):
    neighbours_df = similarity.neighbourhoods(
        make_posts_df(spark, make_clustered_vectors(300)), 8
    )
    far_neighbour = struct(lit(2.0).alias("distance"), lit(0).alias("neighbour_id"))
    degraded_df = neighbours_df.withColumn(
        "neighbours", array_append(F.slice("neighbours", 1, 7), far_neighbour)
    )
    report_df = similarity.search_recall(degraded_df, col("post_id") < 2)
    assert rows_of(report_df) == [(0, 14, 7, 0.5), (1, 14, 7, 0.5)]

    ids, recalls = zip(
        *rows_of(knn_graph_recall(spark, medium_data), "post_id", "recall")
    )
    assert list(ids) == [
        post_id
        for post_id in brute_force.load_post_embeddings(medium_data)[0]
        if post_id % 100 == 0
    ]
    assert np.mean(recalls) >= 0.9
