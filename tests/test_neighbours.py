"""Tests for nearest-neighbour search and graph algorithms against brute-force references."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from feedhouse.functions.arrays import unit_rows
from feedhouse.operators import neighbours, similarity
from feedhouse.operators.cells import (
    find_candidate_bundles,
    assign_bundles,
    probe_cells,
    split_cells,
)
from feedhouse.operators.descent import APPROXIMATE
from feedhouse.operators.graphs import connected_components, propagate_labels
from feedhouse.operators.neighbours import EUCLIDEAN, SearchConfig, nearest
from feedhouse.queries import labels, sql
from tests import brute_force
from tests.samples import make_clustered_vectors
from tests.support import make_df, rows_of, measure_scratch_bytes

SMALL_CELLS = SearchConfig(cell_size=40)
POSTS = "post_id long, account_id long, post_text string, embedding array<float>"


@pytest.fixture(scope="module")
def odd_posts():
    """Return edge-case posts: a third share one vector; others have zero or scaled vectors or duplicate text."""
    rng = random.Random(0)
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    vectors[1:120:3] = 0
    vectors[2:200:3] = vectors[2] * 2.0 ** np.arange(-33, 33)[:, None]
    texts = [rng.choice([None, "", "same", "same", f"text {i}"]) for i in range(900)]
    accounts = [rng.choice([1, 1, 1, 2]) for _ in range(897)] + [3, 3, 4]
    return list(zip(range(900), accounts, texts, vectors.tolist(), strict=True))


def with_invalid_embeddings(spark, posts):
    invalid_vectors = [None, [], [1.0] * 7, [math.nan] * 8, [None] * 8]
    invalid_posts = [
        (1000 + i, 1, "odd", vector) for i, vector in enumerate(invalid_vectors)
    ]
    return make_df(spark, POSTS, [*posts, *invalid_posts])


def test_similar_posts_are_exact_when_accounts_are_split(spark, odd_posts):
    distances = brute_force.cosine_distances([post[3] for post in odd_posts])
    expected = []
    for post_id, account, text, _ in odd_posts:
        candidates = [
            p[0] for p in odd_posts if p[1] == account and (p[2] or "") != (text or "")
        ]
        top_k = sorted(candidates, key=distances[post_id].__getitem__)[:5]
        expected += [
            (
                post_id,
                account,
                rank,
                neighbour_id,
                round(1 - distances[post_id, neighbour_id], 6),
            )
            for rank, neighbour_id in enumerate(top_k, start=1)
        ]
    actual = similarity.similar_posts(
        with_invalid_embeddings(spark, odd_posts), 8, search=SMALL_CELLS
    )
    assert rows_of(actual) == expected


def test_neighbour_graph_is_exact_with_multilevel_cells(spark, odd_posts, monkeypatch):
    monkeypatch.setattr("feedhouse.operators.cells.MAX_FAN_OUT", 6)
    distances = brute_force.cosine_distances([post[3] for post in odd_posts])
    expected = [
        (
            post_id,
            rank,
            neighbour_id,
            0.0 if rank == 1 else distances[post_id, neighbour_id],
        )
        for post_id, neighbour_ids in enumerate(
            brute_force.nearest_neighbours(distances, 14)
        )
        for rank, neighbour_id in enumerate([post_id, *neighbour_ids], start=1)
    ]
    knn = similarity.neighbourhoods(
        with_invalid_embeddings(spark, odd_posts), 8, SMALL_CELLS
    )
    assert rows_of(similarity.neighbour_graph(knn)) == expected


def test_search_is_exact_without_resplitting_cells_within_task_limit(
    spark, odd_posts, monkeypatch
):
    monkeypatch.setattr("feedhouse.operators.cells.MAX_FAN_OUT", 6)
    monkeypatch.setattr("feedhouse.operators.neighbours.UNTILED_ROWS", 20)
    monkeypatch.setattr("feedhouse.operators.tiles.TILE_ROWS", 4)
    config = SearchConfig(cell_size=40, task_values=8 * 600)
    knn = similarity.neighbourhoods(make_df(spark, POSTS, odd_posts), 8, config)
    distances = brute_force.cosine_distances([post[3] for post in odd_posts])
    expected = brute_force.nearest_neighbours(distances, 14).tolist()
    assert rows_of(knn, "post_id", "neighbours.neighbour_id") == list(
        enumerate(expected)
    )
    assert 1 < knn.select("cell").distinct().count() <= 6


def test_knn_self_join_writes_each_vector_once(spark, tmp_path):
    vectors = make_clustered_vectors(500, 256).astype(np.float32)
    posts = make_df(
        spark, "post_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    knn, bytes_written = measure_scratch_bytes(
        spark, tmp_path, lambda: similarity.neighbourhoods(posts, 256)
    )
    expected = brute_force.nearest_neighbours(
        brute_force.cosine_distances(vectors), 14
    ).tolist()
    assert rows_of(knn, "post_id", "neighbours.neighbour_id") == list(
        enumerate(expected)
    )
    assert bytes_written < 1.5 * vectors.nbytes


def test_duplicate_vectors_match_lowest_ids_with_different_text(spark):
    texts = ["same"] * 300 + [str(i) for i in range(300)]
    posts = make_df(
        spark, POSTS, [(i, 1, text, [1.0, 2.0]) for i, text in enumerate(texts)]
    )
    expected = [
        (post_id, neighbour_id)
        for post_id, text in enumerate(texts)
        for neighbour_id in [i for i in range(600) if texts[i] != text][:5]
    ]
    assert (
        rows_of(similarity.similar_posts(posts, 2), "post_id", "neighbour_id")
        == expected
    )


def test_near_duplicate_vectors_break_ties_by_id(spark):
    scales = np.random.default_rng(0).uniform(0.5, 2, size=(400, 1))
    vectors = (make_clustered_vectors(1) * scales).astype(np.float32)
    posts = make_df(
        spark, "post_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    actual = rows_of(
        similarity.neighbourhoods(posts, 8), "post_id", "neighbours.neighbour_id"
    )
    assert actual == [
        (post_id, [n for n in range(15) if n != post_id][:14]) for post_id in range(400)
    ]


def test_euclidean_search_breaks_ties_by_string_id(spark):
    coords = np.random.default_rng(0).integers(0, 15, size=(400, 2)) + 5000.0
    ids = [f"{i:03d}" for i in range(len(coords))]
    points = make_df(
        spark, "post_id string, vector array<double>", zip(ids, coords.tolist())
    )
    knn = similarity.with_nearest_neighbours(
        points, 6, metric=EUCLIDEAN, search=SMALL_CELLS
    )
    top_k = brute_force.nearest_neighbours(brute_force.euclidean_distances(coords), 6)
    expected = [
        (post_id, [ids[i] for i in row])
        for post_id, row in zip(ids, top_k, strict=True)
    ]
    assert rows_of(knn, "post_id", "neighbours.neighbour_id") == expected


def test_query_without_candidates_returns_empty_neighbour_list(spark):
    queries = make_df(
        spark, "id long, team int, vector array<float>", [(1, 1, [1.0]), (2, 2, [1.0])]
    )
    knn = nearest(queries, queries.filter("team = 1"), 3, within=["team"])
    assert rows_of(knn, "id", "neighbours.neighbour_id") == [(1, [1]), (2, [])]


def test_packed_neighbours_round_trip_cosine_distances_exactly(spark):
    distances = np.append(
        np.random.default_rng(0).uniform(0, 2, 5000).round(6), [0, 1e-6, 2]
    )
    rows = [(1, list(zip(distances.tolist(), range(len(distances))))), (2, [])]
    neighbours_ddl = "neighbours array<struct<distance: double, neighbour_id: long>>"
    packed = neighbours.pack_neighbours(
        make_df(spark, f"post_id long, {neighbours_ddl}", rows)
    )
    assert packed.select("neighbours.distance").dtypes == [("distance", "array<int>")]
    assert rows_of(neighbours.unpack(packed)) == rows


def test_cell_size_is_bounded_when_centroids_cannot_separate_points(spark):
    rows = [("all", str(i), i, [float(i + 1), 0.0]) for i in range(500)]
    points = make_df(
        spark, "cell string, key string, id long, vector array<float>", rows
    )
    assignments, _ = split_cells(points, unit_rows, 50)
    sizes = [size for _, size in assignments.groupBy("cell").count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 50


def test_exhaustive_query_is_replicated_once_per_bounded_bundle(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 16)).tolist()
    rows = [("all", str(i), i, vector) for i, vector in enumerate(vectors)]
    points = make_df(
        spark, "cell string, key string, id long, vector array<float>", rows
    )
    assignments, levels = split_cells(points, unit_rows, 200)
    slot_by_id = {
        row.id: (row.cell, row.seat)
        for row in assign_bundles(assignments, levels).collect()
    }
    sizes = Counter(bundle for bundle, _ in slot_by_id.values())
    slots = set(slot_by_id.values())
    assert (
        sizes.total() == 1000
        and max(sizes.values()) < 400
        and len(slots) >= 10 * len(sizes)
    )

    query_columns = {"home": col("cell"), "cell": lit("all"), "reach": lit(1e9)}
    probes = find_candidate_bundles(
        assignments.withColumns(query_columns), levels, unit_rows
    ).collect()
    assert len(probes) <= 1000 * len(sizes)
    searched = sorted(
        (row.id, (row.cell, slot)) for row in probes for slot in row.seats
    )
    assert searched == sorted(
        (n, slot) for n, own_slot in slot_by_id.items() for slot in slots - {own_slot}
    )


def test_nearby_cells_are_colocated_in_few_bundles(spark):
    angles = np.random.default_rng(0).uniform(0, 2 * math.pi, 1000)
    rows = [
        ("all", str(i), i, [math.cos(angle), math.sin(angle)])
        for i, angle in enumerate(angles)
    ]
    points = make_df(
        spark, "cell string, key string, id long, vector array<float>", rows
    )
    assignments, levels = split_cells(points, unit_rows, 200)
    query_columns = {"home": col("cell"), "cell": lit("all"), "reach": lit(0.3)}
    probes = find_candidate_bundles(
        assignments.withColumns(query_columns), levels, unit_rows
    ).collect()
    assert sum(len(row.seats) for row in probes) > 5000 and len(probes) < 2000


@pytest.mark.parametrize("clustered", [True, False])
def test_approximate_search_recall_is_at_least_90_percent(
    spark, medium_data, clustered
):
    vectors = brute_force.load_post_embeddings(medium_data)[1]
    if not clustered:
        vectors = np.random.default_rng(0).normal(size=vectors.shape).astype(np.float32)
    distances = brute_force.cosine_distances(vectors)
    kth_distances = np.sort(distances + np.diag(np.full(len(vectors), np.inf)))[:, 13]

    posts = make_df(
        spark, "post_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    knn = similarity.neighbourhoods(posts, 32, APPROXIMATE)
    edges = rows_of(knn.select("post_id", inline("neighbours")))
    assert len(set(edges)) == 14 * len(vectors)
    assert all(distance == distances[src, dst] for src, distance, dst in edges)
    assert (
        np.mean([distance <= kth_distances[src] for src, distance, _ in edges]) >= 0.9
    )


def test_approximate_search_on_split_account_returns_full_valid_lists_with_high_recall(
    spark, odd_posts
):
    # In account 5, all posts near a "common" post share its text, so the only valid candidates are distant.
    skewed_vectors = (
        make_clustered_vectors(303, topics=1, seed=1)
        * np.repeat([1, -1], [300, 3])[:, None]
    )
    texts = ["common"] * 300 + ["a", "b", "b"]
    posts = [
        *odd_posts,
        *zip(range(900, 1203), [5] * 303, texts, skewed_vectors.tolist()),
    ]
    distances = brute_force.cosine_distances([post[3] for post in posts])
    config = SearchConfig(probes=5, probed_size=20, cell_size=40)
    actual = defaultdict(list)
    for row in similarity.similar_posts(
        make_df(spark, POSTS, posts), 8, search=config
    ).collect():
        assert row.similarity == round(1 - distances[row.post_id, row.neighbour_id], 6)
        actual[row.post_id].append(row.neighbour_id)

    hits = []
    for post_id, account, text, _ in posts:
        candidates = [
            p[0] for p in posts if p[1] == account and (p[2] or "") != (text or "")
        ]
        assert (
            len(actual[post_id])
            == len(set(actual[post_id]) & set(candidates))
            == min(5, len(candidates))
        )
        if account == 1:
            kth_distance = np.sort(distances[post_id, candidates])[4]
            hits.extend(distances[post_id, actual[post_id]] <= kth_distance)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("cell_size", [8192, 40], ids=["one level", "two levels"])
def test_probing_has_full_recall_when_a_topic_spans_many_cells(
    spark, cell_size, monkeypatch
):
    monkeypatch.setattr("feedhouse.operators.cells.MAX_FAN_OUT", 32)
    large_topic = make_clustered_vectors(1200, 32, topics=1)
    other_topics = make_clustered_vectors(300, 32, seed=1)
    vectors = np.vstack([large_topic, other_topics, np.zeros((2, 32), np.float32)])
    posts = make_df(
        spark, "post_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    config = SearchConfig(probes=12, probed_size=20, cell_size=cell_size)
    knn = similarity.neighbourhoods(posts, 32, config)
    expected = brute_force.nearest_neighbours(
        brute_force.cosine_distances(vectors), 14
    ).tolist()
    assert rows_of(knn, "post_id", "neighbours.neighbour_id") == list(
        enumerate(expected)
    )


def test_finds_nearest_posts_when_probed_cells_contain_only_duplicate_text(spark):
    vectors = (
        make_clustered_vectors(240, topics=1) * np.repeat([1, -1], [200, 40])[:, None]
    )
    posts = zip(
        range(240), [1] * 240, ["common"] * 200 + ["rare"] * 40, vectors.tolist()
    )
    config = SearchConfig(probes=2, probed_size=20)
    actual = similarity.similar_posts(make_df(spark, POSTS, posts), 8, search=config)
    distances = brute_force.cosine_distances(vectors)
    distances[:200, :200] = distances[200:, 200:] = np.inf
    top_k = distances.argsort(axis=1, kind="stable")[:, :5]
    expected = [(src, rank + 1, dst) for (src, rank), dst in np.ndenumerate(top_k)]
    assert rows_of(actual, "post_id", "neighbour_rank", "neighbour_id") == expected


@pytest.mark.parametrize("size", [500, 2000])
def test_probe_count_scales_linearly_on_unclustered_data(spark, size, monkeypatch):
    monkeypatch.setattr("feedhouse.operators.cells.MAX_FAN_OUT", 16)
    monkeypatch.setattr("feedhouse.operators.cells.BLOCK_ROWS", 128)
    vectors = np.random.default_rng(0).normal(size=(size, 64)).tolist()
    rows = [("all", f"{n} {i}", i, v) for n, v in enumerate(vectors) for i in (n, None)]
    points = make_df(
        spark, "cell string, key string, id long, vector array<float>", rows
    )
    assignments = probe_cells(
        points, unit_rows, probes=8, probed_size=20, cell_size=60
    ).collect()
    probe_counts = Counter(row.key for row in assignments if row.id is None)
    sizes = Counter(row.cell for row in assignments if row.id is not None)
    assert (
        len(probe_counts)
        == sizes.total()
        == size
        == sum(r.is_home for r in assignments if r.id is None)
    )
    assert max(probe_counts.values()) <= 8 and max(sizes.values()) <= 60


def test_connected_components_merges_chains_and_stars_across_blocks(spark):
    chain = [(1, node, node + 1) for node in range(600)]
    star = [(1, 1000, node) for node in range(1001, 1200)]
    edges = make_df(
        spark, "team int, left long, right long", [*chain, *star, (2, -5, 2000)]
    )
    by_component = connected_components(edges, "team", block_edges=150).groupBy(
        "component"
    )
    actual = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert rows_of(actual) == [(-5, 2000, 2), (0, 600, 601), (1000, 1199, 200)]


def brute_force_label_propagation(edges, seeds):
    labelled, iteration = {post_id: (label, 0) for post_id, label in seeds}, 0
    while True:
        iteration, votes = iteration + 1, {}
        for post_id, neighbour_id in edges:
            if post_id not in labelled and neighbour_id in labelled:
                votes.setdefault(post_id, Counter())[labelled[neighbour_id][0]] += 1
        if not votes:
            return labelled
        labelled |= {
            post_id: (max(sorted(counts), key=counts.get), iteration)
            for post_id, counts in votes.items()
        }


def test_labels_propagate_only_along_edges(spark):
    edges = [(2, 0), (2, 1), (3, 2), (4, 3), (0, 5), (6, 7), (7, 6)]
    seeds = [(0, 9), (1, 4)]
    propagated = propagate_labels(
        make_df(spark, "post_id long, neighbour_id long", edges),
        make_df(spark, "post_id long, label long", seeds),
    )
    assert rows_of(propagated) == [
        (0, 9, 0),
        (1, 4, 0),
        (2, 4, 1),
        (3, 4, 2),
        (4, 4, 3),
    ]
