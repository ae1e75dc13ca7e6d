"""Brute-force NumPy reference implementations of the vector jobs."""

import numpy as np
import pyarrow.parquet as pq


def load_post_embeddings(data_dir):
    """Return the IDs and vectors of feed posts with a valid embedding, sorted by ID."""
    feed = pq.read_table(
        f"{data_dir}/post_feed.parquet", columns=["post_id", "embedding"]
    )
    valid_rows = [
        row
        for row in feed.sort_by("post_id").to_pylist()
        if len(row["embedding"] or []) == 32 and np.isfinite(row["embedding"]).all()
    ]
    return np.array([row["post_id"] for row in valid_rows]), np.array(
        [row["embedding"] for row in valid_rows]
    )


def l2_normalize(vectors):
    vectors = np.asarray(vectors, dtype=float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cosine_distances(vectors):
    unit_vectors = l2_normalize(vectors)
    return np.abs((1 - unit_vectors @ unit_vectors.T).round(6))


def euclidean_distances(points):
    return np.linalg.norm(points[:, None] - points[None], axis=2)


def nearest_neighbours(distances, k):
    """Return the indices of each row's k nearest other rows, breaking ties by lowest index."""
    masked_distances = distances + np.diag(np.full(len(distances), np.inf))
    return np.argsort(masked_distances, axis=1, kind="stable")[
        :, : min(k, len(distances) - 1)
    ]
