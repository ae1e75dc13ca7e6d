"""Embedding compression (Jégou, Douze and Schmid, "Product quantization", 2011).

A unit vector is encoded as its nearest coarse centroid (``anchors``), the norm of the residual, and
one byte per two-dimensional subvector of the normalised residual: about an eighth of its size in
floats. A random rotation is applied first, so that all subvectors are similarly distributed and can
share one small table of centroids (``pieces``).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from feedhouse.functions.arrays import unit_rows

SAMPLE_ROWS = 4096
ROWS_PER_CENTROID = 16
SUBVECTOR_DIM = 2
BYTE_VALUES = 256
SAMPLE_SUBVECTORS = 16_384
LLOYD_STEPS = 6
STRIP_ROWS = 1024


class Codebook(NamedTuple):
    """A product quantiser. Half the squared distance of decoded vectors is their cosine distance."""

    rotation: np.ndarray
    anchors: np.ndarray
    pieces: np.ndarray

    @property
    def layout(self) -> np.dtype:
        """The structured dtype of one code."""
        n_subvectors = self.rotation.shape[1] // SUBVECTOR_DIM
        return np.dtype(
            [("anchor", "u1"), ("length", "<f4"), ("pieces", "u1", (n_subvectors,))]
        )

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as a binary code."""
        centroid_ids, norms, subvectors = _compute_residuals(
            _rotate_vectors(vectors, self.rotation), self.anchors
        )
        codes = np.empty(len(vectors), self.layout)
        codes["anchor"], codes["length"] = centroid_ids, norms
        codes["pieces"] = _nearest_centroids(subvectors, self.pieces).reshape(
            len(codes), -1
        )
        buffers = [None, pa.py_buffer(codes.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(codes.itemsize), len(codes), buffers
        ).cast("binary")

    def unpack(self, codes: pa.ChunkedArray) -> np.ndarray:
        """Parse binary codes into a structured array; see :attr:`layout`."""
        return np.frombuffer(b"".join(codes.to_numpy()), self.layout)

    def decode(self, codes: pa.ChunkedArray) -> np.ndarray:
        """Reconstruct the approximate rotated vector for each code."""
        fields = self.unpack(codes)
        directions = self.pieces.take(fields["pieces"], axis=0).reshape(len(fields), -1)
        return self.anchors[fields["anchor"]] + fields["length"][:, None] * directions


def fit_codebook(points: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Codebook:
    """Fit a codebook to the ``vector`` of at most ``sample_rows`` points, sampled by ``key`` hash."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = _fit(pa.Table.from_batches(batches)["vector"])
        values = [matrix.astype(np.float64).tobytes() for matrix in codebook]
        yield pa.record_batch(
            {"rows": [len(matrix) for matrix in codebook], "values": values}
        )

    sample = points.orderBy(xxhash64("key"), "key").limit(sample_rows).select("vector")
    serialised = sample.mapInArrow(
        fit_partition, "rows bigint, values binary"
    ).collect()
    rotation, coarse_centroids, subvector_centroids = (
        np.frombuffer(values).reshape(n_rows, -1) for n_rows, values in serialised
    )
    return Codebook(rotation, coarse_centroids, subvector_centroids.astype(np.float32))


def _fit(vectors: pa.ChunkedArray) -> Codebook:
    dim = len(vectors[0]) + 1
    padded_dim = dim + -dim % SUBVECTOR_DIM
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim))).Q[:dim]
    rotated = _rotate_vectors(vectors, rotation)
    coarse_centroids = _k_means(
        rotated, min(len(rotated) // ROWS_PER_CENTROID + 1, BYTE_VALUES)
    )
    subvectors = rng.choice(
        _compute_residuals(rotated, coarse_centroids)[2], SAMPLE_SUBVECTORS
    )
    return Codebook(
        rotation, coarse_centroids, _k_means(subvectors, BYTE_VALUES, spread=2**0.5)
    )


def _rotate_vectors(
    vectors: pa.Array | pa.ChunkedArray, rotation: np.ndarray
) -> np.ndarray:
    """Normalise and rotate vectors. An extra axis makes zero vectors orthogonal to all others."""
    unit_vectors = unit_rows(vectors)
    return np.column_stack([unit_vectors, ~unit_vectors.any(axis=1)]) @ rotation


def _compute_residuals(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nearest centroid indices, residual norms and normalised residuals as subvectors."""
    centroid_ids = _nearest_centroids(vectors, centroids)
    residuals = vectors - centroids[centroid_ids]
    norms = np.linalg.norm(residuals, axis=1)
    directions = residuals / np.where(norms > 0, norms, 1)[:, None]
    return centroid_ids, norms, directions.astype(np.float32).reshape(-1, SUBVECTOR_DIM)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    augmented_centroids = np.vstack(
        [centroids.T, (centroids * centroids).sum(axis=1) / -2]
    )
    vectors = np.column_stack([vectors, np.ones(len(vectors), vectors.dtype)])
    batches = (
        vectors[start : start + STRIP_ROWS]
        for start in range(0, len(vectors), STRIP_ROWS)
    )
    return np.concatenate(
        [(batch @ augmented_centroids).argmax(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, n_clusters: int, spread: float = 1.0) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, scaling the initial centroids by ``spread``.

    With many centroids in few dimensions, the optimal ones are more dispersed than the data.
    """
    centroids = vectors[:n_clusters] * spread
    for _ in range(LLOYD_STEPS):
        centroid_ids = _nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(centroid_ids, minlength=len(centroids))[:, None]
        np.add.at(sums, centroid_ids, vectors)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
