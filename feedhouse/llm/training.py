"""Utilities for sampling labelled rows and fitting small logistic regression models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, xxhash64

FOLDS = 5
TOLERANCE = 1e-9


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, based on the CRC-32 of its id."""
    return crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``doc_id`` and ``label`` deterministically by hash.

    Drops rows with a null id or a label other than 0 or 1, and documents with conflicting labels.
    Repeated identical labels for a document are deduplicated.
    """
    valid = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled = deduped.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return sampled.select("doc_id", col("label").cast("int"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable logistic function."""
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Return the weights that minimize logistic loss plus ``ridge / 2`` times their squared L2 norm.

    The loss is strictly convex, so Newton's method with step halving always converges.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + ridge * weights
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        current_loss = loss(weights)
        if gradient @ step <= TOLERANCE * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: the slope and intercept that map ``scores`` to log-odds of label 1."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    slope, intercept = fit_logistic(
        np.column_stack([scores, np.ones(len(scores))]), targets, 1e-3
    )
    return float(slope), float(intercept)
