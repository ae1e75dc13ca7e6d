"""A document quality classifier trained on pairwise preferences.

Each document has a Bradley-Terry strength that is linear in its features. The probability that one
document is preferred to another is the sigmoid of their strength difference. The weights minimise
logistic loss on the feature differences of preference pairs. Strengths only define a ranking, so
the decision threshold is a quantile: the lowest-ranked fraction of the corpus is rejected.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    xxhash64,
)

from feedhouse.llm.tasks import (
    to_binary_array,
    to_byte_buffer,
    prepare_for_udf,
    make_text_udf,
)
from feedhouse.llm.training import fit_calibration, fit_logistic, sample_labels, sigmoid
from feedhouse.llm.words import (
    first_occurrence_mask,
    factorize_tuples,
    split_lines,
    split_words,
)
from feedhouse.storage.scratch import materialize

MAX_TRAINING_ROWS = 20_000
PASS_THRESHOLD = 0.3
L2_PENALTY = 1.0
# Strengths are rounded to two decimals so their histogram stays small regardless of corpus size.
STRENGTH_SCALE = 100

# Each character class yields one ratio feature. All other bytes form one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "'\"()-",
    "|\t",
    "#*$%&",
    "<>{}[]",
    "/\\@_=+~^`",
)
N_RATIO_FEATURES = len(CHARACTER_CLASSES) + 1 + 11
# Each binary feature indicates whether a ratio exceeds one edge, allowing non-linear effects.
BIN_EDGES = np.array([0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9])


@dataclass(frozen=True)
class QualityModel:
    """Bradley-Terry ``weights`` per ratio feature and bin edge, and the minimum passing strength."""

    weights: np.ndarray
    threshold: float

    def score(self, text: Column | str) -> Column:
        """Return a 0-1 score that rises with strength and is ``PASS_THRESHOLD`` at ``threshold``."""
        log_odds = math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
        weights = self.weights
        # Use a single UDF, since two chained UDFs would each need their own Python worker.
        strength_udf = make_text_udf(
            lambda texts: [_compute_strengths(_bin_features(texts), weights)],
            "value double",
        )
        return 1 / (1 + exp(self.threshold - strength_udf(text)["value"] - log_odds))


def fit_on_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model on ``winner_id, loser_id`` pairs that rejects the lowest ``reject_share``.

    At most ``max_pairs`` pairs are sampled by hash and collected for training; pairs with unknown
    ids are ignored. The quantile is computed over all documents. Documents with equal strength get
    the same prediction, so the rejected fraction is the closest achievable without splitting ties.
    """
    featurized = _featurize_documents(documents)
    id_cols = ["winner_id", "loser_id"]
    pairs = (
        preferences.select(id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    ids, features, _ = _collect_training_data(
        featurized, pairs.select(explode(array(*id_cols)).alias("doc_id"))
    )
    pairs = pairs.toPandas().to_numpy(np.int64)
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    weights = _fit_bradley_terry(features, winners, losers)
    return QualityModel(
        weights, _quantile(*_strength_histogram(featurized, weights), reject_share)
    )


def fit_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model on ``doc_id, label`` rows, where label 1 is preferred to label 0.

    At most ``max_rows`` labelled documents are sampled by hash and collected, and ``max_rows`` pairs
    are drawn from them. ``reject_share`` defaults to the expected fraction of label 0 in the corpus:
    its calibrated probability averaged over all documents. If either label is missing from the
    sample, no pairs can be formed and every document passes.
    """
    featurized = _featurize_documents(documents)
    _, features, sample = _collect_training_data(
        featurized, sample_labels(labels, max_rows)
    )
    is_positive = sample["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return QualityModel(np.zeros((N_RATIO_FEATURES, len(BIN_EDGES))), -1.0)

    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(np.resize(np.flatnonzero(mask), max_rows))
        for mask in (is_positive, ~is_positive)
    )
    weights = _fit_bradley_terry(features, winners, losers)
    strengths, counts = _strength_histogram(featurized, weights)
    if reject_share is None:
        slope, intercept = fit_calibration(features @ weights.ravel(), is_positive)
        reject_share = np.average(
            sigmoid(-slope * strengths - intercept), weights=counts
        )
    return QualityModel(weights, _quantile(strengths, counts, reject_share))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= PASS_THRESHOLD``) per row.

    Scores depend only on the full text, so duplicate rows and texts with equal strength get the
    same prediction. Null or empty texts have all-zero features and are ranked like any other.
    Extra columns are ignored, and empty input produces an empty result.
    """
    scored = prepare_for_udf(documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= PASS_THRESHOLD).cast("int"))


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the documents whose :func:`score_quality` score is at least ``PASS_THRESHOLD``."""
    return prepare_for_udf(documents).filter(model.score("text") >= PASS_THRESHOLD)


def _extract_ratio_features(texts: pa.Array) -> np.ndarray:
    """Compute ``N_RATIO_FEATURES`` character, word and line ratios in [0, 1] for each text."""
    data, offsets = to_byte_buffer(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    characters = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = split_words(texts)
    lines = split_lines(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    doc_word_ids = factorize_tuples(words.rows, words.ids)
    previous_ids = np.where(
        np.diff(words.rows, prepend=-1) == 0, np.roll(words.ids, 1) + 1, 0
    )
    ends_sentence = pc.match_substring_regex(lines.distinct, r"""[.!?]["')\s]*$""")
    word_masks = (
        lengths <= 3,
        lengths > 20,
        np.asarray(pc.utf8_is_upper(words.distinct))[words.ids],
        np.asarray(pc.utf8_is_title(words.distinct))[words.ids],
        np.asarray(pc.utf8_is_alpha(words.distinct))[words.ids],
        previous_ids == words.ids + 1,
        ~first_occurrence_mask(doc_word_ids),
        ~first_occurrence_mask(factorize_tuples(doc_word_ids, previous_ids)),
    )
    line_masks = (
        ~first_occurrence_mask(factorize_tuples(lines.rows, lines.ids)),
        np.asarray(ends_sentence)[lines.ids],
    )
    return np.column_stack(
        [
            characters / np.maximum(np.diff(offsets), 1)[:, None],
            *(words.total(mask) / np.maximum(words.counts, 1) for mask in word_masks),
            *(lines.total(mask) / np.maximum(lines.counts, 1) for mask in line_masks),
            words.counts / (words.counts + 100),
        ]
    )


def _bin_features(texts: pa.Array) -> np.ndarray:
    """Return a one-byte bin index per text and ratio: the number of ``BIN_EDGES`` it exceeds."""
    return np.searchsorted(BIN_EDGES, _extract_ratio_features(texts)).astype(np.uint8)


def _featurize_documents(documents: DataFrame) -> DataFrame:
    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            to_binary_array(
                _bin_features(texts).ravel(),
                np.arange(len(texts) + 1) * N_RATIO_FEATURES,
            )
        ]

    bins = make_text_udf(featurize_batch, "grades binary")("text")["grades"].alias(
        "grades"
    )
    return materialize(
        prepare_for_udf(documents).select("doc_id", bins), "quality-grades"
    )


def _compute_strengths(bins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    cumulative_weights = np.cumsum(np.pad(weights, ((0, 0), (1, 0))), axis=1)
    return (
        np.rint(
            cumulative_weights[np.arange(N_RATIO_FEATURES), bins].sum(axis=1)
            * STRENGTH_SCALE
        )
        / STRENGTH_SCALE
    )


def _collect_training_data(
    featurized: DataFrame, sample: DataFrame
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Collect the sorted ids, feature matrix and rows for a bounded sample of ``doc_id`` values."""
    joined = featurized.join(broadcast(sample.distinct()), "doc_id")
    rows = joined.groupBy(sample.columns).agg(F.min("grades").alias("grades"))
    rows = rows.toArrow().sort_by("doc_id")
    bins = np.frombuffer(b"".join(rows["grades"].to_pylist()), np.uint8)
    features = (bins[:, None] > np.arange(len(BIN_EDGES))).reshape(
        -1, N_RATIO_FEATURES * len(BIN_EDGES)
    )
    return rows["doc_id"].to_numpy(), features.astype(np.int8), rows


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    differences = (features[winners] - features[losers]).astype(np.float64)
    return fit_logistic(differences, np.ones(len(winners)), L2_PENALTY).reshape(
        N_RATIO_FEATURES, len(BIN_EDGES)
    )


def _strength_histogram(
    featurized: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct document strengths in ascending order, along with their counts."""

    @arrow_udf("double")
    def strength_udf(bins: pa.Array) -> pa.Array:
        return pa.array(
            _compute_strengths(
                to_byte_buffer(bins)[0].reshape(-1, N_RATIO_FEATURES), weights
            )
        )

    strengths = featurized.select(strength_udf("grades").alias("strength"))
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    return histogram["strength"].to_numpy(), histogram["count"].to_numpy()


def _quantile(strengths: np.ndarray, counts: np.ndarray, reject_share: float) -> float:
    """Return the midpoint of adjacent strengths that rejects closest to ``reject_share``."""
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1.")
    if not len(strengths):
        return -1.0
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    split_index = np.abs(
        cumulative_counts - reject_share * cumulative_counts[-1]
    ).argmin()
    padded = np.concatenate([[strengths[0] - 2], strengths, [strengths[-1] + 2]])
    return float(padded[split_index : split_index + 2].mean())
