"""Toxic passage detection based on maximal scoring segments.

Each token's score is its log-odds of appearing in a toxic versus a clean text, minus a fixed cost.
A single linear scan finds all maximal scoring segments (Ruzzo and Tompa, 1999), so a short insult
in a long text is not diluted. The top segment score in a clean text of n tokens exceeds x with
probability ``1 - exp(-K n exp(-lambda x))`` (Karlin and Altschul, 1990). This extreme-value
distribution is fitted on clean texts to identify significant passages and normalize for length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, xxhash64

from feedhouse.functions.arrays import to_list_array
from feedhouse.llm.tasks import (
    to_binary_array,
    to_byte_buffer,
    prepare_for_udf,
    once_per_worker,
    sanitize_text,
    iter_slices,
    make_text_udf,
)
from feedhouse.llm.training import fit_calibration, sample_labels, sigmoid
from feedhouse.llm.words import (
    GOLDEN,
    first_occurrence_mask,
    factorize_tuples,
    mix_bits,
    split_words,
    string_hashes,
)
from feedhouse.storage.scratch import materialize

MAX_TRAINING_ROWS = 30_000
# Hash all words and stems into one table to bound the model size regardless of vocabulary.
LEXICON_BITS = 22
PRIOR_WEIGHT = 10.0
STEM_LETTERS = 4
TOKEN_COST = 1.0
SIGNIFICANCE = 0.01
# Token scores are fixed-point (thousandths), so segment scores are exact at any batch position.
SCORE_STEPS = 1000
WIDE_PUNCTUATION = "«»‹›“”„‘’‚¿¡…–—· "

_FIELDS = (
    "score double, evidence double, "
    "passages array<struct<start: bigint, end: bigint, score: double, p_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters learned by :func:`fit_toxicity`.

    ``lexicon`` holds the ``toxic`` and ``total`` context counts for each hash bucket of words and
    stems, and ``toxic_share`` is their overall ratio. ``decay`` and ``density`` are lambda and K of
    the extreme-value distribution; ``slope`` and ``intercept`` map a text's evidence to log-odds.
    """

    lexicon: pa.Table
    toxic_share: float
    decay: float
    density: float
    slope: float
    intercept: float


class _Segments(NamedTuple):
    """The maximal segments of a slice of texts, with byte offsets into the slice."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    n_tokens: np.ndarray

    def best(self) -> np.ndarray:
        max_scores = np.zeros(len(self.n_tokens))
        np.maximum.at(max_scores, self.rows, self.scores)
        return max_scores

    def weigh(self, decay: float, density: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the p-value of each segment and the evidence score of each text.

        A segment's surprisal is the negative log of the expected number of segments scoring at
        least as high in a clean text. Evidence is the total surprisal of the significant segments,
        or the surprisal of the top segment if none are significant.
        """
        log_search_space = np.log(density * np.maximum(self.n_tokens, 1))
        surprisal = decay * self.scores - log_search_space[self.rows]
        p_values = -np.expm1(-np.exp(-surprisal))
        sums = np.bincount(
            self.rows, surprisal * (p_values <= SIGNIFICANCE), len(log_search_space)
        )
        best = self.best()
        # A text with no segments must never get positive evidence, however short it is.
        fallback = np.where(
            best > 0, decay * best - log_search_space, -np.maximum(log_search_space, 0)
        )
        return p_values, np.where(sums > 0, sums, fallback)


class _Tokens:
    """Hashed, lowercased alphanumeric tokens for a slice of texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        in_token = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])[
            data
        ]
        delimited = to_binary_array(
            np.where(in_token, data, np.uint8(ord(" "))), offsets
        )
        self.units = split_words(delimited.view(pa.large_string()))
        normalized = pc.utf8_lower(pc.utf8_trim(self.units.distinct, WIDE_PUNCTUATION))
        self.words = string_hashes(normalized)
        self.stems = ~string_hashes(
            pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS)
        )

        prev_in_token = np.roll(in_token, 1)
        prev_in_token[offsets[offsets < len(data)]] = False
        self.starts = np.flatnonzero(in_token & ~prev_in_token)
        self.ends = (
            self.starts
            + pc.binary_length(self.units.distinct).to_numpy()[self.units.ids]
        )

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the bigram ending at each token and a per-text first-occurrence mask."""
        hashes = self.words[self.units.ids]
        rows = self.units.rows
        prev_hashes = np.where(
            np.diff(rows, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(1)
        )
        contexts = mix_bits(prev_hashes * GOLDEN + hashes)
        is_first = first_occurrence_mask(
            pd.factorize(contexts + rows.view(np.uint64))[0]
        )
        return contexts, is_first


class _Scanner:
    """Scores tokens against the lexicon and finds their maximal segments."""

    def __init__(self, lexicon: pa.Table, toxic_share: float):
        self.index = pd.Index(lexicon["entry"].to_numpy())
        # Unknown entries resolve to index -1, which is the appended column of zeros.
        self.counts = np.pad([lexicon["toxic"], lexicon["total"]], ((0, 0), (0, 1)))
        self.toxic_share = toxic_share

    def segments(self, texts: pa.Array, labels: np.ndarray | None = None) -> _Segments:
        """Find maximal segments. Pass ``labels`` for leave-one-out scoring of training texts."""
        tokens = _Tokens(texts)
        ids, rows = tokens.units.ids, tokens.units.rows
        # Dirichlet priors: smooth stems toward the corpus rate, and words toward their stem's rate.
        rate = self.toxic_share
        is_counted = None if labels is None else tokens.contexts()[1]
        for hashes in (tokens.stems, tokens.words):
            indices = self.index.get_indexer(_entries(hashes))
            toxic, total = self.counts[:, indices].take(ids, axis=1)
            if labels is not None:
                groups = factorize_tuples(rows, indices[ids] + 1)
                own_counts = np.bincount(groups, is_counted)[groups] * (total > 0)
                toxic = toxic - own_counts * labels[rows]
                total = total - own_counts
            rate = (toxic + PRIOR_WEIGHT * rate) / (total + PRIOR_WEIGHT)

        scores = np.rint(
            (_logit(rate) - _logit(self.toxic_share) - TOKEN_COST) * SCORE_STEPS
        )
        # Consecutive repeats of a word add no evidence.
        words = tokens.words[ids]
        scores[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])] = 0
        scores = scores.astype(np.int64)

        positive_indices = np.flatnonzero(scores > 0)
        row_penalties = rows[positive_indices] * (scores[positive_indices].sum() + 1)
        sums_after = np.cumsum(scores)[positive_indices] - row_penalties
        sums_before = sums_after - scores[positive_indices]
        indices = find_maximal_segments(sums_before.tolist(), sums_after.tolist())
        first, last = np.array(indices, np.int64).reshape(-1, 2).T
        return _Segments(
            rows[positive_indices[first]],
            tokens.starts[positive_indices[first]],
            tokens.ends[positive_indices[last]],
            (sums_after[last] - sums_before[first]) / SCORE_STEPS,
            tokens.units.counts,
        )


def find_maximal_segments(
    before: Sequence[int], after: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal scoring segment, in linear time.

    ``before`` and ``after`` hold the cumulative sum of all scores around each positive score.
    """
    segments = (
        []
    )  # Each also links to the nearest earlier segment with a lower starting sum.
    for last in range(len(before)):
        first, prev = last, len(segments) - 1
        while True:
            while prev >= 0 and before[segments[prev][0]] >= before[first]:
                prev = segments[prev][2]
            if prev < 0 or after[segments[prev][1]] >= after[last]:
                break
            merge_index = prev
            first, _, prev = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, last, prev))
    return [(first, last) for first, last, _ in segments]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a toxicity model on rows of ``doc_id`` and ``label``, where 1 marks a toxic text.

    Samples at most ``max_rows`` labelled documents by hash and counts all of their words and stems.
    A word counts once per distinct preceding word, so duplicates and boilerplate do not inflate the
    counts. The extreme-value distribution and the final calibration are fitted on leave-one-out
    scores. If either class has no examples, the model classifies every text as clean.
    """
    spark = documents.sparkSession
    texts = prepare_for_udf(documents.select("doc_id", "text"))
    sample = texts.join(broadcast(sample_labels(labels, max_rows)), "doc_id")
    sample = materialize(
        sample.select(sanitize_text("text").alias("text"), "label"), "toxicity-sample"
    )

    word_counts = (
        sample.mapInArrow(_emit_contexts, "word int, stem int, context int, label int")
        .distinct()
        .groupBy("word", "stem")
        .agg(F.sum("label").alias("toxic"), count("*").alias("total"))
    )
    lexicon = (
        word_counts.select(
            explode(array("word", "stem")).alias("entry"), "toxic", "total"
        )
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    lexicon = lexicon.toArrow().combine_chunks()
    toxic, total = (lexicon[name].to_numpy().sum() for name in ("toxic", "total"))
    if not 0 < toxic < total:
        return ToxicityModel(
            lexicon.schema.empty_table(), 0.5, 1.0, 1.0, 0.0, -math.inf
        )
    get_scanner = once_per_worker(spark, _Scanner, lexicon, toxic / total)

    def score_leave_one_out(decay: float, density: float) -> pd.DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_slices(batch["text"]):
                    label = batch["label"][rows].to_numpy()
                    segments = get_scanner().segments(batch["text"][rows], label)
                    columns = [
                        label,
                        segments.n_tokens,
                        segments.best(),
                        segments.weigh(decay, density)[1],
                    ]
                    yield pa.record_batch(
                        columns, names=["label", "n", "best", "evidence"]
                    )

        scored = sample.mapInArrow(
            score_batches, "label int, n bigint, best double, evidence double"
        )
        ordered = scored.orderBy(xxhash64(*scored.columns)).limit(max_rows)
        return ordered.toArrow().to_pandas()

    clean = score_leave_one_out(1.0, 1.0).query("label == 0")
    decay, density = fit_extreme_values(clean["best"].to_numpy(), clean["n"].to_numpy())
    scores = score_leave_one_out(decay, density)
    calibration = fit_calibration(
        np.arcsinh(scores["evidence"].to_numpy()), scores["label"].to_numpy()
    )
    return ToxicityModel(lexicon, toxic / total, decay, density, *calibration)


def fit_extreme_values(
    max_scores: np.ndarray, n_tokens: np.ndarray
) -> tuple[float, float]:
    """Estimate lambda and K by maximum likelihood from clean texts' top scores and lengths.

    A top score of 0 is censored: it only means that no segment scored above 0. One
    pseudo-observation keeps the estimate finite when every text is censored.
    """
    max_scores, n_tokens = np.append(max_scores, 1.0), np.append(n_tokens, 1)
    n_observed = np.count_nonzero(max_scores)
    decays = np.geomspace(0.05, 50, 400)
    densities = np.array(
        [
            n_observed / (n_tokens * np.exp(-decay * max_scores)).sum()
            for decay in decays
        ]
    )
    best_index = (
        n_observed * np.log(decays * densities) - decays * max_scores.sum()
    ).argmax()
    return float(decays[best_index]), float(densities[best_index])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``evidence`` and ``passages`` per document.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 when it is at least
    0.5. ``passages`` lists every segment with a p-value of at most ``SIGNIFICANCE``, as zero-based
    character offsets from ``start`` (inclusive) to ``end`` (exclusive). Ties between equally
    scoring segments go to the shortest.

    Results depend only on the full, untruncated text, so duplicate rows score identically. Null or
    empty texts have no passages and no evidence. Extra columns are ignored, and an empty input
    returns no rows.
    """
    get_scanner = once_per_worker(
        documents.sparkSession, _Scanner, model.lexicon, model.toxic_share
    )
    decay = model.decay
    density = model.density
    slope = model.slope
    intercept = model.intercept

    def score_texts(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        segments = get_scanner().segments(texts)
        p_values, evidence = segments.weigh(decay, density)
        significant = p_values <= SIGNIFICANCE
        rows = segments.rows[significant]

        data, offsets = to_byte_buffer(texts)
        byte_pos = np.stack(
            [offsets[rows], segments.starts[significant], segments.ends[significant]]
        )
        text_start, start, end = byte_pos - np.searchsorted(
            np.flatnonzero(data >> 6 == 2), byte_pos
        )
        passages = pa.StructArray.from_arrays(
            [
                start - text_start,
                end - text_start,
                segments.scores[significant],
                p_values[significant],
            ],
            ["start", "end", "score", "p_value"],
        )
        score = sigmoid(slope * np.arcsinh(evidence) + intercept)
        return [
            score,
            evidence,
            to_list_array(passages, np.bincount(rows, minlength=len(texts))),
        ]

    result_col = make_text_udf(score_texts, _FIELDS)("text").alias("found")
    scored = prepare_for_udf(documents).select("doc_id", result_col)
    predicted = (col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "found.score", predicted, "found.evidence", "found.passages"
    )


def _emit_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            tokens = _Tokens(batch["text"][rows])
            contexts, is_first = tokens.contexts()
            ids = tokens.units.ids[is_first]
            yield pa.record_batch(
                {
                    "word": _entries(tokens.words)[ids],
                    "stem": _entries(tokens.stems)[ids],
                    "context": contexts[is_first].astype(np.int32),
                    "label": batch["label"][rows].to_numpy()[
                        tokens.units.rows[is_first]
                    ],
                }
            )


def _entries(hashes: np.ndarray) -> np.ndarray:
    return (mix_bits(hashes) >> np.uint64(64 - LEXICON_BITS)).astype(np.int32)


def _logit(rate: np.ndarray | float) -> np.ndarray:
    rate = np.clip(rate, 1e-9, 1 - 1e-9)
    return np.log(rate / (1 - rate))
