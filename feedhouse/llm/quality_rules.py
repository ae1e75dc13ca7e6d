"""Filter documents by the n-gram likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams are hashed into buckets, and separate multinomials are fitted to the trusted
documents and the full corpus (Xie et al., "Data selection for language models via importance
resampling", 2023). A document's log-likelihood ratio is divided by its n-gram count and compared
with a fixed threshold. There is no random sampling, so identical texts always get the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedhouse.llm.frames import broadcast_if_small
from feedhouse.llm.tasks import (
    to_byte_buffer,
    prepare_for_udf,
    sanitize_text,
    iter_slices,
    make_text_udf,
)
from feedhouse.llm.words import (
    GOLDEN,
    TextUnits,
    first_occurrence_mask,
    factorize_tuples,
    mix_bits,
    split_lines,
    split_words,
    string_hashes,
)

NUM_BUCKETS = 1 << 18
PSEUDO_COUNT = 10.0
MIN_LOG_RATIO = -0.1
# Log ratios are summed as fixed-point integers, so scores do not depend on summation order.
LOG_RATIO_SCALE = 1_000_000

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)


def fit_log_ratios(
    documents: DataFrame, trusted: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio between the trusted documents and the full corpus.

    ``trusted`` lists the ``doc_id`` of the target documents; nulls and duplicates are ignored.
    Every n-gram of every document is counted, and each task emits at most one row per bucket.
    Additive smoothing shrinks sparse buckets towards 0. With no trusted text, all ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = split_words(batch["text"][row_slice])
                is_trusted = np.asarray(batch["trusted"][row_slice])[words.rows]
                flat_indices = 2 * _ngram_buckets(words, buckets) + is_trusted
                counts += np.bincount(flat_indices.ravel(), minlength=len(counts))
        other_counts, target_counts = counts.reshape(-1, 2).T
        bucket_ids = np.flatnonzero(other_counts + target_counts)
        columns = {
            "bucket": bucket_ids,
            "raw": (other_counts + target_counts)[bucket_ids],
            "target": target_counts[bucket_ids],
        }
        yield pa.record_batch(columns)

    trusted_ids = broadcast_if_small(
        trusted.select("doc_id", lit(True).alias("mark")).distinct()
    )
    texts = prepare_for_udf(documents.select("doc_id", "text")).join(
        trusted_ids, "doc_id", "left"
    )
    totals = (
        texts.select(
            sanitize_text("text").alias("text"),
            col("mark").isNotNull().alias("trusted"),
        )
        .mapInArrow(count_ngrams, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    bucket_ids, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(buckets)
    log_ratios[bucket_ids] = np.log(
        (target_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT)
    )
    return log_ratios


def apply_quality_rules(
    documents: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute quality metrics and filter flags per document. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``log_ratio``: the mean :func:`fit_log_ratios` value over the text's n-grams.
    - ``base_failed``: there are fewer than 50 words, or more than half of them are repeated.
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``min_log_ratio``.

    Null or empty texts get 0 for every metric and so fail the base rules. Long texts are not
    truncated. Values exactly at a threshold pass, and duplicate rows get the same result. Extra
    columns are ignored, and empty input produces an empty result.
    """
    scaled_ratios = np.rint(log_ratios * LOG_RATIO_SCALE).astype(np.int32)
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(scaled_ratios)

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        lines = split_lines(texts)
        data, offsets = to_byte_buffer(texts)
        symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
        ratios = broadcast_ratios.value[
            _ngram_buckets(words, len(broadcast_ratios.value))
        ]
        return [
            words.counts,
            words.total(pc.utf8_length(words.distinct).to_numpy()[words.ids]),
            np.diff(np.searchsorted(symbol_positions, offsets)),
            lines.total(
                ~first_occurrence_mask(factorize_tuples(lines.rows, lines.ids))
            ),
            words.total(_repeated_window_mask(words)),
            words.total(ratios.sum(axis=0))
            / np.maximum(2 * words.counts, 1)
            / LOG_RATIO_SCALE,
        ]

    metrics = make_text_udf(compute_metrics, _METRICS_SCHEMA)("text").alias("measures")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    with_metrics = (
        prepare_for_udf(documents)
        .select("doc_id", metrics)
        .select("doc_id", "measures.*")
    )
    return with_metrics.select(
        *with_metrics.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )


def _ngram_buckets(words: TextUnits, buckets: int) -> np.ndarray:
    """Return the buckets of each unigram and of its bigram with the previous word or start marker."""
    word_hashes = string_hashes(words.distinct)[words.ids]
    previous_hashes = np.where(
        np.diff(words.rows, prepend=-1) == 0, np.roll(word_hashes, 1), np.uint64(1)
    )
    hashes = np.stack([word_hashes, mix_bits(previous_hashes * GOLDEN + word_hashes)])
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _repeated_window_mask(words: TextUnits) -> np.ndarray:
    ids, rows = words.ids, words.rows
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_ids = factorize_tuples(
        rows[starts], ids[starts], ids[starts + 1], ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
