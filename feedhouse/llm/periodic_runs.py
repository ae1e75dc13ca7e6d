"""Find and collapse consecutively repeated word sequences using internal pattern matching.

A *run* is a maximal span whose words repeat at a distance of q, its smallest period. Let B be the
power of two with B <= q < 2B. A run of at least three periods contains an aligned block of B words
and a copy of it q words later. For each such *dyadic* block, the algorithm searches for occurrences
in the neighbouring window, starting B to 2B words later (following Kociumaka, Radoszewski, Rytter
and Waleń, "Internal pattern matching queries in a text and applications", 2015):

1. The block's occurrences form an interval of the suffix array.
2. Range-successor queries on a wavelet tree over that array find those inside the window. They
   overlap, so they form a single arithmetic progression.
3. Each term of the progression is a candidate period, extended in both directions to find its run.

A text of n words takes O(n log^2 n) time however repetitive it is, and no shuffle is required.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedhouse.functions.arrays import to_list_array, concat_ranges
from feedhouse.llm.frames import pack_rows
from feedhouse.llm.tasks import prepare_for_udf, make_text_udf
from feedhouse.llm.wavelet import WaveletTree
from feedhouse.llm.words import TextUnits, split_words

MIN_WORDS = 6
MIN_EXPONENT = 4
_RUNS_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "collapsed string"
)


def find_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the
    ``start``, ``length`` and smallest ``period`` of every run with at least ``min_words`` words
    and ``min_exponent`` periods, sorted by start and then period; runs may nest and overlap.
    ``collapsed`` drops the words after each run's first period and joins the rest with spaces.

    Null or empty texts have no words, and long texts are not truncated. Results depend only on the
    text, so duplicate rows and rows with a null id each get a result. Extra columns are ignored,
    and empty input produces an empty result.
    """
    result = _make_runs_udf(min_words, min_exponent)("text").alias("found")
    return (
        prepare_for_udf(documents).select("doc_id", result).select("doc_id", "found.*")
    )


def collapse_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Replace each text that contains a run with its ``collapsed`` form from :func:`find_runs`.

    Other texts, including nulls, and all other columns are unchanged.
    """
    result = _make_runs_udf(min_words, min_exponent)("row.text")
    packed = pack_rows(prepare_for_udf(documents)).withColumn("found", result)
    text = when(F.size("found.runs") > 0, col("found.collapsed")).otherwise(
        col("row.text")
    )
    return packed.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _make_runs_udf(min_words: int, min_exponent: int):
    if min_exponent < 3:
        raise ValueError("min_exponent must be at least 3.")

    def process_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        words = split_words(texts)
        rows, starts, lengths, periods = compute_runs(words, min_words, min_exponent)
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        absolute_starts = words.firsts[rows] + starts
        keep_mask = words.outside(absolute_starts + periods, absolute_starts + lengths)
        runs_per_text = to_list_array(runs, np.bincount(rows, minlength=len(texts)))
        return [
            words.counts,
            runs_per_text,
            words.joined(keep_mask, words.total(keep_mask)),
        ]

    return make_text_udf(process_batch, _RUNS_SCHEMA)


class Progressions(NamedTuple):
    """Distances to each block's repeats: ``counts`` terms starting at ``firsts``, ``steps`` apart."""

    blocks: np.ndarray
    firsts: np.ndarray
    steps: np.ndarray
    counts: np.ndarray


class TextIndex:
    """A suffix array over a batch of texts, built by prefix doubling and stored in a wavelet tree.

    Texts are concatenated, each with its own sentinel and a disjoint alphabet. ``names[k]`` maps
    each position to the first suffix array index of the suffixes sharing its first 2^k words.
    Doubling stops once all suffixes have distinct ranks.
    """

    def __init__(self, words: TextUnits):
        self.rows = np.repeat(np.arange(len(words.counts)), words.counts + 1)
        self.offsets = concat_ranges(0, words.counts + 1).astype(np.int32)
        sentinel = len(words.distinct)
        symbols = np.insert(words.ids, np.cumsum(words.counts), sentinel)
        *self.names, ranks = _prefix_doubling_ranks(
            self.rows * (sentinel + 1) + symbols
        )
        suffix_array = np.empty_like(self.offsets)
        suffix_array[ranks] = self.offsets
        self.tree = WaveletTree(suffix_array)

    def neighbouring_occurrences(self, level: int) -> Progressions:
        """Find aligned blocks of B = 2^level words that occur again B to 2B - 1 words later."""
        size, ranks = 1 << level, self.names[level]
        blocks = np.flatnonzero(self.offsets & (size - 1) == 0)
        counts = np.bincount(ranks).astype(np.int32)[ranks[blocks]]
        blocks, counts = blocks[counts > 1], counts[counts > 1]
        lows, offsets = ranks[blocks], self.offsets[blocks]
        first = self.tree.successors(lows, lows + counts, offsets + size)

        in_window = first < np.minimum(offsets + 2 * size, self.tree.beyond)
        blocks, lows, counts, offsets, first = (
            arr[in_window] for arr in (blocks, lows, counts, offsets, first)
        )
        highs = lows + counts
        second = self.tree.successors(lows, highs, first + 1)
        n_before_first, n_before_end = (
            self.tree.count_below(lows, highs, bound)
            for bound in (first, offsets + 2 * size)
        )
        return Progressions(
            blocks, first - offsets, second - first, n_before_end - n_before_first
        )

    def extend(
        self, positions: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the maximal span with the given period at each position."""
        starts, ends = positions.copy(), positions.copy()
        for level, ranks in reversed(list(enumerate(self.names))):
            size = 1 << level
            ends += size * (ranks[ends] == ranks[ends + periods])
            candidate_starts = np.maximum(starts - size, 0)
            starts -= size * (
                (starts >= size)
                & (ranks[candidate_starts] == ranks[candidate_starts + periods])
            )
        return starts, ends + periods


def _prefix_doubling_ranks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield suffix ranks by prefixes of 1, 2, 4... symbols until all ranks are distinct.

    Only suffixes that are still tied are sorted again (Larsson and Sadakane, 2007).
    """
    ranks = np.zeros(len(symbols), np.int32)
    tied = np.arange(len(symbols))
    keys, size = symbols, 1
    while len(tied):
        order = keys.argsort()
        tied, keys = tied[order], keys[order]
        groups = ranks[tied]
        positions = np.arange(len(tied))
        is_new_key = np.diff(keys, prepend=-1) != 0
        group_starts = np.maximum.accumulate(
            positions * (np.diff(groups, prepend=-1) != 0)
        )
        ranks = ranks.copy()
        ranks[tied] = (
            groups + np.maximum.accumulate(positions * is_new_key) - group_starts
        )
        yield ranks
        tied = tied[~(is_new_key & np.append(is_new_key[1:], True))]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + size]
        size = 2 * size


def compute_runs(
    words: TextUnits, min_words: int, min_exponent: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and period of every run, sorted by row, start and period."""
    index = TextIndex(words)
    runs_by_level = [np.empty((3, 0), np.int64)]
    for level in range(len(index.names)):
        blocks, firsts, steps, counts = index.neighbouring_occurrences(level)
        periods = firsts.repeat(counts) + steps.repeat(counts) * concat_ranges(
            0, counts
        )
        starts, ends = index.extend(blocks.repeat(counts), periods)
        is_run = ends - starts >= np.maximum(min_words, min_exponent * periods)
        runs_by_level.append(
            _deduplicate_runs(np.stack([starts, ends, periods])[:, is_run])
        )
    runs = _deduplicate_runs(np.hstack(runs_by_level))
    starts, ends, periods = runs[:, np.lexsort(runs[[2, 0]])]
    return index.rows[starts], index.offsets[starts], ends - starts, periods


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span, since multiples of a period extend to the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
