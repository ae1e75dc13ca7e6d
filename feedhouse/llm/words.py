"""Dictionary-encode the words and lines of a slice of texts as integer arrays."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedhouse.functions.arrays import to_list_array
from feedhouse.llm.tasks import to_byte_buffer

WHITESPACE = " \t\n\v\f\r"
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class TextUnits(NamedTuple):
    """Words or lines in reading order, each with an index into ``distinct`` and a source row."""

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-unit integer or boolean ``values`` for each text."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(prefix_sums[np.cumsum(self.counts)], prepend=0)

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first unit in each text."""
        return np.cumsum(self.counts) - self.counts

    def joined(self, selected: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the ``selected`` units with single spaces into texts of ``counts`` units each."""
        lists = to_list_array(self.distinct.take(self.ids[selected]), counts)
        return pc.binary_join(lists, pa.scalar(" ", self.distinct.type))

    def outside(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the units not covered by any index range. Ranges may overlap."""
        size = len(self.ids) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas)[:-1] == 0


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts into words on ASCII whitespace."""
    return _encode_units(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextUnits:
    """Split texts on line feeds, dropping blank lines and leaving the rest untrimmed."""
    return _encode_units(pc.split_pattern(texts, "\n"))


def _encode_units(parts: pa.ListArray) -> TextUnits:
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    mask = non_blank[ids]
    rows = parts.value_parent_indices().to_numpy()[mask]
    return TextUnits(
        encoded.dictionary, ids[mask], rows, np.bincount(rows, minlength=len(parts))
    )


def factorize_tuples(codes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Encode tuples of equal-length index arrays as 0-based codes in first-seen order.

    Tuples are combined exactly rather than reduced to hashes.
    """
    for other in others:
        codes = pd.factorize(codes * (other.max(initial=0) + 1) + other)[0]
    return codes


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code from :func:`factorize_tuples`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash values to well-distributed unsigned 64-bit integers."""
    return pd.util.hash_array(values)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    data, offsets = to_byte_buffer(strings)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumsum(mix_bits(np.concatenate([[0], positions << 8 | data])))
    return np.diff(prefix_sums[offsets])
