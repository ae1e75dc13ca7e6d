"""Executor-side conversions between Arrow list columns and NumPy, avoiding per-row objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix_of(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return :func:`matrix_of` with L2-normalized rows; zero rows are unchanged."""
    matrix = matrix_of(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_array(
    values: pa.ChunkedArray | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def left_join_columns(
    table: pa.Table, source: pa.Table, key: str, *columns: str
) -> pa.Table:
    """Update ``columns`` from ``source``, joining on ``key``; unmatched rows keep their values."""
    matches = (
        pc.index_in(table[key], source[key].combine_chunks()).fill_null(-1).to_numpy()
    )
    indices = np.where(matches < 0, np.arange(len(table)), len(table) + matches)
    for name in columns:
        combined = pa.chunked_array(
            [*table[name].chunks, *source[name].chunks], table[name].type
        )
        table = table.drop_columns(name).append_column(name, combined.take(indices))
    return table
