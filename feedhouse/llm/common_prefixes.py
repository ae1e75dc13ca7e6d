"""Track longest common prefix (LCP) values of suffix tuples during one induced-sorting scan.

A tuple's ``SHARED`` field is its LCP with the previously scanned tuple. The LCP of two tuples
induced under the same key is one plus the minimum LCP between their sources (Fischer, "Inducing
the LCP-array", 2011). Keeping a running minimum per key would scale with the alphabet of a reduced
text, so one is kept per queue range instead. Each tuple is enqueued with the minimum since the
previous tuple sent to its range, and multi-key ranges are finalized when they are dequeued.
"""

from collections.abc import Callable

import numpy as np

KEY, POSITION, SHARED = range(3)


class LcpScanner:
    """Tracks LCP state for one scan, capping values at ``max_lcp``.

    Suffixes with different keys have an LCP of 0, unless ``cross_key_lcp`` is provided to compute
    it from their two positions.
    """

    def __init__(
        self,
        n_ranges: int,
        max_lcp: int,
        cross_key_lcp: Callable[[int, int], int] | None,
    ):
        self._limit = max_lcp
        self._across_keys = cross_key_lcp
        self._least = np.zeros(n_ranges, np.min_scalar_type(max_lcp + 1))
        self._last: np.ndarray | None = None

    def enter(self, block: np.ndarray) -> None:
        """Advance to the next block, resetting its first tuple's LCP if it starts a new key."""
        prev, self._last = self._last, block[:, -1].copy()
        if prev is None:
            block[SHARED, 0] = 0
        elif prev[KEY] != block[KEY, 0]:
            lcp_fn = self._across_keys
            block[SHARED, 0] = (
                lcp_fn(prev[POSITION], block[POSITION, 0]) if lcp_fn else 0
            )

    def hand_on(
        self,
        block: np.ndarray,
        sources: np.ndarray,
        induced: np.ndarray,
        order: np.ndarray,
        group_starts: np.ndarray,
        range_ids: np.ndarray,
    ) -> None:
        """Propagate LCP values to the tuples induced by a block, grouped by queue range."""
        lcp = np.full(block.shape[1] + 1, self._limit, self._least.dtype)
        lcp[:-1] = block[SHARED]
        stops = sources[order] + 1
        starts = np.roll(stops, 1)
        tail_starts = np.roll(starts[group_starts], -1)
        starts[group_starts] = 0
        min_lcp = range_minima(lcp, starts, stops)
        min_lcp[group_starts] = np.minimum(
            min_lcp[group_starts], self._least[range_ids]
        )
        induced[SHARED] = np.minimum(min_lcp + 1, self._limit)

        np.minimum(self._least, lcp.min(), out=self._least)
        self._least[range_ids] = [lcp[start:].min() for start in tail_starts]

    def settle(
        self,
        block: np.ndarray,
        order: np.ndarray,
        sources: np.ndarray,
        suffix_type: int,
    ) -> np.ndarray:
        """Reorder a multi-key range by ``order`` and finalize its LCP values.

        ``block`` holds the queued tuples in arrival order, followed by those induced within the
        range from the tuples at ``sources``. This scan only induces keys of ``suffix_type``.
        """
        n_queued = len(order) - len(sources)
        queued_lcp = block[SHARED, :n_queued].astype(self._least.dtype)
        block = block.take(order, axis=1)
        same_key = np.append(False, block[KEY, 1:] == block[KEY, :-1])
        lcp = (block[SHARED] * same_key).astype(queued_lcp.dtype)
        pending = np.flatnonzero(same_key & (block[KEY] & 1 == suffix_type))
        queued, induced = (
            pending[order[pending] < n_queued],
            pending[order[pending] >= n_queued],
        )
        lcp[queued] = range_minima(queued_lcp, order[queued - 1] + 1, order[queued] + 1)

        # A queued predecessor's source is outside this range, so it has a different key.
        lcp[induced] = 1
        induced = induced[order[induced - 1] >= n_queued]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        starts, stops = (
            ranks[sources[order[i] - n_queued]] + 1 for i in (induced - 1, induced)
        )
        # These LCPs are interdependent. Iterating down from the cap reaches the unique fixed point.
        upper_bounds = np.full(len(induced), self._limit)
        while not np.array_equal(lcp[induced], upper_bounds):
            lcp[induced] = upper_bounds
            upper_bounds = np.minimum(range_minima(lcp, starts, stops) + 1, self._limit)
        block[SHARED] = lcp
        return block


def range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:stop]`` using a sparse table."""
    levels = (
        (stops - starts).astype(np.float64).view(np.int64) >> 52
    ) - 1023  # floor(log2(n))
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << levels))
    )
