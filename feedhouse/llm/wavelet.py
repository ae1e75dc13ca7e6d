"""A wavelet tree with vectorized range queries."""

import numpy as np


class WaveletTree:
    """Range queries over a sequence of non-negative integers, in one step per bit.

    Each level partitions the sequence by one bit, most significant first, and stores only the
    cumulative count of ones. A level's nodes are contiguous, left children before right, so no
    pointers are needed (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
    """

    def __init__(self, values: np.ndarray):
        n_bits = int(values.max(initial=0)).bit_length()
        self.beyond = 1 << n_bits
        self._levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(n_bits)):
            is_set = (values & (1 << bit)) != 0
            ones = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_set, dtype=np.int32, out=ones[1:])
            self._levels.append((bit, ones, len(values) - int(ones[-1])))
            values = values[is_set.argsort(kind="stable")]

    def successors(
        self, lows: np.ndarray, highs: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= the bound in each index range, or ``beyond`` if none."""
        ranks = self.count_below(lows, highs, bounds)
        exists = ranks < highs - lows
        result = np.full(len(lows), self.beyond)
        result[exists] = self._smallest(lows[exists], highs[exists], ranks[exists])
        return result

    def count_below(
        self, lows: np.ndarray, highs: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Count the values less than the bound in each index range."""
        sizes = highs - lows
        counts = np.zeros(len(lows), np.int32)
        for bit, ones, n_zeros in self._levels:
            goes_right = (bounds & (1 << bit)) != 0
            ones_low = ones.take(lows)
            ones_high = ones.take(highs)
            lows, highs = lows - ones_low, highs - ones_high
            counts += goes_right * (highs - lows)
            lows += goes_right * (n_zeros + ones_low - lows)
            highs += goes_right * (n_zeros + ones_high - highs)
        return np.where(bounds < self.beyond, counts, sizes)

    def _smallest(
        self, lows: np.ndarray, highs: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return the k-th smallest value in each index range, where k is the zero-based rank."""
        values = np.zeros(len(lows), np.int32)
        for _, ones, n_zeros in self._levels:
            ones_low = ones.take(lows)
            ones_high = ones.take(highs)
            lows, highs = lows - ones_low, highs - ones_high
            goes_right = ranks >= highs - lows
            values = 2 * values + goes_right
            ranks = ranks - goes_right * (highs - lows)
            lows += goes_right * (n_zeros + ones_low - lows)
            highs += goes_right * (n_zeros + ones_high - highs)
        return values
