"""Build one shard's suffix array and longest common prefix (LCP) array by external induced sorting.

A suffix is *S-type* (``SMALL``) if it sorts before the next one and *L-type* (``LARGE``) otherwise.
An S-type suffix that follows an L-type one is an *LMS* suffix (Nong, Zhang and Chan, 2009), called
a *seed* in the code. Once the LMS suffixes are sorted, one ascending and one descending scan induce
the order of all others. They are sorted by naming the LMS substrings and recursively sorting the
reduced text, which is at most half as long.

As in Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013),
neither the array nor the text has to fit in memory:

- Tuples pass through disk-backed priority queues in blocks. Each holds a key, a position and a
  cache of preceding symbols, so the text is only reread for unusually long LMS substrings.
- Every level induces LCP values along with the order. The parent level converts the names shared by
  two LMS suffixes into the length of those substrings, and compares only what follows them.
- All other text access is either sequential or batched by segment.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np

from feedhouse.llm.common_prefixes import KEY, POSITION, SHARED, LcpScanner
from feedhouse.llm.spill import BucketQueue, SpillableArray, ArrayLoader, SpillManager

LARGE, SMALL = 0, 1
CACHED_CODES = 6
# Number of codes compared at a time, so that the mismatch flags fill one 16-bit mask.
SNIPPET_LENGTH = 16
# Maximum text length for which positions and codes fit in tuples of 32-bit words.
MAX_NARROW_LENGTH = 1 << 29


def sorted_suffixes(
    text: np.ndarray | SpillableArray, max_lcp: int, spill: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of the bytes in ``text`` in descending lexicographic order.

    Each block holds the suffix positions and each suffix's LCP length with its lexicographic
    predecessor, capped at ``max_lcp`` bytes.
    """
    if len(text):
        for block in _Level(
            text, np.arange(256), max_lcp, spill, is_top=True
        ).suffixes():
            yield block[POSITION], block[SHARED]


class _Level:
    """One recursion level. Less than one block of symbols lies between adjacent ``splitters``.

    The text is stored as *codes*: ``2 * symbol + 2``, plus 1 for an S-type suffix. Out-of-range
    codes are 0. The top level measures LCPs in symbols. Lower levels measure them in codes, which
    may give slightly smaller values but always gives 0 for different keys.
    """

    def __init__(
        self,
        symbols: np.ndarray | SpillableArray,
        splitters: np.ndarray,
        max_lcp: int,
        spill: SpillManager,
        is_top: bool = False,
    ):
        self.length = len(symbols)
        self.limit = max_lcp
        self.spill = spill
        self.is_top = is_top
        self.bounds = np.unique(np.append(2, 2 * splitters[:, None] + np.arange(2, 5)))
        self.word = np.dtype(np.int32 if self.length <= MAX_NARROW_LENGTH else np.int64)
        self.code_bits = int(self.bounds[-1]).bit_length()
        self.carried_words = -(
            -CACHED_CODES // ((8 * self.word.itemsize - 1) // self.code_bits)
        )
        self.codes = SpillableArray(
            self.length, np.min_scalar_type(-self.bounds[-1]), spill
        )
        self.n_seeds = next_code = 0
        for stop in range(self.length, 0, -spill.block):
            chunk = symbols[max(stop - spill.block, 0) : stop].astype(self.word) + 1
            deltas = np.diff(chunk, append=next_code >> 1)
            run_ends = np.flatnonzero(deltas)
            run_lengths = np.diff(run_ends, prepend=-1, append=len(chunk))
            kinds = np.repeat(
                np.append(deltas[run_ends] > 0, next_code & 1 == SMALL), run_lengths
            )
            codes = 2 * chunk + kinds[:-1]
            self.codes.write(stop - len(chunk), codes)
            self.n_seeds += int(np.count_nonzero(kinds[1:] > kinds[:-1]))
            next_code = int(codes[0])

    def suffixes(self) -> Iterator[np.ndarray]:
        """Yield blocks of all suffix tuples in descending order, with their LCP values."""
        seeds = (
            self._sorted_seeds()
            if self.n_seeds > 1
            else self._seeds(with_prefixes=True)
        )
        return self._induce(seeds, with_prefixes=True)

    def _tuples(
        self, positions: np.ndarray, codes: np.ndarray, with_prefixes: bool
    ) -> np.ndarray:
        """Build tuples from rows of ``codes`` that start ``CACHED_CODES`` before each position.

        Preceding codes are packed round-robin into the last words, the nearest in the lowest bits.
        """
        n_words = self.carried_words
        tuples = np.zeros((2 + with_prefixes + n_words, len(positions)), self.word)
        tuples[KEY], tuples[POSITION] = codes[:, CACHED_CODES], positions
        for slot in range(CACHED_CODES):
            code = codes[:, CACHED_CODES - 1 - slot].astype(self.word)
            tuples[slot % n_words - n_words] |= code << slot // n_words * self.code_bits
        return tuples

    def _read_tuples(self, positions: np.ndarray, with_prefixes: bool) -> np.ndarray:
        codes = self.codes.peek(positions - CACHED_CODES, CACHED_CODES + 1)
        return self._tuples(positions, codes, with_prefixes)

    def _preceding(self, tuples: np.ndarray) -> np.ndarray:
        return tuples[-self.carried_words] & (1 << self.code_bits) - 1

    def _seeds(self, with_prefixes: bool) -> Iterator[np.ndarray]:
        """Yield blocks of LMS suffix tuples in text order."""
        for start, seeds in self._seed_offsets():
            codes = self.codes[start - CACHED_CODES : start + self.spill.block + 1]
            windows = np.array(
                [codes[offset:].take(seeds) for offset in range(CACHED_CODES + 1)]
            )
            yield self._tuples(start + seeds, windows.T, with_prefixes)

    def _seed_offsets(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, self.length, self.spill.block):
            kinds = self.codes[start : start + self.spill.block + 1] & 1
            yield start, 1 + np.flatnonzero(kinds[1:] > kinds[:-1])

    def _sorted_seeds(self) -> Iterator[np.ndarray]:
        """Sort the reduced text and yield blocks of LMS suffix tuples in ascending order."""
        reduced, seed_positions = self._reduce()
        descending_blocks = [
            self.spill.park(block[[POSITION, SHARED]]) for block in reduced.suffixes()
        ]
        del reduced
        position_blocks = (
            pos[..., 0]
            for _, pos in seed_positions.gather(
                _iter_mismatch_positions(descending_blocks), np.asarray, 1
            )
        )
        lookback = np.array([[CACHED_CODES], [0], [0]])
        for positions, codes in self.codes.gather(
            position_blocks, lambda pos: pos - lookback, SNIPPET_LENGTH
        ):
            seeds = self._tuples(positions[0], codes[0], True)
            known_lcp = positions[1] - positions[0]
            extra_lcp = self._agreement(
                positions[1:], codes[1:], self.limit - known_lcp
            )
            seeds[SHARED] = np.minimum(known_lcp + extra_lcp, self.limit)
            yield seeds

    def _agreement(
        self, positions: np.ndarray, codes: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP length for pairs of ``positions``, given the first snippet of each."""
        lcp = np.zeros(len(limits), np.int64)
        pairs = np.arange(len(limits))
        while len(pairs):
            mismatch_mask = _pack_flags(codes[0] ^ codes[1] > int(self.is_top))
            lcp[pairs] += np.frexp(~mismatch_mask & mismatch_mask - 1)[1]
            pairs = pairs[mismatch_mask == 0]
            pairs = pairs[lcp[pairs] < limits[pairs]]
            codes = self.codes.peek(positions[:, pairs] + lcp[pairs], SNIPPET_LENGTH)
        return lcp

    def _measure(self, left: int, right: int) -> int:
        positions = np.array([[left], [right]])
        limits = np.array([self.limit])
        return min(
            self._agreement(
                positions, self.codes.peek(positions, SNIPPET_LENGTH), limits
            )[0],
            self.limit,
        )

    def _induce(
        self, seeds: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Yield blocks of all suffix tuples in the descending order induced from ``seeds``."""
        last_suffix = self._read_tuples(np.array([self.length - 1]), with_prefixes)
        ascending_queue = BucketQueue(
            self.bounds, len(last_suffix), self.spill, self.word
        )
        for block in seeds:
            ascending_queue.push(block)
        ascending_queue.push(last_suffix)

        l_type_blocks: list[ArrayLoader] = []
        for block in self._scan(ascending_queue, LARGE, with_prefixes):
            is_l_type = block[KEY] & 1 == LARGE
            if is_l_type.any():
                l_type_blocks.append(self.spill.park(_filter_block(block, is_l_type)))

        descending_queue = BucketQueue(
            1 - self.bounds[::-1], len(last_suffix), self.spill, self.word
        )
        next_lcp = 0
        while l_type_blocks:
            block = l_type_blocks.pop()()[:, ::-1]
            block[KEY] *= -1
            if with_prefixes:
                shifted = np.append(next_lcp, block[SHARED])
                block[SHARED], next_lcp = shifted[:-1], shifted[-1]
            descending_queue.push(block)
        return self._scan(descending_queue, SMALL, with_prefixes)

    def _scan(
        self, queue: BucketQueue, kind: int, with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Drain the queue in order, inducing each suffix's predecessor if its type is ``kind``."""
        lcp_scanner = LcpScanner(
            len(self.bounds), self.limit, self._measure if self.is_top else None
        )
        while queue:
            block, end_key = queue.pop()
            if end_key is not None:
                block, order, origins = self._complete(block, end_key, kind)
                if with_prefixes:
                    block = lcp_scanner.settle(block, order, origins, kind)
                else:
                    block = block.take(order, axis=1)
            keys, can_induce = self._preceding_keys(block, kind)
            sources = np.flatnonzero(
                can_induce if end_key is None else can_induce & (keys >= end_key)
            )
            propagate_lcp = None
            if with_prefixes:
                lcp_scanner.enter(block)
                propagate_lcp = partial(lcp_scanner.hand_on, block, sources)
            queue.push(self._predecessors(block, sources, keys), propagate_lcp)
            yield block

    def _preceding_keys(
        self, block: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tuple's predecessor key, and whether it has a predecessor of type ``kind``."""
        codes = self._preceding(block)
        return codes if kind == LARGE else -codes, (codes & 1 == kind) & (codes > 0)

    def _predecessors(
        self, block: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Build the predecessors of the tuples at ``sources``, refilling exhausted code caches."""
        n_words = self.carried_words
        induced = np.zeros((len(block), len(sources)), self.word)
        induced[KEY], induced[POSITION] = (
            keys.take(sources),
            block[POSITION].take(sources) - 1,
        )
        cached = block[-n_words:].take(sources, axis=1)
        induced[-n_words:-1], induced[-1] = cached[1:], cached[0] >> self.code_bits
        exhausted = np.flatnonzero(induced[-n_words] == 0)
        if len(exhausted):
            induced[-n_words:, exhausted] = self._read_tuples(
                induced[POSITION, exhausted], False
            )[-n_words:]
        return induced

    def _complete(
        self, block: np.ndarray, end_key: int, kind: int
    ) -> tuple[np.ndarray, ...]:
        """Extend a multi-key block with all tuples induced within its key range.

        Returns the extended block, its sort order and the induced tuples' source indices. Within a
        key, induced tuples follow queued ones, ordered by their sources, which may also be induced.
        """
        generations, source_indices = [block], []
        while generations[-1].size:
            keys, can_induce = self._preceding_keys(generations[-1], kind)
            source_indices.append(np.flatnonzero(can_induce & (keys < end_key)))
            generations.append(
                self._predecessors(generations[-1], source_indices[-1], keys)
            )

        roots = source_indices[0]
        n_queued = block.shape[1]
        offsets = np.cumsum([0, n_queued, *map(len, source_indices)])
        origins = np.concatenate(
            [indices + offset for indices, offset in zip(source_indices, offsets)]
        )
        root_ids = np.arange(len(roots))
        source = np.concatenate(
            [root_ids, root_ids, origins[len(roots) :] - n_queued + len(roots)]
        )
        block = np.hstack(generations)
        keys = block[KEY] - block[KEY].min()
        chain_order = _argsort_chains(
            np.append(keys[roots], keys[n_queued:]), source, len(roots)
        )
        induced = chain_order[chain_order >= len(roots)] - len(roots) + n_queued
        insertion_order = np.append(np.arange(n_queued), induced)
        return (
            block,
            insertion_order.take(_radix_argsort(keys.take(insertion_order))),
            origins,
        )

    def _reduce(self) -> tuple["_Level", SpillableArray]:
        """Build the reduced text of LMS substring ranks and return it with the LMS positions."""
        splitters = [np.array([self.n_seeds - 1])]
        names = SpillableArray(
            self.length // 2 + 1, self.word, self.spill
        )  # LMS positions are never adjacent.
        names.scatter(
            (seeds >> 1, block_names)
            for seeds, block_names in self._named_seeds(splitters)
        )

        symbols, positions = (
            SpillableArray(self.n_seeds, self.word, self.spill) for _ in range(2)
        )
        n_written = 0
        for start, seeds in self._seed_offsets():
            block_names = names[start >> 1 : (start + self.spill.block >> 1) + 1]
            symbols.write(n_written, block_names[(start + seeds >> 1) - (start >> 1)])
            positions.write(n_written, start + seeds)
            n_written += len(seeds)
        half_limit = -(-self.limit // 2)  # Each name represents at least two symbols.
        return (
            _Level(symbols, np.concatenate(splitters), half_limit, self.spill),
            positions,
        )

    def _named_seeds(
        self, splitters: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield LMS positions and substring names, adding one name per block to ``splitters``."""
        blocks = (
            block[POSITION].compress(
                self._preceding_keys(block, LARGE)[1] & (block[KEY] & 1 > 0)
            )
            for block in self._induce(
                self._seeds(with_prefixes=False), with_prefixes=False
            )
        )
        remaining = last_name = self.n_seeds
        last_seed = self.length
        last_codes = self.codes.peek(np.array([self.length]), SNIPPET_LENGTH)
        for seeds, codes in self.codes.gather(
            filter(len, blocks), np.asarray, SNIPPET_LENGTH
        ):
            positions = np.array([seeds, np.append(last_seed, seeds[:-1])])
            is_duplicate = self._same_stretch(
                positions, codes, np.vstack([last_codes, codes[:-1]])
            )
            ranks = np.arange(remaining - 1, remaining - 1 - len(seeds), -1)
            names = np.minimum.accumulate(np.where(is_duplicate, last_name, ranks))
            splitters.append(
                names[ranks[0] % self.spill.block :: self.spill.block].copy()
            )
            yield seeds, names
            remaining = remaining - len(seeds)
            last_name = names[-1]
            last_seed, last_codes = seeds[-1], codes[-1:]

    def _same_stretch(
        self, positions: np.ndarray, left_codes: np.ndarray, right_codes: np.ndarray
    ) -> np.ndarray:
        """Check whether pairs of LMS substrings match, up to and including the next LMS position."""
        is_equal = np.zeros(len(left_codes), bool)
        pairs = np.arange(len(left_codes))
        while len(pairs):
            s_type_mask = _pack_flags(left_codes & 1 == SMALL)
            seed_mask = s_type_mask & ~(s_type_mask << 1 | 1)
            matches = (
                _pack_flags(left_codes != right_codes) & (seed_mask ^ seed_mask - 1)
                == 0
            )
            is_equal[pairs] = matches
            unresolved = np.flatnonzero(matches & (seed_mask == 0))
            pairs = pairs[unresolved]
            positions = positions[:, unresolved] + SNIPPET_LENGTH - 1
            left_codes, right_codes = self.codes.peek(positions, SNIPPET_LENGTH)
        return is_equal


def _iter_mismatch_positions(
    descending_blocks: list[ArrayLoader],
) -> Iterator[np.ndarray]:
    """Yield suffixes in ascending order, with the LCP end positions in each and its predecessor."""
    last = np.zeros((2, 1), np.int64)
    while descending_blocks:
        ascending = descending_blocks.pop()()[:, ::-1]
        (prev_positions, lcp), last = (
            np.hstack([last, ascending[:, :-1]]),
            ascending[:, -1:],
        )
        yield np.array([ascending[0], ascending[0] + lcp, prev_positions + lcp])


def _filter_block(block: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return block if mask.all() else block.compress(mask, axis=1)


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    """Pack each row of ``SNIPPET_LENGTH`` flags into a bitmask, first flag in the lowest bit."""
    return np.packbits(flags, bitorder="little").view("<u2")


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort small non-negative integers with a 16-bit radix pass, then 8-bit passes."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    for shift in range(16, int(keys.max(initial=0)).bit_length(), 8):
        order = order.take(
            np.argsort((keys >> shift).astype(np.uint8).take(order), kind="stable")
        )
    return order


def _argsort_chains(keys: np.ndarray, source: np.ndarray, n_roots: int) -> np.ndarray:
    """Argsort by key, breaking ties by the rank of each ``source`` using pointer doubling.

    The first ``n_roots`` elements are their own sources; they keep their relative order and precede
    other elements with the same key. Each round sorts only the remaining ties.
    """
    order = _radix_argsort(keys)
    sorted_keys = keys.take(order)
    rank = np.empty_like(order)
    tied = np.arange(len(keys))
    differs = (sorted_keys[1:] != sorted_keys[:-1]) | (order[:-1] < n_roots)
    while len(tied):
        is_group_start = np.append(True, differs)
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(differs, True))]
        members = order[tied]
        rank_pairs = rank[members] * len(rank) + rank[source[members]]
        refined = np.argsort(rank_pairs, kind="stable")
        order[tied], differs, source = (
            members[refined],
            np.diff(rank_pairs[refined]) > 0,
            source[source],
        )
    return order
