"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id is a weighted sum of four predictions:

- order 2 and order 1: the id that recently followed the previous two ids, and the previous id;
- order 0: the frequency of each id in the block;
- a uniform distribution over the vocabulary, for ids not yet seen in the block.

The weights track each prediction's hit rate, with a separate set for each confidence state of the
two higher orders. The model is updated after every short *stride* of ids rather than after each
id, so updates, and the encoder's predictions, can be vectorised over a whole stride.

All state is reset for each block, so blocks decode independently and corruption cannot spread.
This also allows many blocks to be coded in parallel, one per array lane. All arithmetic is exact,
so files decode identically on every machine.

Block layout, in little-endian 32-bit words: a CRC-32 of the rest of the block, ``MAGIC``, the
vocabulary size, the block length, the unpadded id count, the CRC-32 of those ids, and the encoded
digits. A short block is padded with its last id, which adds negligible overhead.

To avoid branches, ``difference >> 31`` (or 63) is used as a mask that is all ones when negative.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from feedhouse.llm.tokenising import ID

MAGIC = b"FHT1"
HEADER_FORMAT = "<4sIIII"
HEADER_END = 4 + struct.calcsize(HEADER_FORMAT)
BLOCK_IDS = 2048
MAX_BLOCK_IDS = 8192
MAX_VOCABULARY = 1 << 19

# Probabilities are scaled to 2^26. Shifting out 32-bit digits keeps the range within 2^30 to 2^62.
PROBABILITY_BITS = 26
MIN_RANGE, FULL_RANGE = 1 << 30, 1 << 62
DIGIT_BITS, DIGIT_MASK = 32, (1 << 32) - 1

MIN_STRIDE, MAX_STRIDE = 8, 128
LANES_IN_CACHE = 128
PAIR_SLOTS = 1024
# Weights are stored per state: the pair of order-1 and order-2 confidence levels, each 0 to 3.
N_STATES = 16
# An outcome is the highest order that predicted correctly, or NEW for an unseen id. Each state is
# initialised with these prior counts.
NEW = 3
PRIOR_OUTCOME_COUNTS = (3, 1, 1, 3)
OUTCOME_WEIGHT = 4


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _Mixture(NamedTuple):
    """The predicted distribution at a set of positions. First-axis pairs are for orders 1 and 2.

    Intervals are allocated in symbol order: ``unit`` per occurrence, plus an order's ``bonus`` for
    its ``expected`` symbol. From ``new_start``, each unseen id has an interval of ``new_unit``.
    """

    entries: np.ndarray
    expected: np.ndarray
    bonus: np.ndarray
    unit: np.ndarray
    new_start: np.ndarray
    new_unit: np.ndarray


class _ContextMixer:
    """The probability model for a batch of blocks, updated identically by encoder and decoder.

    It operates on *symbols*, which number a block's ids from 1 in order of first appearance. An
    order-1 or order-2 entry is packed as ``4 * expected symbol + confidence``. Tables have a row
    per symbol or state, with lanes on the last axis, so the frequently used entries of all lanes
    are adjacent in memory.
    """

    def __init__(self, lanes: int, steps: int, vocab_size: int):
        self.lanes = np.arange(lanes, dtype=np.int32)
        self.vocabulary = vocab_size
        self.counts = np.zeros((steps + 2, lanes), np.int16)
        self.bounds = np.zeros(self.counts.shape, np.int32)
        self.followers = np.zeros((PAIR_SLOTS + steps + 2, lanes), np.int16)
        self.outcomes = np.tile(
            np.array(PRIOR_OUTCOME_COUNTS, np.int32)[:, None], N_STATES * lanes
        )
        self.next_tally = 0

    def cells(self, rows: np.ndarray, lanes: slice = slice(None)) -> np.ndarray:
        """Return the flat table index of the given row in each lane."""
        indices = rows.astype(np.int32)
        indices *= len(self.lanes)
        indices += self.lanes[lanes]
        return indices.astype(np.intp)

    def read(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up each lane's row in ``table``. Out-of-range rows return arbitrary values."""
        return table.take(self.cells(rows), mode="clip")

    def prepare(self, step: int, n_symbols: np.ndarray) -> None:
        """Refresh the model for the stride starting at ``step``, with ``n_symbols`` seen so far."""
        scale = _fast_floor_divide(
            (1 << PROBABILITY_BITS) - 2 * MAX_VOCABULARY, sum(self.outcomes)
        )
        self.weights = self.outcomes[1:] * scale
        self.weights[-1] = self.weights[-1] // self.vocabulary + 1
        if step >= self.next_tally:
            # Order-0 frequencies stabilise over time, so they are rebuilt at doubling intervals.
            # Symbols first seen before the next rebuild get a count of 1.
            self.next_tally = max(2 * step, MIN_STRIDE)
            width = int(n_symbols.max()) + self.next_tally - step + 2
            self.tallied = np.maximum(self.counts[:width], 1)
            # Pack a symbol's count in the high 16 bits and the exclusive prefix sum in the low 16.
            for lanes in _lane_groups(len(self.lanes)):
                counts = self.tallied[:, lanes].astype(np.int32)
                self.bounds[:width, lanes] = (
                    counts.cumsum(0, np.int32) - counts | counts << 16
                )
            last_bounds = self.read(self.bounds, n_symbols)
            self.repeats = (last_bounds & 0xFFFF) + (last_bounds >> 16) - n_symbols
            self.symbol_at = None

    def predict(
        self, prev2: np.ndarray, prev1: np.ndarray, n_symbols: np.ndarray
    ) -> _Mixture:
        """Return the distribution of the next symbol given the previous two."""
        entries = self.read(self.followers, _context_slots(prev2, prev1))
        weights = self.weights.take(
            self.cells(_confidence_states(entries)), axis=1, mode="clip"
        )
        new_start = (1 << PROBABILITY_BITS) - weights[2] * self.vocabulary
        unit = _fast_floor_divide(
            new_start - weights[0] - weights[1], n_symbols + self.repeats
        )
        return _Mixture(entries, entries >> 2, weights[:2], unit, new_start, weights[2])

    def interval(
        self,
        mixture: _Mixture,
        symbols: np.ndarray,
        is_new: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and size. ``ids`` are used only for new symbols."""
        bounds = self.read(self.bounds, symbols)
        start = mixture.unit * (bounds & 0xFFFF)
        preceding_bonus = mixture.bonus * (mixture.expected < symbols)
        symbol_bonus = mixture.bonus * (mixture.expected == symbols)
        size = mixture.unit * (bounds >> 16) + symbol_bonus[0] + symbol_bonus[1]
        start += preceding_bonus[0] + preceding_bonus[1]
        new_flags = is_new.astype(np.int32)
        start += (mixture.new_start + ids * mixture.new_unit - start) * new_flags
        size += (mixture.new_unit - size) * new_flags
        return start, size

    def find(
        self, mixture: _Mixture, targets: np.ndarray, n_symbols: np.ndarray
    ) -> tuple:
        """Return the ``(symbols, is_new, ids)`` whose :meth:`interval` contains each target."""
        if self.symbol_at is None:
            self.symbol_at = self._symbols_by_slot()
        expected, bonus = mixture.expected, mixture.bonus
        offsets = targets - mixture.unit * (self.read(self.bounds, expected) & 0xFFFF)
        # When both orders predict the same symbol, their bonus intervals are consecutive.
        offsets[0] -= bonus[1] * (expected[1] < expected[0])
        offsets[1] -= bonus[0] * (expected[0] <= expected[1])
        bonus_below = np.minimum(offsets & ~(offsets >> 31), bonus)
        slots = _fast_floor_divide(
            targets - bonus_below[0] - bonus_below[1], mixture.unit
        )
        is_new = targets >= mixture.new_start
        symbols = self.read(self.symbol_at, slots * ~is_new)
        symbols += (n_symbols + 1 - symbols) * is_new
        return (
            symbols,
            is_new,
            _fast_floor_divide(targets - mixture.new_start, mixture.new_unit),
        )

    def _symbols_by_slot(self) -> np.ndarray:
        """Build each lane's lookup table from cumulative frequency to symbol."""
        ends = self.bounds[: len(self.tallied)].astype(np.int16) + self.tallied
        lookup = np.zeros((int(ends[-1].max()) + 1, len(self.lanes)), np.int16)
        for row in ends:
            lookup.ravel()[self.cells(row)] = 1
        for prev_row, row in pairwise(lookup):
            row += prev_row
        return lookup

    def learn(
        self, symbols: np.ndarray, is_new: np.ndarray, entries: np.ndarray
    ) -> None:
        """Update the model from a stride of ``symbols`` and the ``entries`` used to predict them.

        ``symbols`` must start with the two context symbols that precede the stride.
        """
        for lanes in _lane_groups(len(self.lanes)):
            arrays = (
                np.ascontiguousarray(arr[..., lanes])
                for arr in (symbols, is_new, entries)
            )
            self._learn(lanes, *arrays)

    def _learn(
        self, lanes: slice, symbols: np.ndarray, is_new: np.ndarray, entries: np.ndarray
    ) -> None:
        # A hit raises confidence. A miss lowers it, or replaces the entry if it is already low.
        hit = entries >> 2 == symbols[2:]
        confidence = entries & 3
        updated = entries + (
            (hit & (confidence < 3)).view(np.int8) - (~hit).view(np.int8)
        )
        updated += (4 * symbols[2:] + 1 - updated) * (~hit & (confidence < 2))
        indices = self.cells(_context_slots(symbols[:-2], symbols[1:-1]), lanes)
        self.followers.ravel()[indices.ravel()] = updated.ravel()
        np.add.at(
            self.counts.ravel(), self.cells(symbols[2:], lanes).ravel(), np.int16(1)
        )

        outcomes = np.maximum(hit[1] * np.int8(2), hit[0]) + is_new * np.int8(NEW)
        counts = self.outcomes.reshape(-1, len(self.lanes))[:, lanes]
        lane_ids = np.arange(counts.shape[1], dtype=np.int16)
        indices = (outcomes * np.int8(N_STATES) + _confidence_states(entries)) * len(
            lane_ids
        ) + lane_ids
        observed = np.bincount(indices.ravel(), minlength=counts.size).astype(np.int32)
        counts += OUTCOME_WEIGHT * observed.reshape(counts.shape) - (counts >> 3)


def _lane_groups(lanes: int) -> list[slice]:
    """Split the lanes into slices whose tables fit in the CPU cache."""
    return [
        slice(start, start + LANES_IN_CACHE)
        for start in range(0, lanes, LANES_IN_CACHE)
    ]


def _context_slots(prev2: np.ndarray, prev1: np.ndarray) -> np.ndarray:
    return np.array([prev1 + PAIR_SLOTS, prev2 * 1237 + prev1 & PAIR_SLOTS - 1])


def _confidence_states(entries: np.ndarray) -> np.ndarray:
    confidence = entries & 3
    return 4 * confidence[0] + confidence[1]


def _iter_strides(steps: int) -> Iterator[tuple[int, int]]:
    start = 0
    while start < steps:
        stop = start + min(max(start, MIN_STRIDE), MAX_STRIDE)
        yield start, min(stop, steps)
        start = stop


def _compute_intervals(
    blocks: Sequence[np.ndarray], vocab_size: int, steps: int
) -> np.ndarray:
    """Return the start and size of every id's probability interval, indexed by step and lane."""
    ids = np.empty((len(blocks), steps), np.int32)
    symbols = np.zeros((len(blocks), steps + 2), np.int16)
    positions = np.arange(steps, dtype=np.int16)
    id_to_symbol = np.empty(vocab_size, np.int16)
    for lane, block in enumerate(blocks):
        if block.max() >= vocab_size:
            raise ValueError(
                f"Id {block.max()} lies outside the vocabulary of {vocab_size}."
            )
        ids[lane, : len(block)], ids[lane, len(block) :] = block, block[-1]
        token_ids = ids[lane].astype(np.intp)
        id_to_symbol[token_ids[::-1].copy()] = positions[::-1].copy()
        unique_ids = token_ids.compress(id_to_symbol.take(token_ids) == positions)
        id_to_symbol[unique_ids] = positions[: len(unique_ids)] + 1
        symbols[lane, 2:] = id_to_symbol.take(token_ids)
    ids = _blocked_transpose(ids)
    symbols = _blocked_transpose(symbols)
    n_symbols = np.maximum.accumulate(symbols[1:])

    mixer = _ContextMixer(len(blocks), steps, vocab_size)
    intervals = np.empty((2, *ids.shape), np.int32)
    for start, stop in _iter_strides(steps):
        stride = symbols[start : stop + 2]
        n_seen = n_symbols[start:stop]
        mixer.prepare(start, n_seen[0])
        mixture = mixer.predict(stride[:-2], stride[1:-1], n_seen)
        is_new = stride[2:] > n_seen
        intervals[:, start:stop] = mixer.interval(
            mixture, stride[2:], is_new, ids[start:stop]
        )
        mixer.learn(stride, is_new, mixture.entries)
    return intervals


def encode_blocks(
    blocks: Sequence[np.ndarray], vocab_size: int, block_size: int = BLOCK_IDS
) -> list[bytes]:
    """Encode each array of 1 to ``block_size`` ids, all below ``vocab_size``, as one block."""
    if not 0 < vocab_size <= MAX_VOCABULARY or not 0 < block_size <= MAX_BLOCK_IDS:
        raise ValueError(
            f"At most {MAX_VOCABULARY} different ids, and {MAX_BLOCK_IDS} in a block."
        )
    if not blocks:
        return []
    starts, sizes = intervals = np.empty((2, block_size, len(blocks)), np.int32)
    for group in _lane_groups(len(blocks)):
        intervals[..., group] = _compute_intervals(
            blocks[group], vocab_size, block_size
        )

    # Accumulate the lower-bound increments between consecutive renormalisations in separate cells.
    sums = np.zeros((block_size + 1, len(blocks)), np.int64)
    cursors = np.arange(len(blocks))
    low = np.zeros_like(cursors)
    span = np.full(len(blocks), FULL_RANGE)
    for start, size in zip(starts, sizes):
        span >>= PROBABILITY_BITS
        low += span * start
        span *= size
        sums.ravel()[cursors] = low
        renorm_mask = span - MIN_RANGE >> 63
        cursors += renorm_mask & len(blocks)
        low &= ~renorm_mask
        span <<= renorm_mask & DIGIT_BITS

    encoded, counts = [], cursors // len(blocks) + 1
    for block, lane_sums, count in zip(
        blocks, _blocked_transpose(sums[: counts.max()]), counts
    ):
        checksum = zlib.crc32(np.ascontiguousarray(block, ID))
        body = struct.pack(
            HEADER_FORMAT, MAGIC, vocab_size, block_size, len(block), checksum
        )
        body += _propagate_carries(lane_sums[:count])
        encoded.append(zlib.crc32(body).to_bytes(4, "little") + body)
    return encoded


def decode_blocks(encoded: Sequence[bytes]) -> list[np.ndarray]:
    """Decode blocks that share a vocabulary size and block length into token ids.

    Raises :class:`CorruptBlockError` if a block fails validation.
    """
    if not encoded:
        return []
    headers = [_parse_header(block) for block in encoded]
    if len({header[:2] for header in headers}) > 1:
        raise CorruptBlockError(
            "Blocks of different vocabularies or lengths are mixed."
        )
    vocab_size, block_size = headers[0][:2]
    digits = np.zeros((len(encoded), (max(map(len, encoded)) - HEADER_END) // 4), ID)
    for row, block in zip(digits, encoded):
        row[: (len(block) - HEADER_END) // 4] = np.frombuffer(
            block, ID, offset=HEADER_END
        )
    digits = _blocked_transpose(digits)
    cursors = 2 * len(encoded) + np.arange(len(encoded))
    code = digits[0].astype(np.int64) << DIGIT_BITS | digits[1]
    span = np.full(len(encoded), FULL_RANGE)

    mixer = _ContextMixer(len(encoded), block_size, vocab_size)
    stride_shape = (MAX_STRIDE + 2, len(encoded))
    symbols = np.zeros(stride_shape, np.int16)
    entries = np.zeros((2, *stride_shape), np.int16)
    is_new = np.zeros(stride_shape, bool)
    n_symbols = symbols[0].copy()
    # Each position holds its symbol or, on first occurrence, the bitwise complement of its id.
    decoded = np.empty((block_size, len(encoded)), np.int32)
    for stride_start, stride_stop in _iter_strides(block_size):
        mixer.prepare(stride_start, n_symbols)
        steps = stride_stop - stride_start
        for i in range(steps):
            mixture = mixer.predict(symbols[i], symbols[i + 1], n_symbols)
            span >>= PROBABILITY_BITS
            targets = (code / span + 0.5).astype(np.int64)
            targets += code - targets * span >> 63
            matches = mixer.find(mixture, targets.astype(np.int32), n_symbols)
            start, size = mixer.interval(mixture, *matches)
            symbols[i + 2], is_new[i], ids = matches
            decoded[stride_start + i] = matches[0] + (~ids - matches[0]) * matches[1]
            entries[:, i] = mixture.entries
            n_symbols = np.maximum(n_symbols, matches[0])

            code -= span * start
            span *= size
            renorm_mask = span - MIN_RANGE >> 63
            shifts = renorm_mask & DIGIT_BITS
            span <<= shifts
            code <<= shifts
            code |= digits.take(cursors, mode="clip") & renorm_mask
            cursors += renorm_mask & len(encoded)
        mixer.learn(symbols[: steps + 2], is_new[:steps], entries[:, :steps])
        symbols[:2] = symbols[steps : steps + 2]

    blocks = [
        _to_token_ids(lane[:count])
        for lane, (_, _, count, _) in zip(_blocked_transpose(decoded), headers)
    ]
    if any(zlib.crc32(block) != header[-1] for block, header in zip(blocks, headers)):
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return blocks


def _to_token_ids(decoded: np.ndarray) -> np.ndarray:
    (first_positions,) = (decoded < 0).nonzero()
    symbol_to_id = np.append(np.int32(0), ~decoded[first_positions])
    ids = symbol_to_id.take(np.maximum(decoded, 0), mode="clip")
    ids[first_positions] = symbol_to_id[1:]
    return ids.astype(ID)


def _parse_header(block: bytes) -> tuple[int, int, int, int]:
    is_well_formed = len(block) >= HEADER_END + 8 and block[4:8] == MAGIC
    if not is_well_formed or zlib.crc32(block[4:]) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("A block does not match its checksum.")
    return struct.unpack_from(HEADER_FORMAT, block, 4)[1:]


def _propagate_carries(sums: np.ndarray) -> bytes:
    """Add 64-bit sums offset by one digit each, most significant first, propagating carries."""
    halves = ((sums >> DIGIT_BITS).astype(">u4"), (sums & DIGIT_MASK).astype(">u4"))
    high, low = (int.from_bytes(half.tobytes(), "big") for half in halves)
    total = ((high << DIGIT_BITS) + low).to_bytes(4 * len(sums) + 4, "big")
    return np.frombuffer(total, ">u4").astype(ID).tobytes()


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix in cache-sized blocks of columns."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(transposed), 64):
        transposed[start : start + 64] = matrix[:, start : start + 64].copy().T
    return transposed


def _fast_floor_divide(dividends: np.ndarray | int, divisors: np.ndarray) -> np.ndarray:
    """Perform integer division using doubles, which is exact at these sizes and much faster."""
    return (dividends / divisors).astype(np.int32)
