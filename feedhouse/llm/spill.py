"""Task-local priority queues and arrays that spill to disk when they exceed a memory budget.

Spill files are anonymous temporary files in the executor's local directory, where Spark's sorts
also spill. They are private to the task, deleted when it ends, and recreated if it is retried.
"""

import heapq
import os
import sys
import tempfile
import weakref
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.typing import DTypeLike

ArrayLoader = Callable[[], np.ndarray]

# Approximate working memory per tuple when processing a block.
BYTES_PER_BLOCK_TUPLE = 512
MAX_BLOCK = 1 << 16
# Number of padding elements that can be read past either end of a SpillableArray.
MARGIN = 32
LINK_BYTES = 16


class SpillManager:
    """Manages a task's memory budget and spill file.

    Parked arrays share half of the budget, each queue gets half and each spillable array a quarter.
    Data over its limit spills to disk and is counted in ``disk_bytes``. Several queues and arrays
    can be live at once, so a task needs a small multiple of the budget.
    """

    def __init__(self, memory_bytes: int):
        self.block = max(2, min(MAX_BLOCK, memory_bytes // BYTES_PER_BLOCK_TUPLE))
        self.queue_bytes = self._free = memory_bytes // 2
        self.disk_bytes = self._end = 0
        self.array_bytes = max(MARGIN, memory_bytes // 4)
        self._file = _create_spill_file()

    def close(self) -> None:
        """Close the spill file and discard its contents."""
        self._file.close()

    def write(self, values: np.ndarray, offset: int | None = None) -> int:
        """Write an array at ``offset``, or append it if none is given, and return its offset."""
        if offset is None:
            offset = self.reserve(values.nbytes)
            self.disk_bytes += values.nbytes
        _write_at(self._file, np.ascontiguousarray(values), offset)
        return offset

    def reserve(self, size: int) -> int:
        """Reserve ``size`` bytes at the end of the spill file and return their offset."""
        self._end += size
        return self._end - size

    def read(self, offset: int, shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
        """Read the array stored at ``offset``."""
        values = np.empty(shape, dtype)
        os.preadv(self._file.fileno(), [values], offset)
        return values

    def park(self, values: np.ndarray) -> ArrayLoader:
        """Store an array in memory, or on disk if over budget, and return a single-use loader."""
        size = values.nbytes
        if size > self._free:
            return _SpilledArray(self, self.write(values), values.shape, values.dtype)
        self._free -= size
        cached = [values.copy()]

        def load_from_memory() -> np.ndarray:
            self._free += size
            return cached.pop()

        return load_from_memory


class _SpilledArray(NamedTuple):
    """Loader for a spilled array. Kept lightweight because there is one per block of a shard."""

    spill: SpillManager
    offset: int
    shape: tuple[int, ...]
    dtype: np.dtype

    def __call__(self) -> np.ndarray:
        return self.spill.read(self.offset, self.shape, self.dtype)


class _Bucket:
    """The tuples of one key range, with older ones on disk and newer ones buffered in memory.

    Spilled blocks form an on-disk linked list: each is followed by the offset and size of the next.
    A bucket's memory use therefore does not grow with the number of spills.
    """

    __slots__ = ("buffered", "head", "link", "stored")

    def __init__(self):
        self.buffered: list[np.ndarray] = []
        self.head, self.link, self.stored = (0, 0), 0, 0

    def __bool__(self) -> bool:
        return bool(self.stored or self.buffered)

    def store(self, block: np.ndarray, spill: SpillManager) -> None:
        pointer = spill.write(block), block.shape[1]
        if self.stored:
            spill.write(np.array(pointer, np.int64), self.link)
        else:
            self.head = pointer
        self.link, self.stored = spill.reserve(LINK_BYTES), self.stored + 1

    def load(self, width: int, dtype: DTypeLike, spill: SpillManager) -> np.ndarray:
        offset, count = self.head
        block = spill.read(offset, (width, count), dtype)
        self.stored -= 1
        if self.stored:
            self.head = tuple(
                spill.read(offset + block.nbytes, (2,), np.int64).tolist()
            )
        return block


class BucketQueue:
    """A disk-backed priority queue of tuples, stored as columns of ``width`` integers, key first.

    ``bounds`` partitions the keys by range into FIFO buckets. New tuples are buffered, and all
    buffers are spilled when their total size exceeds the budget. A single-key bucket can grow to
    any size. The caller must ensure that multi-key buckets fit in memory.
    """

    def __init__(
        self,
        bounds: np.ndarray,
        width: int,
        spill: SpillManager,
        dtype: DTypeLike = np.int64,
    ):
        self._bounds = bounds
        self._width = width
        self._spill = spill
        self._dtype = dtype
        self._ranges: dict[int, _Bucket] = {}
        self._filled: list[int] = []
        self._buffered_bytes = 0

    def __bool__(self) -> bool:
        return bool(self._filled)

    def push(
        self, tuples: np.ndarray, on_grouped: Callable[..., None] | None = None
    ) -> None:
        """Add tuples, preserving insertion order within each bucket.

        ``on_grouped`` may modify the tuples in place after they are grouped by bucket. It receives
        the tuples, the index used to sort them, and each group's start index and bucket id.
        """
        bounds, keys = self._bounds, tuples[0]
        if bounds[-1] - bounds[0] == len(bounds) - 1:
            bucket_ids = keys - int(bounds[0])
        else:
            bucket_ids = np.searchsorted(bounds, keys, "right") - 1
        bucket_ids = bucket_ids.astype(np.min_scalar_type(len(bounds)))
        order = slice(None)
        if (bucket_ids[1:] < bucket_ids[:-1]).any():
            order = np.argsort(bucket_ids, kind="stable")
            tuples = tuples.take(order, axis=1)
            bucket_ids = bucket_ids.take(order)
        starts = np.flatnonzero(
            np.append(len(bucket_ids) > 0, bucket_ids[1:] != bucket_ids[:-1])
        )
        unique_ids = bucket_ids[starts]
        offsets = [*starts.tolist(), len(bucket_ids)]
        if on_grouped:
            on_grouped(tuples, order, starts, unique_ids)
        for bucket_id, start, stop in zip(unique_ids.tolist(), offsets, offsets[1:]):
            if bucket_id not in self._ranges:
                self._ranges[bucket_id] = _Bucket()
                heapq.heappush(self._filled, bucket_id)
            chunk = tuples[:, start:stop].astype(self._dtype, order="C")
            self._ranges[bucket_id].buffered.append(chunk)
            self._buffered_bytes += sys.getsizeof(chunk)
        if self._buffered_bytes > self._spill.queue_bytes:
            for bucket in self._ranges.values():
                while bucket.buffered:
                    bucket.store(self._unbuffer(bucket), self._spill)

    def pop(self) -> tuple[np.ndarray, int | None]:
        """Remove and return tuples from the lowest bucket, in insertion order.

        A single-key bucket is returned block by block. A multi-key bucket is returned in full,
        along with the exclusive upper bound of its key range.
        """
        bucket_id = self._filled[0]
        bucket = self._ranges[bucket_id]
        low, high = self._bounds[bucket_id : bucket_id + 2]
        is_multi_key = high - low > 1
        blocks, count = [], 0
        while bucket and (is_multi_key or count < self._spill.block):
            blocks.append(self._oldest_part(bucket))
            count += blocks[-1].shape[1]
        if not bucket:
            del self._ranges[heapq.heappop(self._filled)]
        return np.hstack(blocks) if blocks[1:] else blocks[0], (
            int(high) if is_multi_key else None
        )

    def drain(self) -> Iterator[np.ndarray]:
        """Yield the tuples from each :meth:`pop` until the queue is empty."""
        while self:
            yield self.pop()[0]

    def _oldest_part(self, bucket: _Bucket) -> np.ndarray:
        if bucket.stored:
            return bucket.load(self._width, self._dtype, self._spill)
        self._buffered_bytes -= sys.getsizeof(bucket.buffered[0])
        return bucket.buffered.pop(0)

    def _unbuffer(self, bucket: _Bucket) -> np.ndarray:
        chunks, count = [], 0
        for chunk in bucket.buffered:
            if count >= self._spill.block:
                break
            chunks.append(chunk)
            count += chunk.shape[1]
            self._buffered_bytes -= sys.getsizeof(chunk)
        del bucket.buffered[: len(chunks)]
        return np.concatenate(chunks, axis=1)


class SpillableArray:
    """A zero-initialized integer array, padded with ``MARGIN`` readable zeros at either end.

    An array over its memory limit is backed by a file, with at most one *segment* in memory.
    Random reads and writes are queued by segment, so a batch of any size reads the file once.
    """

    def __init__(self, length: int, dtype: DTypeLike, spill: SpillManager):
        self._length = length
        self._dtype = np.dtype(dtype)
        self._spill = spill
        self._segment = spill.array_bytes // self._dtype.itemsize
        self._held = (
            np.zeros(length + 2 * MARGIN, dtype) if length <= self._segment else None
        )
        if self._held is None:
            self._file = _create_spill_file()
            weakref.finalize(self, self._file.close)
            spill.disk_bytes += self._file.truncate(self._offset(length + MARGIN))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, span: slice) -> np.ndarray:
        if self._held is not None:
            return self._held[MARGIN + span.start : MARGIN + span.stop]
        return np.frombuffer(
            self._read(span.start, span.stop - span.start), self._dtype
        )

    def write(self, start: int, values: np.ndarray) -> None:
        """Write ``values`` beginning at index ``start``."""
        if self._held is not None:
            self._held[MARGIN + start : MARGIN + start + len(values)] = values
        else:
            _write_at(
                self._file,
                np.ascontiguousarray(values, self._dtype),
                self._offset(start),
            )

    def peek(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read ``width`` values at each start immediately. Costs one read per start if on disk."""
        if self._held is not None:
            return _gather_windows(self._held, MARGIN + starts, width)
        content = b"".join(
            self._read(start, width) for start in starts.ravel().tolist()
        )
        return np.frombuffer(content, self._dtype).reshape(*starts.shape, width)

    def gather(
        self,
        blocks: Iterable[np.ndarray],
        get_starts: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block with the :meth:`peek` result for its starts, in one pass over the file."""
        if self._held is not None:
            yield from (
                (block, self.peek(get_starts(block), width)) for block in blocks
            )
            return
        requests = self._segment_queue(4)
        block_loaders = deque()
        for block in blocks:
            request = get_starts(block).ravel()
            request_ids = np.full(len(request), len(block_loaders)), np.arange(
                len(request)
            )
            requests.push(
                np.array(
                    [np.maximum(request, 0) // self._segment, *request_ids, request]
                )
            )
            block_loaders.append(self._spill.park(block))

        items_per_word = 8 // self._dtype.itemsize
        n_words = -(-width // items_per_word)
        responses = BucketQueue(
            np.arange(len(block_loaders) + 1), 2 + n_words, self._spill
        )
        for start, values, pending in self._visit(requests):
            for request in pending:
                windows = _gather_windows(
                    values, request[3] - start, n_words * items_per_word
                ).view(np.int64)
                responses.push(np.vstack([request[1:3], windows.T]))

        while block_loaders:
            block = block_loaders.popleft()()
            shape = get_starts(block).shape
            n_remaining = get_starts(block).size
            windows = np.empty((n_remaining, n_words), np.int64)
            while n_remaining:
                response, _ = responses.pop()
                windows[response[1]] = response[2:].T
                n_remaining -= response.shape[1]
            yield block, windows.view(self._dtype)[:, :width].reshape(*shape, width)

    def scatter(self, updates: Iterable[tuple[np.ndarray, np.ndarray | int]]) -> None:
        """Apply batches of ``(positions, values)`` updates in one pass over the file."""
        if self._held is not None:
            for positions, values in updates:
                self._held[MARGIN:][positions] = values
            return
        queue = self._segment_queue(3)
        for positions, values in updates:
            queue.push(
                np.array(
                    np.broadcast_arrays(positions // self._segment, positions, values)
                )
            )
        for start, values, pending in self._visit(queue):
            for _, positions, new_values in pending:
                values[positions - start] = new_values
            self.write(start, values)

    def _segment_queue(self, width: int) -> BucketQueue:
        return BucketQueue(
            np.arange(self._length // self._segment + 2), width, self._spill
        )

    def _visit(
        self, queue: BucketQueue
    ) -> Iterator[tuple[int, np.ndarray, Iterator[np.ndarray]]]:
        """Yield the start, values and queued tuples of each requested segment, margins included."""
        for segment_id, pending in groupby(
            queue.drain(), lambda block: int(block[0, 0])
        ):
            start = segment_id * self._segment - MARGIN
            yield start, self[
                start : start + self._segment + 2 * MARGIN
            ].copy(), pending

    def _offset(self, position: int) -> int:
        return (MARGIN + int(position)) * self._dtype.itemsize

    def _read(self, start: int, count: int) -> bytes:
        return os.pread(
            self._file.fileno(), count * self._dtype.itemsize, self._offset(start)
        )


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` values at each start. Copying each window as a single item is much faster."""
    if width == 1:
        return values.take(starts)[..., None]
    window_dtype = np.dtype((np.void, width * values.itemsize))
    windows = np.ndarray(
        len(values) - width + 1, window_dtype, values, strides=values.strides
    )
    return windows[starts.ravel()].view(values.dtype).reshape(*starts.shape, width)


def _write_at(file: BinaryIO, values: np.ndarray, offset: int) -> None:
    remaining = values.reshape(-1).view(np.uint8)
    while len(remaining):
        written = os.pwrite(file.fileno(), remaining, offset)
        remaining = remaining[written:]
        offset = offset + written


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
