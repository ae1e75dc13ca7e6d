"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array over the whole corpus does not fit in one task, so the text is partitioned such that
identical windows always end up in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of its byte n-grams. Identical windows
   have the same anchor, and adjacent windows usually share one. A window whose anchor occurs only
   once in the corpus has no duplicate and needs no sorting.
2. Each repeated anchor is assigned an *owner*, a partition key derived from one of the text regions
   that contain it. The anchors in a duplicated passage have the same owner, so the passage is
   shuffled to its shard as a single chunk.
3. Each shard is suffix-sorted by :mod:`feedhouse.llm.induced_sort`. Among suffixes with a common
   prefix of at least one window, all but the earliest are duplicates. Identical chunks are
   deduplicated before sorting.

A hot anchor would skew its shard, so its chunks are salted across several shards. The first
occurrences in each shard are then repartitioned by the hash of the whole window, until no hot
anchors remain. Hashes only route text, so collisions never cause a false match.
"""

import math
import sys
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedhouse.llm.frames import merge_spans, short_lived_shuffles, pack_rows
from feedhouse.llm.induced_sort import sorted_suffixes
from feedhouse.llm.spill import SpillableArray, SpillManager
from feedhouse.llm.tasks import to_byte_buffer, prepare_for_udf, iter_slices
from feedhouse.llm.words import GOLDEN, reduce_windows, mix_bits
from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import default_partition_count
from feedhouse.storage.scratch import materialize

WINDOW_BYTES = 100
MAX_ANCHOR_COUNT = 128
SHARD_BYTES = 8 << 20
MEMORY_BYTES = 128 << 20

OWNER_BYTES = 8192
HASH_CHUNK = 1 << 15
# ``version`` is a hash of the text that distinguishes rows with the same id.
POSITION_KEY = ["doc_id", "version", "start"]
_CHUNKS_SCHEMA = "doc_id bigint, version bigint, start bigint, bytes binary, owner bigint, salted boolean"
_SPANS_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint, bytes binary"
_FIRST, _REPEAT = 1, 2


class Limits(NamedTuple):
    """Partitioning and memory settings. None of them affects the result.

    Anchors that occur more than ``max_anchor_count`` times are salted. Shards hold about
    ``shard_bytes`` of text, and their queues spill to disk beyond ``memory_bytes``.
    """

    max_anchor_count: int = MAX_ANCHOR_COUNT
    shard_bytes: int = SHARD_BYTES
    memory_bytes: int = MEMORY_BYTES


def find_repeats(
    documents: DataFrame, window: int = WINDOW_BYTES, limits: Limits = Limits()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. A byte is removed
    if it lies in a substring of ``window`` bytes that also starts earlier: under a smaller
    ``doc_id``, or at a lower offset in the same text, even if the two overlap. Matching runs on the
    original input, not on the deduplicated text. ``spans`` are the maximal removed ranges, as
    half-open intervals ``[start, end)``.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by hash. Rows with a null id are excluded from
    matching and left intact. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    with_spans = _with_spans(documents.select("doc_id", "text"), window, limits)
    content = coalesce("row.text", lit("")).cast("binary")
    return with_spans.select(
        "row.doc_id",
        length(content).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _remove_spans(content, whole_characters=False).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, window: int = WINDOW_BYTES, limits: Limits = Limits()
) -> DataFrame:
    """Return ``documents`` with the spans from :func:`find_repeats` removed from ``text``.

    Partially removed characters are dropped entirely, as are rows whose whole text is removed. Null
    and empty texts are left unchanged.
    """
    with_spans = _with_spans(documents, window, limits)
    text = _remove_spans(col("row.text").cast("binary"), whole_characters=True).cast(
        "string"
    )
    rows = with_spans.select(col("row").withField("text", text).alias("row"), "spans")
    # Explode rather than filter, so Spark does not evaluate the UDF again for the predicate.
    retained = when(col("spans").isNull() | (col("row.text") != ""), array("row"))
    return rows.select(inline(retained))


def _with_spans(documents: DataFrame, window: int, limits: Limits) -> DataFrame:
    if min(window, limits.max_anchor_count) < 2:
        raise ValueError("window and max_anchor_count must be at least 2.")
    rows = pack_rows(prepare_for_udf(documents)).withColumns(
        {"doc_id": col("row.doc_id").cast("long"), "version": xxhash64("row.text")}
    )
    has_full_window = octet_length("row.text") >= window
    texts = rows.filter(col("doc_id").isNotNull() & has_full_window).select(
        "doc_id",
        "version",
        lit(0).cast("long").alias("start"),
        col("row.text").cast("binary").alias("bytes"),
    )
    with short_lived_shuffles(documents.sparkSession):
        spans = materialize(
            _merge_document_spans(_find_repeated_spans(texts, window, limits)),
            "repeated-spans",
        )
    return rows.join(spans, ["doc_id", "version"], "left")


def _find_repeated_spans(texts: DataFrame, window: int, limits: Limits) -> DataFrame:
    process_shard = partial(
        _find_shard_repeats, window=window, memory_bytes=limits.memory_bytes
    )
    spans, ngram_size = [], max(window // 3, 1)
    while True:
        chunks = materialize(
            _extract_candidate_chunks(
                texts, window, ngram_size, limits.max_anchor_count
            ),
            "text-pieces",
        )
        total_bytes = chunks.agg(F.sum(length("bytes"))).first()[0] or 0
        n_shards = max(
            math.ceil(total_bytes / limits.shard_bytes),
            default_partition_count(chunks.sparkSession),
        )
        shards = (
            chunks.repartition(n_shards, "owner")
            .sortWithinPartitions(*POSITION_KEY)
            .drop("owner")
        )
        shard_spans = materialize(
            shards.mapInArrow(process_shard, _SPANS_SCHEMA), "shard-spans"
        )
        spans.append(shard_spans.filter(col("bytes").isNull()).drop("bytes"))
        texts = shard_spans.filter(col("bytes").isNotNull()).drop("end")
        ngram_size = window
        if texts.isEmpty():
            return union_all(spans)


def _extract_candidate_chunks(
    texts: DataFrame, window: int, ngram_size: int, max_count: int
) -> DataFrame:
    """Return the chunks of ``texts`` with repeated anchors, with their ``owner`` and ``salted`` flag.

    A chunk represents the windows it fully contains, and each window belongs to at most one chunk.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_batch_slices(batches):
            rows, starts, _, anchors = find_anchor_runs(
                batch["bytes"], window, ngram_size
            )
            text_keys = batch.select(["doc_id", "start"]).take(rows)
            region_ids = pa.array(starts // OWNER_BYTES)
            yield text_keys.append_column("stretch", region_ids).append_column(
                "anchor", anchors
            )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _chunk_batch(batch, window, ngram_size)
            for batch in _iter_batch_slices(batches)
        )

    anchors = texts.select("doc_id", "start", "bytes").mapInArrow(
        extract_anchors, "doc_id bigint, start bigint, stretch bigint, anchor bigint"
    )
    anchors = materialize(anchors, "anchors")
    counts = anchors.groupBy("anchor").agg(
        count("*").alias("count"),
        F.min(xxhash64("doc_id", "start", "stretch")).alias("owner"),
    )
    # Round up to a power of two so adjacent anchors with similar counts get the same salt.
    n_salts = F.pow(2, ceil(log2(ceil(col("count") / max_count)))).cast("long")
    repeated_anchors = counts.filter("count > 1").select(
        "anchor", "owner", n_salts.alias("salts")
    )
    repeated_anchors = materialize(repeated_anchors, "repeated-anchors")
    routes = (
        anchors.join(repeated_anchors, "anchor")
        .groupBy("doc_id", "start")
        .agg(collect_list(struct("anchor", "owner", "salts")).alias("routes"))
    )
    routed_texts = texts.join(materialize(routes, "anchor-routes"), ["doc_id", "start"])
    return routed_texts.mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def _iter_batch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in iter_slices(batch["bytes"]))


def find_anchor_runs(
    texts: pa.Array, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows whose anchor comes from the same position.

    Every text must be at least one window long. Returns each run's row index, the start and
    exclusive stop of its window offsets, and its anchor.
    """
    data, offsets = to_byte_buffer(texts)
    change_points, anchors = [], []
    for pos in range(0, len(data) - window + 1, HASH_CHUNK):
        chunk_start = max(pos - 1, 0)
        chunk = data[chunk_start : pos + HASH_CHUNK + window - 1].astype(np.uint64)
        hashes = reduce_windows(
            chunk, ngram_size, lambda left, right: (left ^ left >> 29) * GOLDEN + right
        )
        hashes = (hashes * GOLDEN).view(np.int64)
        minimizers = reduce_windows(hashes, window - ngram_size + 1, np.minimum)
        changed = (minimizers[1:] != minimizers[:-1]) | (
            hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        change_idx = np.flatnonzero(np.append(pos == 0, changed))
        change_points.append(chunk_start + change_idx)
        anchors.append(minimizers[change_idx])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    row_stops = offsets[1:] - window + 1
    boundaries = np.sort(np.concatenate([change_points, offsets[:-1], row_stops]))
    starts, stops = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (starts < stops) & (starts < row_stops[rows])
    rows = rows[is_valid]
    starts = starts[is_valid]
    stops = stops[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return rows, starts - offsets[rows], stops - offsets[rows], anchors


def _chunk_batch(batch: pa.RecordBatch, window: int, ngram_size: int) -> pa.RecordBatch:
    routes = batch["routes"].flatten()
    route_anchors, first_idx = np.unique(
        routes.field("anchor").to_numpy(), return_index=True
    )
    rows, starts, stops, anchors = find_anchor_runs(batch["bytes"], window, ngram_size)
    match_idx = pd.Index(route_anchors).get_indexer(anchors)
    rows, starts, stops, match_idx = (
        column[match_idx >= 0] for column in (rows, starts, stops, match_idx)
    )
    owners, n_salts = (
        routes.field(name).to_numpy()[first_idx[match_idx]]
        for name in ("owner", "salts")
    )
    doc_ids, doc_offsets = (
        batch[name].to_numpy()[rows] for name in ("doc_id", "start")
    )
    region_ids = (
        mix_bits(doc_ids).view(np.int64) + (doc_offsets + starts) // OWNER_BYTES
    )
    owners = owners + region_ids % n_salts
    salted = n_salts > 1

    same_chunk = (rows[1:] == rows[:-1]) & (starts[1:] == stops[:-1])
    same_chunk &= (owners[1:] == owners[:-1]) & (salted[1:] == salted[:-1])
    is_first = np.append(True, ~same_chunk)
    is_last = np.append(~same_chunk, True)
    data, offsets = to_byte_buffer(batch["bytes"])
    offsets = offsets[rows[is_first]]
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_first],
            "version": batch["version"].take(rows[is_first]),
            "start": (doc_offsets + starts)[is_first],
            "bytes": _slice_bytes(
                data, offsets + starts[is_first], offsets + stops[is_last] + window - 1
            ),
            "owner": owners[is_first],
            "salted": salted[is_first],
        }
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


class _ChunkCache:
    """Size-bounded set of the chunks seen in a shard. The suffix sort finds any other duplicates."""

    def __init__(self, capacity_bytes: int):
        self._pieces: set[bytes] = set()
        self._room = capacity_bytes

    def note(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of the chunks already cached, adding new ones while capacity remains."""
        is_cached = np.zeros(len(chunks), bool)
        for i, chunk in enumerate(chunks.to_pylist()):
            if chunk in self._pieces:
                is_cached[i] = True
            elif self._room > 0:
                self._pieces.add(chunk)
                self._room -= sys.getsizeof(chunk)
        return is_cached


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], window: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows in a shard whose chunks are sorted in corpus order.

    The remaining windows of salted chunks may have duplicates in other shards, so their spans are
    emitted with their bytes for the next pass.
    """
    with closing(SpillManager(memory_bytes)) as spill:
        buffered, total_bytes, previous_key = [], 0, np.full((len(POSITION_KEY), 1), -1)
        cache = _ChunkCache(memory_bytes // 4)
        for batch in _iter_batch_slices(batches):
            # A chunk with the same position key as the previous one comes from a duplicate row.
            keys = np.hstack(
                [previous_key, [batch[name].to_numpy() for name in POSITION_KEY]]
            )
            is_new, previous_key = (keys[:, 1:] != keys[:, :-1]).any(axis=0), keys[
                :, -1:
            ]
            is_duplicate = cache.note(batch["bytes"])
            duplicates = batch.filter(is_new & is_duplicate)
            ends = pc.add(duplicates["start"], pc.binary_length(duplicates["bytes"]))
            spans = duplicates.select(POSITION_KEY).append_column("end", ends)
            yield spans.append_column("bytes", pa.nulls(len(spans), pa.binary()))
            is_new &= ~is_duplicate
            if is_new.any():
                data, offsets = to_byte_buffer(batch["bytes"].filter(is_new))
                bounds, salted = (
                    total_bytes + offsets,
                    np.asarray(batch["salted"])[is_new],
                )
                metadata = np.array(
                    [*keys[:, 1:][:, is_new], salted, bounds[:-1], bounds[1:]]
                )
                buffered.append((spill.park(data), spill.park(metadata)))
                total_bytes += len(data)

        text, states = (SpillableArray(total_bytes, np.uint8, spill) for _ in range(2))
        metadata_loaders = []
        for data, load_metadata in buffered:
            *_, starts, ends = metadata = load_metadata()
            initial_states = np.full(ends[-1] - starts[0], _FIRST, np.uint8)
            for offset_from_end in range(1, window):
                initial_states[ends - starts[0] - offset_from_end] = 0
            text.write(starts[0], data())
            states.write(starts[0], initial_states)
            metadata_loaders.append(spill.park(metadata))

        repeats = _find_repeated_windows(
            sorted_suffixes(text, window, spill), states, window
        )
        states.scatter((positions, _REPEAT) for positions in repeats)
        for load_metadata in metadata_loaders:
            yield from _emit_spans(load_metadata(), text, states, window)


def _emit_spans(
    metadata: np.ndarray, text: SpillableArray, states: SpillableArray, window: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, versions, doc_offsets, salted, chunk_starts, chunk_ends = metadata
    for state in (_REPEAT, _FIRST):
        edges = np.flatnonzero(
            np.diff(states[chunk_starts[0] : chunk_ends[-1]] == state, prepend=False)
        )
        starts, stops = (chunk_starts[0] + edges.reshape(-1, 2) + [0, window - 1]).T
        chunk_idx = np.searchsorted(chunk_starts, starts, "right") - 1
        if state == _REPEAT:
            contents = pa.nulls(len(chunk_idx), pa.binary())
        else:
            starts, stops, chunk_idx = (
                column[salted[chunk_idx] > 0] for column in (starts, stops, chunk_idx)
            )
            contents = _slice_bytes(
                text[chunk_starts[0] : chunk_ends[-1]],
                starts - chunk_starts[0],
                stops - chunk_starts[0],
            )
        shift = (doc_offsets - chunk_starts)[chunk_idx]
        columns = [
            doc_ids[chunk_idx],
            versions[chunk_idx],
            starts + shift,
            stops + shift,
            contents,
        ]
        yield pa.record_batch(columns, names=[*POSITION_KEY, "end", "bytes"])


def _find_repeated_windows(
    suffixes: Iterator[tuple[np.ndarray, np.ndarray]],
    states: SpillableArray,
    window: int,
) -> Iterator[np.ndarray]:
    """Yield all but the earliest window position in each run of suffixes sharing ``window`` bytes."""
    carryover = np.empty(
        0, np.int64
    )  # Earliest window in the last run of the previous block.
    for (positions, lcp), suffix_states in states.gather(
        map(np.array, suffixes), itemgetter(0), 1
    ):
        run_ids = np.cumsum(lcp < window)
        is_window = suffix_states[:, 0] != 0
        window_starts = np.append(carryover, positions[is_window])
        window_run_ids = np.append(np.zeros_like(carryover), run_ids[is_window])
        earliest = np.full(run_ids[-1] + 1, len(states))
        np.minimum.at(earliest, window_run_ids, window_starts)
        yield window_starts[window_starts != earliest[window_run_ids]]
        carryover = earliest[-1:][earliest[-1:] < len(states)]


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into a sorted ``spans`` array."""
    document_key = ["doc_id", "version"]
    grouped = merge_spans(spans, document_key).groupBy(document_key)
    return grouped.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))


def _remove_spans(content: Column, whole_characters: bool) -> Column:
    """Remove the byte ranges in the ``spans`` column from ``content``.

    The content of rows without spans is never sent to Python.
    """

    def remove_row_spans(data: bytes | None, spans: list[dict]) -> bytes | None:
        if data is None:
            return None
        starts = [0, *(span["end"] for span in spans)]
        ends = [span["start"] for span in spans]
        fragments = [data[start:end] for start, end in zip(starts, [*ends, len(data)])]
        if whole_characters:
            fragments = [
                fragment.decode(errors="ignore").encode() for fragment in fragments
            ]
        return b"".join(fragments)

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_row_spans, contents.to_pylist(), spans.to_pylist()), pa.binary()
        )

    return coalesce(
        remove_spans_udf(when(col("spans").isNotNull(), content), "spans"), content
    )
