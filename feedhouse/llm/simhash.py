"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated, then bucketed using the pigeonhole principle: when the bits are split
into ``radius + 1`` sets, two fingerprints within the radius match on at least one whole set.
Oversized buckets are split again in the same way, which bounds bucket size without missing a pair.
Within buckets, distances are computed bit-sliced, 64 at a time.
"""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from feedhouse.llm.frames import let, pack_rows
from feedhouse.llm.tasks import prepare_for_udf
from feedhouse.operators.conform import union_all
from feedhouse.operators.graphs import BLOCK_EDGES, connected_components
from feedhouse.operators.partitioning import attach, default_partition_count
from feedhouse.operators.ranking import first_rows
from feedhouse.storage.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 4096

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_ROWS = 1 << 15
MIN_BLOCK_EDGES = 256


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in over half of the shingle hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles, including repeats,
    are space-joined and hashed using XXH64 with seed 42. A text shorter than a shingle is treated
    as one shingle; a null or blank text has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda pos: xxhash64(array_join(F.slice(words, pos, shingle_words), " ")),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    doc_id = col("doc_id").cast("long")
    hashed = prepare_for_udf(documents).select(
        doc_id, let(words, hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(_simhash_batches, "doc_id bigint, fingerprint bigint")


def _simhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy()
        counts = batch["hashes"].value_lengths()
        row_ids = np.repeat(np.arange(len(batch), dtype=np.int32), counts)
        bit_counts = np.zeros((len(batch), FINGERPRINT_BITS), np.int64)
        for start in range(0, len(hashes), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            offsets = np.flatnonzero(np.diff(row_ids[chunk], prepend=-1))
            # Add four 16-bit counters as one 64-bit word; a chunk is too small to overflow them.
            packed = _unpack_bits(hashes[chunk]).astype(np.uint16).view(np.uint64)
            bit_counts[row_ids[chunk][offsets]] += np.add.reduceat(
                packed, offsets
            ).view(np.uint16)
        majority = np.packbits(
            2 * bit_counts > counts.to_numpy()[:, None], axis=1, bitorder="little"
        )
        simhashes = majority.view(np.int64).ravel()
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": simhashes})


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every document.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null and blank texts share fingerprint 0,
    which is matched like any other. A row with a null id joins a group but never supplies its id,
    so a group of only such rows has a null ``component_id``. ``max_bucket`` limits the work per
    task and does not affect the result. Long texts are not truncated, and duplicate rows are
    preserved. Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}.")
    simhashes = materialize(
        fingerprints(documents, shingle_words).toDF("doc_id", "node"), "simhashes"
    )
    nodes = simhashes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = materialize(nodes, "fingerprint-classes")

    buckets = _assign_buckets(
        nodes.select("node"), radius, max(max_bucket, 1 << radius)
    )
    edges = (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _find_spanning_edges(batches, radius),
            "left bigint, right bigint",
        )
    )
    edges = materialize(
        edges.distinct().withColumn("scope", lit(0)), "fingerprint-links"
    )
    edges_per_task = edges.count() // default_partition_count(documents.sparkSession)
    block_edges = min(max(edges_per_task, MIN_BLOCK_EDGES), BLOCK_EDGES)
    components = connected_components(edges, "scope", block_edges)

    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("least"))
    )
    labels = nodes.join(
        attach(components, min_ids, ["component"]), "node", "left"
    ).select("node", coalesce("least", "first_id").alias("component_id"))
    grouped = simhashes.join(materialize(labels, "fingerprint-groups"), "node")
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per group from :func:`find_near_duplicate_groups`.

    If several rows share that id, one is kept. Rows with a null id cannot be ranked and are all
    kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    min_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    rows = pack_rows(documents).withColumn("doc_id", col("row.doc_id"))
    deduped = first_rows(
        rows.join(min_ids, "doc_id", "left_semi"), ["doc_id"], [F.hash("row.text")]
    )
    return deduped.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _assign_buckets(nodes: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return ``(bucket, node)`` rows such that any two nodes within the radius share a bucket."""
    n_masks = radius + 1
    single_bits = array(
        *(shiftleft(lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS))
    )

    def build_masks(varying_bits: Column) -> Column:
        """Distribute the bits that vary within a bucket round-robin across ``n_masks`` masks."""
        bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)
        return transform(
            sequence(lit(0), lit(radius)),
            lambda mask_index: aggregate(
                F.filter(bits, lambda _, i: i % n_masks == mask_index),
                lit(0).cast("long"),
                lambda mask, bit: mask.bitwiseOR(bit),
            ),
        )

    pending = nodes.withColumns(
        {"bucket": lit(0), "masks": lit(_initial_masks(n_masks))}
    )
    completed = []
    while True:
        bucket = xxhash64("bucket", "mask", col("node").bitwiseAND(col("mask")))
        exploded = pending.withColumn("mask", explode("masks"))
        bucketed = exploded.select(bucket.alias("bucket"), "node")
        if completed:
            bucketed = materialize(bucketed, "fingerprint-buckets")
        varying_bits = bit_or("node").bitwiseXOR(bit_and("node")).alias("varying")
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = bucket_stats.filter(col("size") > max_bucket)
        oversized = oversized.select(
            "bucket", build_masks(col("varying")).alias("masks")
        )
        oversized = materialize(oversized, "crowded-buckets")
        if oversized.isEmpty():
            return union_all([*completed, bucketed])
        completed.append(bucketed.join(oversized, "bucket", "left_anti"))
        pending = bucketed.join(oversized, "bucket")


def _initial_masks(n_masks: int) -> np.ndarray:
    mask_bits = np.arange(FINGERPRINT_BITS) % n_masks == np.arange(n_masks)[:, None]
    return np.packbits(mask_bits, axis=1, bitorder="little").view(np.int64).ravel()


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest connecting nodes within the radius, with at most one edge per row.

    Input rows must be sorted by bucket.
    """
    buffer = np.empty((2, 0), np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            buffer = np.hstack(
                [buffer, [batch["bucket"].to_numpy(), batch["node"].to_numpy()]]
            )
            if buffer.shape[1] < CHUNK_ROWS:
                continue
        n_ready = (
            buffer.shape[1]
            if batch is None
            else np.searchsorted(buffer[0], buffer[0, -1])
        )
        (buckets, nodes), buffer = buffer[:, :n_ready], buffer[:, n_ready:]

        root = np.arange(n_ready)
        for left, right in find_pairs_within_radius(
            nodes, np.searchsorted(buckets, buckets, "right"), radius
        ):
            while (root[left] != root[right]).any():
                lower, higher = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root != root[root]).any():
                    root = root[root]
        has_parent = root != np.arange(n_ready)
        left, right = np.sort([nodes[has_parent], nodes[root[has_parent]]], axis=0)
        yield pa.record_batch({"left": left, "right": right})


def find_pairs_within_radius(
    nodes: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j < stops[i]`` of nodes within the radius, in bounded batches.

    Bit plane ``b`` holds bit ``b`` of every node, so each of its words covers a block of 64 nodes.
    The 64 distances from a probe to a block are stored in bit-sliced counters, one word per binary
    digit, and a carry-save adder accumulates two planes at a time. The counters are biased to
    overflow as soon as the radius is exceeded, and a block is pruned once all its lanes overflow.
    """
    nodes = np.ascontiguousarray(nodes).view(np.uint64)
    bit_matrix = _unpack_bits(np.pad(nodes, (0, -len(nodes) % FINGERPRINT_BITS))).T
    planes = np.ascontiguousarray(
        np.packbits(bit_matrix, axis=1, bitorder="little")
    ).view(np.uint64)
    prefix_masks = np.array(
        [(1 << count) - 1 for count in range(FINGERPRINT_BITS + 1)], np.uint64
    )
    n_digits = max(radius.bit_length(), 1)
    counter_bias = (1 << n_digits) - 1 - radius

    probes = np.flatnonzero(stops > np.arange(len(nodes)) + 1)
    blocks = (probes + 1) // FINGERPRINT_BITS
    while len(probes):
        probe, block = probes, blocks
        begin, end = (
            np.clip(pos - block * FINGERPRINT_BITS, 0, FINGERPRINT_BITS)
            for pos in (probe + 1, stops[probe])
        )
        active = prefix_masks[end] & ~prefix_masks[begin]
        digits = [active * np.uint64(counter_bias >> i & 1) for i in range(n_digits)]
        for bit in range(0, FINGERPRINT_BITS, 2):
            value = nodes[probe]
            diff_a, diff_b = (
                planes[pos, block] ^ -(value >> pos & 1) for pos in (bit, bit + 1)
            )
            partial_sum = diff_a ^ diff_b
            digits[0], carry = (
                digits[0] ^ partial_sum,
                diff_a & diff_b | digits[0] & partial_sum,
            )
            for i in range(1, n_digits):
                digits[i], carry = digits[i] ^ carry, digits[i] & carry
            active &= ~carry
            if not active.all():
                remaining = np.flatnonzero(active)
                probe, block, active, *digits = (
                    x[remaining] for x in (probe, block, active, *digits)
                )
                if not len(remaining):
                    break
        match_rows, lane = np.nonzero(_unpack_bits(active))
        yield probe[match_rows], block[match_rows] * FINGERPRINT_BITS + lane

        has_next_block = (blocks + 1) * FINGERPRINT_BITS < stops[probes]
        probes = probes[has_next_block]
        blocks = blocks[has_next_block] + 1


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit values into rows of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
