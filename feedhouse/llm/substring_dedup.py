"""Exact substring deduplication across documents, using sharded suffix automata.

Text from earlier documents is partitioned into *reference shards* of bounded size. Each shard's
suffix automaton is built once and broadcast. Documents are streamed through it to compute their
matching statistics: for each word, the length of the longest sequence ending there that occurs in
an earlier document. Maximal matches at least one window long are removed.

Probing every shard with every document would take quadratic time, so hashes are used to select
candidates first. A hash match alone never causes a removal.

1. Identical windows have the same *anchor* (minimizer), the minimum hash of their n-grams. Only
   *passages* around anchors shared by several documents are candidates. All passages with the same
   anchor go to one shard, as references for later passages and as probes against earlier ones.
2. A *hot* anchor (``is_crowded``) would skew its shard, so its passages are routed by a
   *fingerprint* of each full window instead. Only the first document with a given fingerprint is
   used as a reference.
3. A passage that then matches fewer windows than its fingerprints predicted has hit a hash
   collision. Step 2 is retried on those passages with a new seed, which makes the result exact.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedhouse.functions.arrays import concat_ranges
from feedhouse.llm.frames import merge_spans, short_lived_shuffles, pack_rows
from feedhouse.llm.suffix_automaton import SuffixAutomaton, build_automaton
from feedhouse.llm.tasks import prepare_for_udf, sanitize_text, iter_slices
from feedhouse.llm.words import (
    GOLDEN,
    TextUnits,
    reduce_windows,
    mix_bits,
    split_words,
    string_hashes,
)
from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import (
    default_partition_count,
    look_up,
    map_blocks,
    repartition_small_scan,
)
from feedhouse.storage.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 50
# Long documents are distributed across shards in chunks of this many words.
PART_WORDS = 2048
# ``version`` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "version"]
PASSAGE_KEY = [*DOCUMENT_KEY, "origin"]
_PASSAGE_KEY_SCHEMA = "doc_id bigint, version bigint, origin bigint"
_PASSAGES_SCHEMA = (
    f"{_PASSAGE_KEY_SCHEMA}, is_crowded boolean, n_words bigint, text string"
)
_MATCHES_SCHEMA = f"{_PASSAGE_KEY_SCHEMA}, start bigint, end bigint"


class Limits(NamedTuple):
    """Tuning parameters for partitioning the work. None of them affects the result.

    A passage has at most ``passage_windows`` windows, an anchor that occurs more than ``max_crowd``
    times is hot, and a shard has about ``shard_words`` words. The automata are broadcast if their
    total size is at most ``broadcast_bytes``. Otherwise, each is sent only to the blocks of about
    ``block_passages`` passages that probe its shard.
    """

    passage_windows: int = 512
    max_crowd: int = 32
    shard_words: int = 100_000
    broadcast_bytes: int = 16 << 20
    block_passages: int = 2048
    fingerprint_bits: int = 64


def find_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, limits: Limits = Limits()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and ``kept`` per row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    ``window`` consecutive words that also occur in a document with a smaller ``doc_id``. Windows
    are matched against the original input, not the deduplicated text, and repeats within a document
    are retained. ``spans`` holds the maximal removed word ranges ``[start, end)``, and ``kept``
    holds the remaining words joined by single spaces.

    Null and empty texts have no words, and long texts are not truncated. Rows that share an id,
    whether identical or not, are each compared with smaller ids only; among identical texts, the
    smallest id keeps its words. Rows with a null id are excluded from matching and keep all their
    words. Other columns are ignored, and an empty input produces an empty result.
    """
    annotated = _with_spans(documents.select("doc_id", "text"), window, limits)
    spans = coalesce("spans", array()).alias("spans")
    deduplicated = annotated.select(
        "row.doc_id", spans, _remove_spans(col("row.text")).alias("cut")
    )
    return deduplicated.select(
        "doc_id", "cut.n_words", "cut.n_removed", "spans", "cut.kept"
    )


def remove_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, limits: Limits = Limits()
) -> DataFrame:
    """Replace each text that has duplicate spans with ``kept`` from :func:`find_duplicate_spans`.

    All other texts, including nulls, and all other columns are unchanged.
    """
    has_spans = col("spans").isNotNull()
    kept_text = _remove_spans(when(has_spans, col("row.text")))["kept"]
    row = col("row").withField(
        "text", when(has_spans, kept_text).otherwise(col("row.text"))
    )
    return (
        _with_spans(documents, window, limits).select(row.alias("row")).select("row.*")
    )


def _with_spans(documents: DataFrame, window: int, limits: Limits) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1.")
    rows = pack_rows(prepare_for_udf(documents)).withColumns(
        {"doc_id": col("row.doc_id").cast("long"), "version": xxhash64("row.text")}
    )
    texts = rows.dropna(subset="doc_id").select(
        *DOCUMENT_KEY, sanitize_text("row.text").alias("text")
    )
    with short_lived_shuffles(documents.sparkSession):
        passages, candidates = _find_shared_passages(texts, window, limits)
        matches, pending = [
            _match_candidates(passages, candidates, window, limits)
        ], passages.filter("is_crowded")
        while not pending.isEmpty():
            new_matches, pending = _match_by_fingerprints(
                pending, window, len(matches), limits
            )
            matches.append(new_matches)
        spans = merge_spans(union_all(matches), DOCUMENT_KEY).groupBy(DOCUMENT_KEY)
        spans = spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        spans = materialize(spans, "copied-spans")
    # The spans are much smaller than the texts, so use a hash join to avoid sorting the whole corpus.
    return rows.join(spans.hint("shuffle_hash"), DOCUMENT_KEY, "left")


def _find_shared_passages(
    texts: DataFrame, window: int, limits: Limits
) -> tuple[DataFrame, DataFrame]:
    """Return the passages around shared anchors, and the match candidates for non-hot anchors."""
    anchors = texts.mapInArrow(
        partial(_emit_anchors, window=window, size=limits.passage_windows),
        f"{_PASSAGE_KEY_SCHEMA}, end bigint, hash bigint",
    )
    is_hot = (count("*") > limits.max_crowd).alias("is_crowded")
    extents = (
        _find_candidates(anchors, is_hot)
        .repartition(*DOCUMENT_KEY)
        .groupBy(
            *DOCUMENT_KEY, floor(col("origin") / limits.passage_windows), "is_crowded"
        )
        .agg(
            struct(F.min("origin").alias("origin"), F.max("end"), "is_crowded").alias(
                "extent"
            ),
            collect_set(struct("home", "gives", "takes")).alias("leads"),
        )
    )
    extents = materialize(
        extents.select(*DOCUMENT_KEY, "extent", "leads"), "passage-extents"
    )
    doc_extents = extents.groupBy(DOCUMENT_KEY).agg(
        collect_list("extent").alias("extents")
    )
    annotated = texts.join(
        doc_extents.hint("shuffle_hash"), DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    passages = materialize(
        annotated.mapInArrow(_extract_passages, _PASSAGES_SCHEMA), "passages"
    )
    candidates = extents.filter(~col("extent.is_crowded"))
    return passages, candidates.select(*DOCUMENT_KEY, "extent.origin", inline("leads"))


def _find_candidates(hashes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the rows whose ``hash`` occurs under several ids, with their shard key ``home``.

    ``gives`` marks a reference row, whose hash also occurs under a larger id. ``takes`` marks a
    probe row, whose hash also occurs under a smaller id.
    """
    hashes = materialize(hashes, "window-hashes")
    hash_stats = hashes.groupBy("hash").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.min(floor(col("origin") / PART_WORDS)).alias("part"),
        count("*").alias("count"),
        *extra_aggs,
    )
    shared_hashes = materialize(
        hash_stats.filter(col("first") < col("last")), "shared-hashes"
    )
    roles = {
        "gives": col("doc_id") < col("last"),
        "takes": col("doc_id") > col("first"),
    }
    shard_key = xxhash64("first", "part")
    return look_up(hashes, shared_hashes, "hash").withColumns(
        {"home": shard_key, **roles}
    )


def _match_by_fingerprints(
    passages: DataFrame, window: int, seed: int, limits: Limits
) -> tuple[DataFrame, DataFrame]:
    """Match passages against the first document that has each of their window fingerprints.

    Return the matches and the passages to retry because of hash collisions.
    """
    fingerprints = repartition_small_scan(passages).mapInArrow(
        partial(
            _emit_fingerprints, window=window, seed=seed, bits=limits.fingerprint_bits
        ),
        f"{_PASSAGE_KEY_SCHEMA}, hash bigint",
    )
    candidates = (
        _find_candidates(fingerprints).groupBy(*PASSAGE_KEY, "home", "takes").count()
    )
    candidates = materialize(
        candidates.withColumn("gives", ~col("takes")), "passage-leads"
    )
    matches = _match_candidates(passages, candidates, window, limits)

    start_ranges = merge_spans(
        matches.withColumn("end", col("end") - window + 1), PASSAGE_KEY
    )
    negated_counts = start_ranges.select(
        *PASSAGE_KEY, (col("start") - col("end")).alias("count")
    )
    window_counts = union_all([candidates.filter("takes"), negated_counts]).groupBy(
        PASSAGE_KEY
    )
    collisions = window_counts.agg(F.sum("count").alias("unmatched")).filter(
        "unmatched > 0"
    )
    return matches, materialize(
        passages.join(collisions, PASSAGE_KEY, "left_semi"), "misled-passages"
    )


def _match_candidates(
    passages: DataFrame, candidates: DataFrame, window: int, limits: Limits
) -> DataFrame:
    """Return the maximal matches of probe passages against reference passages, sharded by ``home``."""
    references = passages.join(candidates.filter("gives"), PASSAGE_KEY)
    n_words = references.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(
        math.ceil(n_words / limits.shard_words),
        default_partition_count(passages.sparkSession),
    )
    shard = pmod("home", lit(n_shards)).cast("int").alias("shard")
    roles = [bool_or(role).alias(role) for role in ("gives", "takes")]
    sharded = passages.join(
        candidates.groupBy(*PASSAGE_KEY, shard).agg(*roles), PASSAGE_KEY
    )
    sharded = materialize(sharded, "dealt-passages")
    probes = sharded.filter("takes").select(*PASSAGE_KEY, "shard", "text")
    matches = _probe_automata(
        probes, _build_automata(sharded.filter("gives"), n_shards), window, limits
    )
    return materialize(matches, "maximal-matches")


def _build_automata(references: DataFrame, n_shards: int) -> DataFrame:
    """Build each shard's serialized ``automaton``, keeping only the earliest of identical passages."""

    def build_shard(passages: pa.Table) -> pa.Table:
        passages = passages.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = split_words(passages["text"].combine_chunks())
        automaton = build_automaton(words, passages["doc_id"].to_numpy())
        return pa.table({"shard": passages["shard"][:1], "automaton": [automaton]})

    deduplicated = references.groupBy("shard", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    shards = deduplicated.repartitionById(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(build_shard, "shard int, automaton binary")


def _probe_automata(
    probes: DataFrame, automata: DataFrame, window: int, limits: Limits
) -> DataFrame:
    """Return the maximal matches of each probe passage against the automaton of its ``shard``."""

    def match_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(shard["automaton"][0].as_py())
        chunks = _iter_tokenized_slices(block.combine_chunks().to_batches())
        return pa.Table.from_batches(
            _find_maximal_matches(*chunk, automaton, window) for chunk in chunks
        )

    automata, metrics = materialize_with_metrics(
        automata, "automata", size=F.sum(length("automaton"))
    )
    if (metrics["size"] or 0) > limits.broadcast_bytes:
        options = {"key": "shard", "salt": "salt", "block_rows": limits.block_passages}
        probes = probes.withColumn("salt", xxhash64(*PASSAGE_KEY))
        return map_blocks(
            probes,
            automata,
            match_block,
            StructType.fromDDL(_MATCHES_SCHEMA),
            **options,
        )

    broadcast_automata = probes.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = lru_cache(1)(
            lambda shard: SuffixAutomaton(broadcast_automata.value[shard])
        )
        for batch in batches:
            for shard in batch["shard"].unique():
                for chunk in _iter_tokenized_slices(
                    [batch.filter(pc.equal(batch["shard"], shard))]
                ):
                    yield _find_maximal_matches(
                        *chunk, load_automaton(shard.as_py()), window
                    )

    return probes.sortWithinPartitions("shard").mapInArrow(
        match_partition, _MATCHES_SCHEMA
    )


def _find_maximal_matches(
    passages: pa.RecordBatch, words: TextUnits, automaton: SuffixAutomaton, window: int
) -> pa.RecordBatch:
    lengths = automaton.matching_statistics(words, passages["doc_id"].to_numpy())
    match_continues = np.append(
        (np.diff(lengths) > 0) & (np.diff(words.rows) == 0), False
    )
    last_idx = np.flatnonzero((lengths >= window) & ~match_continues)
    rows = words.rows[last_idx]
    ends = passages["origin"].to_numpy()[rows] + last_idx - words.firsts[rows] + 1
    return _rows(
        passages.select(PASSAGE_KEY), rows, start=ends - lengths[last_idx], end=ends
    )


def _iter_tokenized_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextUnits]]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            yield batch[rows], split_words(batch["text"][rows])


def _rows(keys: pa.RecordBatch, rows: np.ndarray, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(keys.column_names, keys.take(rows).columns)) | columns
    )


def _hash_windows(words: TextUnits, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of ``width`` words starting at each position."""
    word_hashes = mix_bits(string_hashes(words.distinct) + np.uint64(seed))[words.ids]
    window_hashes = reduce_windows(
        word_hashes, width, lambda left, right: (left ^ left >> 29) * GOLDEN + right
    )
    return (window_hashes * GOLDEN).view(np.int64)


def _window_starts(words: TextUnits, window: int) -> np.ndarray:
    return concat_ranges(words.firsts, np.maximum(words.counts - window + 1, 0))


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], window: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word range of each run of windows sharing an anchor, split every ``size`` windows."""
    ngram_size = math.ceil(window / 2)
    for chunk, words in _iter_tokenized_slices(batches):
        positions = _window_starts(words, window)
        anchors = reduce_windows(
            _hash_windows(words, ngram_size), window - ngram_size + 1, np.minimum
        )[positions]
        rows = words.rows[positions]
        starts = positions - words.firsts[rows]
        run_idx = np.flatnonzero(
            (starts % size == 0) | (anchors != np.roll(anchors, 1))
        )
        ends = starts[run_idx] + np.diff(run_idx, append=len(positions)) + window - 1
        keys = chunk.select(DOCUMENT_KEY)
        yield _rows(
            keys, rows[run_idx], origin=starts[run_idx], end=ends, hash=anchors[run_idx]
        )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, words in _iter_tokenized_slices(batches):
        rows = pc.list_parent_indices(chunk["extents"]).to_numpy()
        starts, ends, is_hot = map(np.asarray, chunk["extents"].flatten().flatten())
        lengths = ends - starts
        texts = words.joined(
            concat_ranges(words.firsts[rows] + starts, lengths), lengths
        )
        keys = chunk.select(DOCUMENT_KEY)
        yield _rows(
            keys, rows, origin=starts, is_crowded=is_hot, n_words=lengths, text=texts
        )


def _emit_fingerprints(
    batches: Iterator[pa.RecordBatch], window: int, seed: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for chunk, words in _iter_tokenized_slices(batches):
        positions = _window_starts(words, window)
        fingerprints = _hash_windows(words, window, seed)[positions] >> (64 - bits)
        yield _rows(chunk.select(PASSAGE_KEY), words.rows[positions], hash=fingerprints)


def _remove_spans(text: Column) -> Column:
    """Remove the ranges in the ``spans`` column, returning ``n_words``, ``n_removed`` and ``kept``."""

    @arrow_udf("n_words bigint, n_removed bigint, kept string")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
        )
        for chunk, words in _iter_tokenized_slices(record_batches):
            doc_offsets = words.firsts[
                pc.list_parent_indices(chunk["spans"]).to_numpy()
            ]
            starts, ends = (
                doc_offsets + bound for bound in chunk["spans"].flatten().flatten()
            )
            keep_mask = words.outside(starts, ends)
            n_kept = words.total(keep_mask)
            columns = [
                words.counts,
                words.counts - n_kept,
                words.joined(keep_mask, n_kept),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    return remove_spans_udf(sanitize_text(text), "spans")
