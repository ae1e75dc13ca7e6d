"""Rank documents for a set of queries using integer BM25 scores.

One pass over the corpus counts the query terms in every document. Using corpus-wide statistics,
each task then builds an impact-sorted inverted index, one bounded shard at a time, and searches it
with :mod:`feedhouse.llm.impact_lists`. Only each task's top k results per query are shuffled. The
index is partitioned by document, so frequent terms do not cause skew.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from feedhouse import schemas
from feedhouse.functions.arrays import to_list_array
from feedhouse.llm.impact_lists import ImpactLists, find_top_k
from feedhouse.llm.tasks import (
    to_binary_array,
    to_byte_buffer,
    prepare_for_udf,
    sanitize_text,
    make_text_udf,
)
from feedhouse.llm.words import TextUnits, split_words
from feedhouse.operators.conform import union_all
from feedhouse.operators.ranking import top_rows
from feedhouse.session import BroadcastTuple
from feedhouse.storage.scratch import materialize

DEFAULT_TOP_K = 50
# Byte lookup table: lowercase letters, keep digits and non-ASCII bytes, map the rest to spaces.
_TERM_BYTES = np.array(
    [
        n if n > 127 else ord(chr(n).lower() if chr(n).isalnum() else " ")
        for n in range(256)
    ],
    np.uint8,
)


class BM25Params(NamedTuple):
    """BM25 parameters: k1 in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency in thousandths."""
        ratios = [
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        ]
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(self, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, ``1 - b + b * length / mean_length``, in percent."""
        scaled = lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


class Limits(NamedTuple):
    """Batch size limits. Neither affects the result.

    Queries are broadcast in blocks of about ``block_bytes`` of text, each requiring a separate
    pass over the corpus. A task indexes about ``shard_postings`` postings at a time.
    """

    block_bytes: int = 8 << 20
    shard_postings: int = 1 << 20


class _QueryBlock(NamedTuple):
    """A block of queries encoded as term IDs, with term weights and corpus statistics."""

    item_ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    n_documents: int
    n_terms: int


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    bm25: BM25Params = BM25Params(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Return each query's top k documents scoring above 0 as ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text`` columns. Terms are runs of ASCII alphanumeric and
    non-ASCII characters, with A to Z lowercased. A score is the sum, over the query's distinct
    terms, of the term's weight times its impact in the document; see :class:`BM25Params`.
    ``rank`` starts at 1, and ties are broken by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms: such queries match nothing, and such documents are excluded
    from the statistics. Long texts are not truncated, and ``documents`` is not deduplicated. Rows
    of ``queries`` with the same ID, including null, are merged into one query. Extra columns are
    ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = queries.select("item_id", sanitize_text("text").alias("text")).distinct()
    queries = materialize(queries, "queries")
    total_bytes = queries.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / limits.block_bytes)
    block_id = pmod(xxhash64("item_id"), lit(n_blocks))
    blocks = [queries.filter(block_id == i) for i in range(n_blocks)]
    candidates = [_search_block(documents, block, k, bm25, limits) for block in blocks]
    order = [desc("score"), asc_nulls_last("doc_id")]
    top_k = top_rows(union_all(candidates), ["item_id"], order, k, "rank")
    return top_k.select("item_id", "rank", "doc_id", "score")


def split_terms(texts: pa.Array) -> TextUnits:
    """Tokenize ``texts`` into terms, preserving their order."""
    data, offsets = to_byte_buffer(texts)
    return split_words(
        to_binary_array(_TERM_BYTES.take(data), offsets).view(pa.large_string())
    )


def _search_block(
    documents: DataFrame, queries: DataFrame, k: int, bm25: BM25Params, limits: Limits
) -> DataFrame:
    """Return each task's top k documents for every query in a size-limited block."""
    spark = documents.sparkSession
    merged_text = concat_ws(" ", collect_list("text")).alias("text")
    query_table = queries.groupBy("item_id").agg(merged_text).toArrow()
    query_tokens = split_terms(query_table["text"].combine_chunks())
    vocabulary = spark.sparkContext.broadcast(query_tokens.distinct)
    term_counts = _count_terms(documents, vocabulary)

    n_documents, n_terms = term_counts.agg(count("*"), F.sum("length")).first()
    doc_counts = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(query_tokens.distinct), np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"]
    terms = [
        np.unique(query_tokens.ids[start : start + size])
        for start, size in zip(query_tokens.firsts, query_tokens.counts)
    ]
    weights = bm25.weights(doc_freqs, n_documents)
    item_ids = query_table["item_id"].combine_chunks()
    block = BroadcastTuple(
        spark, _QueryBlock(item_ids, terms, weights, n_documents, n_terms)
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _rank_shards(
            _iter_shards(batches, limits.shard_postings), block.value, k, bm25
        )

    output_schema = schemas.schema(
        queries.drop("text").schema, doc_id=schemas.LONG, score=schemas.LONG
    )
    candidates = materialize(
        term_counts.mapInArrow(rank_partition, output_schema), "search-leaders"
    )
    for broadcast in (vocabulary, block):
        broadcast.destroy()
    return candidates


def _count_terms(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each non-empty document's ``length``, in-vocabulary ``terms`` and their ``counts``."""

    def count_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        tokens = split_terms(texts)
        terms = (
            pc.index_in(tokens.distinct, vocabulary.value)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        pairs, counts = np.unique(
            (tokens.rows << 32 | terms)[terms >= 0], return_counts=True
        )
        sizes = np.bincount(pairs >> 32, minlength=len(texts))
        return [
            tokens.counts,
            to_list_array(pairs.astype(np.int32), sizes),
            to_list_array(counts, sizes),
        ]

    counts = make_text_udf(
        count_batch, "length bigint, terms array<int>, counts array<int>"
    )("text")
    counts_df = prepare_for_udf(documents).select(
        col("doc_id").cast("long"), counts.alias("found")
    )
    return materialize(counts_df.select("doc_id", "found.*"), "term-counts").filter(
        "length > 0"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    """Combine a task's consecutive batches into shards of about ``shard_postings`` postings."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["terms"].flatten())
        if size >= shard_postings:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.concat_batches(buffer)


def _build_inverted_index(
    shard: pa.RecordBatch, block: _QueryBlock, bm25: BM25Params
) -> ImpactLists:
    norms = bm25.norms(shard["length"].to_numpy(), block.n_documents, block.n_terms)
    documents = pc.list_parent_indices(shard["terms"]).to_numpy()
    terms, counts = (
        np.asarray(shard[name].flatten(), np.int64) for name in ("terms", "counts")
    )
    impacts = bm25.impacts(counts, norms[documents])
    order = ((terms << 32) - impacts).argsort()
    offsets = np.searchsorted(terms[order], np.arange(len(block.weights) + 1))
    return ImpactLists(
        offsets, documents[order], impacts[order], bm25.impacts(1, norms)
    )


def _rank_shards(
    shards: Iterator[pa.RecordBatch], block: _QueryBlock, k: int, bm25: BM25Params
) -> pa.RecordBatch:
    """Return each query's top k across ``shards``, pruning with the k-th best score so far."""
    # One array per query, with three rows: document IDs, their null flags, and negated scores.
    top_k = [np.empty((3, 0), np.int64)] * len(block.terms)
    for shard in shards:
        index = _build_inverted_index(shard, block, bm25)
        doc_keys = np.array(
            [shard["doc_id"].fill_null(0), shard["doc_id"].is_null()], np.int64
        )
        for query_idx, terms in enumerate(block.terms):
            min_score = (
                -top_k[query_idx][2, -1] if top_k[query_idx].shape[1] == k else 1
            )
            hits = find_top_k(index, terms, block.weights[terms], k, min_score)
            candidates = np.hstack(
                [top_k[query_idx], [*doc_keys[:, hits.documents], -hits.scores]]
            )
            top_k[query_idx] = candidates[:, np.lexsort(candidates)[:k]]
    query_indices = np.repeat(np.arange(len(top_k)), [rows.shape[1] for rows in top_k])
    doc_ids, is_null, negated_scores = np.hstack([np.empty((3, 0), np.int64), *top_k])
    columns = [
        block.item_ids.take(query_indices),
        pa.array(doc_ids, mask=is_null == 1),
        -negated_scores,
    ]
    return pa.record_batch(columns, ["item_id", "doc_id", "score"])
