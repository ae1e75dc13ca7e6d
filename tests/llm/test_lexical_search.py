import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.impact_lists import ImpactLists, find_top_k
from feedhouse.llm.lexical_search import Limits, search
from tests import support
from tests.llm.samples import (
    VOCABULARY,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import rows_of


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def brute_force_search(rows, items, k=50):
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in rows
        if (counts := Counter(extract_terms(text)))
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def bm25_score(terms, counts):
        length_norm = 50 + 50 * counts.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term in terms & counts.keys()
        )

    results = []
    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-bm25_score(terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return sort_rows(results)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def make_impact_lists(impacts):
    term_ids, doc_ids = impacts.nonzero()
    order = np.lexsort((-impacts[term_ids, doc_ids], term_ids))
    offsets = np.searchsorted(term_ids, np.arange(len(impacts) + 1))
    min_impacts = np.where(impacts > 0, impacts, impacts.max()).min(axis=0)
    return ImpactLists(
        offsets, doc_ids[order], impacts[term_ids, doc_ids][order], min_impacts
    )


@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 40),
    st.sampled_from([3, 50]),
)
@settings(deadline=None, max_examples=500)
def test_top_k_includes_ties_and_returns_exact_scores(
    seed, k, min_score, impact_levels
):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, [7, 120])
    impacts = rng.integers(0, impact_levels, shape) * (
        rng.random(shape) < rng.random((shape[0], 1))
    )
    weights = rng.integers(0, 4, shape[0])
    scores = weights @ impacts
    threshold = max(min_score, np.sort(np.append(scores, [0] * k))[-k])
    top_k = find_top_k(
        make_impact_lists(impacts), np.arange(shape[0]), weights, k, min_score
    )
    assert top_k.documents.tolist() == np.flatnonzero(scores >= threshold).tolist()
    assert top_k.scores.tolist() == scores[scores >= threshold].tolist()


def test_top_k_terminates_early_when_bounds_converge():
    impacts = np.random.default_rng(0).integers(1, 100, (4, 20_000))
    impacts[:, :10] += 1000
    top_k = find_top_k(
        make_impact_lists(impacts), np.arange(4), np.ones(4, np.int64), 10
    )
    assert top_k.documents.tolist() == list(range(10))
    assert top_k.postings_read < impacts.size / 100


@pytest.mark.parametrize(
    "limits", [Limits(), Limits(block_bytes=200, shard_postings=50)]
)
def test_ties_match_brute_force_across_block_and_shard_sizes(spark, limits):
    rng = random.Random(2)
    doc_ids = rng.sample(range(400), 400)
    rows = [
        (n, " ".join(rng.choices(VOCABULARY[:9], k=n % 3 * n % 7))) for n in doc_ids
    ]
    items = [(n, " ".join(rng.choices(VOCABULARY[:12], k=n))) for n in range(8)]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result_df = search(
            documents(spark, rows), make_benchmark_df(spark, items), 7, limits=limits
        )
    assert rows_of(result_df) == brute_force_search(rows, items, 7)


def test_handles_edge_case_documents_and_queries(spark):
    rows = [
        *edge_case_rows(),
        (1, "École d'été, X_y\x00z"),
        (2, "école"),
        (None, random_text("twin")),
    ]
    items = [
        *edge_case_rows(),
        (1, "ÉCOLE"),
        (1, "οδοσ Z"),
        (2, "?!"),
        (3, "nowheretobefound"),
    ]
    result_df = search(documents(spark, rows), make_benchmark_df(spark, items))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows_of(result_df) == brute_force_search(rows, items)


def test_term_in_every_document_has_zero_idf(spark):
    rows = [(n, "all" if n else "all one") for n in range(2000)]
    result_df = search(
        documents(spark, rows), make_benchmark_df(spark, [(1, "all"), (2, "all one")])
    )
    assert rows_of(result_df, "item_id", "doc_id") == [(2, 0)]


def test_empty_tables(spark):
    rows = [(1, random_text(1))]
    assert search(documents(spark, []), make_benchmark_df(spark, rows)).collect() == []
    assert search(documents(spark, rows), make_benchmark_df(spark, [])).collect() == []


def test_benchmark_matches_query_agrees_with_brute_force(spark, medium_data):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    items = read_table_rows(medium_data, "benchmark", "item_id", "text")
    assert rows_of(queries.benchmark_matches(spark, medium_data)) == brute_force_search(
        rows, items
    )
