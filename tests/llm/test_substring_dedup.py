import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.substring_dedup import (
    Limits,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from feedhouse.llm.suffix_automaton import SuffixAutomaton, build_automaton
from feedhouse.llm.words import split_words
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
    words,
)
from tests.support import rows_of


def brute_force_dedup(rows, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(" ".join(tokens[i : i + window]), doc_id)
    results = []
    for doc_id, tokens in tokenized_docs:
        removed = set()
        for i in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[" ".join(tokens[i : i + window])] < doc_id
            ):
                removed.update(range(i, i + window))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(
            token for i, token in enumerate(tokens) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                [(r[0], r[-1] + 1) for r in runs],
                kept_text,
            )
        )
    return sort_rows(results)


short_texts = st.lists(st.text("abc", max_size=14), min_size=1, max_size=5)


@given(short_texts, short_texts)
@settings(deadline=None)
def test_matching_statistics_count_only_earlier_texts(reference_texts, query_texts):
    def tokenize(texts):
        return split_words(pa.array([" ".join(text) for text in texts], pa.string()))

    def longest_match_length(text, end, earlier_texts):
        return max(
            n for n in range(end + 1) if text[end - n : end] in "|".join(earlier_texts)
        )

    automaton = SuffixAutomaton(
        build_automaton(tokenize(reference_texts), np.arange(len(reference_texts)))
    )
    assert automaton.matching_statistics(
        tokenize(query_texts), np.arange(len(query_texts))
    ).tolist() == [
        longest_match_length(text, end, reference_texts[:doc_id])
        for doc_id, text in enumerate(query_texts)
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        Limits(),
        Limits(passage_windows=5, shard_words=200, broadcast_bytes=0, block_passages=7),
        Limits(max_crowd=2, fingerprint_bits=14),
    ],
    ids=["broadcast to all", "sent to blocks", "clashing hashes"],
)
def test_small_vocabulary_matches_brute_force(spark, limits):
    rng = random.Random(1)
    rows = [
        (n // 2, " ".join(rng.choices("abc", k=rng.randrange(50)))) for n in range(80)
    ]
    spans_df = find_duplicate_spans(documents(spark, rows), 7, limits)
    assert rows_of(spans_df) == brute_force_dedup(rows, 7)


def test_edge_cases_duplicates_and_frequent_passage_match_brute_force(spark):
    common_passage = random_text("shared", 60)
    rare_passage = random_text("own", 50)
    rows = [
        *edge_case_rows(),
        *[
            (n, f"{random_text(n, n % 70)} {common_passage}\n{random_text(-n, 30)}")
            for n in range(300, 500)
        ],
        *[(n, random_text("copy")) for n in range(500, 700)],
        (-5, f"{rare_passage} {rare_passage}"),
        (2, "\t".join(words("own", 49))),
        (3, "\r\n".join(words("own", 50))),
        (4, rare_passage.upper()),
        (None, rare_passage),
        (2000, random_text("long", 40_000)),
        (2001, "0 " * 3000),
        (2002, "0 " * 20_000),
    ]
    assert rows_of(find_duplicate_spans(documents(spark, rows))) == brute_force_dedup(
        rows, 50
    )


def test_removal_preserves_other_rows_and_columns(spark):
    rows = [
        (1, f"{random_text(1)}\n"),
        (2, None),
        (3, " a  b "),
        (4, f"x\n{random_text(1)}  y"),
    ]
    deduplicated_df = remove_duplicate_spans(documents(spark, rows))
    assert rows_of(deduplicated_df) == rows_of(
        documents(spark, [*rows[:3], (4, "x y")])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_spans(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force_dedup(
        read_table_rows(medium_data, "documents", "doc_id", "text"), 50
    )
    assert rows_of(queries.copied_words(spark, medium_data)) == [
        (*fields, hashlib.sha256(kept_text.encode()).hexdigest())
        for *fields, _, kept_text in expected
    ]
