import hashlib
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.periodic_runs import collapse_runs, find_runs, compute_runs
from feedhouse.llm.wavelet import WaveletTree
from feedhouse.llm.words import split_words
from tests.llm.samples import documents, sort_rows, edge_case_rows, random_text
from tests.support import get_executed_plan, rows_of


def brute_force_runs(tokens, min_words=6, min_exponent=4):
    periods = {}
    for period in range(1, len(tokens) // min_exponent + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(tokens, tokens[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_exponent * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def brute_force_summary(doc_id, tokens):
    runs = brute_force_runs(tokens)
    removed_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run), default=None)
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed_text = " ".join(
        token for i, token in enumerate(tokens) if i not in removed_positions
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    ]
    return (doc_id, len(runs), *longest_run_stats, *digests)


@given(st.lists(st.integers(0, 40), min_size=1, max_size=30), st.data())
@settings(deadline=None)
def test_wavelet_tree_range_queries(values, data):
    tree = WaveletTree(np.array(values))
    low = data.draw(st.integers(0, len(values)))
    high = data.draw(st.integers(low, len(values)))
    bounds = np.arange(70)
    range_values = values[low:high]
    lows, highs = np.full(70, low), np.full(70, high)
    assert tree.count_below(lows, highs, bounds).tolist() == [
        sum(value < bound for value in range_values) for bound in bounds
    ]
    assert tree.successors(lows, highs, bounds).tolist() == [
        min((value for value in range_values if value >= bound), default=tree.beyond)
        for bound in bounds
    ]


nested_repeats = st.recursive(
    st.text("abc", max_size=4),
    lambda inner: st.tuples(inner, st.integers(1, 6), inner).map(
        lambda t: t[0] * t[1] + t[2]
    ),
    max_leaves=6,
).map(lambda text: text[:400])


@given(
    st.lists(nested_repeats, min_size=1, max_size=4),
    st.integers(1, 8),
    st.integers(3, 5),
)
@settings(deadline=None, max_examples=400)
def test_nested_runs_match_brute_force(texts, min_words, min_exponent):
    words = split_words(pa.array([" ".join(text) for text in texts]))
    assert list(zip(*compute_runs(words, min_words, min_exponent))) == [
        (row, *run)
        for row, text in enumerate(texts)
        for run in brute_force_runs(text, min_words, min_exponent)
    ]


def test_finds_every_period_at_every_offset():
    cases = [(offset, period) for period in range(1, 40) for offset in range(35)]
    texts = [
        "x " * offset + ("a " * (period - 1) + "b ") * 3 for offset, period in cases
    ]
    runs = set(zip(*compute_runs(split_words(pa.array(texts)), 3, 3)))
    assert {
        (row, offset, 3 * period, period) for row, (offset, period) in enumerate(cases)
    } <= runs


def test_handles_edge_case_rows_and_long_runs_without_shuffle(spark):
    phrase = random_text("phrase", 9001)
    rows = [*edge_case_rows(), (1, "0 " * 200_000), (2, "x " + f"{phrase}\n" * 5)]
    edge_case_tokens = [
        (n, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for n, text in edge_case_rows()
    ]
    result_df = find_runs(documents(spark, rows))
    assert rows_of(result_df) == sort_rows(
        [
            *[(n, len(tokens), [], " ".join(tokens)) for n, tokens in edge_case_tokens],
            (1, 200_000, [(0, 200_000, 1)], "0"),
            (2, 45_006, [(1, 45_005, 9001)], f"x {phrase}"),
        ]
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_summary_breaks_ties_by_start_position(spark):
    texts = ["x" + "ab" * 4 + "c" * 8, "aaaaaab" * 4, "aaaaa", "abababa", ""]
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    expected = [brute_force_summary(n, list(text)) for n, text in enumerate(texts)]
    assert rows_of(queries.summarize_runs(docs_df)) == expected
    assert expected[0][1:6] == (2, 1, 8, 2, 4000)


def test_collapse_runs_preserves_other_rows_and_columns(spark):
    rows = [(1, None), (2, " a\nb "), (3, "so " + "on and " * 5 + "off")]
    expected_df = documents(spark, [*rows[:2], (3, "so on and off")])
    assert rows_of(collapse_runs(documents(spark, rows))) == rows_of(expected_df)


def test_accepts_empty_input_and_rejects_low_min_exponent(spark):
    assert find_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3"):
        find_runs(documents(spark, []), min_exponent=2)
