import math
import re
from collections import Counter

import numpy as np
import pytest

from feedhouse.llm import queries
from feedhouse.llm.quality_rules import (
    PSEUDO_COUNT,
    apply_quality_rules,
    fit_log_ratios,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
    words,
)
from tests.support import make_df, rows_of

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_measures(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def expected(rows):
    return sort_rows(
        (doc_id, *compute_base_measures(text or "")) for doc_id, text in rows
    )


def make_trusted_ids_df(spark, ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in ids])


def test_base_measures_on_edge_case_texts(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x\r\nx\r\nx\n \n \n\x0b\nx",
        "no\xa0break\x1cor\x85other space <&> #1 50%",
        " ".join(words(1, 25) + words(2, 50) + words(1, 25)),
        " ".join(words(1, 25) + words(2, 49) + words(1, 25)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs_df = documents(spark, rows)
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, make_trusted_ids_df(spark, [None, 5, 5, 77]))
    )
    assert rows_of(result_df, *BASE_COLUMNS) == expected(rows)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_log_ratios_match_unhashed_ngram_counts(spark):
    doc_tokens = {
        n: words(n % 5, 12) * (1 + n % 3) + ["spam"] * (n // 15 * 20) for n in range(20)
    }
    ngrams = {
        n: [*tokens, *zip([None, *tokens], tokens)] for n, tokens in doc_tokens.items()
    }
    raw_counts = Counter(
        ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams
    )
    target_counts = Counter(ngram for n in range(10) for ngram in ngrams[n])
    scale = target_counts.total() / raw_counts.total()

    docs_df = documents(
        spark, [(n, " ".join(tokens)) for n, tokens in doc_tokens.items()]
    )
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, make_trusted_ids_df(spark, range(10)))
    )
    for doc_id, log_ratio in rows_of(result_df, "doc_id", "log_ratio"):
        ratios = [
            (target_counts[g] + PSEUDO_COUNT) / (raw_counts[g] * scale + PSEUDO_COUNT)
            for g in ngrams[doc_id]
        ]
        assert log_ratio == pytest.approx(
            np.mean([math.log(ratio) for ratio in ratios]), abs=1e-5
        )


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = documents(spark, [(1, random_text(1)), (2, "too short")])
    result_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, make_trusted_ids_df(spark, []))
    )
    assert rows_of(result_df, "doc_id", "log_ratio", "kept") == [
        (1, 0.0, True),
        (2, 0.0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        apply_quality_rules(
            docs_df, fit_log_ratios(docs_df, make_trusted_ids_df(spark, [1]))
        ).collect()
        == []
    )


def test_quality_verdicts_query_has_exact_measures_and_high_held_out_accuracy(
    spark, medium_data
):
    result_df = queries.quality_verdicts(spark, medium_data)
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    assert rows_of(result_df, *BASE_COLUMNS) == expected(rows)
    true_labels = dict(read_table_rows(medium_data, "labels", "doc_id", "quality"))
    held_out_df = result_df.join(
        queries.load_training_labels(spark, medium_data, "quality"), "doc_id", "anti"
    )
    eval_rows = [
        row
        for row in held_out_df.filter("NOT base_failed").collect()
        if row.doc_id in true_labels
    ]
    assert {row.kept for row in eval_rows} == {False, True}
    assert np.mean([row.kept == true_labels[row.doc_id] for row in eval_rows]) >= 0.95
