import math
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.toxicity import (
    fit_extreme_values,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.samples import (
    LABELS,
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    words,
)
from tests.support import make_df, rows_of

# Made-up words used as placeholders for insults.
INSULTS = ["grobnik", "grobnak", "grobnuk", "snarfle", "vëxlop"]


def make_toxic_text(seed):
    tokens = words(seed, 120)
    for i in range(seed % 7, 120, 20):
        tokens[i] = INSULTS[(seed + i // 20) % len(INSULTS)]
    return " ".join(tokens)


def training_rows():
    return [
        (n, random_text(n, 120) if n % 8 else make_toxic_text(n)) for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = training_rows()
    duplicates = [(n, make_toxic_text(0) + " bystander") for n in range(400, 440)]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n, _ in rows + duplicates]
    labels += [(None, 1), (1, None), (8, 1), (1000, 0), (1001, 1), (1006, 0)]
    return fit_toxicity(
        documents(spark, rows + duplicates + edge_case_rows()),
        make_df(spark, LABELS, labels),
    )


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    left_segments = brute_force_segments(scores[:a], offset)
    right_scores = scores[b:]
    return [
        *left_segments,
        (offset + a, offset + b - 1),
        *brute_force_segments(right_scores, offset + b),
    ]


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_idx = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_idx],
        [prefix_sums[i + 1] for i in positive_idx],
    )
    assert [
        (positive_idx[first], positive_idx[last]) for first, last in segments
    ] == brute_force_segments(scores)


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 3000, 20_000)
    max_scores = np.maximum(
        (rng.gumbel(size=len(lengths)) + np.log(0.002 * lengths)) / 1.5, 0
    )
    assert fit_extreme_values(max_scores, lengths) == pytest.approx(
        (1.5, 0.002), rel=0.05
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnik, snarfle… VËXLOP", "snarfle grobnak"]
    text = (
        f"{random_text(1, 5000)} ({passages[0]}) {random_text(2, 5000)}\n{passages[1]}!"
    )
    _, result = score_toxicity(
        documents(spark, [(0, "ñ"), (1, text)]).coalesce(1), model
    ).collect()
    assert result.predicted == 1
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert all(passage.p_value < 0.01 for passage in result.passages)


def test_passages_and_scores_match_reference_log_odds(spark):
    rows = training_rows()
    labels_df = make_df(spark, LABELS, [(n, int(n % 8 == 0)) for n, _ in rows])
    fitted_model = fit_toxicity(documents(spark, rows), labels_df)
    labeled_bigrams = {
        (*pair, n % 8 == 0)
        for n, text in rows
        for pair in pairwise([None, *text.split()])
    }
    total_counts = Counter(
        feature for _, word, _ in labeled_bigrams for feature in ((word[:4],), word)
    )
    toxic_counts = Counter(
        feature
        for _, word, label in labeled_bigrams
        if label
        for feature in ((word[:4],), word)
    )
    prior = toxic_counts.total() / total_counts.total()
    assert fitted_model.lexicon["total"].to_numpy().sum() == total_counts.total()

    def scaled_word_score(previous_word, word):
        rate = prior
        for feature in ((word[:4],), word):
            rate = (toxic_counts[feature] + 10 * rate) / (total_counts[feature] + 10)
        log_odds = math.log(rate / (1 - rate) / prior * (1 - prior))
        return 0 if word == previous_word else round(1000 * (log_odds - 1))

    tokenized_docs = [
        (make_toxic_text(n) if n % 2 else random_text(n)).split()[:45]
        for n in range(600, 620)
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, tokenized_docs))))
    for doc_id, score, *_, passages in score_toxicity(docs_df, fitted_model).collect():
        word_scores = [
            scaled_word_score(*pair)
            for pair in pairwise([None, *tokenized_docs[doc_id]])
        ]
        segment_scores = [
            sum(word_scores[a : b + 1]) / 1000
            for a, b in brute_force_segments(word_scores)
        ]
        log_expected_count = math.log(fitted_model.density * len(word_scores))
        norm_scores = [
            fitted_model.decay * segment_score - log_expected_count
            for segment_score in segment_scores
        ]
        significant_idx = [
            i for i, x in enumerate(norm_scores) if -math.expm1(-math.exp(-x)) <= 0.01
        ]
        evidence = sum(norm_scores[i] for i in significant_idx) or max(
            norm_scores, default=-max(log_expected_count, 0)
        )
        log_odds = fitted_model.slope * math.asinh(evidence) + fitted_model.intercept
        assert [passage.score for passage in passages] == [
            segment_scores[i] for i in significant_idx
        ]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_stems_generalize_to_unseen_words_and_duplicates_add_no_bias(spark, model):
    texts = [
        f"{random_text(501)} grobnesque {random_text(502)}",
        f"{random_text(503)} bystander {random_text(504)}",
    ]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    assert rows_of(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    rows = [(1, "snarfle grobnik"), (2, "grobnak"), *edge_case_rows()]
    single_partition_df = score_toxicity(documents(spark, rows).coalesce(1), model)
    repartitioned_df = score_toxicity(documents(spark, rows).repartition(4), model)
    assert rows_of(single_partition_df) == rows_of(repartitioned_df)
    predictions = rows_of(single_partition_df, "doc_id", "score", "predicted")
    assert Counter(doc_id for doc_id, *_ in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (n in (1, 2))
        for n, score, predicted in predictions
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, make_toxic_text(1)), (2, None)]], ids=["no rows", "one label"]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, LABELS, [(1, 1)]))
    )
    assert rows_of(scored_df, "score", "passages") == [(0.0, [])] * len(rows)


def test_query_is_accurate_on_held_out_labels(spark, medium_data):
    true_labels = dict(read_table_rows(medium_data, "labels", "doc_id", "toxic"))
    scored_df = queries.toxicity_scores(spark, medium_data)
    assert scored_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    held_out_rows = [
        row for row in scored_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert (
        confusion[1, 1] >= 3 * (confusion[1, 0] + confusion[0, 1])
        and confusion[1, 1] > 0
    )
