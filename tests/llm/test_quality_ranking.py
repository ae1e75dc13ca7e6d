import math
import re
from collections import Counter

import numpy as np
import pytest

from feedhouse.llm import queries
from feedhouse.llm.quality_ranking import (
    CHARACTER_CLASSES,
    BIN_EDGES,
    fit_on_labels,
    fit_on_preferences,
    filter_by_quality,
    score_quality,
)
from feedhouse.llm.training import fit_logistic, sample_labels, sigmoid
from tests.llm.samples import (
    LABELS,
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    words,
)
from tests.support import make_df, rows_of

PAIRS = "winner_id bigint, loser_id bigint"
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:12] * 40,
)
# Every fourth document is deliberately corrupted.
ROWS = [
    (n, random_text(n) if n % 4 else TEXT_CORRUPTIONS[n % 3](random_text(n)))
    for n in range(200)
]


def test_pairwise_loss_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.0, -2.0, 0.5])
    feature_diffs = rng.normal(size=(20_000, 3))
    feature_diffs[rng.random(20_000) > sigmoid(feature_diffs @ true_weights)] *= -1
    assert fit_logistic(feature_diffs, np.ones(20_000), 1.0) == pytest.approx(
        true_weights, abs=0.08
    )


def test_preference_model_ranks_unseen_documents_and_applies_quantile_threshold(spark):
    docs_df = documents(spark, ROWS)
    pairs = [(n + offset, n) for n in range(0, 100, 4) for offset in (1, 2, 3)] + [
        (None, 1),
        (1, 999),
    ]
    for quantile in (0.25, 0.6):
        model = fit_on_preferences(docs_df, make_df(spark, PAIRS, pairs), quantile)
        rejected_ids = {
            n for n, _, passed in score_quality(docs_df, model).collect() if not passed
        }
        assert rejected_ids >= set(range(0, 200, 4))
        assert len(rejected_ids) == pytest.approx(
            200 * quantile, abs=0 if quantile == 0.25 else 20
        )


def features_by_brute_force(text):
    def fraction_true(flags):
        return sum(flags) / max(len(flags), 1)

    def flag_duplicates(items):
        return [item in items[:i] for i, item in enumerate(items)]

    tokens = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    chars = list(map(chr, text.encode()))
    bigrams = list(zip([None, *tokens], tokens))
    length_predicates = (lambda token: len(token) <= 3, lambda token: len(token) > 20)
    word_predicates = (*length_predicates, str.isupper, str.istitle, str.isalpha)
    flags = [
        [char not in "".join(CHARACTER_CLASSES) for char in chars],
        *[[char in char_class for char in chars] for char_class in CHARACTER_CLASSES],
        *[list(map(predicate, tokens)) for predicate in word_predicates],
        [previous == token for previous, token in bigrams],
        *map(flag_duplicates, (tokens, bigrams, lines)),
        [bool(re.search(r"""[.!?]["')\s]*$""", line)) for line in lines],
    ]
    fractions = [*map(fraction_true, flags), len(tokens) / (len(tokens) + 100)]
    return [int(value > edge) for value in fractions for edge in BIN_EDGES]


def test_weights_scores_and_predictions_match_brute_force(spark):
    texts = [text + f"\n{random_text(n, 4).title()}." * (n % 3) for n, text in ROWS]
    pairs = [(n + offset, n) for n in range(0, 200, 4) for offset in (1, 2, 3)]
    docs_df = documents(spark, list(enumerate(texts)))
    model = fit_on_preferences(docs_df, make_df(spark, PAIRS, pairs), 0.25)

    features = np.array(list(map(features_by_brute_force, texts)))
    weights = model.weights.ravel()
    feature_diffs = [features[winner] - features[loser] for winner, loser in pairs]
    log_likelihood_grad = sum(
        diff / (1 + math.exp(diff @ weights)) for diff in feature_diffs
    )
    assert log_likelihood_grad == pytest.approx(weights, abs=1e-3)
    raw_scores = (features @ weights).round(2)
    odds = 3 / 7 * np.exp(raw_scores - np.sort(raw_scores)[49:51].mean())
    _, scores, predictions = zip(*rows_of(score_quality(docs_df, model)), strict=True)
    assert scores == pytest.approx(odds / (1 + odds)) and sum(predictions) == 150


def test_handles_edge_case_rows_and_labels(spark):
    rows = ROWS + edge_case_rows()
    docs_df = documents(spark, rows)
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (None, 1),
        (150, None),
        (1, 1),
        (999, 0),
    ]
    model = fit_on_labels(docs_df, make_df(spark, LABELS, labels), max_rows=500)
    scored = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored
    )
    assert len(set(scored)) == len(rows) - 1
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in scored
        if row.doc_id in range(200)
    )

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(rows_of(filtered_df, "doc_id")) == Counter(
        (r.doc_id,) for r in scored if r.predicted
    )


def test_tied_scores_get_same_prediction(spark):
    docs_df = documents(spark, [(n, " ".join(words(0, 30))) for n in range(10)])
    model = fit_on_preferences(docs_df, make_df(spark, PAIRS, [(0, 1)]), 0.3)
    assert rows_of(score_quality(docs_df, model), "predicted") == [(1,)] * 10


@pytest.mark.parametrize("rows", [[], ROWS[:8]], ids=["no documents", "one label only"])
def test_all_documents_pass_without_preference_pairs(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_on_labels(docs_df, make_df(spark, LABELS, [(1, 0)]))
    assert filter_by_quality(docs_df, model).count() == len(rows)


def test_sample_labels_respects_limit_and_drops_conflicting_labels(spark):
    labels_df = make_df(
        spark, LABELS, [(1, 1), (1, 1), (2, 0), (2, 1), (3, 7), (4, 0), (None, 0)]
    )
    assert rows_of(sample_labels(labels_df, 10)) == [(1, 1), (4, 0)]
    assert sample_labels(labels_df, 1).count() == 1


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, medium_data):
    true_labels = dict(read_table_rows(medium_data, "labels", "doc_id", "quality"))
    result_df = queries.quality_scores(spark, medium_data)
    assert result_df.columns == ["doc_id", "held_out", "score", "predicted"]
    held_out_rows = [
        row for row in result_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )
    training_df = queries.load_training_labels(spark, medium_data, "quality")
    training_ids = {row.doc_id for row in training_df.collect()}
    assert training_ids == true_labels.keys() - {row.doc_id for row in held_out_rows}
