"""Tests for trained model accuracy on held-out data."""

from statistics import mean, mode

import pytest
from pyspark.sql.functions import col, when

from feedhouse.operators.learning import LabelClassifier, RatePredictor, with_words
from feedhouse.operators.similarity import with_vectors
from feedhouse.plans import training
from feedhouse.queries.labels import learn_post_labels
from feedhouse.queries.reports import train_engagement_rate_model
from feedhouse.sources.dataset import Dataset
from tests.samples import LABELS
from tests.support import rows_of, write_dataset


def test_label_classifiers_beat_majority_class_baseline(spark, medium_data, warehouse):
    predictions = learn_post_labels(spark, medium_data, warehouse.location).collect()
    reports = training.model_reports(warehouse).read().collect()
    stored_posts = with_words(
        Dataset(spark, medium_data)["stored_posts"].dropna(subset="post_text")
    )
    for kind in training.TRAINED_LABEL_KINDS:
        rows = [row for row in predictions if row.label_kind == kind]
        majority_label = mode(
            sorted(row.stored_label_id for row in rows if row.split == "train")
        )
        test_rows = [row for row in rows if row.split == "test"]
        accuracy = mean(
            row.predicted_label_id == row.stored_label_id for row in test_rows
        )
        baseline = mean(majority_label == row.stored_label_id for row in test_rows)
        assert accuracy > baseline + 0.2

        (report,) = [report for report in reports if f"/{kind}-" in report.path]
        assert (report.score, report.baseline) == pytest.approx((accuracy, baseline))
        reloaded_predictions = LabelClassifier.load(spark, report.path).predict(
            stored_posts, "row_hash"
        )
        expected = sorted((row.row_hash, row.predicted_label_id) for row in rows)
        assert (
            rows_of(reloaded_predictions, "row_hash", "predicted_label_id") == expected
        )


def test_rate_predictor_beats_mean_baseline_without_data_leakage(
    spark, medium_data, warehouse
):
    predictions = train_engagement_rate_model(spark, medium_data, warehouse.location)
    rows = predictions.collect()
    train_mean = mean(row.engagement_rate for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    mse = mean((row.predicted_rate - row.engagement_rate) ** 2 for row in test_rows)
    baseline = mean((train_mean - row.engagement_rate) ** 2 for row in test_rows)
    assert mse <= 0.95 * baseline and min(row.predicted_rate for row in rows) >= 0

    (report,) = training.model_reports(warehouse).read().collect()
    assert (report.score, report.baseline) == pytest.approx((mse, baseline))
    posts = Dataset(spark, medium_data)["post_feed"]
    expected = rows_of(predictions, "post_id", "predicted_rate")
    reloaded_predictions = RatePredictor.load(spark, report.path).predict(
        with_vectors(posts, 32)
    )
    assert rows_of(reloaded_predictions, "post_id", "predicted_rate") == expected

    is_test_row = col("post_id").isin([row.post_id for row in test_rows])
    rate = when(is_test_row, 9.0).otherwise(col("engagement_rate"))
    retrained_predictions = training.train_engagement_model(
        warehouse, posts.withColumn("engagement_rate", rate), 32
    )
    assert rows_of(retrained_predictions, "post_id", "predicted_rate") == expected


def test_handles_zero_or_one_training_row(spark, tmp_path):
    data = write_dataset(
        tmp_path,
        label_options=LABELS,
        stored_posts=[
            {"row_hash": "a", "account_id": 1, "post_text": "hello", "format_id": 2}
        ],
        post_feed=[{"post_id": 1, "embedding": [0.0] * 32, "engagement_rate": 0.25}],
    )
    assert rows_of(learn_post_labels(spark, data), "split", "predicted_label_id") == [
        ("train", 2),
        ("unlabelled", None),
    ]
    assert rows_of(train_engagement_rate_model(spark, data)) == [
        (1, "train", 0.25, 0.25)
    ]
