"""Train models on the training split, save them and report their metrics on the test split."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, mode

from feedhouse import schemas
from feedhouse.functions.numbers import finite_or_null
from feedhouse.operators.conform import union_all
from feedhouse.operators.labelling import labels_of_kind
from feedhouse.operators.learning import (
    LabelClassifier,
    RatePredictor,
    assign_split,
    with_words,
)
from feedhouse.operators.partitioning import attach, repartition_small_scan
from feedhouse.operators.similarity import with_vectors
from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse

# Strategy pillars are brand-specific, so a single classifier cannot learn them.
TRAINED_LABEL_KINDS = ("format", "content_pillar")
MODEL_REPORTS = schemas.schema(
    path=schemas.STRING,
    measure=schemas.STRING,
    test_rows=schemas.LONG,
    score=schemas.DOUBLE,
    baseline=schemas.DOUBLE,
)


def model_reports(warehouse: Warehouse) -> Table:
    """Return the table that holds each saved model's path, test score and naive baseline score."""
    return warehouse.table("model_reports", MODEL_REPORTS, "path")


def _new_model_path(warehouse: Warehouse, model_name: str) -> str:
    return warehouse.path(f"models/{model_name}-{uuid.uuid4().hex[:12]}")


def _split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("split") == split_name)


def _build_report(
    predictions: DataFrame, path: str, metric_name: str, score: Column, baseline: Column
) -> DataFrame:
    test_scores = _split(predictions, "test").select(
        score.alias("score"), baseline.alias("baseline")
    )
    return test_scores.agg(
        lit(path).alias("path"),
        lit(metric_name).alias("measure"),
        count("*").alias("test_rows"),
        *[avg(col(name).cast("double")).alias(name) for name in test_scores.columns],
    )


def _train_label_classifier(
    warehouse: Warehouse, posts: DataFrame, labels: DataFrame, kind: str
) -> tuple[DataFrame, DataFrame]:
    label_col = col("stored_label_id")
    valid_labels = labels_of_kind(labels, kind).withColumn(
        "stored_label_id", col(f"{kind}_id")
    )
    examples = attach(posts, valid_labels, [f"{kind}_id"], "left").select(
        "row_hash",
        lit(kind).alias("label_kind"),
        assign_split(label_col).alias("split"),
        "stored_label_id",
        "words",
    )
    train_examples = _split(examples, "train")
    classifier = LabelClassifier.fit(train_examples, "stored_label_id")
    path = _new_model_path(warehouse, kind)
    classifier.save(path)
    predictions = materialize(
        classifier.predict(examples, "row_hash").drop("words"), "predicted-labels"
    )
    majority_label = (
        _split(predictions, "train").agg(mode(label_col, deterministic=True)).scalar()
    )
    is_correct = col("predicted_label_id") == label_col
    return predictions, _build_report(
        predictions, path, "accuracy", is_correct, majority_label == label_col
    )


def train_label_classifiers(
    warehouse: Warehouse, stored_posts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train a text classifier per label kind on stored posts and return the predictions."""
    texts = stored_posts.select("row_hash", "post_text", *schemas.LABEL_IDS).dropna(
        subset="post_text"
    )
    posts = materialize(with_words(repartition_small_scan(texts)), "post-words")
    jobs = [
        partial(_train_label_classifier, warehouse, posts, labels, kind)
        for kind in TRAINED_LABEL_KINDS
    ]
    predictions, reports = zip(*run_concurrently(warehouse.spark, *jobs), strict=True)
    model_reports(warehouse).change(union_all(reports))
    return union_all(predictions)


def train_engagement_model(
    warehouse: Warehouse, posts: DataFrame, size: int
) -> DataFrame:
    """Train the engagement predictor and return a prediction for each post with an embedding."""
    rate = col("engagement_rate")
    examples = (
        with_vectors(repartition_small_scan(posts), size)
        .withColumn("engagement_rate", finite_or_null(rate))
        .select(
            "post_id", assign_split(rate).alias("split"), rate, "account_id", "vector"
        )
    )
    examples = materialize(examples, "rate-examples")
    train_examples = _split(examples, "train")
    if train_examples.isEmpty():
        predictions = examples.withColumn("predicted_rate", lit(None).cast("double"))
    else:
        predictor = RatePredictor.fit(train_examples)
        path = _new_model_path(warehouse, "engagement_rate")
        predictor.save(path)
        predictions = predictor.predict(examples)
        mean_rate = train_examples.agg(avg(rate)).scalar()
        squared_errors = [
            F.pow(pred - rate, 2) for pred in (col("predicted_rate"), mean_rate)
        ]
        model_reports(warehouse).change(
            _build_report(predictions, path, "mean_squared_error", *squared_errors)
        )
    return predictions.drop("account_id", "vector")
