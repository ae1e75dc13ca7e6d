"""Models trained on posts: label classification, engagement prediction and topic clustering."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    log1p,
    md5,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from feedhouse.functions.arrays import matrix_of
from feedhouse.functions.text import words
from feedhouse.functions.vectors import dot, is_zero, unit, vector_sum
from feedhouse.operators.partitioning import attach, repartition_small_scan
from feedhouse.storage.scratch import materialize

SEED = 42
ROWS_PER_PARTITION = 500_000
# Clustering has converged once at most this fraction of posts is nearer to another centroid.
MAX_REASSIGNED_FRACTION = 0.02
OPENING_STEPS = 60
# Shrinkage prior: an account's mean nears full weight only with many more posts than this.
ACCOUNT_PRIOR_POSTS = 5
# The equivalent smoothing prior for a word's label distribution.
WORD_PRIOR_POSTS = 5
SIGNIFICANT_Z_SCORE = 2.5
# Sentinel word under which the class priors are stored.
EVERY_POST = ""


def assign_split(target: Column) -> Column:
    """Assign 3/16 of texts to ``test`` and the rest to ``train``; null targets are ``unlabelled``.

    Splitting on a hash of the text keeps duplicate posts in the same split.
    """
    is_test = md5(coalesce("post_text", lit(""))) < "3"
    return when(target.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def with_words(posts: DataFrame) -> DataFrame:
    """Tokenize each post into the distinct ``words`` used by :class:`LabelClassifier`."""
    return posts.withColumn(
        "words", array_distinct(words(coalesce("post_text", lit(""))))
    )


class LabelClassifier(NamedTuple):
    """Naive Bayes classifier over discriminative words, stored as a table of weights.

    Most words carry no signal about a post's format, and their combined noise outweighs the few
    that do. Feature selection therefore keeps only words that a G-test associates with the label.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, label: str) -> "LabelClassifier":
        """Train a classifier that predicts the ``label`` column from ``words``."""
        examples = examples.select("words", col(label).alias("label_id"))
        count = col("count")
        prior = col("share")
        word_window = Window.partitionBy("word")
        priors = examples.groupBy("label_id").count()
        dof, total = (
            priors.agg(expr).scalar() for expr in (F.count("*") - 1, F.sum(count))
        )
        priors = priors.select(
            "label_id", (count / total).alias("share"), dof.alias("freedom")
        )
        critical_value = col("freedom") + SIGNIFICANT_Z_SCORE * sqrt(2 * col("freedom"))
        word_weights = (
            examples.select("label_id", explode("words").alias("word"))
            .groupBy("word", "label_id")
            .count()
            .transform(attach, priors, ["label_id"])
            .withColumn("expected", F.sum(count).over(word_window) * prior)
            .withColumn(
                "g", 2 * F.sum(count * log(count / col("expected"))).over(word_window)
            )
            .filter(col("g") > critical_value)
            .select(
                "word",
                "label_id",
                log1p(count / (WORD_PRIOR_POSTS * prior)).alias("weight"),
            )
        )
        weights = word_weights.union(
            priors.select(lit(EVERY_POST), "label_id", log(prior))
        )
        # Integer sums are order-independent, so identical texts always get the same label.
        fixed_point_weights = weights.withColumn(
            "weight", (col("weight") * 1e6).cast("bigint")
        )
        return cls(materialize(fixed_point_weights, "word-weights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the classifier to ``path``, which must not already exist."""
        self.weights.write.parquet(path)

    def predict(self, posts: DataFrame, key: str) -> DataFrame:
        """Add ``predicted_label_id``, or null if the model is empty. ``key`` must be unique."""
        is_prior = col("word") == EVERY_POST
        priors = self.weights.filter(is_prior).select(
            "label_id", col("weight").alias("score")
        )
        top_labels = (
            posts.select(key, explode("words").alias("word"))
            .transform(attach, self.weights.filter(~is_prior), ["word"])
            .groupBy(key, "label_id")
            .agg(F.sum("weight").alias("evidence"))
            .transform(attach, priors, ["label_id"])
            .withColumn("score", col("score") + col("evidence"))
            .groupBy(key)
            .agg(F.max(struct("score", "label_id")).alias("choice"))
        )
        # Word weights are non-negative, so among unmatched labels only the highest prior can win.
        best = greatest(
            "choice", priors.agg(F.max(struct("score", "label_id"))).scalar()
        )
        prediction = best["label_id"].alias("predicted_label_id")
        return posts.join(top_labels, key, "left").select(*posts.columns, prediction)


class RatePredictor(NamedTuple):
    """Ridge regression on a post's ``vector``, plus a per-account offset shrunk towards zero.

    Offsets are stored as a table rather than as coefficients, to scale to any number of accounts.
    """

    content: LinearRegressionModel
    offsets: DataFrame

    @staticmethod
    def _with_features(posts: DataFrame) -> DataFrame:
        return posts.withColumn("features", array_to_vector(unit(col("vector"))))

    @classmethod
    def fit(cls, examples: DataFrame) -> "RatePredictor":
        """Train a model that predicts ``engagement_rate`` from ``vector`` and ``account_id``."""
        train_df = cls._with_features(examples)
        ridge = LinearRegression(
            labelCol="engagement_rate", solver="normal", regParam=1e-4
        )
        model = ridge.fit(train_df)
        residual = col("engagement_rate") - col("prediction")
        offset = F.sum(residual) / (F.count("*") + ACCOUNT_PRIOR_POSTS)
        offsets = (
            model.transform(train_df).groupBy("account_id").agg(offset.alias("offset"))
        )
        return cls(model, materialize(offsets, "account-offsets"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatePredictor":
        """Load a predictor written by :meth:`save`."""
        model = LinearRegressionModel.load(f"{path}/content")
        return cls(model, spark.read.parquet(f"{path}/offsets"))

    def save(self, path: str) -> None:
        """Write the predictor to ``path``, which must not already exist."""
        self.content.save(f"{path}/content")
        self.offsets.write.parquet(f"{path}/offsets")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, rounded so that summation order does not affect the result."""
        scored = self.content.transform(self._with_features(posts))
        rate = F.round(greatest(col("prediction") + zeroifnull("offset"), lit(0.0)), 8)
        return attach(scored, self.offsets, ["account_id"], "left").select(
            *posts.columns, rate.alias("predicted_rate")
        )


def cluster_topics(
    points: DataFrame, size: int, topics: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the normalised ``vector`` of each ``post_id``, excluding zero vectors.

    Returns the posts with their ``cluster_id`` and ``centre_distance``, and the clusters with
    their ``centre``; both have ``cluster_size``.
    """
    points = repartition_small_scan(
        points.filter(~is_zero(col("vector"))).select("post_id", "vector")
    )
    points = points.withColumn("vector", unit(col("vector")))
    # MLlib fails if it samples the same initial centroid twice, so deduplicate and weight by count.
    weighted_points = materialize(points.groupBy("vector").count(), "topic-points")
    n_points = weighted_points.count()
    if n_points > 1:
        # MLlib samples per partition, so the partitioning must depend only on the data.
        n_partitions = max(8, math.ceil(n_points / ROWS_PER_PARTITION))
        train_df = weighted_points.repartition(
            n_partitions, "vector"
        ).sortWithinPartitions("vector")
        kmeans = KMeans(k=min(topics, n_points), initMode="random", seed=SEED, tol=1e-3)
        kmeans.setMaxIter(OPENING_STEPS).setWeightCol("count").setPredictionCol(
            "cluster_id"
        )
        model = kmeans.fit(train_df.withColumn("features", array_to_vector("vector")))
        assignments = model.transform(
            points.withColumn("features", array_to_vector("vector"))
        )
    else:
        assignments = points.withColumn("cluster_id", lit(0))
    assignments = assignments.drop("features")
    while True:
        assignments = materialize(assignments, "topic-members")
        clusters = materialize(_compute_centroids(assignments, size), "topic-centres")
        reassigned = assignments.withColumn(
            "nearest", _nearest_centroid(clusters.collect())
        )
        reassigned_fraction = reassigned.agg(
            avg((col("nearest") != col("cluster_id")).cast("double"))
        )
        if (reassigned_fraction.first()[0] or 0) <= MAX_REASSIGNED_FRACTION:
            break
        assignments = reassigned.drop("cluster_id").withColumnRenamed(
            "nearest", "cluster_id"
        )

    clustered = (
        assignments.join(clusters, "cluster_id")
        .withColumn("gap", zip_with("vector", "centre", lambda x, y: x - y))
        .withColumn("centre_distance", sqrt(dot(col("gap"), col("gap"))))
    )
    return (
        clustered.select("post_id", "cluster_id", "centre_distance", "cluster_size"),
        clusters,
    )


def _compute_centroids(assignments: DataFrame, size: int) -> DataFrame:
    return (
        assignments.groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            vector_sum("vector", size).alias("centre"),
        )
        .withColumn(
            "centre", transform("centre", lambda total: total / col("cluster_size"))
        )
    )


def _nearest_centroid(clusters: list[Row]) -> Column:
    """Return the id of the centroid nearest to ``vector``; ties keep the current cluster."""
    ids, centroids = (
        np.array([row[name] for row in clusters]) for name in ("cluster_id", "centre")
    )

    @arrow_udf("int")
    def nearest_centroid_udf(vectors: pa.Array, current_ids: pa.Array) -> pa.Array:
        relative_distances = (centroids**2).sum(axis=1) - 2 * matrix_of(
            vectors
        ) @ centroids.T
        relative_distances -= 1e-9 * (current_ids.to_numpy()[:, None] == ids)
        return pa.array(ids[relative_distances.argmin(axis=1)], pa.int32())

    return nearest_centroid_udf("vector", "cluster_id")
