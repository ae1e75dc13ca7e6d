"""Cosine similarity search over post embeddings.

Posts have a unique ``post_id`` and an ``embedding``; those whose embedding is not ``size`` finite
numbers are excluded. A zero vector has a cosine similarity of 0 to every vector.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zip_with,
)

from feedhouse.functions.keys import fingerprint
from feedhouse.functions.numbers import finite_or_null
from feedhouse.functions.vectors import dot, is_valid_vector, unit, vector_sum
from feedhouse.operators.descent import DescentConfig, nearest_by_descent
from feedhouse.operators.graphs import connected_components
from feedhouse.operators.neighbours import EXACT, SearchConfig, nearest
from feedhouse.operators.partitioning import attach, repartition_small_scan
from feedhouse.operators.tiles import DECIMALS, PRECISION
from feedhouse.storage.scratch import materialize

SIMILAR_POSTS = 5
# Neighbourhood size in the map's k-NN graph, including the post itself.
GRAPH_NEIGHBOURS = 15


def with_vectors(posts: DataFrame, size: int) -> DataFrame:
    """Filter to posts with a valid embedding and rename that column to ``vector``."""
    valid_posts = posts.filter(is_valid_vector(col("embedding"), size))
    return valid_posts.withColumnRenamed("embedding", "vector")


def _text() -> Column:
    return coalesce("post_text", lit(""))


def _explode_ranked_neighbours(
    neighbour_lists: DataFrame, neighbours: Column, *keep_cols: str
) -> DataFrame:
    exploded = neighbour_lists.select(
        *keep_cols, posexplode(neighbours).alias("index", "hit")
    )
    rank = (col("index") + 1).alias("neighbour_rank")
    return exploded.select(*keep_cols, rank, "hit.neighbour_id", "hit.distance")


def _knn_self_join(
    points: DataFrame,
    k: int,
    search: SearchConfig | DescentConfig = EXACT,
    distinct: bool = False,
    **options,
) -> DataFrame:
    """Add each point's k nearest neighbours among ``points``, which must be unique by ``post_id``."""
    points = points.withColumnRenamed("post_id", "id")
    if isinstance(search, DescentConfig):
        neighbour_lists = nearest_by_descent(
            points, k, search=search, distinct=distinct, **options
        )
    else:
        neighbour_lists = nearest(points, points, k, search=search, **options)
    return neighbour_lists.withColumnRenamed("id", "post_id")


def similar_posts(
    posts: DataFrame,
    size: int,
    within: Sequence[str] = ("account_id",),
    search: SearchConfig | DescentConfig = EXACT,
    k: int = SIMILAR_POSTS,
) -> DataFrame:
    """Rank each post's k most similar posts within its group, excluding those with the same text."""
    points = with_vectors(posts.dropna(subset=list(within)), size)
    neighbour_lists = _knn_self_join(
        points, k, search, within=within, differing_in=_text()
    )
    ranked = _explode_ranked_neighbours(
        neighbour_lists, col("neighbours"), "post_id", *within
    )
    similarity = F.round(1 - col("distance"), DECIMALS)
    return ranked.withColumn("similarity", similarity).drop("distance")


def with_nearest_neighbours(points: DataFrame, k: int, **options) -> DataFrame:
    """Add each point's k nearest ``neighbours``, excluding itself; ``post_id`` must be unique."""
    neighbour_lists = _knn_self_join(points, k + 1, **options)
    non_self_hits = F.filter(
        "neighbours", lambda hit: hit["neighbour_id"] != col("post_id")
    )
    return neighbour_lists.withColumn("neighbours", F.slice(non_self_hits, 1, k))


def neighbourhoods(
    posts: DataFrame, size: int, search: SearchConfig | DescentConfig = EXACT
) -> DataFrame:
    """Return each post with its nearest ``neighbours`` across all accounts, excluding itself."""
    points = with_vectors(posts, size).select("post_id", "vector")
    return with_nearest_neighbours(points, GRAPH_NEIGHBOURS - 1, search=search)


def neighbour_graph(neighbour_lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`neighbourhoods` into ranked edges; rank 1 is the post itself."""
    self_edge = struct(lit(0.0).alias("distance"), col("post_id").alias("neighbour_id"))
    return _explode_ranked_neighbours(
        neighbour_lists, array_prepend("neighbours", self_edge), "post_id"
    )


def search_recall(neighbour_lists: DataFrame, is_sampled: Column) -> DataFrame:
    """Measure the recall of :func:`neighbourhoods` output for the posts matching ``is_sampled``.

    An exact search over all posts provides the ground truth. A returned neighbour counts as a hit
    if it is no further away than the last true neighbour, so tied neighbours are interchangeable.
    """
    candidates = neighbour_lists.select(col("post_id").alias("id"), "vector")
    queries = (
        neighbour_lists.filter(is_sampled)
        .drop("cell")
        .withColumnRenamed("neighbours", "listed")
    )
    non_self_hits = F.filter(
        "neighbours", lambda hit: hit["neighbour_id"] != col("post_id")
    )
    true_neighbours = F.slice(non_self_hits, 1, GRAPH_NEIGHBOURS - 1)
    max_distance = F.round(array_max(true_neighbours["distance"]) + PRECISION, DECIMALS)
    hit_count = F.size(F.filter("listed", lambda hit: hit["distance"] <= col("reach")))
    return (
        nearest(queries, candidates, GRAPH_NEIGHBOURS)
        .withColumn("reach", max_distance)
        .select(
            "post_id",
            F.size(true_neighbours).alias("neighbour_count"),
            hit_count.alias("hit_count"),
        )
        .withColumn("recall", try_divide("hit_count", "neighbour_count"))
    )


def similarity_profile(posts: DataFrame, size: int) -> DataFrame:
    """Compute each post's mean cosine distance to its account's posts with a different text.

    The mean of a unit vector's dot products equals its dot product with the mean of the other
    vectors, so two vector sums, per account and per text, avoid a pairwise self-join.
    """
    points = with_vectors(
        repartition_small_scan(posts).dropna(subset="account_id"), size
    ).select(
        "post_id",
        "account_id",
        fingerprint("account_id", _text()).alias("text"),
        unit(col("vector")).alias("vector"),
    )
    points = materialize(points, "unit-vectors")
    total = vector_sum("vector", size)
    joined = points
    for key in ("account_id", "text"):
        sums = points.groupBy(key).agg(
            count("*").alias(f"{key}_posts"), total.alias(f"{key}_sum")
        )
        joined = attach(joined, sums, [key])

    candidate_count = col("account_id_posts") - col("text_posts")
    candidate_sum = zip_with(
        "account_id_sum",
        "text_sum",
        lambda account_sum, text_sum: account_sum - text_sum,
    )
    distance = 1 - dot(col("vector"), candidate_sum) / candidate_count
    clamped = greatest(lit(0.0), least(lit(2.0), distance))
    return joined.select(
        "post_id",
        "account_id",
        candidate_count.alias("candidate_count"),
        when(candidate_count > 0, clamped).alias("mean_distance"),
    )


def theme_groups(
    posts: DataFrame, size: int, search: SearchConfig | DescentConfig = EXACT
) -> DataFrame:
    """Group posts by connected component of the mutual k-NN graph from :func:`similar_posts`."""
    endpoint_cols = ["post_id", "neighbour_id"]
    mutual_edges = (
        similar_posts(posts, size, search=search)
        .groupBy(
            "account_id",
            least(*endpoint_cols).alias("left"),
            greatest(*endpoint_cols).alias("right"),
        )
        .count()
        .filter(col("count") == 2)
    )
    components = connected_components(mutual_edges, "account_id").withColumnRenamed(
        "node", "post_id"
    )
    members = (
        with_vectors(posts.dropna(subset="account_id"), size)
        .join(components, "post_id", "left")
        .withColumn("component", coalesce("component", "post_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("post_id").alias("group_id"),
        count("*").alias("group_size"),
        avg(finite_or_null(col("engagement_rate"))).alias("group_rate"),
    )
    return attach(members, groups, ["component"]).select(
        "post_id", "account_id", "group_id", "group_size", "group_rate"
    )
