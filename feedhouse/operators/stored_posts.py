"""Reuse the labels and map coordinates already stored in the warehouse for a post."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    avg,
    col,
    concat,
    explode_outer,
    get,
    inline,
    try_divide,
    when,
)

from feedhouse import schemas
from feedhouse.functions.keys import digest
from feedhouse.functions.numbers import finite_or_null
from feedhouse.operators.graphs import propagate_labels
from feedhouse.operators.labelling import LABEL_NAMES, labels_of_kind, with_label_names
from feedhouse.operators.neighbours import (
    COSINE,
    EUCLIDEAN,
    Metric,
    dequantise_distance,
    nearest,
    to_steps,
)
from feedhouse.operators.partitioning import attach, spread
from feedhouse.operators.ranking import first_rows, with_monotonic_ids
from feedhouse.operators.similarity import (
    GRAPH_NEIGHBOURS,
    with_nearest_neighbours,
    neighbourhoods,
    with_vectors,
)
from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize


def _with_identity(posts: DataFrame) -> DataFrame:
    """Add ``identity``, a hash of the account and exact text that is null if either is null.

    Stored keys may come from older hashing rules, so ``row_hash`` cannot be used as the join key.
    """
    has_identity = col("account_id").isNotNull() & col("post_text").isNotNull()
    return posts.withColumn(
        "identity", when(has_identity, digest("account_id", "post_text"))
    )


def _deduplicate_stored(stored: DataFrame, *columns: str) -> DataFrame:
    rows = _with_identity(stored).select("identity", "row_hash", *columns)
    return first_rows(rows, ["identity"], ["row_hash"])


def reuse_labels(
    posts: DataFrame, stored: DataFrame, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Classify each post as ``new``, ``reuse`` or ``relabel`` based on its stored labels."""
    deduplicated = _deduplicate_stored(stored, "account_id", *schemas.LABEL_IDS)
    stored_labels = with_label_names(deduplicated, accounts, labels).select(
        "identity", "row_hash", *LABEL_NAMES
    )
    has_all_labels = concat(*LABEL_NAMES).isNotNull()
    decision = (
        when(col("row_hash").isNull(), "new")
        .when(has_all_labels, "reuse")
        .otherwise("relabel")
    )
    return attach(_with_identity(posts), stored_labels, ["identity"], "left").select(
        "post_id",
        col("row_hash").alias("stored_hash"),
        decision.alias("decision"),
        *[when(has_all_labels, col(name)).alias(name) for name in LABEL_NAMES],
    )


def propagate_pillars(
    posts: DataFrame, stored: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Propagate stored content pillars over the neighbour graph; round 0 is the stored label."""
    pillars = labels_of_kind(labels, "content_pillar")
    labelled = attach(stored, pillars, ["content_pillar_id"], "left_semi")
    stored_pillars = _deduplicate_stored(labelled, "content_pillar_id")
    seeds = attach(
        _with_identity(with_vectors(posts, size)), stored_pillars, ["identity"]
    )
    neighbour_lists = neighbourhoods(posts, size)
    edges = neighbour_lists.select("post_id", inline("neighbours"))
    propagated = propagate_labels(
        edges, seeds.withColumnRenamed("content_pillar_id", "label")
    )
    return neighbour_lists.join(propagated, "post_id", "left").select(
        "post_id",
        col("label").alias("content_pillar_id"),
        col("wave").alias("labelled_round"),
    )


def anchors(posts: DataFrame, stored: DataFrame, size: int) -> DataFrame:
    """Return the stored posts that have map coordinates and a matching embedding in ``posts``."""
    embedded = _with_identity(with_vectors(posts, size)).select(
        "identity", "post_id", "vector"
    )
    vectors = first_rows(embedded, ["identity"], ["post_id"]).drop("post_id")
    stored_coordinates = (
        _with_identity(stored)
        .withColumns(
            {name: finite_or_null(col(name)) for name in schemas.MAP_COORDINATES}
        )
        .select("identity", "row_hash", "account_id", *schemas.MAP_COORDINATES)
        .dropna()
    )
    return materialize(attach(stored_coordinates, vectors, ["identity"]), "anchors")


def place_on_map(posts: DataFrame, stored: DataFrame, size: int) -> DataFrame:
    """Assign each post not on the stored map the mean coordinates of its nearest anchors."""
    anchor_posts = anchors(posts, stored, size)
    new_posts = _with_identity(with_vectors(posts, size)).join(
        anchor_posts, "identity", "left_anti"
    )
    # Anchors appear in many neighbour lists, so replace each hash with an order-preserving id.
    anchor_ids = with_monotonic_ids(
        anchor_posts.select("row_hash").distinct(), ["row_hash"], "id"
    )
    candidates = anchor_posts.join(anchor_ids, "row_hash")
    nearest_anchor = get("neighbours", 0)
    edges = nearest(
        new_posts.select("post_id", "vector"), candidates, GRAPH_NEIGHBOURS
    ).select(
        "post_id",
        nearest_anchor["neighbour_id"].alias("nearest"),
        to_steps(nearest_anchor["distance"]).alias("steps"),
        explode_outer("neighbours.neighbour_id").alias("id"),
    )
    # Use a shuffle hash join: sorting this many edges for a sort-merge join would spill.
    coordinates = candidates.select("id", *schemas.MAP_COORDINATES).hint("shuffle_hash")
    return (
        spread(edges.join(coordinates, "id", "left"), "post_id")
        .groupBy("post_id", "nearest", "steps")
        .agg(*[avg(name).alias(name) for name in schemas.MAP_COORDINATES])
        .join(anchor_ids.toDF("nearest_hash", "nearest"), "nearest", "left")
        .withColumn("nearest_distance", dequantise_distance(col("steps")))
        .select("post_id", *schemas.MAP_COORDINATES, "nearest_hash", "nearest_distance")
    )


def map_quality(posts: DataFrame, stored: DataFrame, size: int) -> DataFrame:
    """Compute per-anchor recall: the share of embedding neighbours that are also map neighbours."""
    points = anchors(posts, stored, size).withColumnRenamed("row_hash", "post_id")

    def find_neighbour_ids(
        df: DataFrame, metric: Metric, output_column: str
    ) -> DataFrame:
        neighbour_lists = with_nearest_neighbours(
            df, GRAPH_NEIGHBOURS - 1, metric=metric
        )
        return neighbour_lists.select(
            "post_id", "account_id", col("neighbours.neighbour_id").alias(output_column)
        )

    map_points = points.withColumn("vector", array(*schemas.MAP_COORDINATES))
    embedding_neighbours, map_neighbours = run_concurrently(
        posts.sparkSession,
        lambda: find_neighbour_ids(points, COSINE, "by_meaning"),
        lambda: find_neighbour_ids(map_points, EUCLIDEAN, "on_map"),
    )
    return (
        embedding_neighbours.join(map_neighbours, ["post_id", "account_id"])
        .select(
            col("post_id").alias("row_hash"),
            "account_id",
            array_size("by_meaning").alias("neighbours"),
            array_size(array_intersect("by_meaning", "on_map")).alias(
                "shared_neighbours"
            ),
        )
        .withColumn("recall", try_divide("shared_neighbours", "neighbours"))
    )
