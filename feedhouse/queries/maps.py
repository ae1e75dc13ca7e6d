"""Build and maintain the 2-D map of post embeddings, and cluster posts into topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from feedhouse.operators import layout, stored_posts
from feedhouse.operators.learning import cluster_topics
from feedhouse.operators.partitioning import repartition_small_scan
from feedhouse.operators.projection import principal_axes
from feedhouse.operators.ranking import top_rows
from feedhouse.operators.similarity import neighbourhoods, with_vectors
from feedhouse.operators.terms import TermModel, TermRules
from feedhouse.queries import EMBEDDING_SIZE
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.warehouse import Warehouse

TOPICS = 20
TOPIC_TERMS = 10


def fuzzy_graph(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return the exact k-NN graph as undirected edges weighted by fuzzy membership strength."""
    return layout.fuzzy_graph(
        neighbourhoods(Dataset(spark, data_dir)["post_feed"], size)
    )


def layout_principal_axes(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute a fast layout by projecting embeddings onto their first two principal components."""
    vectors = with_vectors(
        repartition_small_scan(Dataset(spark, data_dir)["post_feed"]), size
    )
    return principal_axes(vectors).select("post_id", "axis_1", "axis_2")


def layout_2d(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute a UMAP-style layout of all posts that places similar embeddings close together."""
    return layout.lay_out(Dataset(spark, data_dir)["post_feed"], size)


def stored_map_quality(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return the fraction of each stored post's nearest neighbours preserved by the stored map."""
    data = Dataset(spark, data_dir)
    return stored_posts.map_quality(data["post_feed"], data["stored_posts"], size)


def place_new_posts(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Project new posts onto the stored map without changing existing coordinates."""
    data = Dataset(spark, data_dir)
    return stored_posts.place_on_map(data["post_feed"], data["stored_posts"], size)


def topic_clusters(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Cluster all posts into 20 topics by embedding and write the cluster centroids."""
    vectors = with_vectors(Dataset(spark, data_dir)["post_feed"], size)
    assignments, centroids = cluster_topics(vectors, size, TOPICS)
    Warehouse(spark, location).table(
        "topic_centres", centroids.schema, "cluster_id"
    ).replace(centroids)
    return assignments


def get_topic_terms(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return each topic's top 10 terms by engagement score, to label its region of the map."""
    data = Dataset(spark, data_dir)
    assignments, _ = cluster_topics(with_vectors(data["post_feed"], size), size, TOPICS)
    group_cols = ["cluster_id", "cluster_size"]
    posts = data["post_feed"].join(assignments, "post_id")
    scores = TermModel(posts, group_cols, TermRules(data.stop_words())).scores
    top_terms = top_rows(
        scores, group_cols, [desc("engagement_score"), "term"], TOPIC_TERMS, "term_rank"
    )
    return top_terms.select(
        *group_cols, "term_rank", "term", "engagement_score", "post_count"
    )
