"""Post similarity search within an account, and the k-NN graph across all accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse.operators import similarity
from feedhouse.operators.descent import APPROXIMATE
from feedhouse.queries import EMBEDDING_SIZE
from feedhouse.sources.dataset import Dataset


def similar_posts_topk(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return each post's five most similar posts in the same account, excluding identical text."""
    return similarity.similar_posts(Dataset(spark, data_dir)["post_feed"], size)


def similar_posts_approx(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Approximate :func:`similar_posts_topk` for very large accounts, at slightly lower recall."""
    return similarity.similar_posts(
        Dataset(spark, data_dir)["post_feed"], size, search=APPROXIMATE
    )


def post_similarity_profile(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute each post's mean distance to its account's other posts, to detect off-topic posts."""
    return similarity.similarity_profile(Dataset(spark, data_dir)["post_feed"], size)


def similar_post_groups(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Find connected components of mutually similar posts per account, with size and mean rate."""
    return similarity.theme_groups(Dataset(spark, data_dir)["post_feed"], size)


def knn_graph(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return each post's exact 15 nearest neighbours across all accounts, starting with itself."""
    posts = Dataset(spark, data_dir)["post_feed"]
    return similarity.neighbour_graph(similarity.neighbourhoods(posts, size))


def knn_graph_approx(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Approximate :func:`knn_graph` without an all-pairs comparison, at slightly lower recall."""
    posts = Dataset(spark, data_dir)["post_feed"]
    return similarity.neighbour_graph(
        similarity.neighbourhoods(posts, size, APPROXIMATE)
    )


def knn_graph_recall(
    spark: SparkSession,
    data_dir: str,
    size: int = EMBEDDING_SIZE,
    sample_interval: int = 100,
) -> DataFrame:
    """Measure :func:`knn_graph_approx` recall against exact search on a sample (1% by default)."""
    neighbours = similarity.neighbourhoods(
        Dataset(spark, data_dir)["post_feed"], size, APPROXIMATE
    )
    return similarity.search_recall(neighbours, col("post_id") % sample_interval == 0)
