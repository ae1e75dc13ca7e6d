"""Embed and label posts using model inference, recorded responses or existing labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedhouse import schemas
from feedhouse.models import Completer, Embedder, Models, offline
from feedhouse.operators import labelling, stored_posts
from feedhouse.operators.inference import with_embeddings
from feedhouse.operators.issues import record_issues
from feedhouse.operators.partitioning import repartition_small_scan
from feedhouse.operators.similarity import similar_posts
from feedhouse.plans import enrichment, training
from feedhouse.queries import EMBEDDING_SIZE
from feedhouse.session import run_concurrently
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.scratch import materialize
from feedhouse.storage.warehouse import Warehouse

LABELLED_COLUMNS = ["post_id", *schemas.LABEL_IDS, "label_error"]


def _recorded_labels(data: Dataset) -> DataFrame:
    responses = repartition_small_scan(
        data["post_feed"].select("post_id", "account_id", "label_reply")
    )
    parsed = labelling.parse_replies(
        responses, data["social_accounts"], data["label_options"]
    )
    return materialize(parsed.drop("label_reply"), "labels")


def _report_failures(data: Dataset, location: str | None, labelled: DataFrame) -> None:
    issues = enrichment.label_issues(labelled, "post_id")
    record_issues(Warehouse(data.spark, location), data["social_accounts"], issues)


def embed_posts(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = offline.count_tokens,
    location: str | None = None,
) -> DataFrame:
    """Embed each post's full text with ``embedder``. Failures yield null and record an issue."""
    data = Dataset(spark, data_dir)
    embedded = with_embeddings(data["post_feed"], embedder)
    issues = enrichment.embedding_issues(embedded, "post_id")
    record_issues(Warehouse(spark, location), data["social_accounts"], issues)
    return embedded.select("post_id", "embedding")


def render_label_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each account's allowed formats, content and strategy pillars as prompt text."""
    data = Dataset(spark, data_dir)
    return labelling.option_lists(data["social_accounts"], data["label_options"]).drop(
        "choices"
    )


def neighbour_context(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Build each post's prompt context from its nearest neighbours."""
    posts = Dataset(spark, data_dir)["post_feed"]
    posts_with_context = labelling.with_context(posts, similar_posts(posts, size))
    return posts_with_context.select("post_id", "neighbour_count", "context")


def build_prompts(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Build the labelling prompt for every post from a registered account."""
    data = Dataset(spark, data_dir)
    posts = data["post_feed"]
    options = labelling.option_lists(data["social_accounts"], data["label_options"])
    prompts = labelling.with_prompts(posts, similar_posts(posts, size), options)
    instruction = lit(labelling.INSTRUCTION).alias("instruction")
    return prompts.select("post_id", instruction, "prompt_body")


def classify_posts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    completer: Completer = offline.pick_by_hash,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Label posts with ``completer``. Failures are isolated per post and recorded as issues."""
    data = Dataset(spark, data_dir)
    posts = data["post_feed"]
    models = Models(completer, size)
    labelled = enrichment.label_posts(
        posts, data["social_accounts"], data["label_options"], models
    )
    labelled = materialize(labelled, "labels")
    _report_failures(data, location, labelled.join(posts, "post_id"))
    return labelled.select(*LABELLED_COLUMNS)


def parse_label_replies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse valid label ids from each post's recorded response; record failures as issues."""
    data = Dataset(spark, data_dir)
    labelled = _recorded_labels(data)
    _report_failures(data, location, labelled)
    return labelled.select(*LABELLED_COLUMNS)


def fill_failed_labels(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Impute the labels that the model failed to assign, using a nearest-neighbour vote."""
    data = Dataset(spark, data_dir)
    labelled, neighbours = run_concurrently(
        spark,
        lambda: _recorded_labels(data),
        lambda: similar_posts(data["post_feed"], size),
    )
    return labelling.fill_by_vote(labelled, neighbours)


def reuse_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify incoming posts that have valid labels in the warehouse and can skip inference."""
    data = Dataset(spark, data_dir)
    tables = ("post_feed", "stored_posts", "social_accounts", "label_options")
    return stored_posts.reuse_labels(*[data[name] for name in tables])


def propagate_stored_labels(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Propagate content pillar labels from stored posts to all posts without calling a model."""
    data = Dataset(spark, data_dir)
    tables = ("post_feed", "stored_posts", "label_options")
    return stored_posts.propagate_pillars(*[data[name] for name in tables], size)


def learn_post_labels(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train and save text classifiers for formats and content pillars; return their predictions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    return training.train_label_classifiers(
        warehouse, data["stored_posts"], data["label_options"]
    )
