"""Enrich posts with their three labels and map coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from feedhouse import schemas
from feedhouse.models import Models
from feedhouse.operators import labelling
from feedhouse.operators.descent import APPROXIMATE
from feedhouse.operators.inference import (
    FAILURE,
    materialize_or_raise,
    with_embeddings,
    with_replies,
)
from feedhouse.operators.issues import as_issues, record_issues
from feedhouse.operators.layout import lay_out
from feedhouse.operators.neighbours import EXACT
from feedhouse.operators.similarity import similar_posts
from feedhouse.session import run_concurrently
from feedhouse.storage.answers import ModelOutputCache
from feedhouse.storage.scratch import materialize
from feedhouse.storage.warehouse import Warehouse


def embed(
    posts: DataFrame, models: Models, store: ModelOutputCache | None = None
) -> DataFrame:
    """Add an ``embedding`` to each post, or an ``embed_failure`` if the model rejected it.

    Raises :class:`ModelOutage` if the model is down. Outputs received before then are cached.
    """
    if models.embed is None:
        return posts.withColumn("embed_failure", lit(None).cast(FAILURE))
    cache = store and store.of("embeddings", models.embedder_name)
    embedded = with_embeddings(posts, models.embed, cache)
    return materialize_or_raise(embedded, "embed_failure", "embedded-posts")


def label_posts(
    posts: DataFrame,
    accounts: DataFrame,
    labels: DataFrame,
    models: Models,
    batch_columns: Sequence[str] = (),
    predicate: Column | str = "true",
    store: ModelOutputCache | None = None,
) -> DataFrame:
    """Return label ids, ``label_error`` and ``label_failure`` per ``post_id`` of a known account.

    Only posts matching ``predicate`` are sent to the model. Each prompt lists the account's label
    options and the five most similar of all posts with the same account and ``batch_columns``.
    Replies are materialized before parsing. If they are cached in ``store``, ``labelled_in``
    identifies the run that called the model.
    """
    search = EXACT if models.exact_context else APPROXIMATE
    neighbours = similar_posts(
        posts, models.embedding_size, [*batch_columns, "account_id"], search
    )
    options = labelling.option_lists(accounts, labels)
    prompts = labelling.with_prompts(
        posts, neighbours, options, same_account=True
    ).filter(predicate)
    cache = store and store.of("replies", models.labeller_name)
    metadata_columns = ["label_failure", "labelled_in"] if cache else ["label_failure"]
    replies = with_replies(
        prompts.drop("embedding"), labelling.INSTRUCTION, models.complete, cache
    )
    replies = replies.select("post_id", "account_id", "label_reply", *metadata_columns)
    parsed = labelling.parse_replies(
        materialize(replies, "label-replies"), accounts, labels
    )
    parse_failure = struct("label_error", "label_reply", lit(False)).cast(FAILURE)
    failure = coalesce(
        "label_failure", when(col("label_error") == "invalid_json", parse_failure)
    )
    labelled = parsed.withColumn("label_failure", failure)
    return labelled.select(
        "post_id", *schemas.LABEL_IDS, "label_error", *metadata_columns
    )


def enrich(
    posts: DataFrame,
    accounts: DataFrame,
    labels: DataFrame,
    models: Models,
    batch_columns: Sequence[str] = (),
    predicate: Column | str = "true",
    store: ModelOutputCache | None = None,
) -> DataFrame:
    """Return the posts matching ``predicate`` with labels and map coordinates, one map per batch.

    A post for which the embedder returns no usable vector is placed at the origin. If either model
    is down, :class:`ModelOutage` is raised, as the result would erase stored labels and coordinates.
    """
    posts = embed(posts, models, store)
    labelled, coordinates = run_concurrently(
        posts.sparkSession,
        lambda: label_posts(
            posts, accounts, labels, models, batch_columns, predicate, store
        ),
        lambda: lay_out(posts, models.embedding_size, batch_columns),
    )
    selected = posts.filter(predicate).drop(*schemas.MODEL_OUTPUTS)
    enriched = selected.join(labelled, "post_id", "left").join(
        coordinates, "post_id", "left"
    )
    if models.embed is not None:
        enriched = enriched.fillna(0.0, list(schemas.MAP_COORDINATES))
    return materialize_or_raise(enriched, "label_failure", "enriched-posts")


def run_models(
    posts: DataFrame,
    accounts: DataFrame,
    labels: DataFrame,
    models: Models,
    warehouse: Warehouse,
    run_id: str,
) -> DataFrame:
    """Embed and label delivered posts concurrently, using the warehouse's model output cache.

    Similarity search uses the embeddings supplied with the posts. No posts are loaded, but the
    run's failures are recorded, and a later load with the same model names reuses the outputs.
    """
    store = warehouse.answers(run_id)
    embedded, labelled = run_concurrently(
        warehouse.spark,
        lambda: embed(
            posts.select("post_id", "account_id", "post_text"), models, store
        ),
        lambda: label_posts(posts, accounts, labels, models, store=store),
    )
    outputs = embedded.join(labelled, "post_id", "left").withColumn("run", lit(run_id))
    outputs = materialize(outputs.drop("post_text"), "answered-posts")
    record_issues(warehouse, accounts, model_issues(outputs, "run", "post_id"))
    return outputs


def embedding_issues(embedded: DataFrame, *detail_columns: str) -> DataFrame:
    """Return one issue per failed embedding, with its cause; ``detail_columns`` identify the post."""
    failed = _with_cause(embedded.dropna(subset="embed_failure"), col("embed_failure"))
    return as_issues(
        failed, "embed", "embed_failed", *detail_columns, "cause", "detail"
    )


def label_issues(labelled: DataFrame, *detail_columns: str) -> DataFrame:
    """Return one issue per post whose labelling failed, with its cause if a model was called."""
    failed = labelled.dropna(subset="label_error")
    if "label_failure" in failed.columns:
        failed = _with_cause(failed, col("label_failure"))
        detail_columns = (*detail_columns, "cause", "detail")
    return as_issues(failed, "label", col("label_error"), *detail_columns)


def model_issues(enriched: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the union of :func:`embedding_issues` and :func:`label_issues`."""
    return embedding_issues(enriched, *detail_columns).unionByName(
        label_issues(enriched, *detail_columns)
    )


def _with_cause(posts: DataFrame, failure: Column) -> DataFrame:
    return posts.withColumns({"cause": failure["cause"], "detail": failure["detail"]})
