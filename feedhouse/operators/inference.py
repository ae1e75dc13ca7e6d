"""Batched inference with caller-supplied models in Spark tasks, guarded by a circuit breaker.

A call that fails permanently yields a null answer and a failure struct: ``cause`` is the error
type, ``detail`` is the error message, and ``outage`` indicates that the model was unavailable
rather than that the input was invalid.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from feedhouse import schemas
from feedhouse.functions.json_text import is_json_object
from feedhouse.functions.text import redact_tokens
from feedhouse.models import Completer, Embedder, Prompt
from feedhouse.models.breaker import CircuitBreaker
from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import attach, spread
from feedhouse.operators.ranking import first_rows
from feedhouse.storage.answers import SavedAnswers
from feedhouse.storage.scratch import materialize, materialize_with_metrics

TEMPERATURE = 0.0
TEXTS_PER_CALL = 128
PROMPTS_PER_CALL = 8
HEALTH_CHECK_TEXTS = ("Good morning.", "Our shop opens at nine.", "Thank you all.")

FAILURE = schemas.schema(
    cause=schemas.STRING, detail=schemas.STRING, outage=schemas.BOOLEAN
)
EMBEDDING_RESULT = schemas.schema(answer=schemas.VECTOR, failure=FAILURE)
COMPLETION_RESULT = schemas.schema(answer=schemas.STRING, failure=FAILURE)


class ModelOutage(RuntimeError):
    """Raised when a model is unavailable. Results that depend on it must not be persisted."""


def materialize_or_raise(answered: DataFrame, failure: str, purpose: str) -> DataFrame:
    """Materialize ``answered``, raising :class:`ModelOutage` if any ``failure`` is an outage."""
    error_message = concat_ws(": ", f"{failure}.cause", f"{failure}.detail")
    outage_message = F.min(when(col(f"{failure}.outage"), error_message))
    materialized, metrics = materialize_with_metrics(
        answered, purpose, outage=outage_message
    )
    if metrics["outage"]:
        raise ModelOutage(metrics["outage"])
    return materialized


def with_embeddings(
    posts: DataFrame, embedder: Embedder, saved: SavedAnswers | None = None
) -> DataFrame:
    """Add the ``embedding`` of each post's full text, or an ``embed_failure`` if the call fails.

    Null text is embedded as an empty string. Each distinct text is embedded once and the results
    are materialized, so reading the output does not call the model again. With a ``saved`` cache,
    only cache misses are embedded, and ``embedded_in`` identifies the run that made the call.
    """

    @arrow_udf(EMBEDDING_RESULT)
    def embedding_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        breaker = CircuitBreaker(embedder, HEALTH_CHECK_TEXTS, TEXTS_PER_CALL)
        for texts in batches:
            yield pa.array(
                breaker.ask(texts.to_pylist()), to_arrow_type(EMBEDDING_RESULT)
            )

    inputs = posts.drop("embedding").withColumn("_text", coalesce("post_text", lit("")))
    results = _run_cached_inference(
        inputs, col("_text"), embedding_udf, ["_text"], saved, isnotnull("answer")
    )
    renames = {
        "answer": "embedding",
        "failure": "embed_failure",
        "asked_in": "embedded_in",
    }
    return results.drop("_text").withColumnsRenamed(renames)


def with_replies(
    prompts: DataFrame,
    instruction: str,
    completer: Completer,
    saved: SavedAnswers | None = None,
) -> DataFrame:
    """Add the ``label_reply`` for each ``prompt_body``, or a ``label_failure`` if the call fails.

    With a ``saved`` cache, prompts are deduplicated and sent only if they have no cached JSON
    reply. ``labelled_in`` then identifies the run that made the call.
    """
    health_checks = [
        Prompt(instruction, text, ((1,),) * len(schemas.LABEL_IDS))
        for text in HEALTH_CHECK_TEXTS
    ]

    def complete_batch(batch: Sequence[Prompt]) -> list[str | None]:
        return [
            reply if isinstance(reply, str) else None
            for reply in completer(batch, TEMPERATURE)
        ]

    @arrow_udf(COMPLETION_RESULT)
    def completion_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        breaker = CircuitBreaker(complete_batch, health_checks, PROMPTS_PER_CALL)
        for columns in batches:
            batch_prompts = [
                Prompt(instruction, body, tuple(map(tuple, choices)), previous_reply)
                for body, choices, previous_reply in zip(
                    *(column.to_pylist() for column in columns)
                )
            ]
            yield pa.array(breaker.ask(batch_prompts), to_arrow_type(COMPLETION_RESULT))

    if "label_reply" not in prompts.columns:
        prompts = prompts.withColumn("label_reply", lit(None).cast("string"))
    input_cols = ["prompt_body", "choices", "label_reply"]
    if saved:
        prompts = materialize(prompts, "prompts")
        full_prompt = concat_ws("\n", lit(instruction), "prompt_body")
        results = _run_cached_inference(
            prompts,
            full_prompt,
            completion_udf,
            input_cols,
            saved,
            is_json_object(col("answer")),
        )
    else:
        results = _run_inference(prompts, completion_udf, input_cols)
    renames = {
        "answer": "label_reply",
        "failure": "label_failure",
        "asked_in": "labelled_in",
    }
    return results.drop("label_reply").withColumnsRenamed(renames)


def _run_inference(
    rows: DataFrame, model: Callable, input_cols: list[str]
) -> DataFrame:
    """Apply the ``model`` UDF to ``input_cols``, adding ``answer`` and ``failure`` columns."""
    # The optimiser may re-evaluate a deterministic UDF wherever its result is referenced.
    results = rows.withColumn("outcome", model.asNondeterministic()(*input_cols))
    failure = col("outcome.failure")
    redacted = failure.withField("detail", redact_tokens(failure["detail"]))
    return results.select(*rows.columns, "outcome.answer", redacted.alias("failure"))


def _run_cached_inference(
    rows: DataFrame,
    cache_key: Column,
    model: Callable,
    input_cols: list[str],
    saved: SavedAnswers | None,
    is_cacheable: Column,
) -> DataFrame:
    """Run inference once per distinct ``cache_key`` not in ``saved``, and cache valid answers."""
    keyed = rows.withColumn("question", sha2(cache_key, 256))
    pending = keyed.select("question", *input_cols)
    pending = pending.mapInArrow(_deduplicate_batches, pending.schema)
    # A single shuffle covers deduplication, the cache anti-join and distributing the model calls.
    pending = first_rows(spread(pending, "question"), ["question"], [lit(0)])
    if saved:
        cached = saved.find(
            keyed.select("question").distinct(), model.returnType["answer"].dataType
        )
        cached = materialize(cached, "known-answers")
        pending = pending.join(cached, "question", "left_anti")
    answers = _run_inference(pending, model, input_cols).drop(*input_cols)
    answers = materialize(answers, "answers")
    if saved:
        answers = answers.withColumn("asked_in", lit(saved.run))
        saved.add(answers.filter(is_cacheable))
        answers = union_all([answers, cached])
    return attach(keyed, answers, ["question"], is_written=True).drop("question")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first row per ``question`` in each batch, so hot keys do not skew the shuffle."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["question"].unique(), batch["question"]))
