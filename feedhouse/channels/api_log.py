"""Resolve the final outcome of each request from the API log, which has one row per attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    element_at,
    get,
    lit,
    min_by,
    struct,
    when,
)

from feedhouse.functions.json_text import is_json_object
from feedhouse.functions.text import redact_tokens
from feedhouse.operators.issues import as_issues

REQUEST_KEY = ["run_date", "endpoint", "object_id", "page_url"]

# Seconds to wait before the first, second and third attempt.
BACKOFF_SECONDS = (0, 2, 4)
MAX_ATTEMPTS = len(BACKOFF_SECONDS)


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Keep attempts 1 to ``MAX_ATTEMPTS``; flag a 200 with a valid JSON object as ``succeeded``."""
    succeeded = col("http_status").eqNullSafe(200) & is_json_object(col("body"))
    valid_attempts = responses.filter(col("attempt").between(1, MAX_ATTEMPTS))
    return valid_attempts.withColumn("succeeded", succeeded)


def select_final_attempts(attempts: DataFrame) -> DataFrame:
    """Return each request's first successful attempt, or its last attempt if none succeeded.

    Expects the output of :func:`classify_attempts`. Attempts logged more than once are deduplicated
    by keeping the lowest ``response_id``.
    """
    outcome = struct(*[name for name in attempts.columns if name not in REQUEST_KEY])

    def get_first_outcome(attempt_no: int) -> Column:
        return min_by("outcome", when(col("attempt") == attempt_no, col("response_id")))

    outcomes = array_compact(array(*map(get_first_outcome, range(1, MAX_ATTEMPTS + 1))))
    first_success = get(F.filter("tries", lambda attempt: attempt["succeeded"]), 0)
    return (
        attempts.withColumn("outcome", outcome)
        .groupBy(*REQUEST_KEY)
        .agg(outcomes.alias("tries"))
        .withColumn("deciding", coalesce(first_success, element_at("tries", -1)))
        .select(*REQUEST_KEY, "deciding.*")
    )


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the first successful attempt of each request, omitting failed requests."""
    return select_final_attempts(classify_attempts(responses)).filter("succeeded")


def build_request_log(responses: DataFrame) -> DataFrame:
    """Return one row per request with its outcome and total backoff, redacting access tokens."""
    total_backoff = [
        sum(BACKOFF_SECONDS[:attempt_no]) for attempt_no in range(1, MAX_ATTEMPTS + 1)
    ]
    return select_final_attempts(classify_attempts(responses)).select(
        "response_id",
        "run_date",
        "endpoint",
        "object_id",
        redact_tokens(col("page_url")).alias("page_url"),
        col("attempt").alias("attempts"),
        "http_status",
        "succeeded",
        element_at(lit(total_backoff), col("attempt")).alias("backoff_seconds"),
        when(~col("succeeded"), redact_tokens(col("body"))).alias("error_body"),
    )


def get_request_issues(request_log: DataFrame) -> DataFrame:
    """Return one issue, with its cause, per failed request in :func:`build_request_log` output."""
    status = col("http_status")
    cause = (
        when(status.isNull(), "timeout")
        .when(status == 200, "invalid_json")
        .otherwise(concat(lit("http_"), status))
    )
    failed = request_log.filter(~col("succeeded")).withColumnRenamed(
        "error_body", "detail"
    )
    detail_cols = ("response_id", "endpoint", "object_id", "cause", "detail")
    return as_issues(
        failed.withColumn("cause", cause), "fetch", "request_failed", *detail_cols
    )
