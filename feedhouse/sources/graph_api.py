"""Fetch a run's Instagram data in Spark tasks, logging one row per request attempt."""

import json
import math
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from feedhouse import schemas
from feedhouse.channels import ACCOUNT_RUN_KEY, api_log, instagram
from feedhouse.functions.text import REDACTED
from feedhouse.operators.conform import empty_frame, union_all
from feedhouse.operators.ranking import first_rows
from feedhouse.sources.token_bucket import TokenBucket
from feedhouse.storage.files import list_entry_names
from feedhouse.storage.scratch import materialize_with_metrics, new_scratch_path

# The API base URL, and the path and query string of the three requests made for each account.
BASE_URL = "https://graph.facebook.com/v25.0"
ACCOUNT_REQUESTS = {
    "account_series": "insights?metric=follower_count,reach&period=day",
    "account_totals": (
        "insights?metric=accounts_engaged,total_interactions,views"
        "&period=day&metric_type=total_value"
    ),
    "media": (
        "media?fields=id,timestamp,caption,permalink,media_type,media_product_type,"
        "like_count,comments_count"
    ),
}
TIMEOUT_SECONDS = 30
ACCESS_TOKEN_PATTERN = re.compile(r'access_token=[^&"\\\s]*')
ATTEMPTS = schemas.drop_fields(schemas.API_RESPONSES, "response_id")
ATTEMPTS_PER_BATCH = 256
# Key columns identifying a logical request, including all of its pages.
ERRAND = ["run_date", "endpoint", "object_id"]
LOTS = 1 << 40

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status code and body. This is the default transport."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


def read_saved_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the attempt log in ``folder``. ``start_no`` identifies the fetch that wrote each row."""
    schema = schemas.schema(schemas.API_RESPONSES, start_no=schemas.INT)
    if not list_entry_names(spark, folder):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


@dataclass(frozen=True)
class GraphApi:
    """Graph API client with retries, rate limiting and resumable fetches.

    ``transport(url, timeout)`` returns a status code and body, or raises if there is no response.
    At most ``concurrency`` calls are in flight at a time, and ``rate`` limits calls per second
    across all tasks, including retries. Each task handles roughly ``chunk`` requests and saves the
    results on completion, so a task failure repeats at most one chunk.
    """

    transport: Transport = http_get
    base_url: str = BASE_URL
    concurrency: int = 16
    wait: Callable[[float], None] = time.sleep
    rate: float = math.inf
    chunk: int = 200
    clock: Callable[[], float] = time.monotonic

    def fetch_run(
        self,
        accounts: DataFrame,
        run_date: date | None = None,
        folder: str | None = None,
    ) -> DataFrame:
        """Call :meth:`fetch` for all connected accounts on ``run_date`` (default: today in UTC)."""
        run_date_col = lit(run_date or datetime.now(UTC).date())
        connected_df = instagram.get_connected_accounts(accounts).withColumn(
            "run_date", run_date_col
        )
        folder = folder or new_scratch_path(accounts.sparkSession, "api-log")
        return self.fetch(connected_df, folder).drop("start_no")

    def fetch(self, accounts: DataFrame, folder: str) -> DataFrame:
        """Fetch data not in ``folder`` for rows of ``run_date, account_id, object_id, api_token``.

        Each account's time series and media listing are fetched first. Account totals follow if the
        series request succeeded, and post insights if the listing is complete. These requests are
        repartitioned to avoid skew from large accounts. Logged requests are never resent, even if
        they failed, so calling this again resumes an interrupted fetch. Returns the
        :func:`read_saved_attempts` rows for the requested run dates.
        """
        spark = accounts.sparkSession
        run_dates = accounts.agg(collect_set("run_date")).first()[0]

        def read_log() -> DataFrame:
            return read_saved_attempts(spark, folder).filter(
                col("run_date").isin(run_dates)
            )

        def build_requests(df: DataFrame, endpoint: str) -> DataFrame:
            request_cols = {
                "endpoint": lit(endpoint),
                "path": lit(ACCOUNT_REQUESTS[endpoint]),
            }
            return df.withColumns(request_cols)

        start_no = (read_log().agg(F.max("start_no")).first()[0] or 0) + 1
        send = partial(self._send, accounts=accounts, folder=folder, start_no=start_no)
        account_keys_df = accounts.select(*ACCOUNT_RUN_KEY, "object_id")
        send(
            union_all(
                build_requests(account_keys_df, name)
                for name in ("account_series", "media")
            ),
            read_log(),
        )

        series_df = api_log.get_successful_responses(
            instagram.filter_initial_requests(read_log(), "account_series")
        )
        totals_requests_df = build_requests(
            account_keys_df.join(series_df, instagram.OBJECT_RUN_KEY, "left_semi"),
            "account_totals",
        )
        posts_df = instagram.extract_listed_posts(
            instagram.resolve_pagination(read_log(), account_keys_df)
        )
        insight_requests_df = instagram.build_insight_requests(posts_df).select(
            *ACCOUNT_RUN_KEY,
            col("platform_post_id").alias("object_id"),
            lit("post_insights").alias("endpoint"),
            concat(lit("insights?metric="), "metrics").alias("path"),
        )
        send(totals_requests_df.unionByName(insight_requests_df), read_log())
        return read_log()

    def _send(
        self,
        requests_df: DataFrame,
        log_df: DataFrame,
        accounts: DataFrame,
        folder: str,
        start_no: int,
    ) -> None:
        """Send pending requests in waves of one chunk per task. API tokens are never persisted."""
        pending_df = first_rows(
            requests_df.join(log_df, ERRAND, "left_anti"), ERRAND, ["account_id"]
        )
        # Sort by hash bucket so that each wave reads only its own range of each file.
        hash_bucket = pmod(xxhash64(*ERRAND), lit(LOTS))
        sorted_df = pending_df.withColumn("lot", hash_bucket).sortWithinPartitions(
            "lot"
        )
        pending_df, metrics = materialize_with_metrics(
            sorted_df, "requests", count=count("*")
        )
        n_waves = math.ceil(metrics["count"] / (self.chunk * self.concurrency))
        n_tasks = min(self.concurrency, metrics["count"])
        tokens_df = accounts.select(*ACCOUNT_RUN_KEY, "api_token")
        for wave in range(n_waves):
            is_in_wave = col("lot").between(
                LOTS * wave // n_waves, LOTS * (wave + 1) // n_waves - 1
            )
            wave_df = (
                pending_df.filter(is_in_wave)
                .join(tokens_df, ACCOUNT_RUN_KEY)
                .repartition(n_tasks, "lot")
            )
            attempts_df = wave_df.mapInArrow(
                partial(self._run, rate=self.rate / n_tasks), ATTEMPTS
            )
            self._save(attempts_df.withColumn("start_no", lit(start_no)), folder)

    def _save(self, attempts_df: DataFrame, folder: str) -> None:
        """Append attempts to the log, committing per task so completed chunks survive a failure."""
        log_df = attempts_df.withColumn(
            "response_id", xxhash64(*api_log.REQUEST_KEY, "attempt")
        )
        writer = log_df.write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        writer.mode("append").partitionBy("run_date").parquet(folder)

    def _run(
        self, batches: Iterator[pa.RecordBatch], rate: float
    ) -> Iterator[pa.RecordBatch]:
        limiter = TokenBucket(rate, self.clock, self.wait)
        requests = (request for batch in batches for request in batch.to_pylist())
        attempts = (
            attempt
            for request in requests
            for attempt in self._follow(request, limiter)
        )
        for rows in batched(attempts, ATTEMPTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), to_arrow_schema(ATTEMPTS))

    def _follow(self, request: dict, limiter: TokenBucket) -> Iterator[dict]:
        """Send a request with retries, paginating media listings, and yield each attempt."""
        token = request["api_token"]
        endpoint_url = (
            f"{self.base_url}/{quote(request['object_id'], safe='')}/{request['path']}"
        )
        url = f"{endpoint_url}&access_token={quote(token, safe='')}"
        page_url = None
        visited_urls = set()
        while page_url not in visited_urls:
            visited_urls.add(page_url)
            for attempt, backoff_seconds in enumerate(api_log.BACKOFF_SECONDS, start=1):
                if backoff_seconds:
                    self.wait(backoff_seconds)
                limiter.take()
                status, body, payload = self._attempt(url)
                response_fields = {
                    "http_status": status,
                    "body": _redact_token(body, token),
                }
                yield {
                    **request,
                    "page_url": page_url,
                    "attempt": attempt,
                    **response_fields,
                }
                if payload is not None:
                    break
            url = (
                _get_next_page_url(payload) if request["endpoint"] == "media" else None
            )
            page_url = _redact_token(url, token)

    def _attempt(self, url: str) -> tuple[int | None, str | None, dict | None]:
        """Send one request and return its status code, body and, on success, parsed JSON payload.

        Errors are caught so they do not affect other requests. If there is no response, the error
        message is returned as the body.
        """
        status = body = None
        try:
            status, body = self.transport(url, TIMEOUT_SECONDS)
            payload = json.loads(body, parse_constant=int) if status == 200 else None
        except Exception as error:
            payload = None
            if status is None:
                body = f"{type(error).__name__}: {error}"
        return status, body, payload if isinstance(payload, dict) else None


def _get_next_page_url(payload: dict | None) -> str | None:
    match payload:
        case {"paging": {"next": str(url)}} if url.startswith(("https://", "http://")):
            return url
    return None


def _redact_token(text: str | None, token: str) -> str | None:
    if text is None:
        return None
    return ACCESS_TOKEN_PATTERN.sub(f"access_token={REDACTED}", text).replace(
        token, REDACTED
    )
