"""Record pipeline issues and quarantine rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    inline,
    lit,
    md5,
    struct,
    to_json,
)

from feedhouse import schemas
from feedhouse.functions.text import redact_tokens
from feedhouse.operators.conform import (
    conform_to_schema,
    for_each_run,
    literal_rows,
    union_all,
)
from feedhouse.operators.upsert import insert_missing
from feedhouse.storage.warehouse import Warehouse

# Issue codes included in every run report, even with a count of 0, mapped to their stages.
ROUTINE_CODES = {
    "unrouted_file": "route",
    "unknown_account": "route",
    "bad_date": "extract",
    "metrics_failed": "fetch",
    "listing_failed": "fetch",
    "insights_failed": "fetch",
    "corrupt_export": "check",
    "missing_feed": "check",
}
# Credentials and embeddings are never stored, not even with a rejected row.
QUARANTINE_EXCLUDED_COLUMNS = ("api_user_id", "api_token", "embedding", "copies")
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def as_issues(
    df: DataFrame, stage: str, code: Column | str, *detail_cols: str
) -> DataFrame:
    """Convert each row to an issue, serializing ``detail_cols`` as JSON with tokens redacted.

    Run, brand, channel and account are taken from ``df`` when present. Together with the details
    they identify the issue.
    """
    dtypes = dict(df.dtypes)
    detail_fields = [
        redact_tokens(col(name)).alias(name) if dtypes[name] == "string" else col(name)
        for name in detail_cols
    ]
    detail = to_json(struct(*detail_fields))
    issues = df.withColumns({"stage": lit(stage), "code": lit(code), "detail": detail})
    return conform_to_schema(issues, schemas.ISSUE)


def record_issues(
    warehouse: Warehouse, accounts: DataFrame, *issues: DataFrame
) -> None:
    """Insert issues idempotently, filling in a missing brand or channel from ``accounts``."""
    account_lookup = accounts.select(
        "account_id",
        col("brand_id").alias("owner"),
        col("channel").alias("owner_channel"),
    )
    enriched_issues = (
        union_all(issues)
        .join(account_lookup, "account_id", "left")
        .withColumn("brand_id", coalesce("brand_id", "owner"))
        .withColumn("channel", coalesce("channel", "owner_channel"))
        .withColumn("issue_id", md5(to_json(struct(*schemas.ISSUE.names))))
    )
    insert_missing(warehouse.issues, enriched_issues)


def count_issues(issues: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the issues in ``runs`` by run, stage and code, zero-filling the routine codes."""
    code_schema = schemas.schema(code=schemas.STRING, stage=schemas.STRING)
    routine_codes = literal_rows(
        issues.sparkSession, code_schema, ROUTINE_CODES.items()
    )
    run_issues = issues.join(runs, "run_date", "left_semi").withColumn(
        "found", lit(True)
    )
    return (
        union_all([for_each_run(routine_codes, runs), run_issues])
        .groupBy("run_date", "stage", "code")
        .agg(count("found").alias("issue_count"))
    )


def failure_causes(issues: DataFrame) -> DataFrame:
    """Extract the stage, response or post id, ``cause`` and ``detail`` of each failed call."""
    detail_schema = "response_id bigint, post_id bigint, cause string, detail string"
    parsed = issues.select("stage", inline(array(from_json("detail", detail_schema))))
    subject_id = coalesce("response_id", "post_id").alias("subject_id")
    return parsed.dropna(subset="cause").select("stage", subject_id, "cause", "detail")


def as_quarantine_records(
    df: DataFrame, source: str, reason: Column | str
) -> DataFrame:
    """Convert rows to quarantine records. An optional ``copies`` column counts identical rows."""
    record_cols = [
        name for name in df.columns if name not in QUARANTINE_EXCLUDED_COLUMNS
    ]
    copies = col("copies") if "copies" in df.columns else lit(1)
    return df.select(
        lit(source).alias("source"),
        lit(reason).alias("reason"),
        to_json(struct(*record_cols), JSON_OPTIONS).alias("record"),
        copies.cast("bigint").alias("copies"),
    )


def quarantine(warehouse: Warehouse, *records: DataFrame) -> None:
    """Deduplicate :func:`as_quarantine_records` output and insert the records not yet stored."""
    deduplicated = (
        union_all(records)
        .groupBy("source", "reason", "record")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("record_id", md5(concat_ws("|", "source", "reason", "record")))
    )
    table = warehouse.quarantine
    table.change(deduplicated.join(table.read(), table.key, "left_anti"))
