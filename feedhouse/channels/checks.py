"""Data quality checks on a run's feeds before they are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from feedhouse.channels import ACCOUNT_RUN_KEY
from feedhouse.operators.conform import for_each_run, union_all
from feedhouse.operators.partitioning import attach

# LinkedIn sometimes exports zeros instead of real values. A feed above this share is corrupt.
MAX_ZERO_SHARE = 0.6
BRAND_RUN_KEY = ["run_date", "brand_id"]


def flag_corrupt_exports(
    metrics: DataFrame, posts: DataFrame, max_zero_share: float = MAX_ZERO_SHARE
) -> DataFrame:
    """Flag feeds with too many zero-impression rows as ``corrupt``, per run and account.

    If either of an account's feeds is corrupt, both are marked ``discarded``.
    """
    rows = union_all(
        df.select(*ACCOUNT_RUN_KEY, lit(feed).alias("feed"), "impressions")
        for feed, df in {"metrics": metrics, "posts": posts}.items()
    )
    zero_count = count_if(col("impressions") == 0)
    return (
        rows.groupBy(*ACCOUNT_RUN_KEY, "feed")
        .agg(count("*").alias("row_count"), zero_count.alias("zero_rows"))
        .withColumn("corrupt", col("zero_rows") / col("row_count") > max_zero_share)
        .withColumn(
            "discarded", bool_or("corrupt").over(Window.partitionBy(*ACCOUNT_RUN_KEY))
        )
    )


def linkedin_status(
    export_checks: DataFrame, brands: DataFrame, accounts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Report which LinkedIn feeds were received in a usable state for each run and brand."""
    has_metrics = col("has_metrics")
    has_posts = col("has_posts")
    status = (
        when(col("discarded"), "corrupt")
        .when(has_metrics & has_posts, "complete")
        .when(has_metrics, "no_posts")
        .when(has_posts, "no_metrics")
        .otherwise("no_data")
    )
    received = (
        export_checks.join(accounts, "account_id")
        .groupBy(*BRAND_RUN_KEY)
        .agg(
            bool_or("discarded").alias("discarded"),
            bool_or(col("feed") == "metrics").alias("has_metrics"),
            bool_or(col("feed") == "posts").alias("has_posts"),
        )
    )
    expected = for_each_run(brands.select("brand_id"), runs)
    return expected.join(received, BRAND_RUN_KEY, "left").select(
        *BRAND_RUN_KEY, status.alias("linkedin_status")
    )


def check_completeness(
    status: DataFrame, metrics: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Extend :func:`linkedin_status` with valid row counts per brand and has-data flags per run."""
    rows = union_all(
        df.select(*ACCOUNT_RUN_KEY, lit(1).alias(name))
        for name, df in {"metric_rows": metrics, "post_rows": posts}.items()
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("metric_rows", "post_rows")
    ]
    per_account = rows.groupBy(*ACCOUNT_RUN_KEY).agg(*totals)
    per_brand = (
        per_account.join(accounts, "account_id").groupBy(*BRAND_RUN_KEY).agg(*totals)
    )
    per_run = per_brand.groupBy("run_date").agg(
        bool_or(col("metric_rows") > 0).alias("run_has_metrics"),
        bool_or(col("post_rows") > 0).alias("run_has_posts"),
    )
    report = attach(
        status.join(per_brand, BRAND_RUN_KEY, "left"), per_run, ["run_date"], "left"
    )
    return report.fillna(0).fillna(False)
