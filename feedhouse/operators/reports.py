"""Reports on the warehouse's metrics and posts.

Window functions run after rows are reduced to an account's distinct days, a day's runs or a
brand's labels, so window partition sizes are bounded by the date range and the number of labels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    lag,
    last,
    lead,
    percentile_approx,
    row_number,
    try_sum,
    when,
    zeroifnull,
)

from feedhouse.functions.dates import month_start
from feedhouse.functions.numbers import engagement_rate, finite_or_null
from feedhouse.operators.labelling import unpivot_labels
from feedhouse.operators.partitioning import attach
from feedhouse.operators.ranking import first_rows

HEADLINE_MEASURES = ("impressions", "engagements", "followers_gained")
QUANTILES = {"rate_p50": 0.5, "rate_p90": 0.9, "rate_p99": 0.99}


def _latest_daily_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest row per account and calendar day, as legacy keys may have left duplicates."""
    dated = metrics.dropna(subset="metric_date")
    dated = dated.withColumn("metric_day", col("metric_date").cast("date"))
    order_by = [desc_nulls_last("updated_at"), "row_hash"]
    return first_rows(dated, ["account_id", "metric_day"], order_by)


def _comparable_total(measure: str) -> Column:
    """Sum ``measure`` over the rows where both impressions and engagements are non-null."""
    has_both_measures = col("impressions").isNotNull() & col("engagements").isNotNull()
    return try_sum(when(has_both_measures, col(measure)))


def monthly_rollup(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate monthly brand totals per channel and for ``ALL``, recomputing rates from sums."""
    group_cols = ["brand_id", "month_start"]
    rate = engagement_rate(
        _comparable_total("engagements"), _comparable_total("impressions")
    )
    return (
        _latest_daily_metrics(metrics)
        .join(accounts, "account_id")
        .withColumn("month_start", month_start(col("metric_day")))
        .groupingSets([[*group_cols, "channel"], group_cols], *group_cols, "channel")
        .agg(
            count("*").alias("account_days"),
            *[try_sum(name).alias(name) for name in HEADLINE_MEASURES],
            rate.alias("engagement_rate"),
        )
        .fillna({"channel": "ALL"})
    )


def restatements(metrics: DataFrame) -> DataFrame:
    """Return the rows whose headline measures differ from the previous report for the same day."""
    report_window = Window.partitionBy("account_id", "metric_date").orderBy(
        "updated_at"
    )
    lag_cols = ("updated_at", *HEADLINE_MEASURES)
    previous_measures = array(*[f"previous_{name}" for name in HEADLINE_MEASURES])
    return (
        metrics.withColumns(
            {f"previous_{name}": lag(name).over(report_window) for name in lag_cols}
        )
        .filter(
            col("previous_updated_at").isNotNull()
            & (array(*HEADLINE_MEASURES) != previous_measures)
        )
        .select(
            "account_id",
            "metric_date",
            *[column for name in lag_cols for column in (name, f"previous_{name}")],
            datediff("updated_at", "metric_date").alias("days_late"),
        )
    )


def missing_days(metrics: DataFrame) -> DataFrame:
    """Find the gaps in metrics between each account's first date and the table's latest date."""
    days = metrics.select(
        "account_id", col("metric_date").cast("date").alias("day")
    ).dropna()
    next_day = lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    return (
        days.distinct()
        .withColumn("last_day", days.agg(F.max("day")).scalar())
        .withColumn("gap_end", coalesce(date_sub(next_day, 1), "last_day"))
        .filter(col("gap_end") > col("day"))
        .select(
            "account_id",
            date_add("day", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "day").alias("missing_days"),
            (col("gap_end") == col("last_day")).alias("still_open"),
        )
    )


def follower_totals(metrics: DataFrame) -> DataFrame:
    """Return daily follower totals, filling nulls with the last stored total plus net changes."""
    running_window = Window.partitionBy("account_id").orderBy("metric_day")
    stored_total = col("followers_total")
    running_change = col("running_change")
    # Cast to a wide decimal so that one extreme value cannot overflow the account's running sum.
    net_change = zeroifnull("followers_gained").cast("decimal(20,0)") - zeroifnull(
        "unfollows"
    )
    starting_total = last(stored_total - running_change, ignorenulls=True).over(
        running_window
    )
    basis = when(stored_total.isNotNull(), "stored").when(
        col("total").isNotNull(), "derived"
    )
    return (
        _latest_daily_metrics(metrics)
        .withColumn("running_change", F.sum(net_change).over(running_window))
        .withColumn("total", starting_total + running_change)
        .select(
            "account_id",
            "metric_day",
            net_change.try_cast("bigint").alias("net_change"),
            col("total").try_cast("bigint").alias("followers_total"),
            basis.otherwise("unknown").alias("basis"),
        )
    )


def label_performance(
    posts: DataFrame, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Rank labels within each brand and label kind by the engagement rate of their posts."""
    label_keys = ["label_kind", "label_id"]
    measures = ("impressions", "engagements")
    posts_with_brand = attach(
        posts, accounts.select("account_id", "brand_id"), ["account_id"]
    )
    totals = (
        unpivot_labels(posts_with_brand, "brand_id", *measures)
        .groupBy("brand_id", *label_keys)
        .agg(
            count("*").alias("post_count"),
            *[_comparable_total(name).alias(name) for name in measures],
        )
    )
    is_valid_for_brand = (col("label_kind") != "strategy_pillar") | (
        col("owner") == col("brand_id")
    )
    rank_window = Window.partitionBy("brand_id", "label_kind").orderBy(
        desc_nulls_last("engagement_rate"), "label_id"
    )
    return (
        totals.join(labels.withColumnRenamed("brand_id", "owner"), label_keys)
        .filter(is_valid_for_brand)
        .select("brand_id", *label_keys, "label_name", "post_count", *measures)
        .withColumn(
            "engagement_rate", engagement_rate(col("engagements"), col("impressions"))
        )
        .withColumn("rate_rank", row_number().over(rank_window))
    )


def rate_quantiles(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute approximate engagement-rate quantiles per channel and month (0.05% rank error)."""
    quantiles = percentile_approx("rate", list(QUANTILES.values()), accuracy=2000)
    return (
        posts.select(
            "account_id",
            month_start(col("posted_at")).alias("month_start"),
            finite_or_null(col("engagement_rate")).alias("rate"),
        )
        .dropna()
        .transform(attach, accounts.select("account_id", "channel"), ["account_id"])
        .groupBy("channel", "month_start")
        .agg(
            count("*").alias("post_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
