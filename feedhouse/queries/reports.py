"""Reports on reach, engagement and gaps in the data."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.operators import reports
from feedhouse.plans import training
from feedhouse.plans.extraction import METRIC_FEEDS, Extraction, Inputs
from feedhouse.queries import EMBEDDING_SIZE
from feedhouse.sources.dataset import Dataset
from feedhouse.storage.warehouse import Warehouse


def rank_label_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each brand's formats, content pillars and strategy pillars by engagement rate."""
    data = Dataset(spark, data_dir)
    tables = ("stored_posts", "social_accounts", "label_options")
    return reports.label_performance(*[data[name] for name in tables])


def brand_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each brand's monthly reach and engagement, per channel and across channels."""
    data = Dataset(spark, data_dir)
    return reports.monthly_rollup(data["stored_metrics"], data["social_accounts"])


def find_metric_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily metrics whose previously reported values were changed by a later run."""
    extraction = Extraction(Inputs.of(Dataset(spark, data_dir)), METRIC_FEEDS)
    return reports.restatements(extraction.metrics)


def find_missing_metric_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges for which each account's exports need a backfill."""
    return reports.missing_days(Dataset(spark, data_dir)["stored_metrics"])


def forward_fill_follower_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry follower totals forward from migrated days, as the daily load only records deltas."""
    return reports.follower_totals(Dataset(spark, data_dir)["stored_metrics"])


def engagement_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile engagement rate per channel and month."""
    data = Dataset(spark, data_dir)
    return reports.rate_quantiles(data["post_feed"], data["social_accounts"])


def train_engagement_rate_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Train and save an engagement rate model on embeddings and accounts; return predictions."""
    posts = Dataset(spark, data_dir)["post_feed"]
    return training.train_engagement_model(Warehouse(spark, location), posts, size)
