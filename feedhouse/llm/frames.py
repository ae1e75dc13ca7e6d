"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, struct, transform

MAX_BROADCAST_ROWS = 2_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df


def pack_rows(documents: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return documents.select(struct("*").alias("row"))


def merge_spans(spans: DataFrame, key_cols: list[str], *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans (``start`` to ``end``) within each key."""
    window = Window.partitionBy(key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("follows_gap", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("follows_gap").over(window)).groupBy(
        *key_cols, "run"
    )
    merged = runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs
    )
    return merged.drop("run")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action run inside the context.

    Intended for steps that write their result to the shared directory and are never recomputed.
    The setting is session-wide while active, so an explicitly configured value is not overridden.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)
