"""Score unigrams and bigrams by engagement, using TF-IDF weighted by engagement rate.

A separate model is fitted for every group of posts, usually an account. No group is ever collected,
and the document-term matrix is never shuffled: tasks count terms locally, and each post is then
weighted within its partition against its group's vocabulary, which is one row of bounded size.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    inline_outer,
    lit,
    log,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from feedhouse import schemas
from feedhouse.functions.keys import term_key
from feedhouse.functions.numbers import finite_or_null
from feedhouse.functions.text import has_content, words, unigrams_and_bigrams
from feedhouse.operators.partitioning import (
    attach,
    spread,
    copartition,
    repartition_by_range,
)
from feedhouse.operators.ranking import top_rows

# Larger groups are split into blocks of roughly this size. A block never spans multiple tasks.
POSTS_PER_BLOCK = 16_384

# A small in-memory collection, or a DataFrame of any size with a ``word`` column.
StopWords = Collection[str] | DataFrame


@dataclass(frozen=True)
class TermRules:
    """Stop words and thresholds for term extraction and scoring."""

    stop_words: StopWords = ()
    min_posts: int = 3
    min_posts_per_term: int = 2
    vocabulary_size: int = 500
    min_score: float = 0.05


def with_terms(posts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``terms``: the unigrams and bigrams of ``post_text``, including duplicates."""
    if isinstance(stop_words, DataFrame):
        tokenised = posts.withColumn("terms", words(col("post_text")))
        post_words = tokenised.select(
            "post_id", explode(array_distinct("terms")).alias("word")
        )
        post_stop_words = attach(post_words, stop_words, ["word"], "left_semi").groupBy(
            "post_id"
        )
        post_stop_words = post_stop_words.agg(collect_list("word").alias("stopped"))
        filtered_words = F.filter(
            "terms", lambda word: ~array_contains("stopped", word).eqNullSafe(True)
        )
        tokenised = (
            tokenised.join(post_stop_words, "post_id", "left")
            .withColumn("terms", filtered_words)
            .drop("stopped")
        )
    else:
        tokenised = posts.withColumn("terms", words(col("post_text"), stop_words))
    return tokenised.withColumn("terms", unigrams_and_bigrams(col("terms")))


def count_terms(
    posts: DataFrame, stop_words: StopWords, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Count ``occurrences`` per ``post_id`` and term, passing ``extra_columns`` through.

    Posts are repartitioned before tokenisation, which shuffles far less data than their terms
    would. Posts already processed by :func:`with_terms` are not tokenised again.
    """
    if "terms" in posts.columns:
        tokenised = spread(posts.select("post_id", "terms", *extra_columns), "post_id")
    else:
        texts = spread(posts.select("post_id", "post_text", *extra_columns), "post_id")
        tokenised = with_terms(texts, stop_words)
    return (
        tokenised.select(
            "post_id", *extra_columns, explode_outer("terms").alias("term")
        )
        .filter(col("term").isNotNull())
        .groupBy("post_id", *extra_columns, "term")
        .agg(count("*").alias("occurrences"))
    )


def _has_rate() -> Column:
    return finite_or_null(col("engagement_rate")).isNotNull()


def filter_scorable_posts(posts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the posts with non-null ``group`` columns, a finite rate, and text or ``terms``."""
    posts_with_rate = posts.dropna(subset=list(group)).filter(_has_rate())
    return (
        posts_with_rate
        if "terms" in posts.columns
        else posts_with_rate.filter(has_content(col("post_text")))
    )


def eligibility(posts: DataFrame, group: Sequence[str], rules: TermRules) -> DataFrame:
    """Count scorable posts and exclusions by reason per group, and flag groups with enough posts."""
    has_text = col("has_text")
    return (
        posts.withColumn("has_text", has_content(col("post_text")))
        .dropna(subset=list(group))
        .groupBy(*group)
        .agg(
            count("*").alias("post_rows"),
            count_if(~has_text).alias("no_text_rows"),
            count_if(has_text & ~_has_rate()).alias("no_rate_rows"),
            count_if(has_text & _has_rate()).alias("scorable_rows"),
        )
        .withColumn("eligible", col("scorable_rows") >= rules.min_posts)
    )


class TermModel:
    """Term scoring model that exposes each stage as a lazy DataFrame.

    ``posts`` needs a unique ``post_id``, ``post_text`` or its ``terms``, ``engagement_rate`` and
    the ``group`` columns. Only posts that pass :func:`filter_scorable_posts` are used.
    """

    def __init__(self, posts: DataFrame, group: Sequence[str], rules: TermRules):
        self.group = list(group)
        self.rules = rules
        self.posts = filter_scorable_posts(posts, group)
        content_column = "terms" if "terms" in posts.columns else "post_text"
        self._texts = self.posts.select(
            "post_id", *group, "engagement_rate", content_column
        )

    def _split(self, texts: DataFrame) -> DataFrame:
        return (
            texts
            if "terms" in texts.columns
            else with_terms(texts, self.rules.stop_words)
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        sizes = self.posts.groupBy(*self.group).agg(count("*").alias("posts"))
        return sizes.withColumn("_blocks", ceil(col("posts") / POSTS_PER_BLOCK))

    @cached_property
    def _large(self) -> DataFrame:
        return broadcast(self._sizes.filter(col("_blocks") > 1).drop("posts"))

    @cached_property
    def _blocked(self) -> DataFrame:
        """The texts with a ``_block`` salt: 0 for unsplit groups, otherwise numbered from 1."""
        salt = coalesce(pmod(xxhash64("post_id"), "_blocks") + 1, lit(0))
        texts = self._texts.join(self._large, self.group, "left")
        return texts.withColumn("_block", salt).drop("_blocks")

    @cached_property
    def counts(self) -> DataFrame:
        """Occurrences of every term in every scorable post."""
        return count_terms(
            self.posts, self.rules.stop_words, [*self.group, "engagement_rate"]
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Each group's most frequent terms, ranked, with their smoothed ``idf``."""
        tokenised = self._split(
            repartition_by_range(self._blocked, *self.group, "_block")
        )
        # Append each post's distinct terms to get term and document frequency in one pass.
        exploded_terms = posexplode_outer(concat("terms", array_distinct("terms")))
        is_occurrence = col("position") < col("n_terms")
        is_frequent = col("post_count") >= self.rules.min_posts_per_term
        frequent_terms = (
            tokenised.withColumn("n_terms", array_size("terms"))
            .select(
                *self.group,
                "_block",
                "n_terms",
                exploded_terms.alias("position", "term"),
            )
            .filter(col("term").isNotNull())
            .groupBy(*self.group, "_block", "term")
            .agg(
                count_if(is_occurrence).alias("total_count"),
                count_if(~is_occurrence).alias("post_count"),
            )
            # Most terms are rare. Counts in unsplit groups are final, so prune before the shuffle.
            .filter(is_frequent | (col("_block") > 0))
            .groupBy(*self.group, "term")
            .agg(*[F.sum(name).alias(name) for name in ("total_count", "post_count")])
            .filter(is_frequent)
        )
        order = [desc("total_count"), "term"]
        return (
            top_rows(
                frequent_terms,
                self.group,
                order,
                self.rules.vocabulary_size,
                "term_rank",
            )
            .join(self._sizes.filter(col("posts") >= self.rules.min_posts), self.group)
            .withColumn("idf", log((1 + col("posts")) / (1 + col("post_count"))) + 1)
            .drop("posts", "_blocks")
        )

    @cached_property
    def weights(self) -> DataFrame:
        """The L2-normalised TF-IDF ``weight`` and its ``contribution`` per post and vocabulary term."""
        ranked_terms = sort_array(
            collect_list(struct("term_rank", "term", "idf"))
        ).alias("ranked")
        salts = coalesce(sequence(lit(1), "_blocks"), lit([0]))
        vocabularies = (
            self.vocabulary.groupBy(*self.group)
            .agg(ranked_terms)
            .join(self._large, self.group, "left")
            .select(*self.group, explode(salts), "ranked.term", "ranked.idf")
            .toDF(*self.group, "_block", "known", "idfs")
        )
        texts = self._blocked
        join_keys = [*self.group, "_block"]
        if isinstance(self.rules.stop_words, DataFrame):
            # The stop word join shuffles, so run it before each post carries a vocabulary copy.
            texts = self._split(texts)
        # Each post explodes into many rows, so partitions sized by shuffle bytes would spill.
        texts, vocabularies = copartition([texts, vocabularies], *join_keys)
        joined = texts.join(vocabularies, join_keys)

        def build_tfidf_entry(term: Column) -> Column:
            occurrences = array_size("terms") - array_size(array_remove("terms", term))
            idf = element_at("idfs", array_position("known", term).cast("int"))
            return struct(term.alias("term"), (occurrences * idf).alias("raw"))

        sum_of_squares = aggregate("entries.raw", lit(0.0), lambda acc, x: acc + x * x)
        return (
            self._split(joined)
            .withColumn(
                "entries",
                transform(array_intersect("known", "terms"), build_tfidf_entry),
            )
            .withColumn("length", sqrt(sum_of_squares))
            .select(
                "post_id",
                *self.group,
                "engagement_rate",
                "length",
                inline_outer("entries"),
            )
            .filter(col("term").isNotNull())
            .withColumn("weight", col("raw") / col("length"))
            .drop("raw", "length")
            .withColumn("contribution", col("weight") * col("engagement_rate"))
        )

    @cached_property
    def scores(self) -> DataFrame:
        """Terms above ``min_score``, with ``engagement_score`` relative to the group's maximum."""
        relative_score = when(col("best") > 0, col("total") / col("best"))
        return (
            self.weights.groupBy(*self.group, "term")
            .agg(F.sum("contribution").alias("total"), count("*").alias("post_count"))
            .withColumn("best", F.max("total").over(Window.partitionBy(*self.group)))
            .filter(relative_score > self.rules.min_score)
            .withColumn("engagement_score", F.round(relative_score, 4))
            .drop("best")
        )

    def top_posts(self, limit: int) -> DataFrame:
        """Return the top contributing posts for each scored term, with their share of its total."""
        term_columns = [*self.group, "term"]
        order = [F.round("contribution", 9).desc(), "post_id"]
        return (
            top_rows(self.weights, term_columns, order, limit, "post_rank")
            .join(self.scores.select(*term_columns, "total"), term_columns)
            .withColumn("score_share", col("contribution") / col("total"))
            .select(
                *term_columns, "post_rank", "post_id", "contribution", "score_share"
            )
        )


def term_rows(scores: DataFrame, updated_at: Column) -> DataFrame:
    """Convert account-level scores to terms table rows, adding the key and ``updated_at``."""
    keyed = scores.withColumns({"row_hash": term_key(), "updated_at": updated_at})
    return keyed.select(*schemas.TERMS.names)


def monthly_changes(scores: DataFrame) -> DataFrame:
    """Find terms that entered, stayed in or left an account's list in consecutive scored months.

    ``scores`` is grouped by ``account_id`` and ``month_start``. Each score is exploded into its own
    month and the next, so the comparison takes one aggregation instead of a self-join.
    """
    score = col("engagement_score")
    month_offset = col("months_later")
    month_window = Window.partitionBy("account_id", "month_start")
    paired = (
        scores.withColumn("months_later", explode(lit([0, 1])))
        .withColumn("month_start", add_months("month_start", month_offset))
        .groupBy("account_id", "month_start", "term")
        .agg(
            F.max(when(month_offset == 0, score)).alias("engagement_score"),
            F.max(when(month_offset == 1, score)).alias("previous_score"),
        )
    )
    previous_score = col("previous_score")
    both_scored = (count(score).over(month_window) > 0) & (
        count(previous_score).over(month_window) > 0
    )
    movement = (
        when(previous_score.isNull(), "entered")
        .when(score.isNull(), "left")
        .otherwise("stayed")
    )
    return paired.withColumn("movement", when(both_scored, movement)).dropna(
        subset="movement"
    )
