"""Label posts with a format, content pillar and strategy pillar using a language model.

``labels`` is the table of options: formats and content pillars are shared by all brands, while a
strategy pillar may be used only by the accounts of its ``brand_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    substring,
    when,
)

from feedhouse import schemas
from feedhouse.functions.json_text import is_json_object, variant_to_bigint
from feedhouse.operators.conform import union_all
from feedhouse.operators.partitioning import (
    attach,
    default_partition_count,
    spread,
    copartition,
)
from feedhouse.storage.scratch import materialize

INSTRUCTION = (
    "Label the social-media post below. Pick exactly one id from each of the three lists: the "
    "post's format, its content pillar and its strategy pillar. The similar posts come from the "
    "same account and are context only. Reply only with a JSON object whose members format_id, "
    "content_pillar_id and strategy_pillar_id are integers, and with no text around it."
)
# Headings for the five prompt sections.
FORMATS_TITLE = "FORMATS"
CONTENT_TITLE = "CONTENT PILLARS"
STRATEGY_TITLE = "STRATEGY PILLARS"
POST_TITLE = "POST"
CONTEXT_TITLE = "SIMILAR POSTS FROM SAME SOURCE"
# Maximum characters quoted from each similar post. The post being labelled is never truncated.
QUOTED_CHARACTERS = 300
# Limits for processing an account in a single task: post count, and fraction of the mean task load.
MAX_GATHERED_POSTS = 16_384
MAX_GATHERED_SHARE = 0.25

LABEL_NAMES = [f"{kind}_name" for kind in schemas.LABEL_KINDS]


def labels_of_kind(labels: DataFrame, kind: str) -> DataFrame:
    """Select the labels of one kind as ``<kind>_id``, ``<kind>_name`` and ``brand_id``."""
    return labels.filter(col("label_kind") == kind).select(
        col("label_id").alias(f"{kind}_id"),
        col("label_name").alias(f"{kind}_name"),
        "brand_id",
    )


def with_label_names(
    posts: DataFrame, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the name for each label id, or null if the id is not valid for the post's account."""
    for kind in schemas.LABEL_KINDS:
        options = labels_of_kind(labels, kind)
        join_keys = [f"{kind}_id"]
        if kind == "strategy_pillar":
            options = options.join(accounts, "brand_id")
            join_keys = ["account_id", *join_keys]
        posts = attach(
            posts, options.select(*join_keys, f"{kind}_name"), join_keys, "left"
        )
    return posts


def _concat_sorted_lines(sort_col: str, line: Column) -> Column:
    """Aggregate a group's lines into one newline-delimited string, ordered by ``sort_col``."""
    sorted_lines = sort_array(collect_list(struct(sort_col, line.alias("line"))))
    return array_join(sorted_lines["line"], "\n")


def _prompt_section(title: str, text: Column | str) -> Column:
    return concat(lit(f"{title}:\n"), coalesce(text, lit("")))


def option_lists(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build each account's three option lists as prompt text, with their ids in ``choices``."""
    options_agg = struct(
        _concat_sorted_lines(
            "label_id", concat_ws(" -> ", "label_id", "label_name")
        ).alias("text"),
        sort_array(collect_list("label_id")).alias("ids"),
    )
    formats, pillars, strategies = (
        labels.filter(col("label_kind") == kind) for kind in schemas.LABEL_KINDS
    )
    brand_options = strategies.groupBy("brand_id").agg(options_agg.alias("own"))
    shared_options = {
        "formats": formats.agg(options_agg).scalar(),
        "pillars": pillars.agg(options_agg).scalar(),
    }
    strategy_ids = coalesce("own.ids", array())
    return (
        attach(accounts, brand_options, ["brand_id"], "left")
        .withColumns(shared_options)
        .select(
            "account_id",
            _prompt_section(FORMATS_TITLE, "formats.text").alias("format_options"),
            _prompt_section(CONTENT_TITLE, "pillars.text").alias("content_options"),
            _prompt_section(STRATEGY_TITLE, "own.text").alias("strategy_options"),
            array_size(strategy_ids).alias("strategy_count"),
            array("formats.ids", "pillars.ids", strategy_ids).alias("choices"),
        )
    )


def with_context(posts: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``context``, quoting each post's neighbours in rank order, and ``neighbour_count``."""
    return _with_quotes(posts, posts, neighbours)


def _format_quote() -> Column:
    return concat_ws("", lit("- "), substring("post_text", 1, QUOTED_CHARACTERS))


def _with_quotes(df: DataFrame, posts: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``context``, partitioned by post. Quotes dominate prompt size, so shuffle them once."""
    quotes = posts.select(
        col("post_id").alias("neighbour_id"), _format_quote().alias("quote")
    )
    df, neighbour_quotes = copartition(
        [df, neighbours.join(quotes, "neighbour_id")], "post_id"
    )
    contexts = neighbour_quotes.groupBy("post_id").agg(
        count("*").cast("int").alias("neighbour_count"),
        _concat_sorted_lines("neighbour_rank", col("quote")).alias("context"),
    )
    joined = df.join(contexts, "post_id", "left")
    return joined.fillna({"neighbour_count": 0, "context": ""})


def _with_account_quotes(posts: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``context`` to ``posts``, building it within each account's partition."""
    links = neighbours.select(
        "account_id", "post_id", "neighbour_id", "neighbour_rank"
    ).dropna()
    posts_and_links = union_all(
        [posts.withColumn("neighbour_id", col("post_id")), links]
    )
    is_post = col("neighbour_rank").isNull()
    neighbour_window, post_window = (
        Window.partitionBy("account_id", key) for key in ("neighbour_id", "post_id")
    )
    ranked_quote = when(~is_post, struct("neighbour_rank", "_quote"))
    return (
        spread(posts_and_links, "account_id")
        .withColumn(
            "_quotes",
            collect_list(when(is_post, _format_quote())).over(neighbour_window),
        )
        .withColumn(
            "_quote", explode(when(is_post, lit([""])).otherwise(col("_quotes")))
        )
        .withColumn("_lines", collect_list(ranked_quote).over(post_window))
        .filter(is_post)
        .withColumn("context", array_join(sort_array("_lines")["_quote"], "\n"))
        .select(*posts.columns, "context")
    )


def _with_prompt_inputs(
    posts: DataFrame, neighbours: DataFrame, options: DataFrame
) -> DataFrame:
    return _with_quotes(attach(posts, options, ["account_id"]), posts, neighbours)


def _with_prompt_inputs_by_account(
    posts: DataFrame, neighbours: DataFrame, options: DataFrame
) -> DataFrame:
    """Like :func:`_with_prompt_inputs`, but shuffle quotes by post only for large accounts."""
    post_counts = posts.groupBy("account_id").count()
    skew_threshold = (
        post_counts.agg(F.sum("count")).scalar()
        * MAX_GATHERED_SHARE
        / default_partition_count(posts.sparkSession)
    )
    large_accounts = post_counts.filter(
        col("count") > least(skew_threshold, lit(MAX_GATHERED_POSTS))
    )
    large_accounts = broadcast(materialize(large_accounts, "large-accounts"))
    large_inputs = [
        df.join(large_accounts, "account_id", "left_semi")
        for df in (posts, neighbours, options)
    ]
    small_inputs = [
        df.join(large_accounts, "account_id", "left_anti") for df in (posts, neighbours)
    ]
    return union_all(
        [
            _with_prompt_inputs(*large_inputs),
            _with_account_quotes(*small_inputs).join(options, "account_id"),
        ]
    )


def with_prompts(
    posts: DataFrame,
    neighbours: DataFrame,
    options: DataFrame,
    same_account: bool = False,
) -> DataFrame:
    """Add ``prompt_body``, keeping only posts whose account has :func:`option_lists`.

    Set ``same_account`` to shuffle far less text when every neighbour belongs to the same account
    as its post. ``neighbours`` must then include an ``account_id`` column.
    """
    body = concat_ws(
        "\n\n",
        "format_options",
        "content_options",
        "strategy_options",
        _prompt_section(POST_TITLE, "post_text"),
        _prompt_section(CONTEXT_TITLE, "context"),
    )
    prompt_inputs = (
        _with_prompt_inputs_by_account if same_account else _with_prompt_inputs
    )(posts, neighbours, options)
    return prompt_inputs.select(*posts.columns, body.alias("prompt_body"), "choices")


def parse_replies(
    posts: DataFrame, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Parse each ``label_reply`` into the three label ids and a ``label_error``.

    An id that is missing, not an integer or not valid for the account is set to null without
    affecting the others (``bad_label``). ``no_reply`` and ``invalid_json`` leave all three null.
    """
    reply = col("label_reply")
    reply_schema = ", ".join(f"{name} variant" for name in schemas.LABEL_IDS)
    parsed = (
        posts.withColumn("_valid", is_json_object(reply))
        .withColumn("_members", from_json(when(col("_valid"), reply), reply_schema))
        .withColumns(
            {
                name: variant_to_bigint(col("_members")[name])
                for name in schemas.LABEL_IDS
            }
        )
        .drop("_members")
    )
    validated_ids = [
        when(col(name_col).isNotNull(), col(id_col)).alias(id_col)
        for id_col, name_col in zip(schemas.LABEL_IDS, LABEL_NAMES, strict=True)
    ]
    error = (
        when(reply.isNull(), "no_reply")
        .when(~col("_valid"), "invalid_json")
        .when(concat(*LABEL_NAMES).isNull(), "bad_label")
    )
    resolved = with_label_names(parsed, accounts, labels)
    return resolved.select(*posts.columns, *validated_ids, error.alias("label_error"))


def unpivot_labels(posts: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to three (``label_kind``, ``label_id``) rows per post, including null ids."""
    value_cols = [col(f"{kind}_id").alias(kind) for kind in schemas.LABEL_KINDS]
    return posts.unpivot(list(id_cols), value_cols, "label_kind", "label_id")


def fill_by_vote(labelled: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Impute each missing label by plurality vote of the neighbours; the nearest breaks ties."""
    post_labels = unpivot_labels(labelled, "post_id")
    key_cols = ["post_id", "label_kind"]
    missing_labels = post_labels.filter(col("label_id").isNull()).select(*key_cols)
    neighbour_labels = post_labels.dropna().withColumnRenamed("post_id", "neighbour_id")
    imputed_labels = (
        missing_labels.join(neighbours, "post_id")
        .join(neighbour_labels, ["neighbour_id", "label_kind"])
        .groupBy(*key_cols, "label_id")
        .agg(count("*").alias("votes"), F.max(-col("neighbour_rank")).alias("nearness"))
        .groupBy(*key_cols)
        .agg(
            max_by("label_id", struct("votes", "nearness")).alias("label_id"),
            F.max("votes").cast("int").alias("votes"),
            F.sum("votes").cast("int").alias("voters"),
        )
    )
    return missing_labels.join(imputed_labels, key_cols, "left").fillna(
        {"votes": 0, "voters": 0}
    )
