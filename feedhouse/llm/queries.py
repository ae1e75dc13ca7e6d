"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) for a
subset of them, and ``benchmark`` (item_id, text). Tokenizer files are loaded from the directory
set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from feedhouse.llm import (
    bpe,
    decontamination,
    lexical_search,
    periodic_runs,
    quality_ranking,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
)
from feedhouse.llm.training import held_out
from feedhouse.storage.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out documents."""
    labels = table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    return labels.filter(~held_out(col("doc_id")))


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 shards, and its shard after adding a 25th.

    ``law`` is ``key``: placement depends only on the id, and rows move only to the new shard.
    """
    tree = sharding.build_uniform_tree(regions=2, racks=3, shards=4)
    rebalanced_shard = sharding.place(col("doc_id"), sharding.add_shard(tree))[
        "shard"
    ].alias("grown_shard")
    placement_policy = lit("key").alias("law")
    manifest = sharding.assign_shards(table(spark, data_dir, "documents"), tree)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        placement_policy,
        "shard",
        "slot",
        rebalanced_shard,
        "region",
        "rack",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker trained without the held-out labels."""
    documents = table(spark, data_dir, "documents")
    model = quality_ranking.fit_on_labels(
        documents, load_training_labels(spark, data_dir, "quality")
    )
    return _with_fold(quality_ranking.score_quality(documents, model))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its group."""
    groups = simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        documents, tokenizer_path or default_tokenizer_path(), packed=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags, using positive training labels as the trusted set."""
    documents = table(spark, data_dir, "documents")
    trusted = load_training_labels(spark, data_dir, "quality").filter(col("label") == 1)
    log_ratios = quality_rules.fit_log_ratios(documents, trusted)
    return quality_rules.apply_quality_rules(documents, log_ratios)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and toxic passages from a model trained without held-out labels."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, load_training_labels(spark, data_dir, "toxic")
    )
    return _with_fold(toxicity.score_toxicity(documents, model))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text, and hash the remaining text."""
    lengths = transform("spans", lambda span: span["end"] - span["start"])
    return suffix_dedup.find_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token files at ``path``, then read them back and return an index."""
    path = path or new_scratch_path(spark, "token-files")
    documents = table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    token_files.write_token_files(documents, path, tokenizer_path, END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 50-word windows seen in earlier documents, and hash each remaining text."""
    deduplicated = substring_dedup.find_duplicate_spans(
        table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by smallest start, then smallest period.
    """
    sortable_runs = transform(
        "runs", lambda run: struct(-run["length"], run.alias("run"))
    )
    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    with_runs = periodic_runs.find_runs(documents).withColumn(
        "longest", array_min(sortable_runs)["run"]
    )
    return with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 lexical search matches for each benchmark item."""
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(documents, benchmark)


def _with_fold(scores: DataFrame) -> DataFrame:
    is_held_out = held_out(col("doc_id")).alias("held_out")
    return scores.select("doc_id", is_held_out, *scores.columns[1:])
