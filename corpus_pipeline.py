"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels``
and ``benchmark``. All stages but the last preserve the columns of ``docs``, including extra columns
of any name. Every stage accepts an empty DataFrame and handles long texts without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from feedhouse.llm import bpe, decontamination, quality_ranking, simhash, suffix_dedup
from feedhouse.llm.queries import default_tokenizer_path, table, load_training_labels
from feedhouse.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a ranker on the quality labels and drop the documents it rejects.

    Rows are scored on text only, with null treated as empty, so duplicates get the same result. If
    ``docs`` lacks labelled examples of either class, all rows are kept.
    """
    model = quality_ranking.fit_on_labels(
        docs, load_training_labels(spark, sf_dir, "quality")
    )
    return quality_ranking.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Uses three-word shingles and a maximum Hamming distance of 3. Null texts and texts with no words
    form one cluster. Duplicate rows are kept once; rows with a null id are all kept.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and recompute ``n_chars``.

    Documents that lose all their text are dropped. Null or empty texts and rows with a null id are
    unchanged, and duplicate rows get the same result.
    """
    deduplicated = suffix_dedup.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text overlaps the benchmark. Null and empty texts are kept."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` per row. Null text yields no ids."""
    return bpe.encode_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
