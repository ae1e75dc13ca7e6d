"""Read and write a corpus as a single compressed stream of token ids.

A store is a directory with two Parquet tables, so that Spark's commit protocol protects the write
on any file system:

- ``segments``: one file per shard of the stream. Each row holds consecutive, complete documents:
  their ``doc_ids`` and ``lengths``, the ``offset`` of the row's first token in the shard, and the
  token ids as ``blocks`` compressed by :mod:`feedhouse.llm.range_coder`.
- ``manifest``: each shard's start offset in the stream. It is written last and marks the store as
  complete.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id
from tokenizers import Tokenizer

from feedhouse.llm.frames import broadcast_if_small
from feedhouse.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from feedhouse.llm.tasks import (
    prepare_for_udf,
    once_per_worker,
    sanitize_text,
    iter_slices,
)
from feedhouse.llm.tokenising import ID, TextEncoder, id_column, id_type, read_tokenizer

# Approximate number of blocks encoded or decoded in one vectorised batch.
LANES = 4096
CACHED_WORDS = 1 << 21
ROW_GROUP_BYTES = 16 << 20

SEGMENTS = (
    "shard int, offset bigint, n_ids bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
)
MANIFEST = "shard int, start bigint, n_ids bigint, n_documents bigint"


class _Segment(NamedTuple):
    shard: int
    offset: int
    doc_ids: pa.Array
    lengths: np.ndarray
    blocks: list


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenise all documents and write their token ids to a new store in ascending ``doc_id`` order.

    Texts are encoded by the ``tokenizers`` library without special tokens, and ``eos_id`` is appended
    to each, so a null or empty text produces only that token. Rows with a null ``doc_id`` come first.
    Rows that share a ``doc_id`` are all written, ordered by text hash. Empty input produces an empty
    store. Texts are never truncated, and other columns are ignored. The write fails if ``path``
    already contains a store.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    get_encoder = once_per_worker(spark, _library_encoder, tokenizer_json)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
        offset = 0
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                ids, starts = get_encoder()(batch["text"][rows])
                ids = np.insert(ids, starts[1:], eos_id)
                blocks = [ids[i : i + block_ids] for i in range(0, len(ids), block_ids)]
                shard = batch["shard"][0].as_py()
                yield _Segment(
                    shard, offset, batch["doc_id"][rows], np.diff(starts) + 1, blocks
                )
                offset += len(ids)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _transcode_segments(
            tokenise(batches), lambda ids: encode_blocks(ids, vocab_size, block_ids)
        )
        for segment in encoded:
            list_offsets = [0, len(segment.lengths)]
            yield pa.record_batch(
                {
                    "shard": pa.array([segment.shard], pa.int32()),
                    "offset": [segment.offset],
                    "n_ids": [segment.lengths.sum()],
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, segment.doc_ids),
                    "lengths": pa.ListArray.from_arrays(list_offsets, segment.lengths),
                    "blocks": [segment.blocks],
                }
            )

    texts = prepare_for_udf(documents.select(col("doc_id").cast("long"), "text"))
    texts = texts.withColumn("version", F.hash("text"))
    shards = texts.repartitionByRange("doc_id", "version").sortWithinPartitions(
        "doc_id", "version"
    )
    shards = shards.select(
        spark_partition_id().alias("shard"),
        "doc_id",
        sanitize_text("text").alias("text"),
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    shards.mapInArrow(compress, SEGMENTS).write.options(**write_options).parquet(
        f"{path}/segments"
    )

    shard_sizes = (
        _segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"), F.sum(size("lengths")).alias("n_documents"))
    )
    start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    manifest = shard_sizes.select("shard", start.alias("start"), "n_ids", "n_documents")
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in a store.

    ``start`` is the document's token offset in the stream. ``ids`` includes the EOS token and is an
    array, or little-endian uint32 bytes if ``packed`` is set. The read fails if the store is
    incomplete, is missing a file, or contains a block that does not match its checksums.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    segments = _segments(spark, path)
    expected, actual = (
        table.agg(F.sum("n_ids")).first()[0] for table in (manifest, segments)
    )
    if expected != actual:
        raise ValueError(
            f"The store at {path} should hold {expected} ids but holds {actual}."
        )

    def parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
        for batch in batches:
            for shard, offset, doc_ids, lengths, blocks in zip(*batch.columns):
                lengths = lengths.values.to_numpy()
                position = shard.as_py(), offset.as_py()
                yield _Segment(*position, doc_ids.values, lengths, blocks.as_py())

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _transcode_segments(parse_segments(batches), decode_blocks):
            ids = np.concatenate(segment.blocks)
            starts = np.append(0, np.cumsum(segment.lengths))
            if starts[-1] != len(ids):
                raise CorruptBlockError(
                    f"Shard {segment.shard} does not hold the ids that it lists."
                )
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": segment.offset + starts[:-1],
                    "n_tokens": segment.lengths,
                    "ids": id_column(ids, starts, packed),
                }
            )

    joined = segments.join(
        broadcast_if_small(manifest.select("shard", "start")), "shard"
    )
    joined = joined.withColumn("offset", col("start") + col("offset")).select(
        *_Segment._fields
    )
    output_schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type(packed)}"
    )
    return joined.mapInArrow(decompress, output_schema)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments")


def _transcode_segments(
    segments: Iterable[_Segment], transcode: Callable[[list], list]
) -> Iterator[_Segment]:
    """Yield the segments with ``transcode`` applied to their blocks in batches of about ``LANES``."""
    segments = iter(segments)
    while True:
        batch, blocks = [], []
        while len(blocks) < LANES and (segment := next(segments, None)):
            batch.append(segment)
            blocks += segment.blocks
        if not batch:
            return
        chunks = (blocks[i : i + 2 * LANES] for i in range(0, len(blocks), 2 * LANES))
        transcoded = (block for chunk in chunks for block in transcode(chunk))
        for segment in batch:
            yield segment._replace(blocks=list(islice(transcoded, len(segment.blocks))))


def _library_encoder(tokenizer_json: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID).tobytes()
            for i in range(0, len(texts), 256)
            for encoding in tokenizer.encode_batch_fast(
                texts[i : i + 256], False, False
            )
        ]

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        tokenized = map(tokenizer.model.tokenize, pieces)
        return [
            struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            for tokens in tokenized
        ]

    return TextEncoder(tokenizer, encode, encode_pieces, CACHED_WORDS)
