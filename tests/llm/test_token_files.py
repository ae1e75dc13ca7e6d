import shutil
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from feedhouse.llm import queries
from feedhouse.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from feedhouse.llm.token_files import read_token_files, write_token_files
from feedhouse.llm.tokenising import ID
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
    tokenizer_path,
)
from tests.support import rows_of
from tests.support import settings as session_settings

SAMPLE_IDS = 4096


def encode_sequentially(rows, tokenizer_name="word_bpe_49k.json"):
    """Tokenize documents sequentially, yielding ``(doc_id, start, n_tokens, ids)`` for each."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    start = 0
    for doc_id, text in sort_rows(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), ids
        start += len(ids)


def bits_per_id(ids, vocab_size=50_000):
    (block,) = encode_blocks([ids], vocab_size, len(ids))
    assert (decode_blocks([block])[0] == ids).all()
    return 8 * len(block) / len(ids)


@settings(deadline=None)
@given(st.sampled_from([1, 2, 7, 50_000, MAX_VOCABULARY]), st.data())
def test_blocks_round_trip_and_encode_independently(vocab_size, data):
    id_strategy = st.integers(0, vocab_size - 1) | st.sampled_from([0, vocab_size - 1])
    blocks = data.draw(
        st.lists(st.lists(id_strategy, min_size=1, max_size=70), min_size=1, max_size=4)
    )
    encoded = encode_blocks([np.array(block) for block in blocks], vocab_size, 70)
    assert [ids.tolist() for ids in decode_blocks(encoded)] == blocks
    assert encode_blocks([np.array(blocks[-1])], vocab_size, 70) == encoded[-1:]


def test_compression_rate_for_each_context_order_and_random_input():
    rng = np.random.default_rng(0)
    small_vocab = rng.choice(50_000, 16, replace=False)
    order2_indices = [
        0,
        1,
    ]  # The last two IDs determine the next; the last alone is barely predictive.
    while len(order2_indices) < SAMPLE_IDS:
        order2_indices.append((order2_indices[-1] + 11 * order2_indices[-2]) % 13)
    assert bits_per_id(small_vocab[rng.integers(16, size=SAMPLE_IDS)]) < 4.5
    assert bits_per_id(np.resize(small_vocab, SAMPLE_IDS)) < 0.5
    assert bits_per_id(small_vocab[order2_indices]) < 1
    assert bits_per_id(rng.permutation(50_000)[:MAX_BLOCK_IDS]) < 16
    assert bits_per_id(np.zeros(MAX_BLOCK_IDS, int)) < 0.2


def test_corruption_is_detected_and_isolated_to_one_block():
    first, second = encode_blocks([np.arange(40), np.arange(40, 80)], 100, 40)
    for i in range(
        len(first)
    ):  # Flip a bit or truncate the block at every byte offset.
        for corrupted in (
            first[:i] + bytes([first[i] ^ 4]) + first[i + 1 :],
            first[:i],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupted, second])
    assert decode_blocks([second])[0].tolist() == list(range(40, 80))


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="outside"):
        encode_blocks([np.array([5])], 5)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_round_trip_in_order_across_shards(spark, tmp_path, name):
    rows = edge_case_rows(20) + [
        (n, random_text(n, n % 90)) for n in (*range(90, 30, -1), -3)
    ]
    path = str(tmp_path / "store")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), path, tokenizer_path(name), 2, block_ids=256
        )
    assert spark.read.parquet(f"{path}/manifest").count() > 1
    assert rows_of(read_token_files(spark, path)) == list(
        encode_sequentially(rows, name)
    )


def test_rejects_overwrite_and_incomplete_store(spark, tmp_path):
    docs_df = documents(spark, [(1, "a")])
    store_path = str(tmp_path / "whole")
    write_token_files(docs_df, store_path, tokenizer_path(), 2, block_ids=16)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, store_path, tokenizer_path(), 2)
    shutil.copytree(tmp_path / "whole/manifest", tmp_path / "part/manifest")
    (tmp_path / "part/segments").mkdir()
    with pytest.raises(ValueError, match="should hold 2 ids"):
        read_token_files(spark, str(tmp_path / "part"))


def test_writes_all_texts_with_duplicate_doc_id(spark, tmp_path):
    rows = [(1, random_text(n, 5 + n)) for n in range(4)]
    write_token_files(
        documents(spark, rows), str(tmp_path / "ids"), tokenizer_path(), 2
    )
    stored = rows_of(read_token_files(spark, str(tmp_path / "ids")), "start", "ids")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in rows
    ]
    assert sorted(ids for _, ids in stored) == sorted(expected)
    assert [start + len(ids) for start, ids in stored[:-1]] == [
        start for start, _ in stored[1:]
    ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, small_data):
    rows = encode_sequentially(
        read_table_rows(small_data, "documents", "doc_id", "text")
    )
    expected = [
        (*index_fields, zlib.crc32(np.array(ids, ID))) for *index_fields, ids in rows
    ]
    assert rows_of(queries.token_file_index(spark, small_data)) == expected
