import hashlib
import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from feedhouse.llm import queries, tokenising
from feedhouse.llm.bpe import (
    BacktrackingEncoder,
    Codec,
    decode_documents,
    encode_documents,
)
from feedhouse.llm.tokenising import ID, read_tokenizer
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
    tokenizer_path,
)
from tests.support import make_df, rows_of

EDGE_CASE_STRINGS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "12",
        "İ",
        "Σ",
    ],
    *[
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "́",
        "\x00",
        "e",
        "aaa",
        "!!",
        "🙂",
    ],
]
latin_texts = st.text(tokenising.LETTERS, max_size=6) | st.text(
    string.punctuation + " ", max_size=4
)
texts = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | latin_texts | st.text(max_size=8), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    definition = read_tokenizer(tokenizer_path(request.param))
    return Codec(definition), Tokenizer.from_str(definition)


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def round_trip_with_codec(codec, batch):
    ids, offsets = codec.encode(pa.array(batch, pa.string()))
    rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
    return list(zip(rows, codec.decode(ids, offsets).to_pylist()))


@settings(deadline=None, max_examples=300)
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_round_trip_matches_library(both, batch):
    codec, tokenizer = both
    assert round_trip_with_codec(codec, batch) == [
        round_trip_with_library(tokenizer, text) for text in batch
    ]


def test_encodes_very_long_words_without_truncation(both):
    codec, tokenizer = both
    batch = ["a" * 100_001, "ab" * 30_000, random_text(1, 20_000).replace(" ", "")]
    assert round_trip_with_codec(codec, batch) == [
        round_trip_with_library(tokenizer, text) for text in batch
    ]


@pytest.mark.parametrize("size, words, batches", [(1500, 900, 8), (12, 3, 300)])
def test_word_cache_pressure_does_not_change_output(monkeypatch, size, words, batches):
    monkeypatch.setattr("feedhouse.llm.bpe.CACHED_WORDS", size)
    definition = read_tokenizer(tokenizer_path())
    codec = Codec(definition)
    tokenizer = Tokenizer.from_str(definition)
    for text in (f" {random_text(seed, words)}" for seed in range(batches)):
        assert round_trip_with_codec(codec, [text]) == [
            round_trip_with_library(tokenizer, text)
        ]


def test_case_sensitive_tokenizer_skips_plain_word_fast_path():
    definition = json.dumps(
        json.loads(read_tokenizer(tokenizer_path())) | {"normalizer": None}
    )
    text = "Plain WORDS, aB. ab."
    assert round_trip_with_codec(Codec(definition), [text]) == [
        round_trip_with_library(Tokenizer.from_str(definition), text)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_lists_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 30:
        pair = (rng.choice(tokens[:12]), rng.choice(tokens))[:: rng.choice([1, -1])]
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = dict(zip(tokens, rng.sample(range(len(tokens)), len(tokens))))
    encoder = BacktrackingEncoder(vocabulary, merges)
    model = BPE(vocabulary, merges)
    for _ in range(200):
        piece = "".join(rng.choices([*tokens, "?"], k=rng.randint(1, 8)))
        expected = [token.id for token in model.tokenize(piece)]
        assert np.frombuffer(encoder.encode(piece), ID).tolist() == expected


def test_encodes_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        (doc_id, *round_trip_with_library(tokenizer, text)) for doc_id, text in rows
    ]
    encoded_df = encode_documents(documents(spark, rows), tokenizer_path())
    assert rows_of(encoded_df) == sort_rows(
        (doc_id, len(ids), ids, text) for doc_id, ids, text in expected
    )
    assert encode_documents(documents(spark, []), tokenizer_path()).collect() == []


def test_decodes_stored_token_ids(spark):
    rows = [(1, [3306, None, 10**6, -5, 1002]), (2, None), (3, [])]
    encoded_df = make_df(spark, "doc_id bigint, ids array<int>", rows)
    decoded_df = decode_documents(encoded_df, tokenizer_path())
    assert rows_of(decoded_df) == [(1, "hello</w> world</w>"), (2, ""), (3, "")]


def test_rejects_tokenizer_with_dropout():
    definition = json.loads(read_tokenizer(tokenizer_path()))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(definition))


def test_token_digests_query_matches_library(spark, small_data):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in sorted(
        read_table_rows(small_data, "documents", "doc_id", "text")
    ):
        ids, decoded = round_trip_with_library(tokenizer, text)
        payloads = (np.array(ids, ID), decoded.encode())
        digests = (hashlib.sha256(data).hexdigest() for data in payloads)
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.token_digests(spark, small_data)) == expected
