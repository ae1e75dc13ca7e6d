"""Backtracking byte-pair encoder (BPE) and offset-table decoder.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
*compatible*: re-encoding the pair yields the same two tokens (van Antwerpen and Neubeck, 2024).
Instead of replaying merges, the encoder takes the longest Aho-Corasick match at the current
position, tries shorter tokens until one is compatible with the previous token, and backtracks if
none is. No position is entered twice, so runtime is linear even for a million-character word.

Normalization and pre-tokenization use the steps configured in the tokenizer file.
"""

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from feedhouse.llm.tasks import (
    to_binary_array,
    to_byte_buffer,
    prepare_for_udf,
    once_per_worker,
    make_text_udf,
)
from feedhouse.llm.tokenising import (
    BYTE_TO_UNICODE,
    ID,
    TextEncoder,
    id_column,
    id_type,
    read_tokenizer,
)

CACHED_WORDS = 1 << 20
MAX_CACHED_PAIRS = 160_000
NO_TOKEN = -1
_TO_LATIN_1 = {char: byte for byte, char in BYTE_TO_UNICODE.items()}


class BacktrackingEncoder:
    """Encodes individual pre-tokenized pieces using ``merges`` in priority order.

    Tokens are indexed by rank: base symbols first, then one token per merge. Each token's match
    pattern has one character per symbol, with end-of-word variants treated as distinct symbols.
    """

    def __init__(
        self, vocab: dict[str, int], merges: list[list[str]], word_suffix: str = ""
    ):
        alphabet = [name for name in vocab if len(name.removesuffix(word_suffix)) == 1]
        self._n_symbols = len(alphabet)
        patterns = [chr(rank + 1) for rank in range(len(alphabet))]
        self._symbols = dict(zip(alphabet, patterns))
        self._word_end = word_suffix
        ranks = {name: rank for rank, name in enumerate(alphabet)}
        self._halves = [(rank, rank) for rank in range(len(alphabet))]
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError("Every merge must make a new token from earlier ones.")
            ranks[left + right] = len(patterns)
            self._halves.append((ranks[left], ranks[right]))
            patterns.append(patterns[ranks[left]] + patterns[ranks[right]])
        self._merged = {
            pair: rank
            for rank, pair in enumerate(self._halves)
            if rank >= len(alphabet)
        }
        self._packed = [vocab[name].to_bytes(ID.itemsize, "little") for name in ranks]
        self._sizes = [len(pattern) for pattern in patterns]
        self._known_pairs: dict[int, bool] = {}

        # A token whose own text encodes differently is unreachable and must not be matched.
        reachable: dict[str, int] = {}
        for rank, (left, right) in enumerate(self._halves):
            parts_reachable = (
                patterns[left] in reachable and patterns[right] in reachable
            )
            if (
                rank < len(alphabet)
                or parts_reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable[patterns[rank]] = rank
        self._automaton = ahocorasick.Automaton()
        self._shorter = [NO_TOKEN] * len(patterns)
        for pattern, rank in reachable.items():
            self._automaton.add_word(pattern, (len(pattern) - 1, rank))
            prefixes = (pattern[:size] for size in range(len(pattern) - 1, 0, -1))
            self._shorter[rank] = next(
                (reachable[p] for p in prefixes if p in reachable), NO_TOKEN
            )
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge below ``rank_limit`` crosses the boundary between the two tokens.

        Undo the merges that built them in reverse order. At each step, the two boundary tokens
        must not merge before the merge just undone. Ties are resolved left to right.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def encode(self, piece: str) -> bytes:
        """Encode a piece as packed token IDs, skipping out-of-vocabulary characters."""
        symbols = map(self._symbols.get, [*piece[:-1], piece[-1:] + self._word_end])
        sequence = "".join(filter(None, symbols))
        # Matches are ordered by end position, so the longest match for each start is written last.
        longest_match = {
            end - offset: rank for end, (offset, rank) in self._automaton.iter(sequence)
        }
        sizes = self._sizes
        next_prefix = self._shorter
        pair_cache = self._known_pairs
        n_tokens = len(sizes)

        tokens, dead_ends, pos, token = [], set(), 0, longest_match.get(0)
        while token is not None:
            if token == NO_TOKEN:
                dead_ends.add(pos)
                pos -= sizes[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            is_valid = pos + sizes[token] not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * n_tokens + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    if len(pair_cache) >= MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token, n_tokens
                    )
            if is_valid:
                tokens.append(token)
                pos += sizes[token]
                token = longest_match.get(pos)
            else:
                token = next_prefix[token]
        return b"".join([self._packed[token] for token in tokens])


class Codec:
    """Encodes and decodes batches of text using the JSON ``definition`` of a BPE tokenizer."""

    def __init__(self, definition: str):
        config = _parse_definition(definition)
        model = config["model"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._pieces = BacktrackingEncoder(model["vocab"], model["merges"], word_suffix)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        preprocessing_config = config | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(preprocessing_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.encode = TextEncoder(
            tokenizer,
            lambda texts: [self._encode_one(text) for text in texts],
            lambda pieces: [self._pieces.encode(piece) for piece in pieces],
            CACHED_WORDS,
        )

        # Without a decoder, token strings are joined with spaces.
        self._gap = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_token = {
            token_id: name for name, token_id in (model["vocab"] | self._added).items()
        }
        ids = range(
            max(id_to_token) + 2
        )  # The last entry handles all out-of-range IDs.
        entries = [
            to_bytes(id_to_token[i]) + self._gap if i in id_to_token else b""
            for i in ids
        ]
        self._table = pa.array(entries, pa.large_binary())

    def _encode_one(self, text: str) -> bytes:
        packed = []
        for part in filter(None, self._around_added.split(text)):
            if part in self._added:
                packed.append(self._added[part].to_bytes(ID.itemsize, "little"))
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            pieces = [(part, None)]
            if self._splitter is not None:
                pieces = self._splitter.pre_tokenize_str(part)
            packed += [self._pieces.encode(piece) for piece, _ in pieces if piece]
        return b"".join(packed)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD.

        The lookup table stores token bytes contiguously with one offset per ID, so decoding is a
        single gather.
        """
        data, starts = to_byte_buffer(
            self._table.take(np.minimum(ids, len(self._table) - 1))
        )
        texts = to_binary_array(data, starts[offsets])
        if self._gap:
            return pc.binary_replace_slice(texts, -1, len(data), b"").view(
                pa.large_string()
            )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode_documents(
    documents: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text.

    The IDs and text match the ``tokenizers`` library's output for the JSON file at
    ``tokenizer_path``, with no special tokens added or skipped and no truncation or padding.
    ``ids`` is an array, or little-endian unsigned 32-bit integers if ``packed`` is true.

    Null or empty text yields no IDs and decodes to an empty string. Long texts are encoded in
    full, duplicate rows are kept, and extra columns are ignored. Empty input produces no rows.
    No shuffle is required.
    """
    get_codec = _broadcast_codec(documents, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        ids, offsets = get_codec().encode(texts)
        return [
            np.diff(offsets),
            id_column(ids, offsets, packed),
            get_codec().decode(ids, offsets),
        ]

    schema = f"n_tokens bigint, ids {id_type(packed)}, decoded string"
    tokens = make_text_udf(encode_and_decode, schema)("text").alias("tokens")
    return (
        prepare_for_udf(documents).select("doc_id", tokens).select("doc_id", "tokens.*")
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` array and return ``doc_id`` and ``text``.

    Null arrays are treated as empty. Null and unknown IDs are skipped.
    """
    get_codec = _broadcast_codec(encoded_df, tokenizer_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = batch.flatten().fill_null(NO_TOKEN).to_numpy().view(ID)
            offsets = np.append(0, np.cumsum(batch.value_lengths().fill_null(0)))
            yield get_codec().decode(ids, offsets).cast(pa.string())

    return encoded_df.select(
        "doc_id", decode(col("ids").cast("array<int>")).alias("text")
    )


def _broadcast_codec(df: DataFrame, tokenizer_path: str):
    definition = read_tokenizer(tokenizer_path)
    _parse_definition(definition)
    return once_per_worker(df.sparkSession, Codec, definition)


def _parse_definition(definition: str) -> dict:
    """Parse the tokenizer JSON, raising ``ValueError`` if it uses unsupported features."""
    config = json.loads(definition)
    model = config["model"]
    decoder = config["decoder"]
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    unsupported = [option for option in options if model.get(option)]
    for option in ("single_word", "lstrip", "rstrip"):
        unsupported += [option for token in config["added_tokens"] if token[option]]
    if config["normalizer"] and any(
        token["normalized"] for token in config["added_tokens"]
    ):
        unsupported.append("normalized added tokens")
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"Not supported in a tokenizer: {', '.join(unsupported)}.")
    return config


def _token_to_bytes(name: str) -> bytes:
    translated = name.translate(_TO_LATIN_1)
    return translated.encode("latin-1") if max(translated) <= "\xff" else name.encode()
