"""Shared tokenisation utilities: tokenizer loading and text encoding with a word-level cache."""

import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedhouse.llm.tasks import to_binary_array, to_byte_buffer
from feedhouse.llm.words import GOLDEN, WHITESPACE

ID = np.dtype("<u4")
BYTES_PER_CACHED_VALUE = 24
SLOTS_PER_WORD = 4

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to
# consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_UNICODE = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_BYTE_CODE_POINTS = [BYTE_TO_UNICODE.get(byte, byte) for byte in range(256)]

# A "plain" word consists of Latin-1 letters followed by punctuation. Either part may be empty.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")

Encode = Callable[[list[str]], list[bytes]]


def read_tokenizer(path: str) -> str:
    """Load a ``tokenizers`` file and return its JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def id_type(packed: bool) -> str:
    """Return the Spark type of the column built by :func:`id_column`."""
    return "binary" if packed else "array<int>"


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return each row's token ids as a list, or as little-endian uint32 bytes if ``packed``."""
    ids = ids.astype(ID, copy=False)
    if packed:
        return to_binary_array(ids, offsets).cast(pa.binary())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))


class _ByteStringBuffer:
    """Fixed-size buffer of contiguous byte strings. Entry 0 is reserved for the empty string."""

    def __init__(self, capacity: int):
        self.data = np.empty(capacity * BYTES_PER_CACHED_VALUE, np.uint8)
        self.offsets = np.zeros(capacity + 1, np.int64)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(self.data, self.offsets[: self.count + 1]).take(indices)

    def extend(self, values: pa.Array) -> bool:
        """Append the values if they all fit, and return whether they were added."""
        data, offsets = to_byte_buffer(values)
        used_bytes = self.offsets[self.count]
        if self.count + len(offsets) > len(self.offsets) or used_bytes + len(
            data
        ) > len(self.data):
            return False
        self.data[used_bytes : used_bytes + len(data)] = data
        self.offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)
        return True


class _WordCache:
    """Array-backed, direct-mapped cache of packed token ids. Each word hashes to a single slot."""

    def __init__(self, size: int):
        self._words = _ByteStringBuffer(size)
        self._ids = _ByteStringBuffer(size)
        self._entries = np.zeros(SLOTS_PER_WORD * size, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of ``words``, encoding and caching each distinct miss once."""
        dict_encoded = words.dictionary_encode()
        words = dict_encoded.dictionary
        slots = _hash_slots(words, len(self._entries))
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words.cast(pa.large_binary()))
        cached_ids = self._ids.take(entries)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        # ``encode`` may also use this cache, so some of the words may already be stored.
        is_stored = (self._entries[slots] != entries)[is_miss]
        self._remember(
            slots[is_miss][~is_stored],
            new_words.filter(~is_stored),
            new_ids.filter(~is_stored),
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids).take(
            dict_encoded.indices
        )

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        first_entry = self._words.count
        if self._words.extend(words) and self._ids.extend(ids):
            self._entries[slots] = np.arange(first_entry, self._words.count)
        else:
            self._entries[:], self._words.count, self._ids.count = 0, 1, 1


class TextEncoder:
    """Encodes texts using two functions that each map a list of strings to packed token ids.

    ``encode`` runs the full tokenizer pipeline. ``encode_pieces`` runs only the model step, on
    normalised, pre-tokenised pieces. Two fast paths are used when the tokenizer supports them:

    - If it uses an end-of-word suffix and drops whitespace, a word's encoding is independent of
      context, so only words missing from a cache of up to ``cache_size`` entries are encoded.
    - If it also preprocesses plain words only by lowercasing and splitting letters from punctuation,
      the two pieces are looked up separately and cache misses go directly to ``encode_pieces``.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode: Encode,
        encode_pieces: Encode,
        cache_size: int,
    ):
        self._encode = encode
        self._encode_pieces = encode_pieces
        self._cache = _WordCache(cache_size)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = (
            bool(getattr(tokenizer.model, "end_of_word_suffix", None))
            and not set("".join(added_tokens)) & set(WHITESPACE)
            and set(encode([f"a{space}a" for space in WHITESPACE]))
            == {2 * encode(["a"])[0]}
        )
        probes = pa.array(
            [3 * LETTERS + 3 * PUNCTUATION, *(f"aB{char}" for char in PUNCTUATION)]
        )
        self._by_piece = (
            self._by_word
            and not any(_is_plain(pa.array(added_tokens, pa.string())).to_pylist())
            and self._from_pieces(probes) == self._whole(probes)
        )
        if not self._by_piece:  # The probes may have cached incorrect token ids.
            self._cache = _WordCache(cache_size)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and the text offsets including the end offset."""
        if self._by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            data, offsets = to_byte_buffer(
                self._cache.look_up(word_lists.flatten(), self._new_words)
            )
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            data, offsets = to_byte_buffer(self._whole(texts))
        return data.view(ID), offsets // ID.itemsize

    def _new_words(self, words: pa.Array) -> pa.Array:
        if not self._by_piece:
            return self._whole(words)
        is_plain = np.asarray(_is_plain(words))
        encoded = [
            self._from_pieces(words.filter(is_plain)),
            self._whole(words.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._encode(texts.to_numpy(False).tolist()), pa.large_binary())

    def _from_pieces(self, words: pa.Array) -> pa.Array:
        def encode(pieces: pa.Array) -> pa.Array:
            # ASCII letters and punctuation map to themselves in the byte-level alphabet.
            byte_level_pieces = [
                (
                    piece
                    if piece.isascii()
                    else piece.encode().decode("latin-1").translate(_BYTE_CODE_POINTS)
                )
                for piece in pieces.to_numpy(False).tolist()
            ]
            return pa.array(self._encode_pieces(byte_level_pieces), pa.large_binary())

        pieces = pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION)), pc.utf8_ltrim(
            words, LETTERS
        )
        letter_ids, punctuation_ids = (
            self._cache.look_up(part, encode) for part in pieces
        )
        return pc.binary_join_element_wise(
            letter_ids, punctuation_ids, pa.scalar(b"", letter_ids.type)
        )


def _hash_slots(words: pa.Array, n_slots: int) -> np.ndarray:
    """Map each word to ``[0, n_slots)`` by a fast hash of its length and first and last eight bytes."""
    data, offsets = to_byte_buffer(words)
    uint64_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    head = (uint64_windows[offsets[:-1]] << unused_bits >> unused_bits) * GOLDEN
    tail = uint64_windows[np.maximum(offsets[1:] - 8, offsets[:-1])] << unused_bits
    hashes = (
        (head ^ head >> 32) + (tail ^ tail >> 29) + lengths.view(np.uint64)
    ) * GOLDEN
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)


def _is_plain(words: pa.Array) -> pa.Array:
    return pc.equal(pc.ascii_ltrim(pc.utf8_ltrim(words, LETTERS), PUNCTUATION), "")
