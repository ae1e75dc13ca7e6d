import hashlib
import random
import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from contextlib import closing
from multiprocessing import get_context
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import induced_sort, queries
from feedhouse.llm.induced_sort import sorted_suffixes
from feedhouse.llm.spill import BucketQueue, SpillableArray, SpillManager
from feedhouse.llm.suffix_dedup import Limits, find_repeats, remove_repeats
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support import rows_of

PROCESS_STATUS = Path("/proc/self/status")


def brute_force_dedup(rows, window=100):
    """Compute ``(doc_id, n_bytes, spans, kept)`` rows using a set of all windows in the corpus."""
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(0 if doc_id is None else len(data) - window + 1):
            if data[i : i + window] in seen:
                removed_mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        )
        results[doc_id, text] = (doc_id, len(data), spans, kept_bytes)
    return sort_rows(results[row] for row in rows)


byte_values = st.sampled_from([0, 1, 2, 255])
repetitive_bytes = st.lists(
    st.tuples(st.lists(byte_values, min_size=1, max_size=9), st.integers(1, 12)),
    max_size=8,
).map(lambda parts: b"".join(bytes(pattern) * repeats for pattern, repeats in parts))


@settings(deadline=None, max_examples=150)
@given(repetitive_bytes | st.binary(max_size=200), st.sampled_from([0, 4096, 1 << 20]))
def test_induced_sort_matches_naive_suffix_sort(data, memory_bytes):
    with closing(SpillManager(memory_bytes)) as spill:
        blocks = list(sorted_suffixes(np.frombuffer(data, np.uint8), 11, spill))
    suffix_array = sorted(range(len(data)), key=lambda i: data[i:], reverse=True)
    pairs = zip([len(data), *suffix_array], suffix_array)
    lcp_array = [
        len(commonprefix([data[a : a + 11], data[b : b + 11]])) for a, b in pairs
    ]
    assert [entry for block in blocks for entry in zip(*block)] == list(
        zip(suffix_array, lcp_array)
    )


def test_shard_exceeding_memory_budget_spills_to_disk():
    data = np.frombuffer((random_text(1, 50_000) * 2).encode(), np.uint8)

    def hash_sorted_suffixes(spill):
        hasher = hashlib.sha256()
        with closing(spill):
            for block in sorted_suffixes(data, 100, spill):
                hasher.update(np.column_stack(block))
        return hasher.digest()

    high_memory_spill = SpillManager(1 << 30)
    low_memory_spill = SpillManager(1 << 19)
    expected = hash_sorted_suffixes(high_memory_spill)
    tracemalloc.start()
    try:
        assert hash_sorted_suffixes(low_memory_spill) == expected
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        high_memory_spill.disk_bytes == 0
        and low_memory_spill.disk_bytes > 10 * peak_bytes
    )


def fibonacci_word(length):
    previous, word = b"b", b"a"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@pytest.mark.parametrize(
    "limit, memory_bytes", [(2, 1 << 20), (100, 1 << 13), (700, 1 << 16)]
)
@pytest.mark.parametrize(
    "data",
    [
        fibonacci_word(3000),
        (random_text(1, 150) * 3 + random_text(1, 150)[::-1]).encode(),
        bytes(random.Random(0).choices(b"\0\xff", k=1000)) * 2,
        (bytes(range(60)) + b"z" * 40 + bytes(range(90, 0, -1)) + b"\1" * 50) * 4,
    ],
    ids=["deep recursion", "copied prose", "two symbols", "long stretches"],
)
def test_recursive_sort_preserves_lcp_values(data, limit, memory_bytes, monkeypatch):
    if limit == 700:
        monkeypatch.setattr(induced_sort, "MAX_NARROW_LENGTH", 100)
    with closing(SpillManager(memory_bytes)) as spill:
        blocks = list(sorted_suffixes(np.frombuffer(data, np.uint8), limit, spill))
    suffix_array = sorted(range(len(data)), key=lambda i: data[i:], reverse=True)
    prefixes = [data[i : i + limit] for i in suffix_array]
    lcp_array = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert np.hstack(blocks).tolist() == [suffix_array, lcp_array]


def resident_peaks(path, lengths, memory_bytes):
    """Return this process's peak RSS in bytes after suffix-sorting a file prefix of each length."""
    peaks = []
    for length in lengths:
        with closing(SpillManager(memory_bytes)) as spill:
            text = SpillableArray(length, np.uint8, spill)
            for offset in range(0, length, 1024):
                text.write(offset, np.fromfile(path, np.uint8, 1024, offset=offset))
            assert (
                sum(len(block[0]) for block in sorted_suffixes(text, 100, spill))
                == length
            )
        peaks.append(
            1024 * int(re.search(r"VmHWM:\s*(\d+)", PROCESS_STATUS.read_text())[1])
        )
    return peaks


@pytest.mark.skipif(not PROCESS_STATUS.exists(), reason="needs Linux's process status")
def test_peak_rss_depends_on_memory_budget_not_shard_size(tmp_path):
    budget, shard_path = 1 << 20, tmp_path / "shard"
    shard_path.write_bytes((random_text(1, 100_000) * 12).encode())
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        small_rss, large_rss = executor.submit(
            resident_peaks, shard_path, [budget, 4 * budget], budget
        ).result()
    # Holding the text in memory would cost one byte per extra input byte, and its suffix array four more.
    assert large_rss - small_rss < 3 * budget


@pytest.mark.parametrize("memory_bytes", [0, 2048, 1 << 20])
def test_spillable_array_scatters_and_gathers_in_batches(memory_bytes):
    rng = np.random.default_rng(0)
    values = rng.integers(1, 999, 2000)
    positions = rng.permutation(2000)
    with closing(SpillManager(memory_bytes)) as spill:
        array = SpillableArray(2000, np.int16, spill)
        array.scatter((block, values[block]) for block in np.array_split(positions, 7))
        index_batches = [
            np.array([-2, 1999, 5, 5]),
            np.empty(0, int),
            rng.integers(0, 2000, (2, 300)),
        ]
        results = list(array.gather(index_batches, np.asarray, 3))
        assert array[0:2000].tolist() == values.tolist()
    padded = np.pad(values, 2)
    for starts, (block, gathered) in zip(index_batches, results, strict=True):
        assert np.array_equal(block, starts)
        assert np.array_equal(gathered, padded[starts[..., None] + [2, 3, 4]])


def test_bucket_queue_pops_lowest_bucket_first_in_fifo_order():
    with closing(SpillManager(0)) as spill:
        queue = BucketQueue(np.array([0, 1, 2, 10]), 2, spill)
        queue.push(np.array([[7, 1, 3], [0, 1, 2]]))
        queue.push(np.array([[1, 0], [3, 4]]))
        popped = []
        while queue:
            block, end = queue.pop()
            popped += [(value, end) for value in block[1]]
    assert spill.disk_bytes == 80
    assert popped == [(4, None), (1, None), (3, None), (0, 10), (2, 10)]


@pytest.mark.parametrize(
    "window, limits",
    [
        (100, Limits()),
        (100, Limits(6, 2000, 100_000)),
        (12, Limits(max_anchor_count=10)),
    ],
    ids=["default", "frequent anchors and small shards", "short window"],
)
def test_concatenated_shared_passages_match_brute_force(spark, window, limits):
    rng = random.Random(window)
    passages = [random_text(n, 60) for n in range(6)] + ["a" * 400, "añb" * 150]

    def sample_substring(seed):
        source = rng.choice([*passages, random_text(seed, 60)])
        start = rng.randrange(100)
        return source[start : start + rng.randrange(60, 300)]

    rows = [
        (n, "".join(sample_substring(f"{n} {i}") for i in range(n % 5)))
        for n in range(80)
    ]
    rows += [(100 + n, passages[0]) for n in range(20)] + [
        (-1, passages[1]),
        (-1, passages[1]),
    ]
    rng.shuffle(rows)
    repeats_df = find_repeats(documents(spark, rows), window, limits)
    assert rows_of(repeats_df) == brute_force_dedup(rows, window)


def test_window_boundaries_and_edge_cases_match_brute_force(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=300))
    texts = [
        text[:150],
        text[150:],
        text[100:200],
        text[:99],
        text[:100],
        "z" * 100,
        "y" * 101,
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (2000, random_text("long", 60_000)[777:]),
        (None, text),
    ]
    actual = rows_of(find_repeats(documents(spark, rows)))
    assert actual == brute_force_dedup(rows)
    spans = [spans for doc_id, _, spans, _ in actual if doc_id in range(7)]
    assert spans == [[], [], [], [], [(0, 100)], [], [(1, 101)]]


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = random_text(1)
    rows = [(1, f"é{shared}é"), (2, f"<©{shared}ñ>"), (3, shared), (4, None), (5, "")]
    rows += [(6, random_text(2)), (6, random_text(3))]
    expected = [rows[0], (2, "<>"), *rows[3:]]
    assert rows_of(remove_repeats(documents(spark, rows))) == rows_of(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    assert rows_of(queries.repeated_bytes(spark, small_data)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(
            read_table_rows(small_data, "documents", "doc_id", "text")
        )
    ]
