import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedhouse.llm import queries, simhash
from feedhouse.llm.simhash import (
    find_pairs_within_radius,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    read_table_rows,
    words,
)
from tests.support import make_df, rows_of


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, radius=3):
    """Map each fingerprint to the minimum doc ID in its connected component."""
    component_ids = {}
    for doc_id, start in sorted(row for row in fingerprints if row[0] is not None):
        frontier = set() if start in component_ids else {start}
        while frontier:
            component_ids |= dict.fromkeys(frontier, doc_id)
            frontier = {
                other
                for _, other in fingerprints
                if other not in component_ids
                and any((other ^ f).bit_count() <= radius for f in frontier)
            }
    return component_ids


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def make_near_duplicate_fingerprints(count, seed):
    """Generate fingerprints by repeatedly flipping one to six bits of an earlier one."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return values


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    values = make_near_duplicate_fingerprints(300, radius) + [0, 0]
    bucket_ends = np.repeat([1, 64, 200, 302], [1, 63, 136, 102])
    pair_batches = find_pairs_within_radius(
        np.array(values, np.uint64), bucket_ends, radius
    )
    assert sorted(
        pair for lefts, rights in pair_batches for pair in zip(lefts, rights)
    ) == [
        (a, b)
        for a, b in combinations(range(302), 2)
        if b < bucket_ends[a] and (values[a] ^ values[b]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    fingerprints = list(enumerate(make_near_duplicate_fingerprints(1200, 0)))
    df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(n, to_signed_int64(v)) for n, v in fingerprints],
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: df)
    component_ids = brute_force_components(fingerprints)
    groups_df = find_near_duplicate_groups(df, max_bucket=12)
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (n, component_ids[value]) for n, value in fingerprints
    ]


def test_groups_and_removes_near_duplicates_with_edge_cases(spark):
    base = words("base", 3000)
    edited_rows = [
        (n, " ".join([*base[: n * 9], "Édit", *base[n * 9 + 1 :]]))
        for n in range(1, 20)
    ]
    rows = [
        *edited_rows,
        (30, "One\tTWO"),
        (31, " one two\r\n"),
        (32, "É"),
        (33, "é"),
        *edge_case_rows(),
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = brute_force_components(fingerprints)
    docs_df = documents(spark, rows)
    expected = sort_rows(
        (doc_id, to_signed_int64(value), component_ids.get(value))
        for doc_id, value in fingerprints
    )
    assert rows_of(find_near_duplicate_groups(docs_df)) == expected

    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == sort_rows(
        zip({None, *component_ids.values()})
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_data):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in sorted(fingerprints)
    ]
    assert rows_of(queries.near_duplicate_groups(spark, medium_data)) == expected
