import random
import re
from itertools import combinations, groupby

import pytest

from feedhouse.llm import queries
from feedhouse.llm.decontamination import (
    OverlapRule,
    find_contamination,
    remove_contaminated,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_table_rows,
    words,
)
from tests.support import get_executed_plan, make_df, rows_of, settings

BENCHMARK = "item_id bigint, text string"


def substitute_tokens(tokens, positions):
    return " ".join(
        "zzz" if i in positions else token for i, token in enumerate(tokens)
    )


def brute_force_overlaps(text, item):
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", part.lower()) for part in (text, item)
    )
    return any(
        sum(a != b for a, b in zip(doc_tokens[i : i + 13], item_tokens[j : j + 13]))
        <= 2
        for i in range(len(doc_tokens) - 12)
        for j in range(len(item_tokens) - 12)
    )


def test_detects_overlaps_with_at_most_two_substitutions(spark):
    item = words("item", 13)
    patterns = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, f"{random_text(n, n % 3)} {substitute_tokens(item, p)}")
        for n, p in enumerate(patterns)
    ]
    benchmark_df = make_df(spark, BENCHMARK, [(7, " ".join(item))])
    result_df = find_contamination(documents(spark, rows), benchmark_df)
    for doc_id, _, overlaps in result_df.collect():
        num_substitutions = len(patterns[doc_id])
        assert overlaps == (
            [(7, doc_id % 3, 13, num_substitutions)] if num_substitutions <= 2 else []
        )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10_000])
def test_partial_and_modified_excerpts_match_brute_force(spark, max_broadcast_seeds):
    items = [words(f"item {number}", 45) for number in range(3)]
    excerpts = [items[n % 3][n % 7 : 12 + n % 30] for n in range(120)]
    rows = [
        (
            n,
            f"{random_text(n, 9)} {substitute_tokens(excerpts[n], range(0, 45, 3 + n % 5))}",
        )
        for n in range(120)
    ]
    benchmark_df = make_df(
        spark, BENCHMARK, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    expected = [
        (n, any(brute_force_overlaps(text, " ".join(item)) for item in items))
        for n, text in rows
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            documents(spark, rows),
            benchmark_df,
            max_broadcast_seeds=max_broadcast_seeds,
        )
        assert rows_of(result_df, "doc_id", "contaminated") == expected
    assert 20 < sum(contaminated for _, contaminated in expected) < 100


def brute_force_covered_spans(tokens, item):
    window_size, covered = min(len(item), 13), set()
    for i in range(len(tokens) - window_size + 1):
        for j in range(len(item) - window_size + 1):
            if (
                sum(map(str.__ne__, tokens[i : i + window_size], item[j:]))
                <= 2 * window_size // 13
            ):
                covered.update(range(i, i + window_size))
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(tokens)), covered.__contains__)
        if is_covered
    ]
    return [(run[0], len(run)) for run in runs]


def test_spans_match_brute_force_across_item_lengths(spark):
    rng = random.Random(3)
    items = [rng.choices("abc", k=size) for size in range(1, 21)]
    doc_tokens = [
        rng.choices("abc", k=5)
        + substitute_tokens(item, [i, j]).split()
        + rng.choices("abc", k=3)
        for item in items
        for i in range(len(item) + 1)
        for j in (i, rng.randrange(len(item)))
    ]
    benchmark_df = make_df(
        spark, BENCHMARK, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    result_df = find_contamination(
        documents(spark, list(enumerate(map(" ".join, doc_tokens)))), benchmark_df
    )
    for doc_id, _, overlaps in result_df.collect():
        assert [overlap[:3] for overlap in overlaps] == [
            (n, *span)
            for n, item in enumerate(items)
            for span in brute_force_covered_spans(doc_tokens[doc_id], item)
        ]


def test_repetitive_text_yields_single_overlap(spark):
    benchmark_df = make_df(spark, BENCHMARK, [(7, "0 " * 61)])
    result_df = find_contamination(
        documents(spark, [(1, "x " + "0 " * 20_000)]), benchmark_df
    )
    assert rows_of(result_df) == [(1, True, [(7, 0, 20_001, 0)])]


def test_remove_contaminated_handles_edge_case_documents_and_items(spark):
    item = words("a", 30)
    short_item = words("b", 8)
    tiny_item = words("c", 4)
    items = [(1, item), (1, item), (None, short_item), (3, tiny_item)]
    benchmark_rows = [(item_id, " ".join(tokens)) for item_id, tokens in items] + [
        (4, None),
        (5, ""),
    ]
    clean_rows = [
        *edge_case_rows(),
        (1, substitute_tokens(short_item, [0, 7])),
        (2, substitute_tokens(tiny_item, [1])),
    ]
    clean_rows.append((3, random_text("other")))
    contaminated_rows = [
        (1, substitute_tokens(short_item, [7])),
        (2, " ".join(tiny_item)),
        (3, ",\n".join(word.replace("a", "A") for word in item)),
        (None, " ".join(short_item)),
        (4, f"{random_text('long', 60_000)} {' '.join(item)}"),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    clean_df = remove_contaminated(docs_df, make_df(spark, BENCHMARK, benchmark_rows))
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df) == rows_of(documents(spark, clean_rows))


def test_empty_tables(spark):
    benchmark_df, empty_df = (
        make_df(spark, BENCHMARK, rows) for rows in ([(1, random_text(1))], [])
    )
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    assert rows_of(
        find_contamination(documents(spark, [(1, random_text(1))]), empty_df)
    ) == [(1, False, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        OverlapRule(masks=("#######",))


def test_benchmark_overlaps_query_flags_contaminated_documents(spark, medium_data):
    items = [text for (text,) in read_table_rows(medium_data, "benchmark", "text")]
    texts = dict(read_table_rows(medium_data, "documents", "doc_id", "text"))
    flags = rows_of(
        queries.benchmark_overlaps(spark, medium_data), "doc_id", "contaminated"
    )
    assert [(doc_id,) for doc_id, _ in flags] == sort_rows(zip(texts))
    for doc_id, contaminated in flags:
        if any(item in texts[doc_id] for item in items):
            assert contaminated
        elif contaminated:
            assert any(brute_force_overlaps(texts[doc_id], item) for item in items)
