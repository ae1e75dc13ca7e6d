"""Detect benchmark contamination in training documents with spaced seeds, using no UDFs.

A document overlaps a benchmark item when they share a window of words, allowing a few
substitutions. A spaced seed hashes only the words at the ``#`` positions of a fixed mask, so it
tolerates substitutions that would break every contiguous n-gram with the same number of words.
Documents and items are joined on seed, and each hit is then verified word by word. Words are
lowercased runs of letters and digits, so matching ignores case, whitespace and punctuation.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feedhouse.functions.keys import fingerprint
from feedhouse.llm.frames import MAX_BROADCAST_ROWS, merge_spans, pack_rows
from feedhouse.operators.partitioning import attach, repartition_small_scan
from feedhouse.storage.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _find_uncovered_substitutions(
    masks: tuple[str, ...], window: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that make all ``masks`` miss a window, or None."""
    seeds = [
        {shift + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    patterns = combinations(range(window), substitutions)
    return next(
        (p for p in patterns if not any(seed.isdisjoint(p) for seed in seeds)), None
    )


@dataclass(frozen=True)
class OverlapRule:
    """Overlap thresholds and seed masks, validated to produce no false negatives.

    An item's window is ``window`` words, or the whole item if it is shorter. The number of allowed
    substitutions is proportional to the window length, rounded down. The defaults allow none for
    up to six words, one for seven to twelve, and two for thirteen.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self):
        if (
            positions := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(
                f"No mask finds a window with substitutions at {positions}."
            )

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks for a window of ``length`` words.

        Short windows use the highest-weight lossless mask with evenly spaced gaps or no gaps.
        """
        if length == self.window:
            return self.masks
        tolerance = self.substitutions * length // self.window
        periodic_masks = [("#" * run + "-") * length for run in range(1, length + 1)]
        masks = [
            mask[:span] for span in range(1, length + 1) for mask in periodic_masks
        ]
        lossless = [
            mask
            for mask in masks
            if _find_uncovered_substitutions((mask,), length, tolerance) is None
        ]
        return (max(lossless, key=lambda mask: mask.count("#")),)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns, and items of any length are checked. An
    overlap is a maximal document span covered by matching windows from one item. Its fields are
    ``item_id``, ``first_word`` (zero-based), ``n_words`` and the best window's ``n_substituted``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are
    searched in full. Benchmark items are deduplicated, distinct items sharing a passage are all
    reported, and duplicate documents get the same result. Extra columns are ignored.

    The benchmark is broadcast if it has at most ``max_broadcast_seeds`` seeds, so only verified
    windows are shuffled. Larger benchmarks use a shuffle join and produce the same result.
    """
    df = _with_overlaps(
        documents.select("doc_id", "text"), benchmark, rule, max_broadcast_seeds
    )
    overlaps = coalesce("overlaps", array()).alias("overlaps")
    return df.select(
        "doc_id", col("overlaps").isNotNull().alias("contaminated"), overlaps
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop the rows of ``documents`` that :func:`find_contamination` would flag."""
    df = _with_overlaps(documents, benchmark, rule, max_broadcast_seeds)
    return df.filter(col("overlaps").isNull()).select("row.*")


def _with_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    max_broadcast_seeds: int,
) -> DataFrame:
    keyed_df = pack_rows(repartition_small_scan(documents)).withColumns(
        {"doc_id": col("row.doc_id"), "key": fingerprint("row.doc_id", "row.text")}
    )
    words_df = keyed_df.select("key", _words("row.text").alias("words"))
    matches_df = _verify_hits(
        _find_seed_hits(words_df, benchmark, rule, max_broadcast_seeds), rule
    )
    overlap = struct(
        "item_id",
        col("start").alias("first_word"),
        (col("end") - col("start")).alias("n_words"),
        "n_substituted",
    )
    overlaps_df = (
        merge_spans(
            matches_df,
            ["key", "item_id"],
            F.min("n_substituted").alias("n_substituted"),
        )
        .groupBy("key")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )
    return keyed_df.join(overlaps_df, "key", "left")


def _find_seed_hits(
    words_df: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    max_broadcast_seeds: int,
) -> DataFrame:
    """Return one row per seed match, with document offset ``at`` and item offset ``item_at``."""
    items_df = benchmark.select("item_id", _words("text").alias("words")).distinct()
    window = least(size("words"), lit(rule.window))
    items_df = items_df.withColumns(
        {"item": fingerprint("item_id", "words"), "window": window}
    )
    items_df = materialize(items_df.filter("window > 0"), "benchmark-items")
    lengths, n_words = items_df.agg(collect_set("window"), F.sum(size("words"))).first()
    sizes_by_mask = {mask: [rule.window] for mask in rule.masks}
    for length in sorted(lengths):
        for mask in rule.masks_for(length):
            sizes_by_mask.setdefault(mask, []).append(length)

    # Deduplicate each item's seeds by context, since duplicates would find the same overlaps.
    context = [get("words", col("at") + i) for i in range(1 - rule.window, rule.window)]
    seed_cols = [
        when(col("window").isin(sizes), _seed_hash(mask))
        for mask, sizes in sizes_by_mask.items()
    ]
    item_seeds = (
        _seeds(items_df, seed_cols)
        .groupBy("item", "seed", array(*context))
        .agg(F.min("at").alias("item_at"))
        .select("item", "seed", "item_at")
    )
    items_df = items_df.withColumnRenamed("words", "item_words")
    doc_seeds = _seeds(words_df, [_seed_hash(mask) for mask in sizes_by_mask])
    if (n_words or 0) * len(rule.masks) <= max_broadcast_seeds:
        return doc_seeds.join(broadcast(item_seeds), "seed").join(
            broadcast(items_df), "item"
        )
    hits_df = attach(doc_seeds.drop("words"), item_seeds, ["seed"])
    return attach(hits_df, items_df, ["item"]).join(
        words_df.dropDuplicates(["key"]), "key"
    )


def _words(text_col: str) -> Column:
    words = regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def _seed_hash(mask: str) -> Column:
    """Hash the ``words`` selected by ``mask`` at offset ``at``; return null if out of bounds."""
    pos = col("at")
    selected_words = [get("words", pos + offset) for offset in _mask_offsets(mask)]
    return when(pos + len(mask) <= size("words"), xxhash64(lit(mask), *selected_words))


def _seeds(words_df: DataFrame, seed_cols: list[Column]) -> DataFrame:
    """Explode ``words_df`` into one row per word offset ``at`` and non-null ``seed``."""
    positions_df = words_df.withColumn("at", explode(sequence(lit(0), size("words"))))
    return positions_df.withColumn("seed", explode(array(*seed_cols))).dropna(
        subset="seed"
    )


def _verify_hits(hits_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit that fit both texts and meet the substitution limit."""
    pos, item_pos, lookback, window = map(col, ("at", "item_at", "back", "window"))
    lookahead = least(size("words") - pos, size("item_words") - item_pos, window)
    low = window - lookahead
    high = least(pos, item_pos, window - 1)
    windows_df = hits_df.withColumn(
        "back", explode(when(low <= high, sequence(low, high)))
    )
    # Positions past the end of a short item are null and do not count as mismatches.
    mismatches = [
        when(
            get("words", pos - lookback + i)
            != get("item_words", item_pos - lookback + i),
            1,
        )
        for i in range(rule.window)
    ]
    scored_df = windows_df.groupBy(
        "key",
        "item_id",
        (pos - lookback).alias("start"),
        (pos - lookback + window).alias("end"),
    ).agg(F.min(reduce(add, map(zeroifnull, mismatches))).alias("n_substituted"))
    length = col("end") - col("start")
    return scored_df.filter(
        col("n_substituted") * rule.window <= rule.substitutions * length
    )
