"""Traverse linked lists, such as the pages of a paginated listing, from start to end."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from feedhouse.operators.partitioning import attach
from feedhouse.operators.ranking import first_rows
from feedhouse.storage.scratch import materialize

SHORT_CHAIN = 256


def follow_chains(
    links: DataFrame,
    chain_keys: Sequence[str],
    start: str,
    max_short_length: int = SHORT_CHAIN,
) -> DataFrame:
    """Return the links reachable from ``start`` in each chain, with their 1-based ``position``.

    ``links`` has one row per chain and ``link``, with its ``next_link`` and a ``size``. ``offset``
    is the cumulative size of the preceding links. Traversal stops at a link that has no row, which
    is still returned, or before revisiting a link.

    Chains of at most ``max_short_length`` rows are aggregated and traversed in a single row. Longer
    chains are never collected into one row: they take O(log n) joins for a chain of length n.
    """
    chain_keys = list(chain_keys)
    long_chains = (
        links.groupBy(*chain_keys).count().filter(col("count") > max_short_length)
    )
    if long_chains.isEmpty():
        return _walk_in_row(links, chain_keys, start)
    long_chains = materialize(long_chains, "long-chains")
    short_paths = _walk_in_row(
        attach(links, long_chains, chain_keys, "left_anti"), chain_keys, start
    )
    long_paths = _walk_by_doubling(
        attach(links, long_chains, chain_keys, "left_semi"), chain_keys, start
    )
    return short_paths.unionByName(long_paths)


def _walk_in_row(links: DataFrame, chain_keys: list[str], start: str) -> DataFrame:
    def make_entry(link: Column, offset: Column) -> Column:
        return struct(link.alias("link"), offset.cast("bigint").alias("offset"))

    def extend_path(path: Column, _: Column) -> Column:
        last = element_at(path, -1)
        hop = try_element_at(col("hops"), last["link"])
        can_extend = hop.isNotNull() & ~array_contains(path["link"], hop["next_link"])
        extended = array_append(
            path, make_entry(hop["next_link"], last["offset"] + hop["size"])
        )
        return when(can_extend, extended).otherwise(path)

    hops = map_from_entries(collect_list(struct("link", struct("next_link", "size"))))
    path = aggregate(
        map_keys("hops"), array(make_entry(lit(start), lit(0))), extend_path
    )
    return (
        links.groupBy(*chain_keys)
        .agg(hops.alias("hops"))
        .select(*chain_keys, posexplode(path).alias("index", "stop"))
        .select(
            *chain_keys,
            "stop.link",
            (col("index") + 1).alias("position"),
            "stop.offset",
        )
    )


def _walk_by_doubling(links: DataFrame, chain_keys: list[str], start: str) -> DataFrame:
    """Traverse by pointer jumping: ``jumps`` points ``stride`` links ahead, doubling each pass."""
    jumps = links.select(*chain_keys, "link", "next_link", col("size").cast("bigint"))
    start_columns = {
        "link": lit(start),
        "position": lit(1),
        "offset": lit(0).cast("bigint"),
    }
    visited = links.select(*chain_keys).distinct().withColumns(start_columns)
    stride = 1
    while True:
        successors = visited.join(jumps, [*chain_keys, "link"]).select(
            *chain_keys,
            col("next_link").alias("link"),
            (col("position") + stride).alias("position"),
            (col("offset") + col("size")).alias("offset"),
        )
        first_visits = first_rows(
            visited.unionByName(successors), [*chain_keys, "link"], ["position"]
        )
        visited = materialize(first_visits, "reached-links")
        stride *= 2
        if visited.filter(col("position") == stride).isEmpty():
            return visited
        next_jumps = jumps.toDF(*chain_keys, "next_link", "target", "more")
        doubled = jumps.join(next_jumps, [*chain_keys, "next_link"]).select(
            *chain_keys,
            "link",
            col("target").alias("next_link"),
            (col("size") + col("more")).alias("size"),
        )
        jumps = materialize(doubled, "link-jumps")
