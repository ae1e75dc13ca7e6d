"""Top-k search over impact-sorted posting lists without random access.

Implements NRA from Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003).
Lists are read sequentially in batches that double in size. A document's lower bound is its partial
score. Its upper bound adds the next impact of every list that may still contain it.
"""

from typing import NamedTuple

import numpy as np

from feedhouse.functions.arrays import concat_ranges


class ImpactLists(NamedTuple):
    """The postings of one shard, sorted by term and then by descending impact.

    The posting list of term t spans ``offsets[t]`` to ``offsets[t + 1]``. ``documents`` holds
    zero-based indices, and ``least_impacts`` holds a lower bound on each document's impacts.
    """

    offsets: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    least_impacts: np.ndarray


class TopKResult(NamedTuple):
    """The top documents, their final scores, and the number of postings read."""

    documents: np.ndarray
    scores: np.ndarray
    postings_read: int


def find_top_k(
    index: ImpactLists,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
    min_score: int = 1,
) -> TopKResult:
    """Return the top k documents scoring at least ``min_score``, including ties at rank k.

    A score is the sum over ``terms`` of the term's weight times its impact in the document. The
    *threshold* is the k-th largest lower bound, and a document is pruned once its upper bound falls
    below it. When unseen documents cannot reach the threshold either, only lists that may still
    contain a candidate are advanced. The search ends when no such list remains, at which point
    every candidate's bounds have converged.
    """
    cursors = index.offsets[terms]
    ends = index.offsets[terms + 1]
    lower = np.zeros(len(index.least_impacts), np.int64)
    is_candidate = np.ones(len(lower), bool)
    seen_docs = np.empty(0, np.int64)
    seen_terms = np.empty(0, np.int64)
    is_active = cursors < ends
    batch_size = k
    threshold = min_score
    while is_active.any():
        counts = np.minimum(ends - cursors, batch_size) * is_active
        posting_idx = concat_ranges(cursors, counts)
        term_idx = np.repeat(np.arange(len(terms)), counts)
        np.add.at(
            lower,
            index.documents[posting_idx],
            index.impacts[posting_idx] * weights[term_idx],
        )
        seen_docs = np.append(seen_docs, index.documents[posting_idx])
        seen_terms = np.append(seen_terms, term_idx)
        cursors = cursors + counts
        batch_size = 2 * batch_size

        candidates = np.flatnonzero(is_candidate & (lower > 0))
        if len(candidates) >= k:
            threshold = max(threshold, np.partition(lower[candidates], -k)[-k])
        next_impacts = index.impacts.take(cursors, mode="clip") * (cursors < ends)
        if next_impacts @ weights >= threshold:
            is_active = next_impacts * weights > 0
            continue

        # Once a list's impacts fall below a document's minimum, its remainder cannot contain it.
        is_relevant = is_candidate[seen_docs] & (
            next_impacts[seen_terms] >= index.least_impacts[seen_docs]
        )
        seen_docs = seen_docs[is_relevant]
        seen_terms = seen_terms[is_relevant]
        upper = lower.copy()
        upper[candidates] += _sum_at_or_above(
            next_impacts, next_impacts * weights, index.least_impacts[candidates]
        )
        np.subtract.at(upper, seen_docs, (next_impacts * weights)[seen_terms])
        is_candidate &= upper >= threshold

        n_possible = np.searchsorted(
            np.sort(index.least_impacts[is_candidate]), next_impacts, "right"
        )
        n_seen = np.bincount(seen_terms[is_candidate[seen_docs]], minlength=len(terms))
        is_active = (next_impacts * weights > 0) & (n_possible > n_seen)

    top_docs = np.flatnonzero(is_candidate & (lower >= threshold))
    return TopKResult(
        top_docs, lower[top_docs], int((cursors - index.offsets[terms]).sum())
    )


def _sum_at_or_above(
    keys: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each bound, sum the ``values`` whose key is greater than or equal to it."""
    order = keys.argsort()
    prefix_sums = np.concatenate([[0], np.cumsum(values[order])])
    return prefix_sums[-1] - prefix_sums[np.searchsorted(keys[order], bounds)]
