"""Candidate generation for sparse vectors, using posting lists and prefix filtering.

Positions are ordered by ascending frequency, and a vector's suffix norm is its L2 norm from a given
position onwards. The dot product of two vectors is at most the product of their suffix norms at
their first shared position, so they need only be compared at positions where that bound is large
enough. Frequent terms come last, where suffix norms are small, and so generate few candidates.
This is the prefix filter of
Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search With Prefix L-2 Norm Bounds" (2014).
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.search import arrays, kernel

# Each posting list is scanned in bands of this many entries, by descending suffix norm.
_ENTRIES_PER_BAND = 256
# Margin that exceeds the float32 rounding error in a squared suffix norm.
_TOLERANCE = 1e-6


def iter_posting_candidates(
    queries: np.ndarray, entries: np.ndarray, bound_fn: kernel.DistanceBoundFn, k: int
) -> Iterator[kernel.CandidateSet]:
    """Yield candidate sets that cover each query's `k` nearest entries. Pairs may repeat."""
    is_nonzero = entries != 0
    # Among entries that share no position with a query, all non-empty vectors tie, as do all empty
    # ones, so the first `k` of each group are sufficient.
    has_terms = is_nonzero.any(axis=1)
    for mask in has_terms, ~has_terms:
        yield np.arange(len(queries)), np.flatnonzero(mask)[:k]

    rarest_first = np.argsort(is_nonzero.sum(axis=0))
    postings = _iter_posting_tails(queries, rarest_first), _iter_posting_tails(
        entries, rarest_first
    )
    for (query_rows, query_suffix_norms), (entry_rows, entry_suffix_norms) in zip(
        *postings
    ):
        largest_first = np.argsort(-entry_suffix_norms)
        for band_slice in arrays.pieces(len(entry_rows), _ENTRIES_PER_BAND):
            band = largest_first[band_slice]
            # Unit vectors are within distance d if their dot product is at least 1 - d / 2.
            may_match = (
                query_suffix_norms * entry_suffix_norms[band[0]]
                >= 1 - bound_fn(query_rows) / 2 - kernel.DISTANCE_RESOLUTION
            )
            query_rows = query_rows[may_match]
            query_suffix_norms = query_suffix_norms[may_match]
            if len(query_rows) == 0:
                break
            yield query_rows, np.sort(entry_rows[band])


def _iter_posting_tails(
    vectors: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each position's posting list and the suffix norms of its vectors at that position."""
    row, position = np.divmod(np.flatnonzero(vectors != 0), vectors.shape[1])
    postings = arrays.split_by_group(row, position, len(positions))
    sq_suffix_norms = np.full(len(vectors), 1 + _TOLERANCE)
    for position in positions:
        rows = postings[position]
        yield rows, np.sqrt(sq_suffix_norms[rows])
        sq_suffix_norms[rows] -= np.square(vectors[rows, position], dtype=float)
