"""Distance computations that each task runs on its local block of vectors.

Distance is squared Euclidean, in double precision, rounded to nine decimals so that ties don't
depend on summation order. Distances are estimated with a matrix product and recomputed directly
only where floating-point error could change the rounded result.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.search.arrays import LazyMatrix, find_distinct_rows, pieces

DISTANCE_DECIMALS = 9
DISTANCE_RESOLUTION = 10.0**-DISTANCE_DECIMALS

# Estimates are computed in chunks that fit in the CPU cache.
_PAIRS_PER_CHUNK = 1 << 19
_ENTRIES_PER_CHUNK = 2048
# A query's estimates are split into this many lanes, which are pruned by their minimum first.
_LANES = 128

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
CandidateSet = tuple[np.ndarray, np.ndarray]
# Maps query indices to the current upper bound on the distance of a match.
DistanceBoundFn = Callable[[np.ndarray], np.ndarray]


class SearchBlock(NamedTuple):
    """The queries and entries that one task compares.

    Entries beyond a query's distance limit may be skipped. `visits` lists the candidate sets to
    compare, as (query indices, ascending entry indices); if it is None, all pairs are compared. A
    `plan` instead generates candidate sets lazily from the queries and their current bounds.
    """

    queries: np.ndarray
    entries: np.ndarray | LazyMatrix
    limits: np.ndarray | float = np.inf
    visits: list[CandidateSet] | None = None
    plan: Callable[[np.ndarray, DistanceBoundFn], Iterable[CandidateSet]] | None = None


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def estimate_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Estimate all pairwise query-entry distances, accurate to within `estimate_error`."""
    return _augment_queries(queries) @ _augment_entries(entries).T


def estimate_error(
    sq_norms: np.ndarray, distances: np.ndarray, dimension: int
) -> np.ndarray:
    """Return the error bound of an estimate, given the squared norm of one of its two vectors."""
    return 4 * (dimension + 4) * np.finfo(float).eps * (sq_norms + np.abs(distances))


def iter_query_chunks(n_queries: int, n_entries: int) -> Iterator[slice]:
    """Yield query slices sized so that their distance estimates fit in one chunk."""
    return pieces(
        n_queries, _PAIRS_PER_CHUNK // min(max(n_entries, 1), _ENTRIES_PER_CHUNK)
    )


def knn_search(block: SearchBlock, k: int) -> Pairs:
    """Return (query, entry, distance) for each query's `k` nearest entries.

    Results are sorted by query, then distance, with ties broken by lowest entry index. Duplicate
    queries are searched once.
    """
    unique_idx, inverse_idx = find_distinct_rows(block.queries)
    limits = np.broadcast_to(block.limits, len(inverse_idx))[unique_idx]
    candidates = block.visits and [
        (np.unique(inverse_idx[rows]), cols) for rows, cols in block.visits
    ]
    distances = np.full((len(unique_idx), k), np.inf)
    neighbors = np.zeros((len(unique_idx), k), dtype=np.int64)

    def get_bounds(query: np.ndarray, first_entry: int) -> np.ndarray:
        # Entries with a higher index than the current k-th neighbor lose a tie with it, so they
        # must be nearer by at least DISTANCE_RESOLUTION.
        threshold = distances[query, -1] - DISTANCE_RESOLUTION * (
            neighbors[query, -1] < first_entry
        )
        return np.minimum(limits[query], threshold)

    deduped_block = SearchBlock(
        block.queries[unique_idx], block.entries, limits, candidates, block.plan
    )
    for pairs in _scan_candidates(deduped_block, get_bounds, k):
        _merge_top_k(distances, neighbors, pairs)
    filled = np.isfinite(distances[inverse_idx])
    return (
        np.nonzero(filled)[0],
        neighbors[inverse_idx][filled],
        distances[inverse_idx][filled],
    )


def radius_search(block: SearchBlock, radius: float) -> Iterator[Pairs]:
    """Yield (query, entry, distance) for all pairs at most `radius` apart, in bounded chunks."""
    for query, entry, distance in _scan_candidates(
        block, lambda rows, _: np.full(len(rows), radius)
    ):
        in_radius = distance <= radius
        yield query[in_radius], entry[in_radius], distance[in_radius]


def _scan_candidates(
    block: SearchBlock,
    bound_fn: Callable[[np.ndarray, int], np.ndarray],
    k: int | None = None,
) -> Iterator[Pairs]:
    """Compute distances, chunk by chunk, for pairs that may be within the query's current bound."""
    queries, entries, _, candidates, plan = block
    if plan:
        candidates = plan(queries, lambda rows: bound_fn(rows, 0))
    elif candidates is None:
        candidates = [(np.arange(len(queries)), np.arange(len(entries)))]
    query_factors = _augment_queries(queries)
    for query_rows, entry_rows in candidates:
        for entry_slice in pieces(len(entry_rows), _ENTRIES_PER_CHUNK):
            entry = entry_rows[entry_slice]
            entry_factors = _augment_entries(entries[entry])
            for query_slice in iter_query_chunks(len(query_rows), len(entry)):
                query = query_rows[query_slice]
                chunk = _DistanceChunk(query_factors[query], entry_factors)
                row, column = chunk.shortlist(bound_fn(query, entry[0]), k)
                if len(row):
                    yield query[row], entry[column], chunk.distances(row, column)


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    """Map each query to (-2q, 1, |q|^2), whose dot product with (e, |e|^2, 1) is |q - e|^2."""
    return np.column_stack(
        [-2 * queries, np.ones(len(queries)), squared_norms(queries)]
    )


def _augment_entries(entries: np.ndarray) -> np.ndarray:
    return np.column_stack([entries, squared_norms(entries), np.ones(len(entries))])


class _DistanceChunk:
    """Distance estimates for queries (rows) and entries (columns), padded to equal-length lanes."""

    def __init__(self, query_factors: np.ndarray, entry_factors: np.ndarray):
        self._queries = query_factors
        self._entries = entry_factors
        n_entries = len(entry_factors)
        self._lanes = min(_LANES, n_entries)
        self._estimates = np.empty(
            (len(query_factors), n_entries + -n_entries % self._lanes)
        )
        np.matmul(query_factors, entry_factors.T, out=self._estimates[:, :n_entries])
        self._estimates[:, n_entries:] = np.inf

    def shortlist(
        self, bounds: np.ndarray, k: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, column) for pairs that may be within their row's bound and top `k`."""
        rows = np.flatnonzero(
            self._estimates.min(axis=1) <= self._highest(bounds, slice(None))
        )
        if len(rows) == 0:
            return rows, rows
        by_lane = self._estimates[rows].reshape(len(rows), -1, self._lanes)
        bounds = bounds[rows]
        lane_mins = by_lane.min(axis=1)
        if k is not None and k <= self._lanes:
            bounds = np.minimum(
                bounds,
                np.partition(lane_mins, k - 1, axis=1)[:, k - 1]
                + DISTANCE_RESOLUTION / 2,
            )
        thresholds = self._highest(bounds, rows)[:, None]
        row, lane = np.divmod(np.flatnonzero(lane_mins <= thresholds), self._lanes)
        match_idx, lane_offset = np.nonzero(by_lane[row, :, lane] <= thresholds[row])
        return rows[row[match_idx]], lane_offset * self._lanes + lane[match_idx]

    def distances(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return rounded distances, recomputing those whose estimate could round either way."""
        distances = np.maximum(self._estimates[row, column], 0)
        error = self._error(distances, row)
        lower = (distances - error).round(DISTANCE_DECIMALS)
        upper = (distances + error).round(DISTANCE_DECIMALS)
        ambiguous = np.flatnonzero(lower != upper)
        for chunk in pieces(len(ambiguous), _ENTRIES_PER_CHUNK):
            pair = ambiguous[chunk]
            diffs = (
                self._queries[row[pair], :-2] / -2 - self._entries[column[pair], :-2]
            )
            distances[pair] = squared_norms(diffs)
        return distances.round(DISTANCE_DECIMALS)

    def _error(self, distances: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return estimate_error(
            self._queries[rows, -1], distances, self._queries.shape[1] - 2
        )

    def _highest(self, distances: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Return an upper bound on each distance's estimate, kept finite to exclude the padding."""
        upper = distances + DISTANCE_RESOLUTION / 2 + 2 * self._error(distances, rows)
        return np.minimum(upper, np.finfo(float).max)


def _merge_top_k(
    distances: np.ndarray, neighbors: np.ndarray, new_pairs: Pairs
) -> None:
    """Merge new pairs into each query's sorted top-k `distances` and `neighbors`, in place."""
    rows = np.unique(new_pairs[0])
    k = distances.shape[1]
    old_pairs = np.repeat(rows, k), neighbors[rows].ravel(), distances[rows].ravel()
    query, entry, distance = map(np.concatenate, zip(old_pairs, new_pairs))
    order = np.lexsort((entry, distance, query))
    # Deduplicate pairs that appear in more than one candidate set.
    is_first = (
        np.diff(query[order], prepend=-1) | np.diff(entry[order], prepend=-1)
    ) != 0
    order = order[is_first | np.isinf(distance[order])]
    top_idx = order[np.searchsorted(query[order], rows)[:, None] + np.arange(k)]
    distances[rows], neighbors[rows] = distance[top_idx], entry[top_idx]
