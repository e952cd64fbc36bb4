"""Prefilter candidate pairs in float32, so that few distances need to be computed in float64."""

from collections.abc import Iterable, Iterator

import numpy as np

from tillhouse.search import arrays, kernel

_ENTRIES_PER_CHUNK = 256
_QUERIES_PER_CHUNK = 1024
# Larger sums could overflow float32, so those queries bypass the prefilter.
_MAX_SAFE_SUM = 1e30


def to_float32_matrix(entries: arrays.LazyMatrix) -> np.ndarray:
    """Convert all vectors to one float32 matrix, which takes half the memory of float64."""
    matrix = np.empty((len(entries), entries.dimension), np.float32)
    with np.errstate(over="ignore"):
        for chunk in arrays.pieces(len(entries), _QUERIES_PER_CHUNK):
            matrix[chunk] = entries[np.arange(chunk.start, chunk.stop)]
    return matrix


def prefilter_candidates(
    candidates: Iterable[kernel.CandidateSet],
    queries: np.ndarray,
    entries: np.ndarray,
    bound_fn: kernel.DistanceBoundFn,
) -> Iterator[kernel.CandidateSet]:
    """Yield candidate sets in chunks, dropping queries and entries that the bounds rule out."""
    sq_norms = kernel.squared_norms(queries)
    rel_error = 4 * (queries.shape[1] + 4) * float(np.finfo(np.float32).eps)
    query_factors = np.ones((len(queries), queries.shape[1] + 1), np.float32)
    with np.errstate(over="ignore"):
        np.multiply(queries, -2, out=query_factors[:, :-1])
    for query_rows, entry_rows in candidates:
        for chunk in arrays.pieces(len(entry_rows), _ENTRIES_PER_CHUNK):
            limits = bound_fn(query_rows) + kernel.DISTANCE_RESOLUTION
            row_sq_norms = sq_norms[query_rows]
            sums = limits + row_sq_norms
            thresholds = np.where(
                sums < _MAX_SAFE_SUM, limits - row_sq_norms + rel_error * sums, np.inf
            )
            query_mask, entry_mask = _mask_within_thresholds(
                query_factors, query_rows, entries[entry_rows[chunk]], thresholds
            )
            if query_mask.any():
                yield query_rows[query_mask], entry_rows[chunk][entry_mask]


def _mask_within_thresholds(
    query_factors: np.ndarray,
    query_rows: np.ndarray,
    entries: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and entry masks for pairs whose |e|^2 - 2qe is NaN or at most the threshold."""
    query_mask = np.zeros(len(query_rows), bool)
    entry_mask = np.zeros(len(entries), bool)
    with np.errstate(over="ignore", invalid="ignore"):
        entry_factors = np.column_stack([entries, kernel.squared_norms(entries)])
        for chunk in arrays.pieces(len(query_rows), _QUERIES_PER_CHUNK):
            estimates = entry_factors @ query_factors[query_rows[chunk]].T
            query_mask[chunk] = may_match = ~(estimates.min(axis=0) > thresholds[chunk])
            entry_mask |= ~(estimates[:, may_match] > thresholds[chunk][may_match]).all(
                axis=1
            )
    return query_mask, entry_mask
