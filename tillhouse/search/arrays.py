"""Conversions between Arrow columns and NumPy matrices, and related array helpers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a column of dense or sparse vectors to a float64 matrix, skipping nulls."""
    values = pc.list_flatten(vectors)
    if not pa.types.is_struct(values.type):
        return values.to_numpy().astype(np.float64, copy=False).reshape(-1, dimension)
    n_terms = pc.list_value_length(vectors).drop_null().to_numpy()
    indices, weights = (field.to_numpy() for field in values.flatten())
    matrix = np.zeros((len(n_terms), dimension))
    matrix[np.repeat(np.arange(len(n_terms)), n_terms), indices] = weights
    return matrix


@dataclass(frozen=True)
class LazyMatrix:
    """A matrix view of a non-null vector column that converts rows on demand to save memory."""

    vectors: pa.Array
    dimension: int

    def __len__(self) -> int:
        return len(self.vectors)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        return as_matrix(self.vectors.take(rows), self.dimension)


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow column of dense vectors."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def find_distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct row's first index and the inverse mapping, as in `np.unique`."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first_idx, inverse = np.unique(row_bytes, return_index=True, return_inverse=True)
    return first_idx, inverse


def split_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Split `values` by zero-based group ID, preserving order within each group."""
    end_offsets = np.bincount(group_ids, minlength=n_groups).cumsum()
    return np.split(values[np.argsort(group_ids, kind="stable")], end_offsets[:-1])


def pieces(total: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `chunk_size` that cover `total` items."""
    return (
        slice(start, min(start + chunk_size, total))
        for start in range(0, total, chunk_size)
    )
