"""k-means clustering for fitting the cell centroids of a vector index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, lit

from tillhouse.search import arrays, kernel
from tillhouse.search.index import VectorIndex
from tillhouse.search.sums import sum_over_vectors

_SEED = 7
_KMEANS_ITERATIONS = 8
_FAN_IN = 32
_WEIGHTED_POINT_SCHEMA = "embedding array<double>, weight double"


class Clustering(NamedTuple):
    """A vector is assigned to the cell of its nearest pivot; `centres` holds the cell means."""

    pivots: np.ndarray
    centres: np.ndarray


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid. Equal vectors always get the same index."""
    cell_ids = np.empty(len(vectors), dtype=np.int32)
    for chunk in kernel.iter_query_chunks(len(vectors), len(centroids)):
        batch = vectors[chunk]
        estimates = kernel.estimate_distances(batch, centroids)
        min_distances = estimates.min(axis=1)
        error = kernel.estimate_error(
            kernel.squared_norms(batch), min_distances, batch.shape[1]
        )
        candidates = np.flatnonzero(estimates <= (min_distances + 2 * error)[:, None])
        row_idx, centroid_idx = np.divmod(candidates, len(centroids))
        order = np.lexsort(
            (kernel.squared_norms(batch[row_idx] - centroids[centroid_idx]), row_idx)
        )
        cell_ids[chunk] = centroid_idx[
            order[np.searchsorted(row_idx, np.arange(len(batch)))]
        ]
    return cell_ids


def assign_cell(spark: SparkSession, vector: Column, centroids: np.ndarray) -> Column:
    """Return the vector's nearest centroid as a struct column of `cell` and `distance`."""
    centroids_bc = spark.sparkContext.broadcast(centroids)

    @arrow_udf("struct<cell: int, distance: double>")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        matrix = arrays.as_matrix(vectors, centroids_bc.value.shape[1])
        cell_ids = find_nearest_centroids(matrix, centroids_bc.value)
        distances = kernel.squared_norms(matrix - centroids_bc.value[cell_ids])
        return pa.StructArray.from_arrays([cell_ids, distances], ["cell", "distance"])

    # Nondeterministic so that the optimizer cannot run the UDF before invalid vectors are filtered out.
    return find_nearest_cell.asNondeterministic()(vector)


def fit_weighted_centroids(
    points: np.ndarray, weights: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means locally and return at most `n_cells` centroids with their weights."""
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
    first_idx, inverse = arrays.find_distinct_rows(points + 0.0)
    points, weights = points[first_idx], np.bincount(inverse, weights)
    if len(points) <= n_cells:
        return points, weights
    init_weights = np.sqrt(weights)
    centroids = np.random.default_rng(_SEED).choice(
        points, n_cells, replace=False, p=init_weights / init_weights.sum()
    )
    for _ in range(_KMEANS_ITERATIONS):
        batches = (
            points[chunk] for chunk in kernel.iter_query_chunks(len(points), n_cells)
        )
        cell_ids = np.concatenate(
            [kernel.estimate_distances(batch, centroids).argmin(1) for batch in batches]
        )
        sizes = np.bincount(cell_ids, weights, n_cells)
        centroids = (
            _sum_by_cell(points * weights[:, None], cell_ids, n_cells)[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return centroids, sizes[sizes > 0]


def fit_approximate_centroids(
    index: VectorIndex, n_entries: int, n_cells: int
) -> np.ndarray:
    """Fit up to `n_cells` centroids in one pass over all entries, ordered so nearby ones are adjacent.

    Each partition is summarized as weighted centroids, which are then merged by tree reduction; see
    Guha et al., "Clustering Data Streams" (2000).
    """
    dimension = index.dimension
    max_points = max(index.block_rows, _FAN_IN * n_cells)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        points = np.empty((0, dimension))
        weights = np.empty(0)
        for batch in batches:
            if len(points) + len(batch) > max_points:
                points, weights = fit_weighted_centroids(points, weights, n_cells)
            points = np.vstack(
                [points, arrays.as_matrix(batch["embedding"], dimension)]
            )
            weights = np.append(weights, batch["weight"])
        if len(points):
            points, weights = fit_weighted_centroids(points, weights, n_cells)
            yield pa.record_batch(
                {"embedding": arrays.as_vectors(points), "weight": weights}
            )

    points = index.searchable().select("embedding", lit(1.0).alias("weight"))
    summary = points.mapInArrow(summarize_partition, _WEIGHTED_POINT_SCHEMA)
    n_tasks = max(2, n_entries // max_points)
    while n_tasks > 1:
        n_tasks = -(-n_tasks // _FAN_IN)
        summary = summary.repartition(n_tasks, "embedding").mapInArrow(
            summarize_partition, _WEIGHTED_POINT_SCHEMA
        )
    centroids = arrays.as_matrix(summary.toArrow()["embedding"], dimension)
    return _order_by_greedy_tour(centroids) if len(centroids) else centroids


def fit_kmeans(
    index: VectorIndex, n_cells: int, tolerance: float = 0.02, max_passes: int = 100
) -> Clustering:
    """Run Lloyd's algorithm over all entries until the fraction reassigned is at most `tolerance`.

    No cell is empty, so there are fewer than `n_cells` only if there are fewer distinct vectors.
    """
    vectors = index.searchable().select("embedding")
    pivots = centroids = fit_approximate_centroids(index, vectors.count(), n_cells)
    if len(centroids) < n_cells:
        distinct_vectors = vectors.distinct().limit(n_cells).toArrow()["embedding"]
        pivots = centroids = arrays.as_matrix(distinct_vectors, index.dimension)
    if len(centroids) == 0:
        return Clustering(pivots, centroids)

    centroids_are_means = False
    for _ in range(max_passes):
        sizes, sums, n_reassigned = _run_lloyd_iteration(vectors, pivots, centroids)
        if centroids_are_means and n_reassigned <= tolerance * sizes.sum():
            return Clustering(pivots, centroids)
        non_empty = sizes > 0
        pivots = centroids
        centroids = sums / np.maximum(sizes, 1)[:, None]
        centroids_are_means = non_empty.all()
        if not centroids_are_means:
            centroids[~non_empty] = _find_farthest_vectors(
                vectors, centroids[non_empty], int((~non_empty).sum())
            )
    raise RuntimeError(f"the cells have not settled after {max_passes} passes")


def _run_lloyd_iteration(
    vectors: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each cell's size and vector sum, and the reassignment count relative to `prev_centroids`."""
    n_cells, dimension = centroids.shape

    def aggregate_batch(matrix: np.ndarray) -> np.ndarray:
        cell_ids = find_nearest_centroids(matrix, centroids)
        reassigned = cell_ids != find_nearest_centroids(matrix, prev_centroids)
        return _sum_by_cell(
            np.c_[np.ones(len(matrix)), reassigned, matrix], cell_ids, n_cells
        )

    totals = sum_over_vectors(vectors, dimension, aggregate_batch)
    return totals[:, 0], totals[:, 2:], int(totals[:, 1].sum())


def _find_farthest_vectors(
    vectors: DataFrame, centroids: np.ndarray, n_vectors: int
) -> np.ndarray:
    """Return the distinct vectors farthest from their nearest centroid, for reseeding empty cells."""
    distance_col = assign_cell(vectors.sparkSession, col("embedding"), centroids)[
        "distance"
    ]
    farthest_df = (
        vectors.distinct()
        .withColumn("distance", distance_col)
        .orderBy(desc("distance"))
    )
    return arrays.as_matrix(
        farthest_df.limit(n_vectors).toArrow()["embedding"], centroids.shape[1]
    )


def _sum_by_cell(vectors: np.ndarray, cell_ids: np.ndarray, n_cells: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(cell_ids, column, n_cells) for column in vectors.T]
    )


def _order_by_greedy_tour(centroids: np.ndarray) -> np.ndarray:
    """Order the centroids along a greedy nearest-neighbor tour."""
    distances = kernel.estimate_distances(centroids, centroids)
    tour = [0]
    for _ in range(len(centroids) - 1):
        distances[:, tour[-1]] = np.inf
        tour.append(int(distances[tour[-1]].argmin()))
    return centroids[tour]
