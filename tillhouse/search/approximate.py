"""Approximate nearest neighbor (ANN) search that probes only the cells near each query."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.search import kernel
from tillhouse.search.bounds import Cells
from tillhouse.search.cells import load_cell_stats, route_queries, search_cells
from tillhouse.search.exact import attach_hits, filter_valid_queries
from tillhouse.search.index import DEFAULT_K, VectorIndex
from tillhouse.search.tiles import make_knn_matcher
from tillhouse.sources.scratch import materialize


def with_approximate_nearest(
    questions: DataFrame,
    index: VectorIndex,
    k: int = DEFAULT_K,
    carry: Sequence[str] = (),
    probe_ratio: float = 0.3,
) -> DataFrame:
    """Approximate `with_nearest_neighbors` in a single pass over a partitioned index.

    Each query probes the cells and subcells that could contain an entry within `probe_ratio` times
    its distance to the nearest centroid. Neighbors rarely lie directly across a cell boundary, so
    the default gives about 97% recall. The returned distances are exact.
    """
    if not index.has_cells:
        raise ValueError(
            "approximate search needs an index that has been cut into cells"
        )

    def select_cells(
        cell_stats: Cells, vectors: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        min_distances = (
            kernel.estimate_distances(vectors, cell_stats.centres).min(axis=1).clip(0)
        )
        return cell_stats.closest(vectors, 1, k) | cell_stats.reachable(
            vectors, probe_ratio * min_distances
        )

    questions = materialize(questions)
    cells = load_cell_stats(index)
    routed_df = route_queries(
        filter_valid_queries(questions, index), index, cells, select_cells
    )
    pairs = search_cells(routed_df, index, cells, make_knn_matcher(k), select_cells)
    return attach_hits(questions, pairs, index, k, carry)
