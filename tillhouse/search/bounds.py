"""Distance bounds for pruning cells using their summary statistics.

Cells are pruned by their radius, and by the hyperplane bound of Ramaswamy and Rose, "Adaptive
Cluster Distance Bounding for High-Dimensional Indexing" (2011).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillhouse.search import kernel


@dataclass(frozen=True)
class Cells:
    """Summary statistics used to prune cells without reading their entries.

    `margins[c, other]` is a lower bound on how much farther any entry of cell `c` is from the
    centroid of `other` than from its own. `radii[c]` is the maximum distance from an entry of `c`
    to its centroid. Both use squared distances.
    """

    centres: np.ndarray
    sizes: np.ndarray
    margins: np.ndarray
    radii: np.ndarray

    @classmethod
    def empty(cls, centroids: np.ndarray) -> "Cells":
        """Create statistics for empty cells with the given centroids."""
        n_cells = len(centroids)
        margins = np.full((n_cells, n_cells), np.inf)
        return cls(centroids, np.zeros(n_cells, np.int64), margins, np.zeros(n_cells))

    def add_entries(self, vectors: np.ndarray, cell_ids: np.ndarray) -> None:
        """Update the statistics in place with vectors assigned to the given cells."""
        for chunk in kernel.iter_query_chunks(len(vectors), len(self.centres)):
            batch = vectors[chunk]
            batch_cell_ids = cell_ids[chunk]
            margins = _margin_lower_bounds(
                batch, kernel.estimate_distances(batch, self.centres), batch_cell_ids
            )
            self.merge(
                batch_cell_ids,
                1,
                margins,
                kernel.squared_norms(batch - self.centres[batch_cell_ids]),
            )

    def merge(
        self,
        cell_ids: np.ndarray,
        sizes: np.ndarray | int,
        margins: np.ndarray,
        radii: np.ndarray,
    ) -> None:
        """Merge partial statistics for the given cells in place."""
        np.add.at(self.sizes, cell_ids, sizes)
        np.maximum.at(self.radii, cell_ids, radii)
        for cell in np.unique(cell_ids):
            self.margins[cell] = np.minimum(
                self.margins[cell], margins[cell_ids == cell].min(axis=0)
            )

    def closest(
        self, vectors: np.ndarray, min_cells: int, min_entries: int
    ) -> np.ndarray:
        """Return a mask of each vector's `min_cells` nearest cells, extended to cover `min_entries`."""
        order = kernel.estimate_distances(vectors, self.centres).argsort(axis=1)
        sizes = self.sizes[order]
        selected = (np.arange(len(self.sizes)) < min_cells) | (
            sizes.cumsum(axis=1) - sizes < min_entries
        )
        probe_mask = np.zeros_like(selected)
        np.put_along_axis(probe_mask, order, selected, axis=1)
        return probe_mask

    def reachable(self, vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that may contain an entry within each vector's distance limit.

        Let `separation` be the squared distance from the vector's nearest centroid to another
        cell's centroid. Projected onto the line between them, the vector and any entry of that
        cell are at least margin / (2 * sqrt(separation)) apart.
        """
        dimension = vectors.shape[1]
        distances = kernel.estimate_distances(vectors, self.centres)
        nearest_cells = distances.argmin(axis=1)
        margins = (
            _margin_lower_bounds(vectors, distances, nearest_cells)
            + self.margins.T[nearest_cells]
        )
        unique_cells, inverse = np.unique(nearest_cells, return_inverse=True)
        separations = kernel.estimate_distances(
            self.centres[unique_cells], self.centres
        )
        sq_norms = kernel.squared_norms(self.centres)
        separations += kernel.estimate_error(sq_norms, separations, dimension)
        distances -= kernel.estimate_error(sq_norms, distances, dimension)
        search_radii = np.sqrt(
            (limits + kernel.DISTANCE_RESOLUTION) * (1 + kernel.DISTANCE_RESOLUTION)
        )[:, None]
        in_radius = distances <= (search_radii + np.sqrt(self.radii)) ** 2 * (
            1 + kernel.DISTANCE_RESOLUTION
        )
        return in_radius & (margins <= 2 * np.sqrt(separations)[inverse] * search_radii)


# Maps cell statistics, query vectors and their distance limits to a mask of the cells to probe.
CellSelector = Callable[[Cells, np.ndarray, np.ndarray], np.ndarray]


def _margin_lower_bounds(
    vectors: np.ndarray, distances: np.ndarray, cell_ids: np.ndarray
) -> np.ndarray:
    """Return lower bounds on how much farther each centroid is than a vector's assigned centroid."""
    sq_norms = kernel.squared_norms(vectors)[:, None]
    assigned_distances = np.take_along_axis(distances, cell_ids[:, None], axis=1)
    error = kernel.estimate_error(
        2 * sq_norms, distances + assigned_distances, vectors.shape[1]
    )
    return distances - assigned_distances - error
