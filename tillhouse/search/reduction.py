"""Dimensionality reduction by principal component analysis (PCA)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tillhouse.functions.vectors import is_valid_vector
from tillhouse.search import arrays
from tillhouse.search.index import VectorIndex
from tillhouse.search.sums import sum_over_vectors


def reduce_dimensions(index: VectorIndex, n_components: int) -> VectorIndex:
    """Project the searchable entries onto their top `n_components` principal components.

    `parts["projection"]` holds the mean and the principal axes; apply it to queries with `project`.
    """
    if index.is_sparse or not 0 < n_components <= index.dimension:
        raise ValueError(
            f"this takes dense vectors and between 1 and {index.dimension} axes"
        )
    projection = _fit_projection(index, n_components)
    return VectorIndex(
        project(index.searchable(), projection),
        n_components,
        f"{index.model}/principal-axes",
        index.key,
        {"projection": projection},
    )


def project(df: DataFrame, projection: DataFrame) -> DataFrame:
    """Replace `embedding` with its projection onto the principal axes, or null if it is invalid."""
    params = projection.first()
    mean = np.array(params["mean"])
    axes = np.array(params["axes"])

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        # Unlike a matrix product, einsum sums in a fixed order, so equal vectors stay equal.
        projected = np.einsum(
            "ni,ai->na", arrays.as_matrix(vectors, len(mean)) - mean, axes
        )
        return arrays.as_lists(
            projected.ravel(), len(axes) * np.asarray(vectors.is_valid())
        )

    is_valid = is_valid_vector(col("embedding"), len(mean))
    projected = project_vectors.asNondeterministic()(when(is_valid, col("embedding")))
    return df.withColumn("embedding", when(is_valid, projected))


def _fit_projection(index: VectorIndex, n_components: int) -> DataFrame:
    """Fit PCA in two passes: first the mean, then the centered scatter matrix.

    Centering first avoids catastrophic cancellation when the data is far from the origin.
    """
    vectors = index.searchable()
    dimension = index.dimension
    totals = sum_over_vectors(
        vectors, dimension, lambda x: np.r_[len(x), x.sum(axis=0)]
    )
    mean = totals[1:] / max(totals[0], 1)
    scatter = sum_over_vectors(vectors, dimension, lambda x: (x - mean).T @ (x - mean))
    axes = np.linalg.eigh(scatter).eigenvectors.T[::-1][:n_components]
    params = pa.table({"mean": [mean.tolist()], "axes": [axes.tolist()]})
    return vectors.sparkSession.createDataFrame(params)
