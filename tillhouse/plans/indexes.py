"""Jobs that write a vector index. Each returns the index reloaded from storage."""

from pyspark.sql import DataFrame

from tillhouse.models.embedders import Embedder
from tillhouse.operators.indexing import build_index, merge_texts
from tillhouse.search.cells import partition_index
from tillhouse.search.clustering import fit_kmeans
from tillhouse.search.compression import quantize_index
from tillhouse.search.index import VectorIndex
from tillhouse.search.reduction import reduce_dimensions
from tillhouse.sources.indexes import get_index_version, load_index, save_index


def replace_index(
    texts_df: DataFrame,
    path: str,
    embedder: Embedder | None = None,
    key: str = "doc_id",
) -> VectorIndex:
    """Re-embed all texts and overwrite the stored index. Errors propagate to the caller."""
    return save_index(build_index(texts_df, embedder, key), path)


def merge_index(
    texts_df: DataFrame,
    path: str,
    embedder: Embedder | None = None,
    key: str = "doc_id",
) -> VectorIndex:
    """Sync the stored index with `texts_df`, embedding only new and changed texts.

    An existing index keeps its embedder, including any learned word weights.
    """
    spark = texts_df.sparkSession
    if get_index_version(spark, path) is None:
        return replace_index(texts_df, path, embedder, key)
    return save_index(merge_texts(load_index(spark, path), texts_df, embedder), path)


def save_by_cell(
    index: VectorIndex, path: str, n_cells: int | None = None
) -> VectorIndex:
    """Save the index partitioned by cell, with its centroids, so searches can prune cells.

    If `n_cells` is given, k-means runs to convergence. Otherwise the cell count is derived from
    the index size and the centroids are only approximate, which is sufficient for search.
    """
    return save_index(
        partition_index(index, fit_kmeans(index, n_cells) if n_cells else None), path
    )


def save_compressed(index: VectorIndex, path: str) -> VectorIndex:
    """Save the vectors quantized to 8 bits. Use `compression.dequantize_index` before searching."""
    return save_index(quantize_index(index), path)


def save_reduced(index: VectorIndex, path: str, n_axes: int) -> VectorIndex:
    """Save the vectors reduced to `n_axes` principal components, with the query projection."""
    return save_index(reduce_dimensions(index, n_axes), path)
