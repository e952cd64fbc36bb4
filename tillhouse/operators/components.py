"""Connected components of a graph given as an edge list.

Each task first contracts its edges locally. The remaining components are merged by the large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

_BATCHES_PER_CONTRACTION = 200


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return updated `roots` (each node's lowest connected node) after adding the given edges."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root), where the root is the lowest id in the node's component.

    `edge_list` must have two columns of integer ids. Roots have no row of their own in the result.
    """
    src, dst = (col(name).cast("long") for name in edge_list.columns)
    edges = _contract_edges(edge_list.select(src.alias("node"), dst.alias("root")))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges))))
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges, preserving components. Each result links a `node` to a lower `root`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            table = pa.Table.from_batches(chunk)
            ids, endpoints = np.unique(
                np.stack([table["node"], table["root"]]), return_inverse=True
            )
            roots = ids[
                merge_components(np.arange(len(ids)), *endpoints.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"node": ids[ids != roots], "root": roots[ids != roots]}
            )

    return materialize(
        edges.hint("rebalance", "root").mapInArrow(
            contract_partition, "node long, root long"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id appears either only as a root or exactly once as a node."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    is_node = bool_or(col("end") == "node").alias("is_node")
    degrees = endpoints.groupBy("id").agg(count("*").alias("n"), is_node)
    return degrees.filter(col("is_node") & (col("n") > 1)).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node to the lowest id that its root links to, if any."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, "root", spread_by=["node"], how="left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its other roots to its lowest root."""
    joined = lookup_join(edges, _min_root_per_node(edges), "node", spread_by=["root"])
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(src.alias("node"), col("lowest").alias("root")).distinct()
