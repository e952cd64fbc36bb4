"""Group queries by the connected components of their vector similarity graph."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.functions.vectors import is_valid_vector
from tillhouse.operators.components import connected_components, merge_components
from tillhouse.operators.skew import lookup_join
from tillhouse.search import kernel
from tillhouse.search.exact import find_pairs_within_radius
from tillhouse.search.index import VectorIndex
from tillhouse.search.tiles import Matcher
from tillhouse.sources.scratch import materialize


def group_similar_queries(
    queries: DataFrame, dimension: int, radius: float
) -> DataFrame:
    """Return (request_id, group_id, group_size) for each query with a valid vector.

    Queries at most `radius` apart are connected. A group's id is its lowest `request_id`.
    """
    valid_queries = materialize(
        queries.filter(is_valid_vector(col("embedding"), dimension))
    )
    # Deduplicate identical vectors into one node, identified by their lowest request id.
    node_id = F.min("request_id").alias("node")
    query_count = count("*").alias("copies")
    nodes = materialize(valid_queries.groupBy("embedding").agg(node_id, query_count))
    edges = find_pairs_within_radius(
        nodes.withColumnRenamed("node", "request_id"),
        VectorIndex(nodes, dimension, model="", key="node"),
        radius,
        _make_spanning_edge_matcher(radius),
        mirrored=True,
    )
    # Materialize the edges: a retried task may emit different ones, and mixing the output of two
    # attempts could split a component.
    roots = connected_components(materialize(edges.select("request_id", "node")))

    grouped = nodes.join(roots, "node", "left").withColumn(
        "group_id", coalesce("root", "node")
    )
    sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    nodes_with_sizes = lookup_join(grouped, sizes, "group_id", spread_by=["node"])
    members = lookup_join(
        valid_queries, nodes_with_sizes, "embedding", spread_by=["request_id"]
    )
    return members.select("request_id", "group_id", "group_size")


def _make_spanning_edge_matcher(radius: float) -> Matcher:
    """Build a matcher that emits just enough edges to preserve connectivity within `radius`.

    A cluster of n similar queries yields about 2n edges instead of n^2. An edge may join queries
    that are only transitively connected, so its distance is NaN.
    """

    def match(block: kernel.SearchBlock) -> Iterator[kernel.Pairs]:
        n_left = len(block.queries)
        roots = np.arange(n_left + len(block.entries))
        for row, column, _ in kernel.radius_search(block, radius):
            roots = merge_components(roots, row, n_left + column)
        left_roots, right_roots = np.split(roots, [n_left])

        # Connect each matched right vector to its root, which is always a left vector, and each
        # matched left vector to a representative right vector of its component.
        columns = np.flatnonzero(right_roots < n_left)
        representatives = np.full(n_left, -1)
        representatives[right_roots[columns]] = columns
        rows = np.flatnonzero(representatives[left_roots] >= 0)
        yield right_roots[columns], columns, np.full(len(columns), np.nan)
        yield rows, representatives[left_roots[rows]], np.full(len(rows), np.nan)

    return match
