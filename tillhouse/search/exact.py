"""Exact vector search. The strategy depends on the measured sizes of the index and the queries:

- if the index fits in one block, broadcast it and scan the queries;
- otherwise, if there are few queries, broadcast them and scan the index;
- otherwise, materialize the index once as blocks and stream them against slices of the queries,
  skipping comparisons where a distance bound rules out a hit.

A large index that is partitioned by cell is always searched by cell, reading only the probed cells.
For a large index, queries are deduplicated by vector before the search.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillhouse.operators.skew import salted_join
from tillhouse.search import broadcast, kernel
from tillhouse.search.blocks import match_by_block, nearest_by_block
from tillhouse.search.bounds import Cells
from tillhouse.search.cells import (
    load_cell_stats,
    partition_index,
    route_queries,
    search_cells,
)
from tillhouse.search.clustering import find_nearest_centroids
from tillhouse.search.index import DEFAULT_K, VectorIndex
from tillhouse.search.tiles import (
    Matcher,
    select_top_k_pairs,
    make_knn_matcher,
    search_tiles,
)
from tillhouse.sources.scratch import materialize

# Flags whether a query had a valid vector when the vector itself is dropped.
SEARCHED_COL = "_searched"

# Broadcast the queries if they fill at most this fraction of a block.
_SMALL_QUERY_RATIO = 1 / 16
_INITIAL_PROBE_CELLS = 4


def with_nearest_neighbors(
    queries: DataFrame,
    index: VectorIndex,
    k: int = DEFAULT_K,
    carry: Sequence[str] = (),
    keep_vectors: bool = True,
) -> DataFrame:
    """Add `hits`: the `k` nearest entries as (key, distance, `carry` columns), nearest first.

    `queries` must have a unique `request_id` and an `embedding`. Ties are broken by lowest key.
    Queries with invalid vectors are kept with empty hits. If `keep_vectors` is false,
    `SEARCHED_COL` replaces `embedding`, which avoids shuffling the vectors to join the hits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not keep_vectors:
        flagged = queries.withColumn(SEARCHED_COL, index.usable())
        return with_nearest_neighbors(flagged, index, k, carry).drop("embedding")
    block = broadcast.try_broadcast_index(index, carry)
    if block is not None:
        return broadcast.with_broadcast_neighbors(queries, block, index, k, carry)
    if not carry:
        return search_distinct_vectors(
            queries, index, partial(find_nearest_hits, index=index, k=k)
        )

    def search(askable: DataFrame) -> DataFrame:
        return _join_payload_columns(
            _find_nearest_pairs(askable, index, k), index, carry
        )

    return search_distinct_vectors(
        queries, index, search, gather=_collect_sorted_hits(index, carry)
    )


def search_distinct_vectors(
    queries: DataFrame,
    index: VectorIndex,
    search_fn: Callable[[DataFrame], DataFrame],
    gather: Column | None = None,
) -> DataFrame:
    """Run `search_fn` on the deduplicated valid vectors and join its `hits` back to the queries.

    `search_fn` returns `hits` by `request_id`. If it returns one row per hit instead, `gather`
    aggregates those rows as part of the join.
    """
    # The vector's hash is the join key, and a surrogate id for all requests with that vector.
    digest = when(index.usable(), unhex(md5(col("embedding").cast("string"))))
    hashed = materialize(queries.withColumn("_digest", digest))
    vectors = hashed.select(col("_digest").alias("request_id"), "embedding")
    distinct = vectors.filter(isnotnull("request_id")).dropDuplicates(["request_id"])
    hits = search_fn(distinct.withColumn("limit", lit(np.inf)))
    hits = hits.withColumnRenamed("request_id", "_digest")
    joined = salted_join(
        hashed, hits, "_digest", ["request_id"], how="left", gather=gather
    )
    return joined.select(*queries.columns, coalesce("hits", array()).alias("hits"))


def find_nearest_hits(
    askable: DataFrame, index: VectorIndex, k: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return (request_id, hits) from an index that is too large to broadcast.

    `askable` holds valid queries, as returned by `filter_valid_queries`.
    """
    return _group_hits_by_request(_find_nearest_pairs(askable, index, k), index, carry)


def with_nearest_neighbors_in_group(
    queries: DataFrame,
    index: VectorIndex,
    group_col: str,
    k: int = DEFAULT_K,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like `with_nearest_neighbors`, but search only entries with the query's `group_col` value.

    `group_col` must be a non-null, low-cardinality integer, such as the day of an index version.
    """
    index = replace(index, entries=materialize(index.entries))
    block = broadcast.try_broadcast_index(index, [*carry, group_col])
    if block is not None:
        return broadcast.with_broadcast_neighbors(
            queries, block, index, k, carry, group_col
        )

    queries = materialize(queries)
    probes = queries.filter(index.usable()).withColumns(
        {"shard": col(group_col), "cells": array(lit(0)), "limit": lit(np.inf)}
    )
    entries = index.searchable().withColumns({"shard": col(group_col), "cell": lit(0)})
    pairs = search_tiles(probes, replace(index, entries=entries), make_knn_matcher(k))
    return attach_hits(queries, pairs, index, k, carry)


def find_pairs_within_radius(
    queries: DataFrame,
    index: VectorIndex,
    radius: float,
    matcher: Matcher | None = None,
    mirrored: bool = False,
) -> DataFrame:
    """Return (request_id, key, distance) for every entry at most `radius` from a query.

    A custom `matcher` can reduce the pairs within each task, before they become rows. For a
    self-join, `mirrored` allows a symmetric pair to be returned in only one direction.
    """
    if radius < 0:
        raise ValueError("radius must not be negative")
    matcher = matcher or partial(kernel.radius_search, radius=radius)
    valid_queries = filter_valid_queries(queries, index, radius)
    block = broadcast.try_broadcast_index(index)
    if block is not None:
        return broadcast.match_broadcast_block(valid_queries, block, index, matcher)
    if mirrored:
        index = partition_index(index.without_texts())
    elif not index.has_cells:
        return match_by_block(materialize(valid_queries), index, matcher)
    cells = load_cell_stats(index)
    routed = route_queries(
        valid_queries,
        index,
        cells,
        _mask_reachable_forward_cells if mirrored else Cells.reachable,
    )
    return search_cells(routed, index, cells, matcher, Cells.reachable)


def explode_hits(results: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per hit: `request_id`, a 1-based `rank`, the hit's fields and `keep_cols`."""
    hits = results.select(
        "request_id", posexplode("hits").alias("place", "hit"), *keep_cols
    )
    return hits.select(
        "request_id", (col("place") + 1).alias("rank"), "hit.*", *keep_cols
    )


def filter_valid_queries(
    queries: DataFrame, index: VectorIndex, limit: float = np.inf
) -> DataFrame:
    """Select the queries whose vectors are valid for the index and add a distance `limit`."""
    valid_queries = queries.filter(index.usable())
    return valid_queries.select(
        "request_id", "embedding", lit(float(limit)).alias("limit")
    )


def attach_hits(
    queries: DataFrame,
    pairs: DataFrame,
    index: VectorIndex,
    k: int,
    carry: Sequence[str],
) -> DataFrame:
    """Add each query's top `k` pairs as `hits`."""
    hits = _group_hits_by_request(select_top_k_pairs(pairs, index, k), index, carry)
    joined = queries.join(hits, "request_id", "left")
    return joined.withColumn("hits", coalesce("hits", array()))


def _find_nearest_pairs(askable: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Return (request_id, key, distance) for each query's `k` nearest entries."""
    if index.has_cells:
        pairs = _search_nearest_by_cell(askable, index, k)
    elif (n_queries := askable.count()) <= _SMALL_QUERY_RATIO * index.block_rows:
        pairs = broadcast.match_few_questions(askable, index, make_knn_matcher(k))
    else:
        return nearest_by_block(askable, index, k, n_queries)
    return select_top_k_pairs(pairs, index, k)


def _join_payload_columns(
    top_pairs: DataFrame, index: VectorIndex, carry: Sequence[str]
) -> DataFrame:
    """Join the `carry` columns from the index, only for the pairs that remain after ranking."""
    if not carry:
        return top_pairs
    payload = index.entries.select(index.key, *carry)
    return salted_join(
        materialize(top_pairs), payload, index.key, spread_by=["request_id"]
    )


def _group_hits_by_request(
    top_pairs: DataFrame, index: VectorIndex, carry: Sequence[str]
) -> DataFrame:
    return (
        _join_payload_columns(top_pairs, index, carry)
        .groupBy("request_id")
        .agg(_collect_sorted_hits(index, carry))
    )


def _collect_sorted_hits(index: VectorIndex, carry: Sequence[str]) -> Column:
    """Build the aggregate that collects a query's pairs into `hits`, nearest first."""

    def to_hit(pair: Column) -> Column:
        return struct(
            *(pair[name].alias(name) for name in (index.key, "distance", *carry))
        )

    sorted_pairs = sort_array(collect_list(struct("distance", index.key, *carry)))
    return transform(sorted_pairs, to_hit).alias("hits")


def _mask_reachable_forward_cells(
    known: Cells, vectors: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a mask of the reachable cells numbered at or above each vector's own cell.

    Pairs with lower-numbered cells are found from the other direction.
    """
    assigned_cells = find_nearest_centroids(vectors, known.centres)[:, None]
    return known.reachable(vectors, limits) & (
        np.arange(len(known.centres)) >= assigned_cells
    )


def _search_nearest_by_cell(
    queries: DataFrame, index: VectorIndex, k: int
) -> DataFrame:
    """Probe the nearest cells to bound the k-th distance, then the other cells within the bound."""
    cells = load_cell_stats(index)

    def select_initial_cells(
        known: Cells, vectors: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return known.closest(vectors, _INITIAL_PROBE_CELLS, k)

    routed = route_queries(queries, index, cells, select_initial_cells)
    initial_pairs = search_cells(routed, index, cells, make_knn_matcher(k))
    top_pairs = materialize(select_top_k_pairs(initial_pairs, index, k))
    limits = top_pairs.groupBy("request_id").agg(F.max("distance").alias("limit"))
    rerouted = route_queries(
        routed.drop("limit").join(limits, "request_id"), index, cells, Cells.reachable
    )
    return top_pairs.union(
        search_cells(rerouted, index, cells, make_knn_matcher(k), Cells.reachable)
    )
