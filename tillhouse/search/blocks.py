"""Exact search for large query sets and indexes, using a block nested-loop join.

The index is materialized once, one block per row, and its entries are never shuffled. Each task
holds one query slice in memory and scans one partition of the blocks, so additional slices reread
the blocks instead of replicating them. Within a block, cell bounds or posting lists prune most
entries for each query.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tillhouse.operators.skew import repartition_by_key
from tillhouse.search import arrays, kernel
from tillhouse.search.bounds import Cells
from tillhouse.search.clustering import fit_weighted_centroids, find_nearest_centroids
from tillhouse.search.index import VectorIndex
from tillhouse.search.postings import iter_posting_candidates
from tillhouse.search.screening import to_float32_matrix, prefilter_candidates
from tillhouse.search.tiles import Matcher, select_top_k_pairs, pair_schema
from tillhouse.sources.scratch import register_cleanup, materialize

# Loading a block costs about as much as running a few thousand queries against it.
_MIN_SLICE_ROWS = 8192
# Sampling stride for fitting a block's centroids. The centroids do not affect search results.
_FITTING_STRIDE = 4

# A block's entries sorted by key, and its cell statistics (empty if it has no cells).
_StoredBlock = tuple[pa.Table, pa.Table]
# Maps a query slice and an iterator of blocks to tables of (query row index, key, distance).
_SearchFn = Callable[[pa.Table, Iterator[_StoredBlock]], Iterator[pa.Table]]


def nearest_by_block(
    questions: DataFrame, index: VectorIndex, k: int, n_queries: int | None = None
) -> DataFrame:
    """Return each query's `k` nearest neighbors as (request_id, key, distance) rows.

    Neighbors found in one block tighten the query's distance bound for the next. Triggers a count
    of `questions` unless `n_queries` is given.
    """
    dimension = index.dimension

    def search(
        query_table: pa.Table, blocks: Iterator[_StoredBlock]
    ) -> Iterator[pa.Table]:
        queries = arrays.as_matrix(query_table["embedding"], dimension)
        limits = query_table["limit"].to_numpy().copy()
        top_k = []
        sort_keys = [(name, "ascending") for name in ("question", "distance", "key")]
        for entries, cells in blocks:
            matches = kernel.knn_search(
                _load_block(queries, limits, entries, cells, k), k
            )
            pairs = pa.concat_tables(
                [*top_k, _with_entry_keys(matches, entries)]
            ).combine_chunks()
            pairs = pairs.sort_by(sort_keys)
            query_idx = pairs["question"].to_numpy()
            distances = pairs["distance"].to_numpy()
            rank = _rank_within_groups(query_idx)
            limits[query_idx[rank == k]] = distances[rank == k]
            top_k = [pairs.filter(rank <= k)]
        yield from top_k

    n_slices, n_partitions = _plan_task_grid(n_queries or questions.count(), index)
    pairs = _search_blocks(
        questions, index, _materialize_blocks(index, k), search, n_slices, n_partitions
    )
    # With one partition, each task scans every block and already returns the global top k.
    return pairs if n_partitions == 1 else select_top_k_pairs(pairs, index, k)


def match_by_block(
    questions: DataFrame, index: VectorIndex, match: Matcher
) -> DataFrame:
    """Apply `match` to every combination of query slice and block, and return the matching pairs."""
    dimension = index.dimension

    def search(
        query_table: pa.Table, blocks: Iterator[_StoredBlock]
    ) -> Iterator[pa.Table]:
        queries = arrays.as_matrix(query_table["embedding"], dimension)
        limits = query_table["limit"].to_numpy()
        for entries, cells in blocks:
            for matches in match(_load_block(queries, limits, entries, cells)):
                yield _with_entry_keys(matches, entries)

    return _search_blocks(
        questions,
        index,
        _materialize_blocks(index),
        search,
        *_plan_task_grid(questions.count(), index),
    )


def _search_blocks(
    questions: DataFrame,
    index: VectorIndex,
    blocks: DataFrame,
    search: _SearchFn,
    n_slices: int,
    n_partitions: int,
) -> DataFrame:
    """Run `search` on the cross join of query slices and block partitions."""
    schema = pair_schema(questions, index)

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if query_batches := list(batches):
            yield pa.record_batch(
                {"questions": _serialize_table(pa.Table.from_batches(query_batches))}
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for _, group in groupby(rows, lambda row: row["slice"].as_py()):
            first_row = next(group)
            query_table, slice_rows = _deserialize_table(first_row["questions"]), chain(
                [first_row], group
            )
            stored_blocks = (
                (_deserialize_table(row["entries"]), _deserialize_table(row["cells"]))
                for row in slice_rows
            )
            for pairs in search(query_table, stored_blocks):
                request_ids = query_table["request_id"].take(pairs["question"])
                matches = pa.table(
                    [request_ids, pairs["key"], pairs["distance"]], schema.names
                )
                yield from matches.to_batches(_MIN_SLICE_ROWS)

    slices = repartition_by_key(questions, n_slices, "request_id").mapInArrow(
        serialize_queries, "questions binary"
    )
    slices = slices.withColumn("slice", spark_partition_id()).hint(
        "shuffle_replicate_nl"
    )
    return (
        blocks.coalesce(n_partitions)
        .crossJoin(slices)
        .mapInArrow(search_partition, schema)
    )


def _plan_task_grid(n_queries: int, index: VectorIndex) -> tuple[int, int]:
    """Return the number of query slices and block partitions needed to use all cores.

    Every partition reads all queries and emits its own hits, so the partition count must not grow
    with the index size. The index is split only when there are fewer slices than cores.
    """
    n_cores = index.entries.sparkSession.sparkContext.defaultParallelism
    target_slices = min(n_cores, math.ceil(n_queries / _MIN_SLICE_ROWS))
    n_slices = max(1, target_slices, math.ceil(n_queries / index.block_rows))
    n_partitions = max(1, n_cores // n_slices)
    n_waves = math.ceil(n_slices / n_cores)
    return n_waves * n_cores // n_partitions, n_partitions


def _materialize_blocks(index: VectorIndex, k: int | None = None) -> DataFrame:
    """Materialize the searchable entries as blocks of at most `block_rows`, one per row and file.

    If `k` is given, the blocks are valid only for top-k search. They are cached on the index for
    later searches.
    """
    block_rows = index.block_rows
    dimension = index.dimension
    is_sparse = index.is_sparse
    if (block_rows, k) in index.stored:
        return index.stored[block_rows, k]

    def prepare_block(entries: pa.Table) -> _StoredBlock:
        entries = _limit_duplicate_vectors(entries, dimension, k) if k else entries
        return (
            (entries, pa.table({}))
            if k and is_sparse
            else _with_cells(entries, dimension)
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_rows):
            entries, cells = prepare_block(block.sort_by("key"))
            yield pa.record_batch(
                {"entries": _serialize_table(entries), "cells": _serialize_table(cells)}
            )

    entries = index.searchable().select(col(index.key).alias("key"), "embedding")
    blocks = entries.mapInArrow(serialize_blocks, "entries binary, cells binary")
    index.stored[block_rows, k] = stored_blocks = materialize(
        blocks, maxRecordsPerFile=1
    )
    register_cleanup(lambda: index.stored.pop((block_rows, k), None))
    return stored_blocks


def _limit_duplicate_vectors(entries: pa.Table, dimension: int, k: int) -> pa.Table:
    """Keep the first `k` occurrences of each vector, as later duplicates cannot rank in the top k."""
    _, vector_ids = arrays.find_distinct_rows(
        arrays.as_matrix(entries["embedding"], dimension)
    )
    order = np.argsort(vector_ids, kind="stable")
    return entries.take(np.sort(order[_rank_within_groups(vector_ids[order]) <= k]))


def _with_cells(entries: pa.Table, dimension: int) -> _StoredBlock:
    vectors = arrays.as_matrix(entries["embedding"], dimension)
    sample = vectors[::_FITTING_STRIDE]
    centroids, _ = fit_weighted_centroids(
        sample, np.ones(len(sample)), math.isqrt(2 * len(vectors))
    )
    cell_stats = Cells.empty(centroids)
    cell_ids = find_nearest_centroids(vectors, centroids)
    cell_stats.add_entries(vectors, cell_ids)
    stats_columns = {
        "centre": arrays.as_vectors(centroids),
        "n_entries": cell_stats.sizes,
        "margins": arrays.as_vectors(cell_stats.margins),
        "radius": cell_stats.radii,
    }
    return entries.append_column("cell", pa.array(cell_ids)), pa.table(stats_columns)


def _load_block(
    queries: np.ndarray,
    limits: np.ndarray,
    entries: pa.Table,
    cells: pa.Table,
    k: int = 0,
) -> kernel.SearchBlock:
    """Build a `SearchBlock` that selects candidates by cell, or by posting list if it has no cells."""
    vectors = arrays.LazyMatrix(entries["embedding"].combine_chunks(), queries.shape[1])

    def plan_candidates(
        query_vectors: np.ndarray, bound_fn: kernel.DistanceBoundFn
    ) -> Iterator[kernel.CandidateSet]:
        vectors_f32 = to_float32_matrix(vectors)
        if len(cells):
            candidates = _plan_cell_visits(
                query_vectors, entries["cell"].to_numpy(), cells, bound_fn, k
            )
        else:
            candidates = iter_posting_candidates(
                query_vectors, vectors_f32, bound_fn, k
            )
        return prefilter_candidates(candidates, query_vectors, vectors_f32, bound_fn)

    return kernel.SearchBlock(queries, vectors, limits, plan=plan_candidates)


def _plan_cell_visits(
    queries: np.ndarray,
    cell_ids: np.ndarray,
    cells: pa.Table,
    bound_fn: kernel.DistanceBoundFn,
    k: int,
) -> Iterator[kernel.CandidateSet]:
    """Yield per-cell candidate sets in two passes.

    Unbounded queries first probe their nearest cells to get a distance bound. All queries then
    probe the remaining cells within their bound.
    """
    cell_stats = Cells(
        arrays.as_matrix(cells["centre"], queries.shape[1]),
        cells["n_entries"].to_numpy(),
        arrays.as_matrix(cells["margins"], len(cells)),
        cells["radius"].to_numpy(),
    )
    entries_by_cell = arrays.split_by_group(
        np.arange(len(cell_ids)), cell_ids, len(cells)
    )
    rows = np.arange(len(queries))
    probe_mask = np.zeros((len(cells), len(queries)), bool)
    unbounded = rows[np.isinf(bound_fn(rows))]
    for chunk in kernel.iter_query_chunks(len(unbounded), len(cells)):
        probe_mask[:, unbounded[chunk]] = cell_stats.closest(
            queries[unbounded[chunk]], 2, k
        ).T
    yield from (
        (rows[mask], entry_idx)
        for mask, entry_idx in zip(probe_mask, entries_by_cell)
        if mask.any()
    )
    for chunk in kernel.iter_query_chunks(len(rows), len(cells)):
        probe_mask[:, chunk] = (
            cell_stats.reachable(queries[chunk], bound_fn(rows[chunk])).T
            & ~probe_mask[:, chunk]
        )
    yield from (
        (rows[mask], entry_idx)
        for mask, entry_idx in zip(probe_mask, entries_by_cell)
        if mask.any()
    )


def _with_entry_keys(pairs: kernel.Pairs, entries: pa.Table) -> pa.Table:
    query_idx, entry_idx, distances = pairs
    return pa.table(
        {
            "question": query_idx,
            "key": entries["key"].take(entry_idx),
            "distance": distances,
        }
    )


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each item's 1-based row number within its group. `group_ids` must be sorted."""
    return np.arange(1, len(group_ids) + 1) - np.searchsorted(group_ids, group_ids)


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = batch_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> pa.Array:
    """Serialize the table to a single binary value in Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()
