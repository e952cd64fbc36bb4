"""Shuffle each shard's queries and index entries so they are co-located in bounded-size tiles."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from tillhouse.operators.skew import get_task_count, top_k
from tillhouse.search import arrays, kernel
from tillhouse.search.bounds import Cells, CellSelector
from tillhouse.search.index import VectorIndex

Matcher = Callable[[kernel.SearchBlock], Iterable[kernel.Pairs]]

_MIN_TILE_SIDE = 2048


def make_knn_matcher(k: int) -> Matcher:
    """Build a matcher that keeps each query's `k` nearest entries."""
    return lambda block: [kernel.knn_search(block, k)]


def select_top_k_pairs(pairs: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Select each query's global `k` nearest pairs from the per-task results."""
    return top_k(pairs, ["request_id"], ["distance", index.key], k).drop("rank")


def pair_schema(queries: DataFrame, index: VectorIndex) -> StructType:
    """Return the schema of a matched pair: `request_id`, the index key and `distance`."""
    return (
        StructType()
        .add("request_id", queries.schema["request_id"].dataType)
        .add(index.key, index.entries.schema[index.key].dataType)
        .add("distance", DoubleType())
    )


def make_pair_matcher(
    index: VectorIndex, matcher: Matcher, selector: CellSelector | None = None
) -> Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]:
    """Build the executor-side function that matches queries against entries sorted by key.

    Queries with a `cells` column are compared only with the entries in those cells. A `selector`
    further restricts the search to the subcells it selects.
    """
    key, dimension = index.key, index.dimension

    def match_pairs(queries: pa.Table, entries: pa.Table) -> Iterator[pa.RecordBatch]:
        block = kernel.SearchBlock(
            arrays.as_matrix(queries["embedding"], dimension),
            arrays.LazyMatrix(entries["embedding"].combine_chunks(), dimension),
            queries["limit"].to_numpy(),
            (
                _group_candidates_by_cell(queries, entries)
                if "cells" in queries.column_names
                else None
            ),
        )
        if selector:
            subcells = entries["subcell"].to_numpy()
            block = block._replace(
                visits=list(_narrow_to_subcells(block, subcells, selector))
            )
        for query, entry, distance in matcher(block):
            columns = [
                queries["request_id"].take(query),
                entries[key].take(entry),
                distance,
            ]
            yield from pa.table(columns, ["request_id", key, "distance"]).to_batches()

    return match_pairs


def search_tiles(
    probes: DataFrame,
    index: VectorIndex,
    matcher: Matcher,
    selector: CellSelector | None = None,
) -> DataFrame:
    """Match each probe against the entries of its `shard` that lie in one of its `cells`.

    In large shards, entries are split into blocks and probes into slices. A tile pairs one block
    with one slice, so no task holds more than `block_rows` rows of either side.
    """
    key = index.key
    match_pairs = make_pair_matcher(index, matcher, selector)
    cell_cols = ["cell", "subcell"] if selector else ["cell"]
    entry_hash = xxhash64(*cell_cols if selector else [key])
    layout, n_tiles = _plan_tiles(probes, index)
    n_blocks = col("n_blocks")
    n_slices = col("n_slices")

    first_entry_tile = col("first_tile") + pmod(entry_hash, n_blocks) * n_slices
    entry_tiles = sequence(first_entry_tile, first_entry_tile + n_slices - 1)
    first_probe_tile = col("first_tile") + pmod(xxhash64("request_id"), n_slices)
    probe_tiles = sequence(
        first_probe_tile, first_probe_tile + (n_blocks - 1) * n_slices, n_slices
    )

    tiled_entries = index.entries.join(layout, "shard").select(
        explode(entry_tiles).alias("tile"), "embedding", key, *cell_cols
    )
    tiled_probes = probes.join(layout, "shard").select(
        explode(probe_tiles).alias("tile"), "embedding", "request_id", "limit", "cells"
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        is_entry = tile["cell"].is_valid()
        yield from match_pairs(
            tile.filter(pc.invert(is_entry)), tile.filter(is_entry).sort_by(key)
        )

    n_tasks = max(1, min(n_tiles, 16 * get_task_count(probes.sparkSession)))
    return (
        tiled_entries.unionByName(tiled_probes, allowMissingColumns=True)
        .withColumn("task", pmod("tile", lit(n_tasks)).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(search_tile, pair_schema(probes, index))
    )


def _group_candidates_by_cell(
    queries: pa.Table, entries: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (query indices, entry indices) for each cell that has both queries and entries."""

    def group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
        order = np.argsort(cells, kind="stable")
        cell_ids, starts = np.unique(cells[order], return_index=True)
        return dict(zip(cell_ids, np.split(rows[order], starts[1:])))

    cell_lists = queries["cells"]
    query_rows = group_by_cell(
        pc.list_parent_indices(cell_lists).to_numpy(),
        pc.list_flatten(cell_lists).to_numpy(),
    )
    entry_rows = group_by_cell(np.arange(len(entries)), entries["cell"].to_numpy())
    return [
        (query_rows[cell], rows)
        for cell, rows in entry_rows.items()
        if cell in query_rows
    ]


def _narrow_to_subcells(
    block: kernel.SearchBlock, subcells: np.ndarray, selector: CellSelector
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the block's per-cell candidate sets by subcell, keeping those `selector` selects."""
    for query_rows, entry_rows in block.visits:
        subcell_ids, labels = np.unique(subcells[entry_rows], return_inverse=True)
        members = [entry_rows[labels == subcell] for subcell in range(len(subcell_ids))]
        stats = Cells.empty(
            np.array([block.entries[rows].mean(axis=0) for rows in members])
        )
        stats.add_entries(block.entries[entry_rows], labels)
        chunks = (
            query_rows[query_slice]
            for query_slice in kernel.iter_query_chunks(len(query_rows), len(members))
        )
        masks = np.vstack(
            [
                selector(stats, block.queries[rows], block.limits[rows])
                for rows in chunks
            ]
        )
        yield from (
            (query_rows[mask], rows)
            for mask, rows in zip(masks.T, members)
            if mask.any()
        )


def _plan_tiles(probes: DataFrame, index: VectorIndex) -> tuple[DataFrame, int]:
    """Return each shard's tile layout and the total number of tiles.

    Shards (cells or days) are few, so their row counts can be collected to the driver.
    """
    spark = probes.sparkSession
    entry_counts = index.entries.groupBy("shard").agg(count("*").alias("n_entries"))
    probe_counts = probes.groupBy("shard").agg(count("*").alias("n_probes"))
    shards = entry_counts.join(probe_counts, "shard").collect()

    # Larger tiles replicate fewer rows, but there must be enough tiles to keep all tasks busy.
    n_pairs = sum(shard.n_entries * shard.n_probes for shard in shards)
    tile_side = min(
        index.block_rows,
        max(_MIN_TILE_SIDE, math.isqrt(n_pairs // (2 * get_task_count(spark)))),
    )
    layout, n_tiles = [], 0
    for shard in shards:
        n_blocks = math.ceil(shard.n_entries / tile_side)
        n_slices = math.ceil(shard.n_probes / tile_side)
        layout.append((shard.shard, n_tiles, n_blocks, n_slices))
        n_tiles += n_blocks * n_slices
    columns = np.array(layout, dtype=np.int64).reshape(-1, 4).T
    table = pa.table(
        dict(zip(["shard", "first_tile", "n_blocks", "n_slices"], columns))
    )
    return broadcast(spark.createDataFrame(table)), n_tiles
