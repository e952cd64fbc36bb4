"""Two-level index partitioning and query routing.

Statistics for the top-level cells are broadcast and determine which tasks each query is routed to.
Each cell is further partitioned into any number of subcells. These are pruned locally, in the task
that holds their entries, to determine which entries the query is compared with.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.search import arrays, kernel
from tillhouse.search.bounds import Cells, CellSelector
from tillhouse.search.clustering import (
    Clustering,
    assign_cell,
    fit_weighted_centroids,
    find_nearest_centroids,
    fit_approximate_centroids,
)
from tillhouse.search.index import VectorIndex
from tillhouse.search.tiles import Matcher, search_tiles
from tillhouse.sources.scratch import materialize

# Maximum number of top-level cells. At this size the margin matrix takes 32 MiB.
FAN_OUT = 2048

_CELL_STATS_SCHEMA = "cell int, n_entries long, margins array<double>, radius double"


def partition_index(
    index: VectorIndex, clustering: Clustering | None = None
) -> VectorIndex:
    """Assign each searchable entry a `cell` and `subcell`, and add cell statistics to `parts`.

    Without a `clustering`, the cell count is about sqrt(number of entries), capped at `FAN_OUT`.
    """
    spark = index.entries.sparkSession
    pivots, centres = clustering or _fit_coarse_clustering(index)
    if len(centres) > FAN_OUT:
        raise ValueError(
            f"ask for at most {FAN_OUT} cells; each is cut into subcells anyway"
        )
    cell_col = assign_cell(spark, col("embedding"), pivots)["cell"]
    entries = materialize(index.searchable().withColumn("cell", cell_col))
    cells = _compute_cell_stats(entries, centres)
    cell_ids = np.arange(len(centres), dtype=np.int32)
    tables = {
        "centres": pa.table({"cell": cell_ids, "centre": arrays.as_vectors(centres)}),
        "cells": pa.Table.from_batches([_cell_stats_to_arrow(cells)]),
    }
    parts = {
        name: spark.createDataFrame(table).coalesce(1) for name, table in tables.items()
    }
    entries = materialize(_with_subcells(replace(index, entries=entries), cells.sizes))
    return replace(index, entries=entries, parts=index.parts | parts)


def load_cell_stats(index: VectorIndex) -> Cells:
    """Load the centroids and cell statistics of a partitioned index."""
    centres = index.parts["centres"].toArrow().sort_by("cell")["centre"]
    stats_batches = index.parts["cells"].toArrow().to_batches()
    return _cell_stats_from_arrow(
        stats_batches, arrays.as_matrix(centres, index.dimension)
    )


def route_queries(
    questions: DataFrame, index: VectorIndex, cells: Cells, select_cells: CellSelector
) -> DataFrame:
    """Add a `stops` column with the cells that `select_cells` picks for each query, grouped by shard.

    `questions` must have `request_id`, a valid `embedding` and a distance `limit`. Cells already
    listed in an existing `stops` column are excluded.
    """
    shards = _pack_cells_into_shards(cells.sizes, index.block_rows)
    # Broadcast pickles classes by reference, so send plain arrays instead of the `Cells` instance.
    cells_bc = questions.sparkSession.sparkContext.broadcast(vars(cells))
    dimension = index.dimension

    @arrow_udf("array<struct<shard: int, cells: array<int>>>")
    def plan_probes(
        vectors: pa.Array, limits: pa.Array, probed_cells: pa.Array
    ) -> pa.Array:
        cell_stats, probes = Cells(**cells_bc.value), []
        matrix = arrays.as_matrix(vectors, dimension)
        max_distances = limits.to_numpy()
        for chunk in kernel.iter_query_chunks(len(matrix), len(shards)):
            probe_mask = select_cells(
                cell_stats, matrix[chunk], max_distances[chunk]
            ) & (cell_stats.sizes > 0)
            probe_mask[
                pc.list_parent_indices(probed_cells[chunk]),
                pc.list_flatten(probed_cells[chunk]),
            ] = False
            probes.append(_group_probes_by_shard(probe_mask, shards))
        return pa.concat_arrays(probes)

    probed_cells = flatten("stops.cells") if "stops" in questions.columns else array()
    probes_col = plan_probes.asNondeterministic()(
        "embedding", "limit", probed_cells.cast("array<int>")
    )
    return materialize(questions.withColumn("stops", probes_col))


def search_cells(
    routed_df: DataFrame,
    index: VectorIndex,
    cells: Cells,
    match: Matcher,
    select_cells: CellSelector | None = None,
) -> DataFrame:
    """Match queries against the cells in their `stops`, pruning subcells with `select_cells` if given."""
    probes = routed_df.select("request_id", "embedding", "limit", inline("stops"))
    probed_cells = [
        cell for (cell,) in probes.select(explode("cells")).distinct().collect()
    ]
    shard_col = lit(_pack_cells_into_shards(cells.sizes, index.block_rows))[col("cell")]
    entries = index.entries.filter(col("cell").isin(probed_cells)).withColumn(
        "shard", shard_col
    )
    return search_tiles(probes, replace(index, entries=entries), match, select_cells)


def _fit_coarse_clustering(index: VectorIndex) -> Clustering:
    n_entries = index.searchable().count()
    centres = fit_approximate_centroids(
        index, n_entries, min(FAN_OUT, math.isqrt(n_entries))
    )
    if len(centres) == 0:
        centres = np.zeros((1, index.dimension))
    return Clustering(centres, centres)


def _with_subcells(index: VectorIndex, cell_sizes: np.ndarray) -> DataFrame:
    """Cluster each cell into subcells, first splitting large cells into blocks that fit one task."""
    dimension = index.dimension

    def cluster_block(block: pa.Table) -> pa.Table:
        vectors = arrays.as_matrix(block["embedding"], dimension)
        centres, _ = fit_weighted_centroids(
            vectors, np.ones(len(vectors)), math.isqrt(len(vectors) // 4) or 1
        )
        subcell_ids = block["subcell"].to_numpy() << 32 | find_nearest_centroids(
            vectors, centres
        )
        return block.drop_columns("subcell").append_column(
            "subcell", pa.array(subcell_ids)
        )

    n_blocks = lit(-(-cell_sizes // index.block_rows))[col("cell")]
    blocks = index.entries.withColumn("subcell", pmod(xxhash64(index.key), n_blocks))
    return blocks.groupBy("cell", "subcell").applyInArrow(cluster_block, blocks.schema)


def _pack_cells_into_shards(cell_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack adjacent small cells into shards so that a query is shuffled once per shard, not per cell."""
    shards = np.zeros(len(cell_sizes), dtype=np.int32)
    shard = 0
    shard_size = 0
    for cell, size in enumerate(cell_sizes):
        if shard_size and shard_size + size > capacity:
            shard, shard_size = shard + 1, 0
        shards[cell], shard_size = shard, shard_size + size
    return shards


def _group_probes_by_shard(probe_mask: np.ndarray, shards: np.ndarray) -> pa.ListArray:
    """Group the selected cells in each row of `probe_mask` by shard."""
    query_idx, cell_ids = np.nonzero(probe_mask)
    _, first_idx, n_cells = np.unique(
        query_idx * len(shards) + shards[cell_ids],
        return_index=True,
        return_counts=True,
    )
    probes = pa.StructArray.from_arrays(
        [
            shards[cell_ids[first_idx]],
            arrays.as_lists(cell_ids.astype(np.int32), n_cells),
        ],
        ["shard", "cells"],
    )
    return arrays.as_lists(
        probes, np.bincount(query_idx[first_idx], minlength=len(probe_mask))
    )


def _compute_cell_stats(entries: DataFrame, centres: np.ndarray) -> Cells:
    """Compute partial cell statistics per partition, then merge them."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = Cells.empty(centres)
        for batch in batches:
            vectors = arrays.as_matrix(batch["embedding"], centres.shape[1])
            cells.add_entries(vectors, batch["cell"].to_numpy())
        yield _cell_stats_to_arrow(cells)

    stats_df = (
        entries.select("cell", "embedding")
        .mapInArrow(compute_partial_stats, _CELL_STATS_SCHEMA)
        .repartition("cell")
        .mapInArrow(
            lambda batches: [
                _cell_stats_to_arrow(_cell_stats_from_arrow(batches, centres))
            ],
            _CELL_STATS_SCHEMA,
        )
    )
    return _cell_stats_from_arrow(stats_df.toArrow().to_batches(), centres)


def _cell_stats_to_arrow(cells: Cells) -> pa.RecordBatch:
    cell_ids = np.flatnonzero(cells.sizes).astype(np.int32)
    columns = [
        cell_ids,
        cells.sizes[cell_ids],
        arrays.as_vectors(cells.margins[cell_ids]),
        cells.radii[cell_ids],
    ]
    return pa.record_batch(columns, ["cell", "n_entries", "margins", "radius"])


def _cell_stats_from_arrow(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Cells:
    cells = Cells.empty(centres)
    for batch in batches:
        cell_ids, sizes, radii = (
            batch[name].to_numpy() for name in ("cell", "n_entries", "radius")
        )
        if len(cell_ids):
            cells.merge(
                cell_ids, sizes, arrays.as_matrix(batch["margins"], len(centres)), radii
            )
    return cells
