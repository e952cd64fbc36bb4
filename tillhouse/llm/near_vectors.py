"""Near-duplicate embedding detection using learned binary hash codes.

1. Collapse identical vectors into a single node and encode it as a 256-bit code.
2. Index only the codes in several Hamming tables. Large buckets are split into tiles, and each tile
   emits the nodes that have a candidate match within the Hamming radius.
3. Join vectors back for those nodes only and rerank by exact cosine similarity. Each tile emits
   per-node link counts and a spanning forest instead of pairs. A pair is counted only in the first
   table where it collides.
4. Run union-find over the forests to get the connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.itq import (
    HammingTables,
    Quantizer,
    fit_quantizer,
    plan_tables,
    normalize_vectors,
)
from tillhouse.llm.joins import TILE_COLUMNS, assign_tiles
from tillhouse.llm.numeric import lengths_to_bounds, mix64, bounds_to_segment_ids
from tillhouse.llm.tasks import share
from tillhouse.operators.components import connected_components, merge_components
from tillhouse.operators.skew import lookup_join
from tillhouse.search.arrays import as_matrix, as_vectors, pieces
from tillhouse.sources.scratch import materialize

_HASHED_VECTOR_SCHEMA = "struct<code: array<long>, buckets: array<long>>"
_ENTRIES_SCHEMA = """node long, dimension int, code array<long>, table int, group long, block long,
    low_block long, high_block long"""
_EDGES_SCHEMA = "node long, root long, n_links long"
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class VectorSimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least `cosine`.

    The index is trained on at most `sample_rows` distinct vectors, but indexes every vector. It is
    tuned to reach `recall` for pairs exactly at the threshold, with higher recall for closer pairs.
    Pairs below the threshold are never linked. `block_rows` controls the tile size and does not
    affect the result.
    """

    cosine: float = 0.9
    recall: float = 0.998
    sample_rows: int = 8192
    block_rows: int = 1024


def group_near_duplicate_vectors(
    embeddings: DataFrame, config: VectorSimilarityConfig = VectorSimilarityConfig()
) -> DataFrame:
    """Cluster (vec_id, embedding) rows, returning (vec_id, n_links, component_id, kept) for each.

    `n_links` is the number of other rows directly linked to the row, `component_id` is the minimum
    id in its connected component, and `kept` flags the vector with that id. Cosine similarity is
    computed in double precision, and only between vectors of the same dimension. Null, empty and
    zero vectors, and vectors with null or non-finite elements, are never linked. Neither are rows
    with a null id, which are kept and get a null component. Duplicate rows link to each other.
    Other columns are ignored.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    digest = struct(*(xxhash64(lit(seed), "embedding") for seed in (0, 1)))
    rows = rows.withColumn(
        "digest", when(isnotnull("vec_id") & _is_valid_embedding(), digest)
    )
    nodes = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", size("embedding").alias("dimension"))
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    edges = materialize(_find_similarity_edges(nodes, config))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(edges.filter("node != root").select("node", "root"))
    groups = materialize(
        nodes.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    component = coalesce("root", "vec_id")
    return lookup_join(
        rows.drop("embedding"), groups, "digest", ["vec_id"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return all_finite & exists("embedding", lambda value: value != 0)


def _find_similarity_edges(
    nodes: DataFrame, config: VectorSimilarityConfig
) -> DataFrame:
    """Return a (node, root, n_links) row for each tile in which a node has links."""
    most_common = (
        nodes.groupBy("dimension").count().orderBy(desc("count"), "dimension").first()
    )
    if not most_common:
        return nodes.sparkSession.createDataFrame([], _EDGES_SCHEMA)
    index = share(
        nodes.sparkSession, _fit_index(nodes, most_common["dimension"], config)
    )
    hashed = arrow_udf(
        lambda vectors: _hash_vectors(vectors, *index.value), _HASHED_VECTOR_SCHEMA
    )("embedding")
    entries = materialize(nodes.select("node", "dimension", hashed.alias("it"))).select(
        "node", "dimension", "it.code", posexplode("it.buckets").alias("table", "group")
    )
    return (
        assign_tiles(entries, lit(1), config.block_rows)
        .groupBy(*TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _filter_candidate_rows(tile, index.value[1]), _ENTRIES_SCHEMA
        )
        .join(nodes.drop("digest").hint("merge"), ["node", "dimension"])
        .groupBy(*TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _rerank(tile, index.value[1], config.cosine), _EDGES_SCHEMA
        )
    )


def _fit_index(
    nodes: DataFrame, dimension: int, config: VectorSimilarityConfig
) -> tuple[Quantizer, HammingTables]:
    n_nodes = nodes.count()
    sample_key = pmod(xxhash64("digest"), lit(n_nodes))
    sampled_nodes = nodes.filter(sample_key < config.sample_rows).orderBy(
        sample_key, "digest"
    )
    sample = sampled_nodes.limit(config.sample_rows).select("embedding").toArrow()
    unit_vectors = _fold_to_dimension(sample["embedding"], dimension)
    quantizer = fit_quantizer(unit_vectors)
    return quantizer, plan_tables(
        quantizer, unit_vectors, n_nodes, config.cosine, config.recall
    )


def _fold_to_dimension(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Resize and normalize vectors, zero-padding short ones and summing long ones cyclically."""
    bounds = lengths_to_bounds(pc.list_value_length(vectors).to_numpy())
    row_ids = bounds_to_segment_ids(bounds)
    flat_indices = (
        row_ids * dimension + (np.arange(bounds[-1]) - bounds[row_ids]) % dimension
    )
    sums = np.bincount(
        flat_indices, pc.list_flatten(vectors).to_numpy(), len(vectors) * dimension
    )
    return normalize_vectors(_rescale_vectors(sums.reshape(-1, dimension)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Losslessly scale each row by a power of two to keep its squared values in float range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _hash_vectors(
    vectors: pa.Array, quantizer: Quantizer, tables: HammingTables
) -> pa.Array:
    """Return each vector's binary code and per-table bucket keys, which include its dimension."""
    codes = quantizer.codes(_fold_to_dimension(vectors, len(quantizer.centre)))
    lengths = vectors.value_lengths().to_numpy().astype(np.uint64)
    buckets = mix64(lengths)[:, None] + np.arange(len(tables.masks), dtype=np.uint64)
    for word, masks in zip(codes.T, tables.masks.T):
        buckets = mix64(buckets) ^ (word[:, None] & masks)
    fields = [as_vectors(values.view(np.int64)) for values in (codes, buckets)]
    return pa.StructArray.from_arrays(fields, ["code", "buckets"])


def _iter_candidate_pairs(
    tile: pa.Table, tables: HammingTables
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield a tile's candidate pairs in row batches. The tile must be sorted by block."""
    codes = (
        pc.list_flatten(tile["code"]).to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    table, low_block, high_block = (
        tile[name][0].as_py() for name in ("table", *TILE_COLUMNS[1:])
    )
    block_ids = tile["block"].to_numpy()
    for batch in pieces(
        np.searchsorted(block_ids, low_block, "right"), _ROWS_PER_BATCH
    ):
        right_start = max(batch.start + 1, np.searchsorted(block_ids, high_block))
        left, right = tables.candidates(codes[batch], codes[right_start:], table)
        left = left + batch.start
        right = right + right_start
        yield batch, left[left < right], right[left < right]


def _filter_candidate_rows(tile: pa.Table, tables: HammingTables) -> pa.Table:
    tile = tile.sort_by("block")
    has_candidate = np.zeros(len(tile), bool)
    for _, left, right in _iter_candidate_pairs(tile, tables):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def _rerank(tile: pa.Table, tables: HammingTables, threshold: float) -> pa.Table:
    tile = tile.sort_by("block")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale_vectors(as_matrix(tile["embedding"], len(tile["embedding"][0])))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for batch, left, right in _iter_candidate_pairs(tile, tables):
        dot_products = (vectors[batch] @ vectors.T)[left - batch.start, right]
        is_match = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
        roots = merge_components(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )
