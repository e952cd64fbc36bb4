"""Vector search as a broadcast join, for when either the index or the query set is small."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tillhouse.operators.skew import (
    estimate_size_bytes,
    repartition_by_key,
    get_task_count,
)
from tillhouse.search import arrays, kernel
from tillhouse.search.index import VectorIndex
from tillhouse.search.tiles import Matcher, make_pair_matcher, pair_schema

# An index estimated to exceed this many blocks is treated as too large without scanning it.
_SKIP_SIZE_CHECK_FACTOR = 16
# Above this many index entries, running a query costs far more than shuffling it.
_MIN_ROWS_TO_REPARTITION = 8192
# Hits can include long text columns, so results are returned for this many queries at a time.
_RESULT_BATCH_ROWS = 512
# Size of one sparse vector term in a Spark row.
_TERM_BYTES = 32


def try_broadcast_index(
    index: VectorIndex, carry: Sequence[str] = ()
) -> Broadcast | None:
    """Broadcast the searchable entries sorted by key, or return None if they exceed `block_bytes`."""
    columns = tuple(dict.fromkeys([index.key, "embedding", *carry]))
    if columns not in index.blocks:
        index.blocks[columns] = _broadcast_if_fits(
            index, index.searchable().select(*columns)
        )
    return index.blocks[columns]


def broadcast_entries(entries: DataFrame, key: str) -> Broadcast:
    """Broadcast entries sorted by key. The caller must ensure they are small enough."""
    return entries.sparkSession.sparkContext.broadcast(entries.toArrow().sort_by(key))


def _broadcast_if_fits(index: VectorIndex, entries: DataFrame) -> Broadcast | None:
    if (
        entries.inputFiles()
        and estimate_size_bytes(entries) > _SKIP_SIZE_CHECK_FACTOR * index.block_bytes
    ):
        return None
    string_columns = [
        field.name for field in entries.schema if isinstance(field.dataType, StringType)
    ]
    vector_bytes = size("embedding").cast("long") * (
        _TERM_BYTES if index.is_sparse else 8
    )
    row_bytes = (
        vector_bytes
        + octet_length(concat_ws("", *string_columns))
        + 8 * len(entries.columns)
    )
    total_bytes = entries.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast_entries(entries, index.key)
        if total_bytes <= index.block_bytes
        else None
    )


def with_broadcast_neighbors(
    questions: DataFrame,
    entries_bc: Broadcast,
    index: VectorIndex,
    k: int,
    carry: Sequence[str] = (),
    group_col: str | None = None,
) -> DataFrame:
    """Add each query's `k` nearest broadcast entries as `hits`, matching on `group_col` if given."""
    hit_df = index.entries.select(index.key, lit(0.0).alias("distance"), *carry)
    payload_fields = [index.key, *carry]
    hit_fields = hit_df.columns
    dimension = index.dimension

    @arrow_udf(ArrayType(hit_df.schema.toNullable()))
    def find_neighbors(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        entries = arrays.LazyMatrix(
            entries_bc.value["embedding"].combine_chunks(), dimension
        )
        entry_groups = (
            entries_bc.value[group_col].to_numpy()
            if group_col
            else np.zeros(len(entries))
        )
        payload = [entries_bc.value[name].combine_chunks() for name in payload_fields]
        for vectors, query_groups in batches:
            query_idx, entry_idx, distances = _nearest_in_group(
                vectors, query_groups, entries, entry_groups, k
            )
            n_hits = np.bincount(query_idx, minlength=len(vectors))
            for chunk in arrays.pieces(len(vectors), _RESULT_BATCH_ROWS):
                hit_slice = slice(
                    *np.searchsorted(query_idx, [chunk.start, chunk.stop])
                )
                keys, *extra_columns = (
                    column.take(entry_idx[hit_slice]) for column in payload
                )
                hits = pa.StructArray.from_arrays(
                    [keys, distances[hit_slice], *extra_columns], hit_fields
                )
                yield arrays.as_lists(hits, n_hits[chunk])

    valid_embedding = when(index.usable(), col("embedding"))
    # Nondeterministic so that the optimizer cannot inline the UDF into a filter and run it twice.
    hits_col = find_neighbors.asNondeterministic()(
        valid_embedding, col(group_col) if group_col else lit(0)
    )
    return _rebalance_queries(questions, entries_bc).withColumn("hits", hits_col)


def match_broadcast_block(
    questions: DataFrame, entries_bc: Broadcast, index: VectorIndex, match: Matcher
) -> DataFrame:
    """Return the matching pairs between any number of queries and one broadcast block of entries."""
    match_pairs = make_pair_matcher(index, match)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match_pairs(pa.table(batch), entries_bc.value)

    return _rebalance_queries(questions, entries_bc).mapInArrow(
        search_partition, pair_schema(questions, index)
    )


def match_few_questions(
    questions: DataFrame, index: VectorIndex, match: Matcher
) -> DataFrame:
    """Broadcast a query set known to be small and match it in one scan of an index of any size."""
    queries_bc = questions.sparkSession.sparkContext.broadcast(
        questions.toArrow().combine_chunks()
    )
    key = index.key
    match_pairs = make_pair_matcher(index, match)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match_pairs(queries_bc.value, pa.table(batch).sort_by(key))

    entries = index.searchable().select(key, "embedding")
    return entries.mapInArrow(search_partition, pair_schema(questions, index))


def _nearest_in_group(
    vectors: pa.Array,
    query_groups: pa.Array,
    entries: arrays.LazyMatrix,
    entry_groups: np.ndarray,
    k: int,
) -> kernel.Pairs:
    """Run `kernel.knn_search` for each non-null vector against the entries in the same group."""
    matches = []
    query_groups = query_groups.to_numpy()
    is_valid = np.asarray(vectors.is_valid())
    for group in np.unique(query_groups):
        rows = np.flatnonzero(is_valid & (query_groups == group))
        queries = arrays.as_matrix(vectors.take(rows), entries.dimension)
        candidates = np.arange(len(rows)), np.flatnonzero(entry_groups == group)
        query_idx, entry_idx, distances = kernel.knn_search(
            kernel.SearchBlock(queries, entries, visits=[candidates]), k
        )
        matches.append((rows[query_idx], entry_idx, distances))
    query_idx, entry_idx, distances = map(np.concatenate, zip(*matches))
    order = np.argsort(query_idx, kind="stable")
    return query_idx[order], entry_idx[order], distances[order]


def _rebalance_queries(questions: DataFrame, entries_bc: Broadcast) -> DataFrame:
    if len(entries_bc.value) <= _MIN_ROWS_TO_REPARTITION:
        return questions
    return repartition_by_key(
        questions, get_task_count(questions.sparkSession), "request_id"
    )
