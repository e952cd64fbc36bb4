"""Bin packing of document chunks into training sequences, with an optimality certificate.

Chunks are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition whose sequence count equals its lower bound is optimal and final. The others finalize
their full sequences and shuffle the rest into new partitions for repacking (an exchange round).
A repacking is accepted only if it uses fewer sequences, so the result never gets worse.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.bins import best_fit_decreasing, lower_bound
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

_PLACEMENT_SCHEMA = """row long, lot long, length long, partition long, sequence_id long, offset long,
    n_sequences long, lower_bound long, settled boolean"""


@dataclass(frozen=True)
class PackingResult:
    """The chunks with their placements (`pieces`), and bounds on the optimality gap.

    `certificates` has an (exchange, partition, n_sequences, lower_bound) row per packed partition,
    starting at exchange 0. Any packing of all chunks needs at least `lower_bound` sequences.
    """

    pieces: DataFrame
    certificates: DataFrame
    lower_bound: int


def pack(
    chunks: DataFrame,
    capacity: int,
    partition_pieces: int = 100_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign each chunk (doc_id, piece, length, ...) a `sequence_id` and a contiguous `offset`.

    Packing shuffles only the lengths; other columns are joined back at the end, and existing
    `sequence_id` or `offset` columns are replaced. Every row gets its own placement, including rows
    with a null or duplicate id, which are distributed across partitions like any others. Ties in
    length are broken by a hash of `doc_id` and `piece`, so with distinct ids the result does not
    depend on input order or partitioning. Empty input produces no sequences. Raises ValueError if
    a length is not between 1 and `capacity`.
    """
    staged = materialize(
        chunks.select(
            monotonically_increasing_id().alias("row"),
            xxhash64("doc_id", "piece").alias("lot"),
            col("length").cast("long"),
            struct("*").alias("piece"),
        )
    )
    length_counts = _compute_length_histogram(staged, capacity)
    pending = _with_distinct_shuffle_keys(staged).withColumn(
        "sequence_id", lit(None).cast("long")
    )
    n_pending = int(length_counts.sum())
    base_partition = 0
    rounds = []
    while True:
        n_partitions = max(1, -(-n_pending // partition_pieces))
        shuffle_key = xxhash64(coalesce("sequence_id", "lot"))
        partitioned = pending.withColumn(
            "partition", base_partition + pmod(shuffle_key, lit(n_partitions))
        )
        placements = partitioned.groupBy("partition").applyInArrow(
            lambda partition: _pack_partition(partition, capacity), _PLACEMENT_SCHEMA
        )
        rounds.append(materialize(placements.withColumn("exchange", lit(len(rounds)))))
        pending = rounds[-1].filter("NOT settled").select(*pending.columns)
        n_pending = pending.count()
        base_partition = base_partition + n_partitions
        if not n_pending or n_partitions == 1 or len(rounds) > max_exchanges:
            break

    history = reduce(DataFrame.union, rounds)
    final = history.filter(col("settled") | (col("exchange") == len(rounds) - 1))
    input_columns = chunks.drop("sequence_id", "offset").columns
    placements = staged.hint("merge").join(final, "row")
    return PackingResult(
        placements.select(
            *(col("piece")[name].alias(name) for name in input_columns),
            "sequence_id",
            "offset",
        ),
        history.select(
            "exchange", "partition", "n_sequences", "lower_bound"
        ).distinct(),
        lower_bound(length_counts),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks' `ids` into training rows (sequence_id, ids, doc_ids, offsets)."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _with_distinct_shuffle_keys(chunks: DataFrame) -> DataFrame:
    """Return (row, lot, length), salting `lot` for duplicate (doc_id, piece) keys to avoid skew."""
    duplicate_keys = materialize(chunks.groupBy("lot").count().filter("count > 1"))
    shuffle_key = when(isnull("count"), col("lot")).otherwise(xxhash64("lot", "row"))
    joined = lookup_join(
        chunks.drop("piece"), duplicate_keys, "lot", spread_by=["row"], how="left"
    )
    return joined.select("row", shuffle_key.alias("lot"), "length")


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_bucket).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces don't have a length from 1 to {capacity}")
    return counts


def _pack_partition(chunks: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition, keeping its existing sequences unless repacking uses fewer."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("sequence_id", "lot", "row")]
    )
    lengths = chunks["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if not chunks["sequence_id"].null_count:
        old_sequence_ids = chunks["sequence_id"].to_numpy()
        _, first_indices, old_bins = np.unique(
            old_sequence_ids, return_index=True, return_inverse=True
        )
        if old_bins.max() <= bins.max():
            global_offsets = lengths.cumsum() - lengths
            bins = old_bins
            offsets = global_offsets - global_offsets[first_indices][old_bins]
    bin_loads = np.bincount(bins, lengths)
    bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
    return pa.table(
        {name: chunks[name] for name in ("row", "lot", "length", "partition")}
        | {
            "sequence_id": chunks["partition"].to_numpy() << 32 | bins,
            "offset": offsets,
            "n_sequences": np.full(len(bins), len(bin_loads)),
            "lower_bound": np.full(len(bins), bound),
            "settled": (bin_loads[bins] == capacity) | (len(bin_loads) == bound),
        }
    )
