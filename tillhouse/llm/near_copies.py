"""Near-duplicate detection using SuperMinHash and locality-sensitive hashing (LSH).

1. Sketch every text in a single scan. Texts with identical shingle sets collapse into one node.
2. Bucket the nodes by LSH band. Each bucket's best-connected node is its hub, and all buckets with
   the same hub form one neighbourhood.
3. Compare every node with its hubs by exact Jaccard similarity. This resolves a cluster of close
   duplicates, however large, with about one comparison per member.
4. Search for further edges in neighbourhoods where a member did not match the hub. Members with too
   many unique shingles are pruned, which keeps widely shared passages cheap. The rest are compared
   in tiles of bounded size, each of which emits a spanning forest instead of all matching pairs.
5. Run union-find over the edges to get the connected components.

Any two documents that share a bucket and meet the similarity threshold end up in the same group.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from tillhouse.llm.joins import TILE_COLUMNS, filter_by_keys, assign_tiles
from tillhouse.llm.superminhash import (
    ShingleSets,
    compute_band_keys,
    compute_signatures,
)
from tillhouse.llm.tasks import map_texts, sanitize_text
from tillhouse.operators.components import connected_components, merge_components
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.search.arrays import as_lists, as_vectors
from tillhouse.sources.scratch import materialize

_SKETCH_SCHEMA = "struct<digest: binary, n_shingles: long, buckets: array<long>>"
_SHINGLES_PER_ROW = 50


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. A pair with similarity `s` shares no bucket with a probability of about
    `(1 - s**band_rows)**n_bands`: by default five in a million at the threshold, and far less above
    it. `block_shingles` controls the tile size and does not affect the result.
    """

    width: int = 5
    percent: int = 75
    n_bands: int = 32
    band_rows: int = 4
    block_shingles: int = 200_000

    def reached(
        self, intersection_size: Column | np.ndarray, union_size: Column | np.ndarray
    ):
        """Return whether these set sizes meet the Jaccard similarity threshold."""
        return 100 * intersection_size >= self.percent * union_size


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    `component_id` is the smallest id in the connected component, and `kept` flags that document.
    Texts that are null or have no words match nothing. Rows with a null id also match nothing, are
    kept, and have a null component. Duplicate rows get the same result. Other columns are ignored.
    """
    node = col("doc_id").cast("long").alias("node")
    texts = docs.select(node, sanitize_text("text").alias("text"))
    sketch = map_texts(
        lambda batch: _compute_sketches(batch, config), _SKETCH_SCHEMA, "text"
    )
    sketches = materialize(
        texts.select(col("node").alias("doc_id"), sketch.alias("it")).select(
            "doc_id", "it.*"
        )
    )
    nodes = materialize(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )
    roots = connected_components(_find_similarity_edges(nodes, texts, config))
    groups = materialize(
        nodes.join(roots, "node", "left").select(
            "digest", coalesce("root", "node").alias("root")
        )
    )
    component = when(isnotnull("doc_id"), coalesce("root", "doc_id"))
    return lookup_join(
        sketches.drop("buckets"), groups, "digest", ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to one. All rows with a null id are kept.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs, config)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
    )
    unique_df = filter_by_keys(
        docs, docs["doc_id"], duplicate_ids.select("doc_id"), "anti"
    )
    repeated_ids = duplicate_ids.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_df
    repeated_df = filter_by_keys(docs, docs["doc_id"], repeated_ids).select(
        struct("*").alias("row")
    )
    deduped_df = repeated_df.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def _compute_sketches(texts: pa.Array, config: MinHashConfig) -> pa.Array:
    sets = ShingleSets.of(texts, config.width)
    digests = pa.array(
        (xxhash.xxh3_128_digest(sets[i]) for i in range(len(texts))), "binary"
    )
    buckets = compute_band_keys(
        compute_signatures(sets, config.n_bands * config.band_rows), config.n_bands
    )
    fields = {
        "digest": digests,
        "n_shingles": sets.sizes,
        "buckets": as_vectors(buckets),
    }
    return pa.record_batch(fields).to_struct_array()


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return enough edges to connect every pair of similar nodes that share a bucket."""
    members = _build_neighbourhoods(nodes)
    candidate_ids = members.select("node").union(members.select("group"))
    texts = materialize(
        filter_by_keys(texts, texts["node"], candidate_ids)
        .distinct()
        .join(nodes.select("node", "n_shingles"), "node")
    )
    compared = materialize(_compare_with_hubs(members, texts, config))
    unresolved = _filter_unresolved_groups(
        _prune_low_overlap_members(_filter_unresolved_groups(compared), texts, config)
    )
    weight = col("n_shingles") + _SHINGLES_PER_ROW
    tile_edges = (
        assign_tiles(unresolved, weight, config.block_shingles, settled=col("linked"))
        .join(texts.drop("n_shingles").hint("merge"), "node")
        .groupBy(*TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, config), "node long, root long"
        )
    )
    return compared.where("linked").select("node", "group").union(tile_edges)


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return (group, node) rows pairing each hub (`group`) with the other nodes in its buckets."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().where("count > 1"))
    connectivity = F.sum("count").over(Window.partitionBy("node"))
    entries = materialize(
        entries.join(shared_buckets, "bucket").withColumn("reach", connectivity)
    )
    hub = max_by("node", struct("reach", bitwise_not("node")))
    hubs = materialize(entries.groupBy("bucket").agg(hub.alias("group")))
    with_hubs = lookup_join(entries, hubs, "bucket", spread_by=["node"])
    return materialize(
        with_hubs.where("node != group").select("group", "node").distinct()
    )


def _compare_with_hubs(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return (group, node, n_shingles, linked), where `linked` flags nodes similar to the hub."""

    def is_similar(node_texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        hub_texts = hub_texts.dictionary_encode()
        hub_idx = hub_texts.indices.to_numpy()
        sets, hub_sets = (
            ShingleSets.of(side, config.width)
            for side in (node_texts, hub_texts.dictionary)
        )
        pairs = ((sets[row], hub_sets[hub]) for row, hub in enumerate(hub_idx))
        n_shared = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return pa.array(
            config.reached(n_shared, (sets.sizes + hub_sets.sizes[hub_idx] - n_shared))
        )

    hubs = texts.select(col("node").alias("group"), col("text").alias("hub_text"))
    with_hubs = salted_join(
        members.join(texts.hint("merge"), "node"), hubs, "group", ["node"]
    )
    linked = map_texts(is_similar, "boolean", "text", "hub_text")
    return with_hubs.select("group", "node", "n_shingles", linked.alias("linked"))


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of neighbourhoods in which some pair is not connected through the hub."""
    is_unresolved = (count("*") > 1) & ~bool_and("linked")
    groups = (
        members.groupBy("group")
        .agg(is_unresolved.alias("open"))
        .where("open")
        .select("group")
    )
    return materialize(
        lookup_join(members, materialize(groups), "group", spread_by=["node"])
    )


def _prune_low_overlap_members(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Drop members that share too few shingles with all other members combined to match any."""

    def extract_shingles(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of(batch, config.width)
        return as_lists(sets.hashes.view(np.int64), sets.sizes)

    unique_counts = (
        filter_by_keys(texts, texts["node"], members.select("node"))
        .select(
            "node",
            explode(map_texts(extract_shingles, "array<long>", "text")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_nodes"))
        .where("n_nodes = 1")
        .groupBy("node")
        .count()
    )
    n_shared = col("n_shingles") - coalesce("count", lit(0))
    can_match = config.reached(n_shared, col("n_shingles"))
    return materialize(
        members.join(unique_counts, "node", "left").where(can_match).drop("count")
    )


def _find_spanning_edges(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Compare a tile's members by exact Jaccard and return a spanning forest as (node, root)."""
    # Sort so that task retries produce the same forest; mixing two could split a component.
    tile = tile.sort_by([(name, "ascending") for name in ("block", "linked", "node")])
    nodes = tile["node"].to_numpy()
    linked = tile["linked"].to_numpy()
    block, low_block, high_block = (
        tile[name].to_numpy() for name in ("block", *TILE_COLUMNS[1:])
    )
    sets = ShingleSets.of(tile["text"].combine_chunks(), config.width)
    shingle_ids, unique_hashes = pd.factorize(sets.hashes)
    sizes = sets.sizes
    probe_mask = np.zeros(len(unique_hashes), np.int32)
    roots = np.where(linked, linked.argmax(), np.arange(len(nodes)))
    high_block_start = np.searchsorted(block, high_block[0])

    for i in np.flatnonzero((block == low_block) & ~linked & (sizes > 0)):
        start = max(i + 1, high_block_start)
        if (roots[start:] == roots[i]).all():
            continue
        probe_ids = shingle_ids[sets.bounds[i] : sets.bounds[i + 1]]
        probe_mask[probe_ids] = 1
        hits = np.append(probe_mask[shingle_ids[sets.bounds[start] :]], np.int32(0))
        n_shared = np.add.reduceat(hits, sets.bounds[start:-1] - sets.bounds[start])
        probe_mask[probe_ids] = 0
        is_similar = config.reached(n_shared, sizes[i] + sizes[start:] - n_shared)
        matches = start + np.flatnonzero(is_similar & (sizes[start:] > 0))
        roots = merge_components(roots, np.full_like(matches, i), matches)
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})
