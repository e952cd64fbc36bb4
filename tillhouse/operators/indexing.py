"""Build, update and inspect vector indexes over text tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, inline, isnotnull, isnull, lit, when

from tillhouse.functions.vectors import checksum
from tillhouse.models.embedders import Embedder, HashingEmbedder, resolve_embedder
from tillhouse.search.index import VectorIndex


def build_index(
    texts: DataFrame, embedder: Embedder | None = None, key: str = "doc_id"
) -> VectorIndex:
    """Embed every non-null `text` without chunking. Texts are not deduplicated across keys."""
    embedder = embedder or HashingEmbedder()
    entries = embedder.embed(texts.filter(isnotnull("text")), "text", key)
    return VectorIndex(
        entries, embedder.dimension, embedder.name, key, embedder.parts()
    )


def merge_texts(
    index: VectorIndex, texts: DataFrame, embedder: Embedder | None = None
) -> VectorIndex:
    """Return an index containing exactly `texts`, embedding only new or changed rows."""
    join_keys = [index.key, "text"]
    unchanged = index.entries.join(texts, join_keys, "left_semi")
    changed = texts.join(index.entries, join_keys, "left_anti")
    new_index = build_index(changed, resolve_embedder(index, embedder), index.key)
    return replace(
        new_index,
        entries=new_index.entries.unionByName(
            unchanged.select(*new_index.entries.columns)
        ),
    )


def diff_texts(index: VectorIndex, texts: DataFrame) -> DataFrame:
    """Return each key's `action` in `merge_texts`: inserted, updated, deleted or unchanged."""
    old = index.entries.select(index.key, col("text").alias("old")).dropna()
    new = texts.select(index.key, col("text").alias("new")).dropna()
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, index.key, "full").select(index.key, action.alias("action"))


def inspect_entries(index: VectorIndex) -> DataFrame:
    """Return each entry's text and its vector's `dimension`, `usable` flag and `checksum`."""
    dimension = lit(index.dimension) if index.is_sparse else array_size("embedding")
    return index.entries.select(
        index.key,
        "text",
        dimension.alias("dimension"),
        index.usable().alias("usable"),
        when(index.usable(), checksum(index.terms())).alias("checksum"),
    )


def explode_nonzero_weights(index: VectorIndex) -> DataFrame:
    """Return one row per entry and vector `position` with a nonzero `weight`."""
    weights = index.entries.select("*", inline(index.terms()))
    return weights.filter(col("weight") != 0).drop("embedding")
