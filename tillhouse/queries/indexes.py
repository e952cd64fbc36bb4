"""Queries that build, update and transform vector indexes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, posexplode

from tillhouse.functions.vectors import squared_distance
from tillhouse.models.clients import offline_embedding_client
from tillhouse.models.hosted import HostedEmbedder
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.indexing import (
    build_index,
    inspect_entries,
    explode_nonzero_weights,
    diff_texts,
)
from tillhouse.operators.messages import decode
from tillhouse.operators.sentences import compute_sentence_staleness
from tillhouse.plans import indexes
from tillhouse.queries.inputs import EXTERNAL_MODEL, Inputs
from tillhouse.search.compression import dequantize_index
from tillhouse.sources.indexes import load_index, save_index
from tillhouse.sources.scratch import create_scratch_dir

OFFLINE_EMBEDDER = HostedEmbedder(
    partial(offline_embedding_client, 64), "offline-stand-in", 64
)


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each text with the built-in embedder and return the non-zero components."""
    return explode_nonzero_weights(
        build_index(Inputs(spark, data_dir).next_texts())
    ).drop("text")


def embed_with_model(
    spark: SparkSession, data_dir: str, embedder: HostedEmbedder = OFFLINE_EMBEDDER
) -> DataFrame:
    """Index the texts with a hosted model or an offline stub and return the stored entries."""
    texts_df = Inputs(spark, data_dir).next_texts()
    return inspect_entries(
        indexes.replace_index(texts_df, _index_path(spark), embedder)
    )


def index_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the external model's index and return its entries, flagging invalid ones."""
    path = _index_path(spark)
    save_index(Inputs(spark, data_dir).saved_index(), path)
    return inspect_entries(load_index(spark, path, EXTERNAL_MODEL))


def index_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the saved index with the new texts and return the stored entries."""
    inputs = Inputs(spark, data_dir)
    path = _index_path(spark)
    save_index(inputs.saved_index(), path)
    new_index = indexes.replace_index(inputs.next_texts(), path)
    return inspect_entries(new_index).select("doc_id", "text", "checksum")


def index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new texts into an index of the saved texts and return the action per document."""
    inputs = Inputs(spark, data_dir)
    path = _index_path(spark)
    texts_df = inputs.next_texts()
    diff_df = diff_texts(indexes.replace_index(inputs.saved_texts(), path), texts_df)
    merged_df = inspect_entries(indexes.merge_index(texts_df, path))
    return diff_df.join(merged_df, "doc_id", "left").select(
        "doc_id", "action", "text", "checksum"
    )


def index_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category sentences are stale given the messages since the last refresh."""
    inputs = Inputs(spark, data_dir)
    return compute_sentence_staleness(
        inputs.silver(), to_silver(decode(inputs.messages()))
    )


def index_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the saved vectors quantized to a quarter of the size and return dequantized values."""
    index = Inputs(spark, data_dir).saved_index().without_texts()
    stored = indexes.save_compressed(index, _index_path(spark))
    components = posexplode("embedding").alias("position", "restored")
    return dequantize_index(stored).entries.select("doc_id", components)


def index_cells(spark: SparkSession, data_dir: str, n_cells: int = 32) -> DataFrame:
    """Store the saved index by k-means cell and return each entry's cell and centroid distance."""
    index = Inputs(spark, data_dir).saved_index()
    stored = indexes.save_by_cell(index, _index_path(spark), n_cells)
    distance = squared_distance(col("embedding"), col("centre")).alias("distance")
    # Safe to broadcast: there is one centroid per cell, and `cells.FAN_OUT` bounds the cell count.
    joined_df = stored.entries.join(broadcast(stored.parts["centres"]), "cell")
    return joined_df.select("doc_id", "cell", distance)


def index_reduce(spark: SparkSession, data_dir: str, n_axes: int = 16) -> DataFrame:
    """Store the saved vectors reduced to their principal components and return the coordinates."""
    stored = indexes.save_reduced(
        Inputs(spark, data_dir).saved_index(), _index_path(spark), n_axes
    )
    return stored.entries.select(
        "doc_id", posexplode("embedding").alias("axis", "coordinate")
    )


def _index_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark)}/index"
