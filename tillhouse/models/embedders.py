"""The embedder interface and two deterministic embedders that need no external service.

Both use the hashing trick (Weinberger et al., "Feature Hashing for Large Scale Multitask
Learning", 2009), so they capture lexical rather than semantic similarity. Their vectors are sparse.
"""

import hashlib
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    log,
    struct,
    when,
)

from tillhouse.functions.text import words
from tillhouse.operators.skew import lookup_join
from tillhouse.search import arrays
from tillhouse.search.index import VectorIndex
from tillhouse.sources.scratch import materialize

HASHING_DIMENSION = 256

_TERM_FIELDS = ["position", "weight"]


class Embedder(Protocol):
    """Interface for text embedding models. `name` and `dimension` are stored with the index."""

    name: str
    dimension: int

    def embed(
        self, df: DataFrame, text_col: str, key_col: str, tolerant: bool = False
    ) -> DataFrame:
        """Add an `embedding` of `text_col`, null where the text is null. `key_col` must be unique.

        An error fails the job unless `tolerant` is set. In that case the row's embedding is null,
        and embedders that can fail report the cause in an additional `embed_error` column.
        """

    def parts(self) -> dict[str, DataFrame]:
        """Return the fitted state to save with the index."""
        return {}


class HashingEmbedder(Embedder):
    """Embeds text as L2-normalized hashed term frequencies, without a shuffle."""

    name = "hashed-word-counts"
    dimension = HASHING_DIMENSION

    def embed(
        self, df: DataFrame, text_col: str, key_col: str, tolerant: bool = False
    ) -> DataFrame:
        return df.withColumn(
            "embedding",
            when(isnotnull(text_col), _hash_vectorize(words(col(text_col)))),
        )


@dataclass(frozen=True)
class WeightedEmbedder(Embedder):
    """TF-IDF variant of `HashingEmbedder`. Out-of-vocabulary words are ignored."""

    weights: DataFrame

    name = "hashed-word-weights"
    dimension = HASHING_DIMENSION

    @classmethod
    def fit(cls, corpus: DataFrame, text_col: str = "text") -> "WeightedEmbedder":
        """Fit smoothed IDF weights: ln((1 + N) / (1 + d)) + 1 for a word in d of N non-null texts."""
        texts = corpus.filter(isnotnull(text_col))
        doc_words = texts.select(
            explode(array_distinct(words(col(text_col)))).alias("word")
        )
        idf = log((1 + texts.count()) / (1 + count("*"))) + 1
        return cls(materialize(doc_words.groupBy("word").agg(idf.alias("weight"))))

    def embed(
        self, df: DataFrame, text_col: str, key_col: str, tolerant: bool = False
    ) -> DataFrame:
        # Repartition by key so the groupBy needs no further shuffle when the weights are broadcast.
        df = df.repartition(key_col)
        occurrences = df.select(key_col, explode(words(col(text_col))).alias("word"))
        weighted_words = (
            lookup_join(occurrences, self.weights, "word", spread_by=[key_col])
            .groupBy(key_col)
            .agg(collect_list(struct("word", "weight")).alias("_words"))
        )
        embedding = when(
            isnotnull(text_col),
            _hash_vectorize(col("_words.word"), col("_words.weight")),
        )
        return (
            df.join(weighted_words, key_col, "left")
            .withColumn("embedding", embedding)
            .drop("_words")
        )

    def parts(self) -> dict[str, DataFrame]:
        return {"weights": self.weights}


def resolve_embedder(index: VectorIndex, embedder: Embedder | None = None) -> Embedder:
    """Return an embedder compatible with `index`; raise on a model or dimension mismatch.

    Built-in embedders are restored from the index. Any other must be passed explicitly.
    """
    if embedder is None:
        is_weighted = index.model == WeightedEmbedder.name
        embedder = (
            WeightedEmbedder(index.parts["weights"])
            if is_weighted
            else HashingEmbedder()
        )
    if (embedder.name, embedder.dimension) != (index.model, index.dimension):
        raise ValueError(
            f"the index was embedded by {index.model} in {index.dimension} dimensions, "
            f"not by {embedder.name} in {embedder.dimension}"
        )
    return embedder


def _hash_vectorize(text_words: Column, *word_weights: Column) -> Column:
    """Bucket words by the first byte of their MD5, sum their weights (default 1) and L2-normalize.

    Hashing each distinct word once per batch is several times faster than array expressions.
    """

    @arrow_udf("array<struct<position: int, weight: double>>")
    def vectorize_batch(*list_arrays: pa.Array) -> pa.Array:
        tokens, *weights = map(pc.list_flatten, list_arrays)
        tokens = tokens.dictionary_encode()
        hashes = [
            hashlib.md5(word.encode()).digest()[0]
            for word in tokens.dictionary.to_pylist()
        ]
        flat_indices = (
            pc.list_parent_indices(list_arrays[0]).to_numpy() * HASHING_DIMENSION
        )
        flat_indices = (
            flat_indices + np.array(hashes, dtype=int)[tokens.indices.to_numpy()]
        )
        flat_indices, term_indices = np.unique(flat_indices, return_inverse=True)

        sums = np.bincount(term_indices, *weights)
        row, position = np.divmod(flat_indices, HASHING_DIMENSION)
        weight = sums / np.sqrt(np.bincount(row, sums**2))[row]
        terms = pc.make_struct(
            position.astype(np.int32), weight, field_names=_TERM_FIELDS
        )
        return arrays.as_lists(terms, np.bincount(row, minlength=len(list_arrays[0])))

    # Mark the UDF nondeterministic so the optimizer can't inline it in a filter and run it twice.
    return vectorize_batch.asNondeterministic()(text_words, *word_weights)
