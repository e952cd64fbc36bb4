"""Train word vectors by random indexing and pool them into one vector per document.

Every word has a sparse random index vector derived from its hash. A word's context vector is the
sum of the index vectors of its adjacent words across the corpus; see Sahlgren, "An Introduction to
Random Indexing" (2005). Sums are stored in a fixed number of hash slots. Each word maps to one slot
for its spelling and one for its shape (`Aa,` for `Well,`), so unseen words also have vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillhouse.llm.numeric import mix64, bounds_to_segment_ids
from tillhouse.llm.tasks import blocks, map_batches, sanitize_text
from tillhouse.llm.words import TokenizedTexts, hash_strings
from tillhouse.search.arrays import as_matrix, as_vectors, pieces

_NONZEROS = 4
_SHAPE_SLOTS = 4096
_WORDS_PER_BATCH = 8192
# A word's shape collapses each run of uppercase letters, other letters or digits to one symbol.
_SHAPE_RULES = (r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\pN+", "0")


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one vector per hash slot: shapes first, then spellings."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        """The dimension of a pooled vector."""
        return 6 * self.table.shape[1] + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into a single feature vector.

        A word's vector concatenates its spelling and shape vectors. The features are the per-axis
        mean, standard deviation and log of the scaled mean squared difference between consecutive
        words, followed by the log word count. A text with no words yields zeros.
        """
        words = TokenizedTexts.of(texts)
        vectors = np.hstack(
            [self.table[slots] for slots in _hash_to_slots(words, len(self.table))]
        )
        counts = np.diff(words.bounds)[:, None]
        sums, sum_squares, sum_squared_diffs = np.zeros(
            (3, len(texts), vectors.shape[1])
        )
        for text_index, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            codes = words.codes[start:stop]
            for batch_slice in pieces(len(codes), _WORDS_PER_BATCH):
                window = vectors.take(
                    codes[batch_slice.start : batch_slice.stop + 1], axis=0
                )
                batch_vectors = window[:_WORDS_PER_BATCH]
                diffs = window[1:] - window[:-1]
                sums[text_index] += np.einsum("ij->j", batch_vectors)
                sum_squares[text_index] += np.einsum(
                    "ij,ij->j", batch_vectors, batch_vectors
                )
                sum_squared_diffs[text_index] += np.einsum("ij,ij->j", diffs, diffs)
        means = sums / counts.clip(1)
        stddevs = np.sqrt((sum_squares / counts.clip(1) - means**2).clip(0))
        # The first word has no predecessor, so it gets the typical squared difference (1 when scaled).
        scaled_squared_diffs = (
            1 + sum_squared_diffs * self.table.shape[1] / 2
        ) / counts.clip(1)
        pooled = [means, stddevs, np.log(scaled_squared_diffs), np.log1p(counts)]
        return np.hstack(pooled, dtype=np.float32)


def fit_word_vectors(
    docs: DataFrame, n_slots: int = 1 << 15, dimension: int = 32
) -> WordVectors:
    """Fit an `n_slots` by `dimension` embedding table by summing the word contexts in `text`.

    Each task emits at most one row per slot. The sums are integers, so they don't depend on how
    the corpus is partitioned.
    """

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_slots, dimension), np.int64)
        for batch in batches:
            for rows in blocks(batch["text"]):
                _accumulate_contexts(sums, TokenizedTexts.of(batch["text"][rows]))
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"slot": nonzero_slots, "context": as_vectors(sums[nonzero_slots])}
        )

    texts = docs.select(sanitize_text("text").alias("text"))
    context_sum = array(*(F.sum(col("context")[axis]) for axis in range(dimension)))
    slot_sums = (
        map_batches(texts, sum_contexts, "slot long, context array<long>")
        .groupBy("slot")
        .agg(context_sum.alias("context"))
        .toArrow()
    )
    context_vectors, index_vectors = np.zeros((2, n_slots, dimension))
    context_vectors[slot_sums["slot"].to_numpy()] = as_matrix(
        slot_sums["context"], dimension
    )
    slots = np.arange(n_slots)
    for axes, sign in _index_entries(slots, dimension):
        index_vectors[slots, axes] += sign
    # Frequent words have very similar contexts; adding their index vectors keeps them distinct.
    return WordVectors(
        (_l2_normalize(context_vectors) + _l2_normalize(index_vectors)).astype(
            np.float32
        )
    )


def _hash_to_slots(
    words: TokenizedTexts, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling slot and shape slot of each vocabulary word."""
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    spelling_slots = _SHAPE_SLOTS + hash_strings(words.vocabulary) % (
        n_slots - _SHAPE_SLOTS
    )
    return spelling_slots.astype(np.intp), (hash_strings(shapes) % _SHAPE_SLOTS).astype(
        np.intp
    )


def _index_entries(
    slots: np.ndarray, dimension: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (axes, sign) for each nonzero entry of the slots' index vectors."""
    for entry in range(_NONZEROS):
        yield (mix64(slots.astype(np.uint64), entry) % dimension).astype(np.intp), (
            -1
        ) ** entry


def _accumulate_contexts(sums: np.ndarray, words: TokenizedTexts) -> None:
    n_slots, dimension = sums.shape
    same_text = np.diff(bounds_to_segment_ids(words.bounds)) == 0
    left = words.codes[:-1][same_text]
    right = words.codes[1:][same_text]
    center_codes = np.append(left, right)
    context_codes = np.append(right, left)
    for slots in _hash_to_slots(words, n_slots):
        row_offsets = (slots * dimension)[center_codes]
        for axes, sign in _index_entries(slots, dimension):
            np.add.at(sums.reshape(-1), row_offsets + axes[context_codes], sign)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
