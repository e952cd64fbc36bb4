"""Interpolated Kneser-Ney character models, estimated in Spark and loaded into sorted hash arrays.

Each n-gram is packed into a 64-bit integer with 16 bits per character and the last character in the
lowest bits. Masking gives its suffixes and shifting gives its context, in both NumPy and SQL. See
Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

import unicodedata
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
)

from tillhouse.llm.numeric import lengths_to_bounds, mix64
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

ORDER = 4
_BITS_PER_SYMBOL = 16
_N_SYMBOLS = 1 << _BITS_PER_SYMBOL
_BOUNDARY_SYMBOL = 0


@dataclass(frozen=True)
class NgramBatch:
    """Packed n-grams for a batch of texts.

    Text `i` has the n-grams `grams[bounds[i]:bounds[i + 1]]`: one per symbol, and at least one.
    """

    grams: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Extract n-grams of lower-cased letters and combining marks from `texts`.

        Each run of other characters collapses to a single boundary symbol.
        """
        joined = "".join(f"{text} " for text in texts.to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4").astype(np.intp)
        char_bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy() + 1)
        symbol_table, is_letter = _build_symbol_tables(code_points)
        symbols = symbol_table[code_points]

        keep_mask = symbols != _BOUNDARY_SYMBOL
        keep_mask[1:] |= symbols[:-1] != _BOUNDARY_SYMBOL
        has_letter = np.logical_or.reduceat(is_letter[code_points], char_bounds[:-1])
        keep_mask[char_bounds[1:][~has_letter] - 1] = True
        bounds = lengths_to_bounds(
            np.add.reduceat(keep_mask, char_bounds[:-1], dtype=np.int64)
        )

        symbols = symbols[keep_mask].astype(np.uint64)
        grams = symbols.copy()
        for lag in range(1, ORDER):
            grams[lag:] |= symbols[:-lag] << _BITS_PER_SYMBOL * lag
        for offset in range(ORDER - 1):
            leading_idx = bounds[:-1][np.diff(bounds) > offset] + offset
            grams[leading_idx] &= _suffix_mask(offset + 1)
        return cls(grams, bounds, has_letter)


@dataclass(frozen=True)
class HashArray:
    """A map from 64-bit keys to floats, stored as parallel arrays sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build the map from distinct `keys` and their `values`."""
        hashes = mix64(keys)
        sort_idx = hashes.argsort()
        return cls(hashes[sort_idx], values[sort_idx].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up values by key hash, using `default` for misses. Fastest on sorted `hashes`."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = self.hashes.searchsorted(hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """Discounted n-gram probabilities and context backoff weights, by language and order."""

    languages: list[str]
    shares: list[list[HashArray]]
    backoffs: list[list[HashArray]]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | context) for each n-gram, with one row per language."""
        probs = np.full((len(self.languages), len(grams)), 1 / _N_SYMBOLS)
        for order in range(ORDER):
            suffixes = grams & _suffix_mask(order + 1)
            suffix_hashes, suffix_idx = np.unique(mix64(suffixes), return_inverse=True)
            context_hashes, context_idx = np.unique(
                mix64(suffixes >> _BITS_PER_SYMBOL), return_inverse=True
            )
            for lang_probs, shares, backoffs in zip(probs, self.shares, self.backoffs):
                lang_probs *= backoffs[order].get(context_hashes, 1.0)[context_idx]
                lang_probs += shares[order].get(suffix_hashes, 0.0)[suffix_idx]
        return probs


@dataclass(frozen=True)
class StoredModels:
    """Unpruned models of any size, backed by a DataFrame.

    `grams` has (language, order, gram, count, share, backoff) for each of the `n_grams` n-grams.
    `language` is an index into `languages`, `share` is the discounted probability, and `backoff`
    is the backoff weight of the n-gram's context.
    """

    languages: list[str]
    grams: DataFrame
    n_grams: int

    def load(self) -> CharacterModels:
        """Collect all models to the driver. Callers must check `n_grams` first."""
        grams_pdf = self.grams.drop("count").toArrow().to_pandas()
        group_indices = grams_pdf.groupby(["language", "order"]).indices
        shares, backoffs = ([[] for _ in self.languages] for _ in range(2))
        for language, order in np.ndindex(len(self.languages), ORDER):
            group = grams_pdf.iloc[group_indices.get((language, order), [])]
            keys = group["gram"].to_numpy().view(np.uint64)
            contexts, first_idx = np.unique(keys >> _BITS_PER_SYMBOL, return_index=True)
            shares[language].append(HashArray.of(keys, group["share"].to_numpy()))
            backoffs[language].append(
                HashArray.of(contexts, group["backoff"].to_numpy()[first_idx])
            )
        return CharacterModels(self.languages, shares, backoffs)

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """Return (gram, chances) for distinct `grams`.

        This is the join-based equivalent of `CharacterModels.probabilities`.
        """
        model_keys = _interpolation_keys(F.col("order"), F.col("gram"))
        values = [F.col("backoff"), F.col("share")]
        entries = (
            struct(*pair)
            for pair in zip(model_keys, (col.alias("value") for col in values))
        )
        by_language = map_from_entries(collect_list(struct("language", "value")))
        model_terms = materialize(
            self.grams.select("language", inline(array(*entries)))
            .distinct()
            .groupBy("term")
            .agg(by_language.alias("values"))
        )
        suffixes = [
            *(_ngram_suffix(length) for length in range(1, ORDER)),
            F.col("gram"),
        ]
        query_keys = [
            key
            for n, suffix in enumerate(suffixes)
            for key in _interpolation_keys(lit(n), suffix)
        ]
        query_terms = grams.select("gram", explode(array(*query_keys)).alias("term"))
        by_step = map_from_entries(collect_list(struct("term.step", "values")))

        def interpolate(language: Column) -> Column:
            prob = lit(1 / _N_SYMBOLS)
            for order in range(ORDER):
                backoff, share = (
                    F.col("found")[2 * order + offset][language] for offset in (0, 1)
                )
                prob = prob * coalesce(backoff, lit(1.0)) + coalesce(share, lit(0.0))
            return prob

        languages = sequence(lit(0), lit(len(self.languages) - 1))
        return (
            lookup_join(
                query_terms, model_terms, "term", spread_by=["gram"], how="left"
            )
            .groupBy("gram")
            .agg(by_step.alias("found"))
            .select("gram", transform(languages, interpolate).alias("chances"))
        )


def estimate(counts: DataFrame) -> StoredModels:
    """Estimate one model per language from the highest-order `counts` (lang, gram, count).

    Rare n-grams are not pruned, so model size grows with the training corpus.
    """
    levels = [counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))]
    for length in range(ORDER - 1, 0, -1):
        levels.insert(
            0, levels[0].groupBy("lang", _ngram_suffix(length).alias("gram")).count()
        )
    indexed_levels = (
        level.withColumn("order", lit(order)) for order, level in enumerate(levels)
    )
    context = shiftrightunsigned("gram", _BITS_PER_SYMBOL)
    grams = materialize(
        reduce(DataFrame.union, indexed_levels).withColumn("context", context)
    )

    n1, n2 = (count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = materialize(
        grams.groupBy("lang", "order").agg(
            (n1 / (n1 + 2 * n2)).alias("discount"), count("*").alias("n_grams")
        )
    )
    model_sizes = dict(discounts.groupBy("lang").sum("n_grams").collect())
    languages = sorted(model_sizes)

    # A context has at most one n-gram per symbol, which bounds the number of rows per join key.
    contexts = grams.groupBy("lang", "order", "context").agg(
        F.sum("count").alias("total"), count("*").alias("n_followers")
    )
    lang_idx = array_position(lit(languages).cast("array<string>"), F.col("lang")) - 1
    model_df = grams.join(
        contexts.join(discounts, ["lang", "order"]), ["lang", "order", "context"]
    )
    model_df = model_df.select(
        lang_idx.cast("int").alias("language"),
        "order",
        "gram",
        "count",
        expr("float((count - discount) / total)").alias("share"),
        expr("float(discount * n_followers / total)").alias("backoff"),
    )
    return StoredModels(languages, materialize(model_df), sum(model_sizes.values()))


def _interpolation_keys(order: Column, gram: Column) -> list[Column]:
    """Return an n-gram's two join keys: context backoff weight, then discounted probability."""
    return [
        struct((2 * order + offset).alias("step"), symbols.alias("symbols")).alias(
            "term"
        )
        for offset, symbols in enumerate(
            [shiftrightunsigned(gram, _BITS_PER_SYMBOL), gram]
        )
    ]


def _ngram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND(_suffix_mask(length))


def _suffix_mask(length: int) -> int:
    return (1 << _BITS_PER_SYMBOL * length) - 1


def _build_symbol_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each observed code point to its symbol and its is-letter flag."""
    counts = np.bincount(code_points)
    symbol_table = np.full(len(counts), _BOUNDARY_SYMBOL, np.uint16)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            symbol_table[code_point] = 1 + ord(chr(code_point).lower()[0]) % (
                _N_SYMBOLS - 1
            )
    return symbol_table, is_letter
