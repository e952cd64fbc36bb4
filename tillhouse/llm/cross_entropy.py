"""Document-level cross-entropy under character n-gram models of any size.

Models that fit in memory are broadcast, and texts are scored without a shuffle. For larger models,
only the most frequent n-grams are broadcast, which covers most of any text and removes the hot join
keys. The remaining n-grams are looked up with a join. Both plans use the full models.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    log,
    rint,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from tillhouse.llm.kneser_ney import ORDER, NgramBatch, HashArray, StoredModels
from tillhouse.llm.numeric import mix64
from tillhouse.llm.tasks import map_texts, share, sanitize_text
from tillhouse.operators.skew import lookup_join
from tillhouse.search.arrays import as_lists, as_matrix, as_vectors
from tillhouse.sources.scratch import materialize

_SURPRISAL_SCHEMA = """struct<n_symbols: long, has_letter: boolean, nats: array<double>,
    rest: array<struct<gram: long, count: long>>>"""
# Surprisal is summed in fixed point so that row order can't affect ties.
_UNITS_PER_NAT = 2**24


def with_cross_entropies(
    docs: DataFrame, models: StoredModels, max_broadcast_ngrams: int
) -> DataFrame:
    """Return (row, n_symbols, has_letter, entropies) for each row of `docs`.

    `row` is the input row as a struct. `entropies` holds the nats per symbol of its `text` under
    each language; null text is treated as empty. At most `max_broadcast_ngrams` n-grams are
    broadcast, which affects the query plan but not the result.
    """
    rows = docs.select(struct("*").alias("row"), sanitize_text("text").alias("text"))
    if models.n_grams <= max_broadcast_ngrams:
        broadcast_models = share(docs.sparkSession, models.load())
        score = map_texts(
            lambda texts: _sum_surprisal(texts, broadcast_models.value.probabilities),
            _SURPRISAL_SCHEMA,
            "text",
        )
        scored = rows.select("row", score.alias("tally")).select("row", "tally.*")
    else:
        scored = _sum_surprisal_with_join(rows, models, max_broadcast_ngrams)
    entropies = transform("nats", lambda nats: nats / col("n_symbols"))
    return scored.select("row", "n_symbols", "has_letter", entropies.alias("entropies"))


def _sum_surprisal(
    texts: pa.Array, get_probabilities: Callable[[np.ndarray], np.ndarray]
) -> pa.StructArray:
    """Sum surprisal per text. N-grams with a NaN probability are counted in `rest` instead."""
    batch = NgramBatch.of(texts)
    ngram_codes, unique_ngrams = pd.factorize(batch.grams)
    surprisals = -np.log(get_probabilities(unique_ngrams))
    nats = np.empty((len(texts), len(surprisals)))
    for language, language_surprisals in enumerate(np.nan_to_num(surprisals)):
        nats[:, language] = np.add.reduceat(
            language_surprisals[ngram_codes], batch.bounds[:-1]
        )

    missing = np.flatnonzero(np.isnan(surprisals).any(axis=0)[ngram_codes])
    text_indices = batch.bounds.searchsorted(missing, "right") - 1
    pairs, counts = np.unique(
        text_indices << 32 | ngram_codes[missing], return_counts=True
    )
    remaining = pa.record_batch(
        {"gram": unique_ngrams.view(np.int64)[pairs & 0xFFFFFFFF], "count": counts}
    )
    fields = {
        "n_symbols": np.diff(batch.bounds),
        "has_letter": batch.has_letter,
        "nats": as_vectors(nats),
        "rest": as_lists(
            remaining.to_struct_array(), np.bincount(pairs >> 32, minlength=len(texts))
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _sum_surprisal_with_join(
    rows: DataFrame, models: StoredModels, max_broadcast_ngrams: int
) -> DataFrame:
    broadcast_tables = share(
        rows.sparkSession,
        _collect_top_ngram_probabilities(
            models, max_broadcast_ngrams // len(models.languages)
        ),
    )

    def get_probabilities(ngrams: np.ndarray) -> np.ndarray:
        hashes = mix64(ngrams)
        return np.array(
            [table.get(hashes, np.nan) for table in broadcast_tables.value], np.float64
        )

    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    score = map_texts(
        lambda texts: _sum_surprisal(texts, get_probabilities),
        _SURPRISAL_SCHEMA,
        "text",
    )
    partial_scores = rows.select("digest", score.alias("tally")).select(
        "digest", "tally.*"
    )
    partial_scores = materialize(partial_scores.dropDuplicates(["digest"]))
    nats = zip_with(
        "nats", "units", lambda partial, units: partial + units / _UNITS_PER_NAT
    )
    text_scores = materialize(
        partial_scores.join(
            _sum_remaining_surprisal(partial_scores, models), "digest", "left"
        ).select(
            "digest", "n_symbols", "has_letter", coalesce(nats, "nats").alias("nats")
        )
    )
    rows = rows.select("row", "digest", xxhash64(to_json("row")).alias("lot"))
    return lookup_join(rows, text_scores, "digest", spread_by=["lot"])


def _collect_top_ngram_probabilities(
    models: StoredModels, top_n: int
) -> list[HashArray]:
    """Collect per-language probabilities of the `top_n` most frequent n-grams across languages."""
    counts = models.grams.where(col("order") == ORDER - 1).groupBy("gram").sum("count")
    top_ngrams = materialize(
        counts.orderBy(desc("sum(count)"), "gram").limit(top_n).select("gram")
    )
    table = models.probabilities(top_ngrams).toArrow()
    ngrams = table["gram"].to_numpy().view(np.uint64)
    probabilities = as_matrix(table["chances"], len(models.languages))
    return [HashArray.of(ngrams, language_probs) for language_probs in probabilities.T]


def _sum_remaining_surprisal(
    partial_scores: DataFrame, models: StoredModels
) -> DataFrame:
    """Return (digest, units) with the total surprisal of non-broadcast n-grams per language."""
    remaining = partial_scores.select("digest", inline("rest"))
    probabilities = materialize(
        models.probabilities(materialize(remaining.select("gram").distinct()))
    )
    units = [
        F.sum(
            col("count") * rint(-log(col("chances")[i]) * _UNITS_PER_NAT).cast("long")
        )
        for i in range(len(models.languages))
    ]
    joined = lookup_join(remaining, probabilities, "gram", spread_by=["digest"])
    return joined.groupBy("digest").agg(array(*units).alias("units"))
