"""Language identification by the character model with the lowest per-symbol cross-entropy."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    get,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    percentile,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.cross_entropy import with_cross_entropies
from tillhouse.llm.kneser_ney import NgramBatch, StoredModels, estimate
from tillhouse.llm.tasks import blocks, map_batches, sanitize_text
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"
_COUNTS_SCHEMA = "lang string, aside boolean, gram long, count long"
_MAX_NGRAMS_PER_TASK = 2_000_000
_TEMPERATURES = [2 ** (step / 2) for step in range(12)]
# Beyond about this many symbols, entropy variance comes from topic rather than sampling noise.
_VARIANCE_FLOOR_SYMBOLS = 400


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters fitted on held-out texts.

    `usual` is each language's mean cross-entropy. A text is rejected if its excess over that mean,
    scaled by the expected spread for its length, is above `limit`. Log-likelihoods are divided by
    `temperature` before the softmax.
    """

    usual: dict[str, float]
    limit: float = np.inf
    temperature: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Character models, their calibration, and the maximum number of n-grams to broadcast."""

    models: StoredModels
    calibration: Calibration
    held_grams: int


def fit_languages(
    docs: DataFrame,
    max_broadcast_ngrams: int = 2_000_000,
    calibration_every: int = 10,
    false_rejection_rate: float = 0.005,
) -> LanguageModel:
    """Train on the full `text` of each row in `docs` that has a letter and a non-null `lang`.

    The models are not pruned. At most `max_broadcast_ngrams` n-grams, of up to 24 bytes each, are
    broadcast and the rest are joined. An initial fit holds out one in `calibration_every` distinct
    texts, which calibrate the temperature and the threshold that yields `false_rejection_rate`.
    Duplicate rows are counted each time.
    """
    texts = docs.select(col("lang").cast("string"), sanitize_text("text").alias("text"))
    is_holdout = pmod(xxhash64("text"), lit(calibration_every)) == 0
    texts = texts.where("lang IS NOT NULL").withColumn("aside", is_holdout)
    counts = materialize(
        map_batches(texts, _count_ngrams, _COUNTS_SCHEMA)
        .groupBy("lang", "aside", "gram")
        .agg(F.sum("count").alias("count"))
    )
    initial_models = estimate(counts.where("NOT aside"))
    holdout_df = texts.where(col("aside") & col("lang").isin(initial_models.languages))
    scored_df = with_cross_entropies(holdout_df, initial_models, max_broadcast_ngrams)
    calibration = _calibrate(scored_df, initial_models.languages, false_rejection_rate)
    return LanguageModel(estimate(counts), calibration, max_broadcast_ngrams)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language prediction columns for each full `text`, replacing any with the same names.

    `lang_pred` is the language with the lowest `cross_entropy`, with ties broken alphabetically,
    and `score` is its probability among the trained languages. `rejected` flags texts that are
    outliers even for that language. A text that is null or has no letters, or any text if the model
    is empty, is labelled `und` with score 0 and rejected. Rows are classified independently.
    """
    calibration = model.calibration
    min_entropy = array_min("entropies")
    is_scorable = col("has_letter") & isnotnull(min_entropy)
    best_idx = array_position("entropies", min_entropy).cast("int") - 1
    best_lang = get(_names(model.models.languages), best_idx)
    is_outlier = (
        _normalized_excess_entropy(min_entropy, best_lang, calibration.usual)
        > calibration.limit
    )
    labelled_row = (
        col("row")
        .withField("lang_pred", when(is_scorable, best_lang).otherwise(UNDETERMINED))
        .withField(
            "score",
            when(
                is_scorable, 1 / _sum_relative_likelihoods(calibration.temperature)
            ).otherwise(0.0),
        )
        .withField("cross_entropy", when(is_scorable, min_entropy))
        .withField("rejected", ~is_scorable | coalesce(is_outlier, lit(False)))
    )
    scored_df = with_cross_entropies(docs, model.models, model.held_grams)
    return scored_df.select(labelled_row.alias("row")).select("row.*")


def _names(languages: list[str]) -> Column:
    return lit(languages).cast("array<string>")


def _sum_relative_likelihoods(temperature: float) -> Column:
    """Sum the likelihoods of all languages, relative to that of the most likely one."""
    scale = col("n_symbols") / temperature
    min_entropy = array_min("entropies")
    return aggregate(
        "entropies",
        lit(0.0),
        lambda acc, entropy: acc + exp((min_entropy - entropy) * scale),
    )


def _normalized_excess_entropy(
    entropy: Column, language: Column, mean_entropies: dict[str, float]
) -> Column:
    """Return the length-scaled excess of `entropy` over the language's mean; null if it has none."""
    means = map_from_arrays(
        _names([*mean_entropies]), lit([*mean_entropies.values()]).cast("array<double>")
    )
    return (entropy - means[language]) / _entropy_scale(col("n_symbols"))


def _entropy_scale(n_symbols: Column) -> Column:
    return (1 / n_symbols + 1 / _VARIANCE_FLOOR_SYMBOLS) ** 0.5


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, flushing partial counts as needed to bound memory use."""
    buffer: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = defaultdict(
        list
    )

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            (lang, is_holdout), parts = buffer.popitem()
            grams, counts = map(np.concatenate, zip(*parts))
            grams, gram_idx = np.unique(grams.view(np.int64), return_inverse=True)
            sums = np.bincount(gram_idx, counts).astype(np.int64)
            labels = {
                "lang": pa.repeat(lang, len(sums)),
                "aside": pa.repeat(is_holdout, len(sums)),
            }
            yield pa.record_batch(labels | {"gram": grams, "count": sums})

    for batch in batches:
        labels = batch.select(["lang", "aside"]).to_pandas()
        for (lang, is_holdout), row_idx in labels.groupby(
            ["lang", "aside"]
        ).indices.items():
            texts = batch["text"].take(row_idx)
            for chunk in blocks(texts):
                ngram_batch = NgramBatch.of(texts[chunk])
                grams = ngram_batch.grams[
                    np.repeat(ngram_batch.has_letter, np.diff(ngram_batch.bounds))
                ]
                buffer[lang, bool(is_holdout)].append(
                    np.unique(grams, return_counts=True)
                )
                if (
                    sum(len(part[0]) for parts in buffer.values() for part in parts)
                    > _MAX_NGRAMS_PER_TASK
                ):
                    yield from flush()
    yield from flush()


def _calibrate(
    scored_df: DataFrame, languages: list[str], false_rejection_rate: float
) -> Calibration:
    lang_pos = array_position(_names(languages), col("lang")).cast("int")
    scored_df = materialize(
        scored_df.select("row.lang", "n_symbols", "has_letter", "entropies")
    )
    scored_df = scored_df.where("has_letter").withColumn(
        "own", element_at("entropies", lang_pos)
    )
    mean_entropies = dict(
        scored_df.groupBy("lang").agg(F.round(avg("own"), 6)).collect()
    )
    if not mean_entropies:
        return Calibration(mean_entropies)

    def log_loss(temperature: float) -> Column:
        logit_gap = (
            (col("own") - array_min("entropies")) * col("n_symbols") / temperature
        )
        return F.round(avg(log(_sum_relative_likelihoods(temperature)) + logit_gap), 9)

    excess = ceil(
        _normalized_excess_entropy(col("own"), col("lang"), mean_entropies), 2
    )
    threshold = percentile(excess, 1 - false_rejection_rate)
    threshold, *losses = scored_df.agg(threshold, *map(log_loss, _TEMPERATURES)).first()
    return Calibration(mean_entropies, threshold, _TEMPERATURES[np.argmin(losses)])
