"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Features are words, their stems, and word pairs with up to two words between them. Each value is
the square root of the length-normalized term frequency, so short and long texts score comparably.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, log, when

from tillhouse.llm.examples import SampleLimits, sample_examples
from tillhouse.llm.ftrl import FtrlTrainer
from tillhouse.llm.numeric import GOLDEN_GAMMA, mix64, bounds_to_segment_ids, sigmoid
from tillhouse.llm.tasks import map_texts, share
from tillhouse.llm.words import TokenizedTexts, hash_strings
from tillhouse.search.arrays import as_lists

_STEM_LENGTHS = 4, 5, 6, 7
_WORD, _STEM, *_PAIRS = range(5)
_FEATURE_TYPE_MASK = 0b111
# Stems and pairs far outnumber words, so they require more evidence to get a nonzero weight.
_FEATURE_TYPE_SCALES = np.array([1.0, 0.5, 0.3, 0.2, 0.2])
_INTERCEPT_SCALE = 4.0
_PRIOR_EXAMPLES, _LEAST_EVIDENCE = 8, 0.25
# Rates are per _UNIT_WORDS words. Padding smooths short texts; a floor limits dilution in long ones.
_UNIT_WORDS = 200
_PADDING_WORDS = 50
_LEAST_RATE = 0.1
_SPARSE_VECTOR_SCHEMA = "array<struct<coordinate: int, value: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that stores only nonzero weights and their feature hashes."""

    features: pd.Index
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices, values = _entries(texts, self.features)
        logits = np.bincount(
            text_indices, self.weights[feature_indices] * values, len(texts)
        )
        return sigmoid(logits + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=12 << 20),
    learner: FtrlTrainer = FtrlTrainer(),
) -> ToxicityModel:
    """Train on `docs` (doc_id, text) and `labels` (doc_id, label), where 1 means toxic.

    `sample` caps the training set, which also bounds the model size. See `sample_examples` for how
    irregular rows are handled. With no training examples, every score is 0.
    """
    examples = sample_examples(docs, labels, sample)
    class_counts = dict(examples.rows.groupBy("label").count().collect())
    if not class_counts:
        return ToxicityModel(pd.Index([], dtype=np.int32), np.empty(0), -np.inf)
    selected_features, scales = _select_toxic_features(examples.rows, class_counts)
    shared_features = share(docs.sparkSession, (selected_features, scales))
    vector_col = map_texts(
        lambda texts: _to_sparse_vectors(texts, *shared_features.value),
        _SPARSE_VECTOR_SCHEMA,
        "text",
    )
    vectors, targets = examples.collect(vector_col)
    rows = [[field.to_numpy() for field in row.values.flatten()] for row in vectors]

    weights = learner.fit(rows, targets, len(selected_features) + 1) * np.append(
        _INTERCEPT_SCALE, scales
    )
    nonzero = np.flatnonzero(weights[1:])
    return ToxicityModel(
        selected_features[nonzero],
        weights[1:][nonzero],
        weights[0] + examples.prior_shift,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add the toxicity probability of each full `text`, without a shuffle.

    Rows are scored independently, regardless of id. Null and empty texts get the intercept-only
    score. Existing columns are preserved, except that one named `column` is overwritten.
    """
    shared_model = share(docs.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(shared_model.value.probabilities(texts)),
        "double",
        "text",
    )
    return docs.withColumn(column, score)


def _extract_feature_occurrences(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    text_indices = bounds_to_segment_ids(words.bounds)
    hashes = words.hashes()
    occurrences = [(text_indices, _encode_features(hashes, _WORD))]
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    for length in _STEM_LENGTHS:
        stems = hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, length))
        has_stem = word_lengths >= length
        occurrences.append(
            (
                text_indices[has_stem],
                _encode_features(stems, _STEM)[words.codes[has_stem]],
            )
        )
    left_hashes = mix64(hashes)
    for distance, feature_type in enumerate(_PAIRS, 1):
        same_text = text_indices[:-distance] == text_indices[distance:]
        pairs = (left_hashes[:-distance] ^ hashes[distance:]) * GOLDEN_GAMMA
        occurrences.append(
            (
                text_indices[distance:][same_text],
                _encode_features(pairs, feature_type)[same_text],
            )
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _encode_features(hashes: np.ndarray, feature_type: int) -> np.ndarray:
    """Return 32-bit hashes with the feature type encoded in the low bits."""
    return (hashes >> 32).astype(np.int32) & ~_FEATURE_TYPE_MASK | feature_type


def _entries(
    texts: pa.Array, selected_features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected features in COO format: (text indices, feature indices, values)."""
    words = TokenizedTexts.of(texts).plain()
    text_indices, features = _extract_feature_occurrences(words)
    indexer = selected_features.get_indexer(features)
    pairs, counts = np.unique(
        text_indices[indexer >= 0] << 32 | indexer[indexer >= 0], return_counts=True
    )
    rates = counts * _UNIT_WORDS / (np.diff(words.bounds)[pairs >> 32] + _PADDING_WORDS)
    return pairs >> 32, pairs.astype(np.int32), np.sqrt(rates.clip(_LEAST_RATE))


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    text_indices, features = _extract_feature_occurrences(
        TokenizedTexts.of(texts).plain()
    )
    pairs = np.sort(pd.unique(text_indices << 32 | features.view(np.uint32)))
    return as_lists(
        pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))
    )


def _select_toxic_features(
    examples: DataFrame, class_counts: dict[int, int]
) -> tuple[pd.Index, np.ndarray]:
    """Return the features that are more frequent in toxic examples, with their scale factors.

    Scales are proportional to the log-count ratio, following Wang and Manning, "Baselines and
    Bigrams" (2012). Rare insults thus survive the L1 penalty, and neutral words can't offset them.
    """
    counts = [count_if(col("label") == label) for label in (0, 1)]
    class_priors = [
        (class_counts.get(label, 0) + 1) / (sum(class_counts.values()) + 2)
        for label in (0, 1)
    ]
    clean_freq, toxic_freq = (
        count / prior + _PRIOR_EXAMPLES for count, prior in zip(counts, class_priors)
    )
    selected = (
        examples.withColumn(
            "feature", explode(map_texts(_extract_feature_sets, "array<int>", "text"))
        )
        .groupBy("feature")
        .agg(when(counts[1] > 1, log(toxic_freq / clean_freq)).alias("evidence"))
        .where(col("evidence") > _LEAST_EVIDENCE)
        .toArrow()
        .sort_by("feature")
    )
    features = selected["feature"].to_numpy()
    return (
        pd.Index(features),
        selected["evidence"].to_numpy()
        * _FEATURE_TYPE_SCALES[features & _FEATURE_TYPE_MASK],
    )


def _to_sparse_vectors(
    texts: pa.Array, selected_features: pd.Index, scales: np.ndarray
) -> pa.Array:
    """Encode each text as (coordinate, value) pairs: the intercept, then its selected features."""
    text_indices, feature_indices, values = _entries(texts, selected_features)
    starts = text_indices.searchsorted(np.arange(len(texts)))
    values = np.insert(
        values * scales[feature_indices], starts, _INTERCEPT_SCALE
    ).astype(np.float32)
    fields = {"coordinate": np.insert(feature_indices + 1, starts, 0), "value": values}
    entries = pa.record_batch(fields).to_struct_array()
    return as_lists(entries, np.bincount(text_indices, minlength=len(texts)) + 1)
