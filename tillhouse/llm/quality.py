"""A text quality classifier: a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.examples import SampleLimits, sample_examples
from tillhouse.llm.network import MlpClassifier, MlpTrainer
from tillhouse.llm.numeric import sigmoid
from tillhouse.llm.tasks import map_texts, share
from tillhouse.llm.word_vectors import WordVectors, fit_word_vectors
from tillhouse.search.arrays import as_vectors


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its size is a few megabytes regardless of corpus size."""

    vectors: WordVectors
    network: MlpClassifier
    prior_shift: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        pooled = self.vectors.pool(texts)
        return sigmoid(self.network.logits(pooled) + self.prior_shift) * pooled.any(
            axis=1
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=256 << 20),
    trainer: MlpTrainer = MlpTrainer(),
) -> QualityModel:
    """Train on `docs` (doc_id, text) and `labels` (doc_id, label), where 1 means high quality.

    Word vectors are fitted on all of `docs`, labeled or not. The network is trained on a sample
    capped by `sample`; see `sample_examples` for edge cases. With no training examples, any text
    that contains words scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    broadcast_vectors = share(docs.sparkSession, vectors)
    examples = sample_examples(docs, labels, sample)
    pooled = map_texts(
        lambda texts: as_vectors(broadcast_vectors.value.pool(texts)),
        "array<float>",
        "text",
    )
    features, targets = examples.collect(pooled)
    features = pc.list_flatten(features).to_numpy().reshape(-1, vectors.n_features)
    network = trainer.fit(features, targets)
    return QualityModel(vectors, network, examples.prior_shift)


def with_quality(
    docs: DataFrame, model: QualityModel, column: str = "quality"
) -> DataFrame:
    """Add the probability that each row's full `text` is high quality, without a shuffle.

    Rows are scored independently, regardless of id. Null, empty and blank texts score 0.
    Existing columns are preserved, except that one named `column` is replaced.
    """
    broadcast_model = share(docs.sparkSession, model)
    score = map_texts(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
        "text",
    )
    return docs.withColumn(column, score)
