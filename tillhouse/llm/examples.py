"""Bounded, deterministic sampling of labelled documents for classifier training."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.tasks import sanitize_text
from tillhouse.sources.scratch import materialize

_N_HASH_BUCKETS = 2**40


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a sample's document count (`rows`) and total text size (`text_bytes`).

    Documents over a twentieth of `text_bytes` are excluded so that a few can't use up the budget.
    """

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class TrainingSample:
    """Materialized `rows` of (turn, label, text); `turn` is a deterministic pseudo-random sort key.

    The majority class may be downsampled more than the minority class. Add `prior_shift` to a
    model's log-odds to correct for this.
    """

    rows: DataFrame
    prior_shift: float

    def collect(self, features: Column) -> tuple[pa.ChunkedArray, np.ndarray]:
        """Collect features (computed from `text` on executors) and labels, ordered by `turn`."""
        table = self.rows.select("turn", "label", features.alias("features")).toArrow()
        table = table.sort_by("turn")
        return table["features"], table["label"].to_numpy()


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Draw a stratified sample of `docs` (doc_id, text) joined with `labels` (doc_id, label).

    Each class gets half of the row limit, or all its rows if it has fewer. Texts are not truncated.
    Null ids and labels other than 0 and 1 are ignored, duplicate rows count once, and conflicting
    labels for an id resolve to 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.withColumn(
        "lot", pmod(xxhash64("doc_id", "text"), lit(_N_HASH_BUCKETS))
    )
    labelled = materialize(
        texts.select("doc_id", "lot", octet_length("text").alias("n_bytes"))
        .filter(col("n_bytes") <= limits.text_bytes // 20)
        .distinct()
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
        )
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    fractions = [
        min(1.0, limits.rows / 2 / class_counts.get(label, 1)) for label in (0, 1)
    ]

    sort_key = (
        col("lot")
        / when(col("label") == 1, fractions[1]).otherwise(fractions[0])
        / _N_HASH_BUCKETS
    )
    candidates = (
        labelled.withColumn("turn", sort_key)
        .filter("turn < 1")
        .orderBy("turn")
        .limit(limits.rows)
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.partitionBy(lit(0)).orderBy("turn"))
    selected = candidates.withColumn(
        "fits", cumulative_bytes <= limits.text_bytes
    ).filter("fits")
    sample = materialize(
        texts.join(broadcast(selected), ["doc_id", "lot"])
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "lot")
        .dropDuplicates(["doc_id", "lot"])
        .select("turn", "label", "text")
    )
    return TrainingSample(sample, math.log(fractions[0] / fractions[1]))
