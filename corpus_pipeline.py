"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. The classifiers are trained on that directory's labelled documents,
so a document's score does not depend on the other input rows. All stages except the last filter
rows and leave every column unchanged. An empty input produces an empty result.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_copies import drop_near_duplicates
from tillhouse.llm.quality import fit_quality, with_quality
from tillhouse.llm.queries import (
    DECISION_THRESHOLD,
    load_labels,
    build_packing_manifest,
    table,
)
from tillhouse.llm.toxicity import fit_toxicity, with_toxicity
from tillhouse.sources.scratch import materialize

# The random suffix avoids collisions with input column names.
_SCORE_COLUMN = f"score_{uuid.uuid4().hex}"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Rows are scored independently; null text is treated as empty."""
    model = fit_toxicity(
        table(spark, sf_dir, "documents"), load_labels(spark, sf_dir, "toxic")
    )
    return (
        with_toxicity(docs, model, _SCORE_COLUMN)
        .filter(col(_SCORE_COLUMN) < DECISION_THRESHOLD)
        .drop(_SCORE_COLUMN)
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts. Rows are scored independently."""
    model = fit_quality(
        table(spark, sf_dir, "documents"), load_labels(spark, sf_dir, "quality")
    )
    return (
        with_quality(docs, model, _SCORE_COLUMN)
        .filter(col(_SCORE_COLUMN) >= DECISION_THRESHOLD)
        .drop(_SCORE_COLUMN)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate group, plus rows with no words or a null ID."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. The check is per row; null texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk. A null or empty text is one end-of-text token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output to Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
