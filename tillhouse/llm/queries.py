"""Queries that run the operators on a directory of corpus tables. Each takes (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, lit, struct

from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.language import fit_languages, with_language
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.near_copies import group_near_duplicates
from tillhouse.llm.near_vectors import group_near_duplicate_vectors
from tillhouse.llm.packing import pack
from tillhouse.llm.quality import fit_quality, with_quality
from tillhouse.llm.tokens import tokenize_into_chunks
from tillhouse.llm.toxicity import fit_toxicity, with_toxicity
from tillhouse.llm.url_rules import ALLOW, BLOCK, apply_url_rules

DECISION_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load one column of the `labels` table as (doc_id, label)."""
    return table(spark, data_dir, "labels").select("doc_id", col(column).alias("label"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus and ads."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its longest match in `URL_RULES`, defaulting to allow."""
    rules = spark.range(1, numPartitions=1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    return apply_url_rules(
        table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of them out for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = with_language(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    prediction_columns = predictions.drop("doc_id", "text").columns
    return predictions.select("doc_id", held_out.alias("held_out"), *prediction_columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a fifth of the labels out for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality(docs, load_labels(spark, data_dir, "quality").filter(~held_out))
    return _select_predictions(with_quality(docs, model, "score"), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding a quarter of the labels out for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(docs, load_labels(spark, data_dir, "toxic").filter(~held_out))
    return _select_predictions(with_toxicity(docs, model, "score"), held_out)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one per group to keep."""
    return group_near_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group and flag one per group to keep."""
    return group_near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return build_packing_manifest(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report its best match."""
    return flag_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each chunk of `docs`, with a checksum instead of its token ids.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
