"""Text tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, lower, regexp_extract_all


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and numbers, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def normalize_text(text: Column) -> Column:
    """Normalize case, punctuation and whitespace by joining the text's tokens with single spaces."""
    return array_join(words(text), " ")
