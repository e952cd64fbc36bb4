"""Parse, validate and deduplicate raw requests to the question service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, min_by, size, struct, when

from tillhouse.functions.binding import let, expand_struct
from tillhouse.functions.payloads import parse_top_level_fields
from tillhouse.functions.text import normalize_text


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace `body` with a validation `status` and, for valid requests, the `question`.

    The status is not_object, missing (no `question` field), not_string or valid. An empty question
    is valid, and non-string values are not coerced.
    """

    def validate_question(fields: Column) -> Column:
        question = get(fields, 0)["string"]
        status = (
            when(fields.isNull(), "not_object")
            .when(size(fields) == 0, "missing")
            .when(question.isNull(), "not_string")
            .otherwise("valid")
        )
        return struct(status.alias("status"), question.alias("question"))

    question_fields = F.filter(
        parse_top_level_fields(col("body")), lambda field: field["name"] == "question"
    )
    return requests.select(
        "*", expand_struct(let(question_fields, validate_question))
    ).drop("body")


def valid_questions(requests: DataFrame) -> DataFrame:
    """Return the valid requests, with `question` in place of `body`."""
    return parse_requests(requests).filter(isnotnull("question")).drop("status")


def question_key() -> Column:
    """Return a question deduplication key that normalizes case, punctuation and whitespace."""
    return normalize_text(col("question")).alias("question_key")


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Return the first request for each `question_key`, with the request count in `n_requests`."""
    return questions.groupBy(question_key()).agg(
        count("*").alias("n_requests"),
        F.min("request_id").alias("request_id"),
        min_by("question", "request_id").alias("question"),
    )


def deduplicate_request_vectors(vectors: DataFrame) -> DataFrame:
    """Drop the exact duplicates caused by retried calls to an embedding model."""
    return vectors.dropDuplicates(["request_id"])


def with_vectors(questions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add each question's `embedding`, or null if missing. Expects one vector per request."""
    joined = questions.join(vectors, "request_id", "left")
    return joined.withColumn("embedding", when(isnotnull("question"), col("embedding")))
