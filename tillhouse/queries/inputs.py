"""Input tables, each stored as `<name>.parquet` in a single directory."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.requests import deduplicate_request_vectors, valid_questions
from tillhouse.schemas import REQUEST_SCHEMA
from tillhouse.search.index import VectorIndex
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.tables import read_table
from tillhouse.sources.topics import FolderTopic

EXTERNAL_MODEL = "outside-model"
EXTERNAL_DIMENSION = 64

_SCHEMAS = {
    "outgoing_transactions": """user_id string, product_id string, category string, price double,
        quantity int, created_at timestamp_ntz""",
    "query_requests": REQUEST_SCHEMA,
    "question_vectors": "request_id long, embedding array<float>",
    "saved_index": "doc_id long, text string, embedding array<float>",
    "index_texts": "doc_id long, text string",
}


@dataclass(frozen=True)
class Inputs:
    """Readers for the input tables in `folder`."""

    spark: SparkSession
    folder: str

    @property
    def bronze_path(self) -> str:
        """Path to the decoded, uncleaned transaction history."""
        return self._path("bronze_transactions")

    @property
    def topic(self) -> FolderTopic:
        """Topic containing the messages received since the end of the transaction history."""
        return FolderTopic(self._path("topic_messages"))

    def bronze(self) -> DataFrame:
        """Read the uncleaned transaction history."""
        return read_bronze(self.spark, self.bronze_path)

    def silver(self) -> DataFrame:
        """Read and clean the transaction history."""
        return to_silver(self.bronze())

    def messages(self) -> DataFrame:
        """Read the topic as a batch DataFrame."""
        return self.topic.read(self.spark)

    def outgoing(self) -> DataFrame:
        """Read the typed records to be published."""
        return self._read("outgoing_transactions")

    def requests(self) -> DataFrame:
        """Read the raw requests to the question service."""
        return self._read("query_requests")

    def questions(self) -> DataFrame:
        """Return the valid requests with their questions."""
        return valid_questions(self.requests())

    def question_vectors(self) -> DataFrame:
        """Return the external model's embedding for each request, where available."""
        return deduplicate_request_vectors(self._read("question_vectors"))

    def saved_index(self) -> VectorIndex:
        """Load the index of product notes embedded by the external model."""
        entries_df = self._read("saved_index")
        return VectorIndex(entries_df, EXTERNAL_DIMENSION, EXTERNAL_MODEL)

    def saved_texts(self) -> DataFrame:
        """Return the saved index entries without their embeddings."""
        return self.saved_index().entries.drop("embedding")

    def next_texts(self) -> DataFrame:
        """Read the full corpus for the next index build."""
        return self._read("index_texts")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name), _SCHEMAS[name])

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def split_into_periods(
    df: DataFrame, time_col: str, *boundaries: str
) -> Iterator[DataFrame]:
    """Split `df` into consecutive periods by `time_col`. Each boundary starts a new period."""
    for start, end in pairwise([None, *boundaries, None]):
        at_or_after_start = (
            col(time_col) >= timestamp_ntz_literal(start) if start else lit(True)
        )
        before_end = col(time_col) < timestamp_ntz_literal(end) if end else lit(True)
        yield df.filter(at_or_after_start & before_end)
