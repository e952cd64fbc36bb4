"""Streaming jobs that update the vector index and answer requests from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.embedders import Embedder
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.messages import decode
from tillhouse.operators.requests import parse_requests
from tillhouse.operators.sales import total_sales
from tillhouse.operators.sentences import build_category_sentences
from tillhouse.plans.answers import Answerer
from tillhouse.plans.indexes import merge_index
from tillhouse.schemas import ANSWER_SCHEMA, REQUEST_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.keyed import LoadId
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import overwrite_table, read_table
from tillhouse.sources.topics import Topic, stream_files
from tillhouse.streaming.runs import LIVE, RunConfig, for_each_batch, read_topic_stream


def start_index_stream(
    spark: SparkSession,
    topic: Topic,
    index_path: str,
    run: RunConfig = LIVE,
    embedder: Embedder | None = None,
) -> StreamingQuery:
    """Update the category sales index after each micro-batch, embedding the changed sentences."""

    def merge_batch(gold_df: DataFrame, _: LoadId) -> None:
        merge_index(
            materialize(build_category_sentences(gold_df)),
            index_path,
            embedder,
            key="category",
        )

    silver_df = to_silver(decode(read_topic_stream(spark, topic, index_path, run)))
    return for_each_batch(
        total_sales(silver_df), merge_batch, index_path, run, "complete"
    )


def read_request_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the request files that arrive in a directory."""
    return stream_files(spark, path, REQUEST_SCHEMA)


def answer_stream(
    requests_df: DataFrame, answerer: Answerer, answers_path: str, run: RunConfig = LIVE
) -> StreamingQuery:
    """Answer a stream of raw requests, using the latest saved index for each micro-batch.

    Each micro-batch writes its own partition of the answer table. A completed batch is skipped if
    it is replayed after a failure, so answers are never duplicated or changed.
    """
    spark = requests_df.sparkSession

    def answer_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        partition_path = f"{answers_path}/batch={load_id.source}-{load_id.number}"
        success_marker = f"{partition_path}/_answered.json"
        if not files.exists(spark, success_marker):
            overwrite_table(answerer.answer(parse_requests(batch_df)), partition_path)
            files.create_json(spark, success_marker, {})

    return for_each_batch(requests_df, answer_batch, answers_path, run)


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """Read the answers written by `answer_stream` so far."""
    return read_table(spark, answers_path, ANSWER_SCHEMA).select(*ANSWER_SCHEMA.names)
