"""Entry points for publishing records and running the end-to-end pipeline from the topic."""

from pyspark.sql import DataFrame

from tillhouse.models.embedders import Embedder
from tillhouse.models.generators import Generator
from tillhouse.operators.messages import encode
from tillhouse.plans.answers import Answerer, answer_requests
from tillhouse.plans.layers import Layers, refresh
from tillhouse.search.index import DEFAULT_K
from tillhouse.sources.topics import Topic
from tillhouse.streaming.ingest import ingest
from tillhouse.streaming.runs import CATCH_UP


def publish(records_df: DataFrame, topic: Topic) -> None:
    """Publish each typed record to the topic as a JSON message with no key."""
    topic.publish(encode(records_df))


def run_pipeline(
    topic: Topic,
    requests_df: DataFrame,
    layers: Layers,
    output_path: str,
    k: int = DEFAULT_K,
    embedder: Embedder | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Ingest the available messages, refresh every layer, and write answers to the requests."""
    spark = requests_df.sparkSession
    table_format = layers.table_format
    ingest(
        spark, topic, layers.bronze, CATCH_UP, table_format=table_format
    ).awaitTermination()
    refresh(spark, layers, embedder)
    return answer_requests(
        requests_df, Answerer(layers.index, k, embedder, generator), output_path
    )
