"""Lifecycle helpers for streaming jobs, and the append and foreachBatch sinks they write to."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.keyed import LoadId
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import PARQUET
from tillhouse.sources.topics import StartingOffsets, Topic

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class RunConfig:
    """The starting offsets for a job's first run, and whether it stops once it has caught up."""

    start: StartingOffsets = "latest"
    available_now: bool = False


LIVE = RunConfig()
CATCH_UP = RunConfig(start="earliest", available_now=True)


def get_checkpoint_path(path: str) -> str:
    """Return the checkpoint path, which is inside the output table so the two stay together."""
    return f"{path}/_checkpoints"


def read_topic_stream(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig
) -> DataFrame:
    """Read the topic as a stream for the job that writes to `path`."""
    return topic.stream(spark, get_checkpoint_path(path), run.start)


def append_stream(
    df: DataFrame,
    path: str,
    run: RunConfig,
    partition_by: Sequence[str] = (),
    table_format: str = PARQUET,
) -> StreamingQuery:
    """Append a stream to a table. The sink's metadata log provides exactly-once semantics."""
    writer = _build_stream_writer(df, path, run).format(table_format)
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(path)


def for_each_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, LoadId], object],
    path: str,
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch. Replays after a failure keep the same `LoadId`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint starts a new load sequence.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, LoadId(query_id or "stream", batch_id))

    return (
        _build_stream_writer(df, path, run)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured."""
    if spark.conf.get(_STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)


def _build_stream_writer(df: DataFrame, path: str, run: RunConfig) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", get_checkpoint_path(path))
    return writer.trigger(availableNow=True) if run.available_now else writer
