"""Streaming jobs that append the topic's messages to a table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import filter_complete_rows, to_silver
from tillhouse.operators.messages import decode, find_invalid_messages
from tillhouse.schemas import POSITION_COLUMNS, TRANSACTION_COLUMNS
from tillhouse.sources import files
from tillhouse.sources.bronze import register_existing_files
from tillhouse.sources.tables import PARQUET, is_streaming_sink
from tillhouse.sources.topics import Topic
from tillhouse.streaming.runs import (
    LIVE,
    RunConfig,
    append_stream,
    read_topic_stream,
    use_rocksdb_state_store,
)


def ingest(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    run: RunConfig = LIVE,
    keep_position: bool = False,
    table_format: str = PARQUET,
) -> StreamingQuery:
    """Append one bronze row per message, including duplicate and malformed messages.

    Bronze may contain data that predates the stream. Use `read_bronze` to read the full table.
    """
    register_existing_files(spark, bronze_path, table_format)
    messages_df = read_topic_stream(spark, topic, bronze_path, run)
    transactions_df = decode(
        messages_df, keep=POSITION_COLUMNS if keep_position else ()
    )
    return append_stream(transactions_df, bronze_path, run, table_format=table_format)


def ingest_silver(
    spark: SparkSession,
    topic: Topic,
    silver_path: str,
    quarantine_path: str,
    run: RunConfig = LIVE,
    table_format: str = PARQUET,
) -> list[StreamingQuery]:
    """Append valid rows to silver, partitioned by event date, and quarantine all other messages.

    Each table has its own query and checkpoint, so each processes every message exactly once.
    """
    if not is_streaming_sink(spark, silver_path) and files.list_matching_names(
        spark, f"{silver_path}/date=*"
    ):
        raise ValueError(
            f"{silver_path} was built by a batch job, whose rows a stream would hide"
        )
    messages_df = read_topic_stream(spark, topic, silver_path, run)
    silver_df = to_silver(decode(messages_df)).hint("rebalance", "date")
    return [
        append_stream(silver_df, silver_path, run, ["date"], table_format),
        append_stream(
            find_invalid_messages(messages_df),
            quarantine_path,
            run,
            table_format=table_format,
        ),
    ]


def ingest_deduplicated(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig = LIVE
) -> StreamingQuery:
    """Append complete transactions, dropping duplicates no matter how late they arrive.

    Unbounded lateness rules out a watermark, so the state store keeps a hash of every transaction
    on disk.
    """
    transactions_df = filter_complete_rows(
        decode(read_topic_stream(spark, topic, path, run))
    )
    # Adding zero normalizes -0.0 to 0.0, so equal prices produce the same hash.
    fields = struct(*TRANSACTION_COLUMNS).withField("price", col("price") + 0.0)
    digest = unhex(sha2(to_json(fields), 256))
    batch_deduped_df = transactions_df.mapInArrow(
        _deduplicate_within_batch, transactions_df.schema
    )
    deduped_df = (
        batch_deduped_df.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with use_rocksdb_state_store(spark):
        return append_stream(deduped_df, path, run)


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    On a stream, `dropDuplicates` alone would send every copy of a row to a single task.
    """
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
