"""Queries for publishing messages and ingesting them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from tillhouse.operators.messages import decode
from tillhouse.plans.flow import publish
from tillhouse.plans.layers import Layers, rebuild_tables
from tillhouse.plans.upkeep import catch_up_bronze
from tillhouse.queries.inputs import Inputs, split_into_periods
from tillhouse.schemas import (
    POSITION_COLUMNS,
    POSITIONED_TRANSACTION_SCHEMA,
    SILVER_SCHEMA,
    TRANSACTION_COLUMNS,
)
from tillhouse.sources.bronze import compact_bronze, read_bronze
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import append_table, read_table
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.ingest import ingest
from tillhouse.streaming.runs import CATCH_UP, drain_and_stop


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outgoing records and read back each message's payload text and decoded fields."""
    topic = FolderTopic(f"{create_scratch_dir(spark)}/transactions")
    publish(Inputs(spark, data_dir).outgoing(), topic)
    published_df = decode(topic.read(spark), keep=["value"])
    return published_df.withColumn("value", col("value").cast("string"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic in batch mode to inspect messages by partition and offset."""
    return decode(Inputs(spark, data_dir).messages(), keep=POSITION_COLUMNS)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into bronze and return the bronze table."""
    bronze_path = f"{create_scratch_dir(spark)}/bronze"
    ingest(
        spark, Inputs(spark, data_dir).topic, bronze_path, CATCH_UP
    ).awaitTermination()
    return read_bronze(spark, bronze_path)


def stream_resume(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-04-11"
) -> DataFrame:
    """Resume ingestion after an outage at `stop_at`, restart with no new data, and return bronze."""
    scratch_dir = create_scratch_dir(spark)
    topic = FolderTopic(f"{scratch_dir}/transactions")
    bronze_path = f"{scratch_dir}/bronze"
    for batch_df in split_into_periods(
        Inputs(spark, data_dir).messages(), "broker_time", stop_at
    ):
        append_table(batch_df, topic.path)
        ingest(
            spark, topic, bronze_path, CATCH_UP, keep_position=True
        ).awaitTermination()
    ingest(spark, topic, bronze_path, CATCH_UP, keep_position=True).awaitTermination()
    return read_bronze(spark, bronze_path, POSITIONED_TRANSACTION_SCHEMA)


def stream_start_latest(
    spark: SparkSession,
    data_dir: str,
    start_at: str = "2024-04-08",
    stop_at: str = "2024-04-15",
) -> DataFrame:
    """Stream from the latest offsets at `start_at`, stop at `stop_at`, restart, and return bronze.

    Both runs use the same settings, but only the first skips the topic's backlog.
    """
    scratch_dir = create_scratch_dir(spark)
    messages_df = Inputs(spark, data_dir).messages()
    topic = FolderTopic(f"{scratch_dir}/transactions")
    bronze_path = f"{scratch_dir}/bronze"
    backlog_df, uptime_df, downtime_df = split_into_periods(
        messages_df, "broker_time", start_at, stop_at
    )

    append_table(backlog_df, topic.path)
    query = ingest(spark, topic, bronze_path, keep_position=True)
    try:
        append_table(uptime_df, topic.path)
    finally:
        drain_and_stop(query)
    append_table(downtime_df, topic.path)
    drain_and_stop(ingest(spark, topic, bronze_path, keep_position=True))
    return read_bronze(spark, bronze_path, POSITIONED_TRANSACTION_SCHEMA)


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    batch_end_times: tuple[str, ...] = ("2024-04-05", "2024-04-10", "2024-04-15"),
) -> DataFrame:
    """Ingest several batches, compact bronze, ingest the remaining messages, and return bronze."""
    scratch_dir = create_scratch_dir(spark)
    topic = FolderTopic(f"{scratch_dir}/transactions")
    bronze_path = f"{scratch_dir}/bronze"
    *batches, remaining_df = split_into_periods(
        Inputs(spark, data_dir).messages(), "broker_time", *batch_end_times
    )
    for batch_df in batches:
        append_table(batch_df, topic.path)
        ingest(spark, topic, bronze_path, CATCH_UP).awaitTermination()
    compact_bronze(spark, bronze_path)
    append_table(remaining_df, topic.path)
    ingest(spark, topic, bronze_path, CATCH_UP).awaitTermination()
    return read_bronze(spark, bronze_path)


def bronze_catch_up(
    spark: SparkSession, data_dir: str, start_at: str = "2024-04-08"
) -> DataFrame:
    """Backfill the messages skipped by a stream started at `start_at` and return the added rows.

    For each distinct row, `n_added` is the number of copies appended and `n_rows` is the
    number of copies in bronze after the backfill.
    """
    inputs = Inputs(spark, data_dir)
    bronze_path = f"{create_scratch_dir(spark)}/bronze"
    _, ingested_df = split_into_periods(inputs.messages(), "broker_time", start_at)
    append_table(inputs.bronze().unionByName(decode(ingested_df)), bronze_path)
    added_df = catch_up_bronze(spark, inputs.topic, bronze_path)
    return (
        added_df.unionByName(read_bronze(spark, bronze_path), allowMissingColumns=True)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(
            F.sum("n_added").alias("n_added"),
            count_if(isnull("n_added")).alias("n_rows"),
        )
        .filter(isnotnull("n_added"))
    )


def publish_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the outgoing records through every layer and return gold with silver row counts."""
    scratch_dir = create_scratch_dir(spark)
    topic = FolderTopic(f"{scratch_dir}/transactions")
    layers = Layers.under(scratch_dir)
    publish(Inputs(spark, data_dir).outgoing(), topic)
    ingest(spark, topic, layers.bronze, CATCH_UP).awaitTermination()
    gold_df = rebuild_tables(spark, layers)
    silver_df = read_table(spark, layers.silver, SILVER_SCHEMA)
    counts_df = silver_df.groupBy("category").agg(count("*").alias("n_rows"))
    return counts_df.join(gold_df, "category", "right")
