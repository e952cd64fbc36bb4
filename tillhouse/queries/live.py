"""Queries for tables maintained by streams. Each runs its stream until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.indexing import inspect_entries
from tillhouse.plans.incremental import build_totals
from tillhouse.queries.inputs import Inputs
from tillhouse.schemas import SILVER_SCHEMA, TRANSACTION_SCHEMA
from tillhouse.sources.indexes import load_index
from tillhouse.sources.keyed import read_keyed_table
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import read_table
from tillhouse.streaming.answers import start_index_stream
from tillhouse.streaming.ingest import ingest_deduplicated, ingest_silver
from tillhouse.streaming.runs import CATCH_UP, await_all
from tillhouse.streaming.sessions import read_sessions, start_sessions_stream
from tillhouse.streaming.totals import (
    start_gold_stream,
    start_hourly_sales_stream,
    start_violations_stream,
)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned messages into silver, quarantine invalid ones, and return silver."""
    topic = Inputs(spark, data_dir).topic
    scratch_dir = create_scratch_dir(spark)
    await_all(
        ingest_silver(
            spark, topic, f"{scratch_dir}/silver", f"{scratch_dir}/quarantine", CATCH_UP
        )
    )
    return read_table(spark, f"{scratch_dir}/silver", SILVER_SCHEMA)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return the topic's complete transactions."""
    topic = Inputs(spark, data_dir).topic
    path = f"{create_scratch_dir(spark)}/transactions"
    ingest_deduplicated(spark, topic, path, CATCH_UP).awaitTermination()
    return read_table(spark, path, TRANSACTION_SCHEMA)


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed gold from the history, merge in the topic, and return row counts and sales by category."""
    inputs = Inputs(spark, data_dir)
    path = f"{create_scratch_dir(spark)}/gold"
    build_totals(inputs.silver(), path, ["category"])
    start_gold_stream(spark, inputs.topic, path, CATCH_UP).awaitTermination()
    return read_keyed_table(spark, path).drop("action")


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and sales by event-time hour and category, including late messages."""
    topic = Inputs(spark, data_dir).topic
    path = f"{create_scratch_dir(spark)}/hourly_sales"
    start_hourly_sales_stream(spark, topic, path, CATCH_UP).awaitTermination()
    return read_keyed_table(spark, path)


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that violate the producer data contract, by hour of arrival."""
    topic = Inputs(spark, data_dir).topic
    path = f"{create_scratch_dir(spark)}/violations"
    start_violations_stream(spark, topic, path, CATCH_UP).awaitTermination()
    return read_keyed_table(spark, path)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each buyer's transactions and return the sessions."""
    topic = Inputs(spark, data_dir).topic
    path = f"{create_scratch_dir(spark)}/sessions"
    start_sessions_stream(spark, topic, path, CATCH_UP).awaitTermination()
    return read_sessions(spark, path)


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the index with the topic and return its sentences and embedding checksums."""
    topic = Inputs(spark, data_dir).topic
    path = f"{create_scratch_dir(spark)}/index"
    start_index_stream(spark, topic, path, CATCH_UP).awaitTermination()
    return inspect_entries(load_index(spark, path)).select(
        "category", "text", "checksum"
    )
