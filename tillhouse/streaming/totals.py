"""Streaming queries that maintain keyed aggregate tables, read with `keyed.read_keyed_table`.

None uses a watermark: late messages still update their group, and future-dated messages do not
close any window. State grows with the number of hours and categories, not with message volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import filter_complete_rows, to_silver
from tillhouse.operators.messages import decode
from tillhouse.operators.quality import count_hourly_violations
from tillhouse.operators.sales import hourly_sales
from tillhouse.operators.sketches import frequent_products
from tillhouse.plans.incremental import merge_totals
from tillhouse.sources.keyed import KeyedTable, LoadId
from tillhouse.sources.topics import Topic
from tillhouse.streaming.runs import LIVE, RunConfig, for_each_batch, read_topic_stream


def start_gold_stream(
    spark: SparkSession,
    topic: Topic,
    gold_path: str,
    run: RunConfig = LIVE,
    by: Sequence[str] = ("category",),
) -> StreamingQuery:
    """Merge each micro-batch into the stored totals, which `build_totals` may have backfilled."""

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        merge_totals(batch_df, gold_path, by, load_id)

    silver_df = to_silver(decode(read_topic_stream(spark, topic, gold_path, run)))
    return for_each_batch(
        silver_df.select(*by, "price", "quantity"), merge_batch, gold_path, run
    )


def start_hourly_sales_stream(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig = LIVE
) -> StreamingQuery:
    """Maintain row counts and sales totals by purchase hour and category."""
    silver_df = to_silver(decode(read_topic_stream(spark, topic, path, run)))
    return _upsert_changes(
        hourly_sales(silver_df), ["hour_start", "category"], path, run
    )


def start_violations_stream(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig = LIVE
) -> StreamingQuery:
    """Maintain counts of messages that violate the transaction contract, by arrival hour."""
    transactions_df = decode(
        read_topic_stream(spark, topic, path, run), keep=["broker_time"]
    )
    return _upsert_changes(
        count_hourly_violations(transactions_df), ["hour_start"], path, run
    )


def start_frequent_products_stream(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig = LIVE
) -> StreamingQuery:
    """Maintain a table of the most frequently purchased products using a sketch in streaming state."""

    def replace_top_products(top_products_df: DataFrame, _: LoadId) -> None:
        KeyedTable(top_products_df.sparkSession, path, ["product_id"]).replace(
            top_products_df
        )

    transactions_df = filter_complete_rows(
        decode(read_topic_stream(spark, topic, path, run))
    )
    return for_each_batch(
        frequent_products(transactions_df), replace_top_products, path, run, "complete"
    )


def _upsert_changes(
    totals_df: DataFrame, keys: Sequence[str], path: str, run: RunConfig
) -> StreamingQuery:
    """Start a query that upserts changed aggregates into the keyed table.

    Update mode emits the full totals for each changed group, so batch writes are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: LoadId) -> None:
        KeyedTable(batch_df.sparkSession, path, keys).upsert(batch_df)

    return for_each_batch(totals_df, upsert_batch, path, run, "update")
