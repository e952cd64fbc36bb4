"""Streaming job that maintains a table of shopping sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import filter_complete_rows
from tillhouse.operators.messages import decode
from tillhouse.operators.sessions import (
    GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from tillhouse.sources.keyed import DELETED_COL, KeyedTable, LoadId, read_keyed_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.topics import Topic
from tillhouse.streaming.runs import LIVE, RunConfig, for_each_batch, read_topic_stream

_KEY_COLUMNS = "user_id", "session_start"


def start_sessions_stream(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: RunConfig = LIVE,
    gap: int = GAP_SECONDS,
) -> StreamingQuery:
    """Merge each micro-batch into its users' sessions. Inactivity over `gap` seconds ends one.

    `session_window` requires a watermark, which would drop late rows, so state is kept in the table.
    An arbitrarily late row can extend a session or merge two, and only those sessions are
    rewritten. The table is clustered by day, and a batch reads only the days near its event times.
    """

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        sessions_table = KeyedTable(
            batch_df.sparkSession, path, _KEY_COLUMNS, cluster_by="first_day"
        )
        if sessions_table.has_applied(load_id):
            return
        partial_sessions_df = materialize(build_partial_sessions(batch_df, gap))
        day_columns = {
            "first_day": to_date("session_start"),
            "last_day": to_date("session_end"),
        }
        scan_filter = (
            _build_nearby_sessions_filter(partial_sessions_df, gap)
            if sessions_table.exists
            else None
        )
        existing_df = sessions_table.matching(
            partial_sessions_df, ["user_id"], scan_filter
        ).drop(*day_columns)
        changes_df = merge_sessions(existing_df, partial_sessions_df, gap).withColumns(
            day_columns
        )
        sessions_table.upsert(
            changes_df.withColumnRenamed("superseded", DELETED_COL), load_id
        )

    transactions_df = filter_complete_rows(
        decode(read_topic_stream(spark, topic, path, run))
    )
    return for_each_batch(transactions_df, merge_batch, path, run)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current sessions. Sales are stored unrounded and rounded to cents on read."""
    sessions_df = read_keyed_table(spark, path).drop("first_day", "last_day")
    return sessions_df.withColumn("total_sales", F.round("total_sales", 2))


def _build_nearby_sessions_filter(partial_sessions_df: DataFrame, gap: int) -> Column:
    """Build a filter for sessions that overlap a day within `gap` seconds of any partial session.

    Outlier timestamps can be years apart, so a single range would be too wide. Ranges are in whole
    days, which bounds the size of the collected list.
    """
    gap_interval = timedelta(seconds=gap)
    bounds = col("session_start") - gap_interval, col("session_end") + gap_interval
    day_ranges = (
        partial_sessions_df.select(*(unix_date(to_date(bound)) for bound in bounds))
        .distinct()
        .collect()
    )
    merged_ranges: list[list[int]] = []
    for start_day, end_day in sorted(day_ranges):
        if merged_ranges and start_day <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end_day)
        else:
            merged_ranges.append([start_day, end_day])
    return _overlaps_day_ranges(merged_ranges) if merged_ranges else lit(False)


def _overlaps_day_ranges(day_ranges: list[list[int]]) -> Column:
    if mid := len(day_ranges) // 2:
        return _overlaps_day_ranges(day_ranges[:mid]) | _overlaps_day_ranges(
            day_ranges[mid:]
        )
    start_date, end_date = (date_from_unix_date(lit(day)) for day in day_ranges[0])
    return (col("first_day") <= end_date) & (col("last_day") >= start_date)
