"""Incremental updates to silver and gold. Every job is idempotent."""

import hashlib
import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, lit

from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.messages import decode
from tillhouse.operators.sales import add_totals, aggregate_sales
from tillhouse.schemas import POSITION_COLUMNS, POSITIONED_SILVER_SCHEMA
from tillhouse.sources.keyed import KeyedTable, LoadId
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    PARQUET,
    append_table,
    overwrite_partitions,
    read_table,
)


def read_loaded_silver(
    spark: SparkSession, silver_path: str, table_format: str = PARQUET
) -> DataFrame:
    """Read silver with each row's topic partition and offset, which are null for rebuilt rows."""
    return read_table(spark, silver_path, POSITIONED_SILVER_SCHEMA, table_format)


def load_silver(
    messages_df: DataFrame, silver_path: str, table_format: str = PARQUET
) -> None:
    """Decode and clean the messages, then append the rows not already in silver.

    Rows keep their topic partition and offset, so a repeated, overlapping or partially written
    load adds only the missing rows. A rebuild drops these positions, so don't load messages that
    a rebuild has already included.
    """
    batch_df = materialize(to_silver(decode(messages_df, keep=POSITION_COLUMNS)))
    null_position_count = count_if(isnull("partition_id") | isnull("msg_offset"))
    summary_df = batch_df.agg(
        collect_set("date"), F.min("msg_offset"), null_position_count
    )
    dates, min_offset, n_null_positions = summary_df.first()
    if n_null_positions:
        raise ValueError(
            "messages without a position can't be told from those loaded before"
        )
    # Prune to the batch's date partitions. File statistics skip rebuilt rows and older loads.
    existing_df = read_loaded_silver(
        messages_df.sparkSession, silver_path, table_format
    ).filter(
        (col("date").isin(dates) | isnull("date")) & (col("msg_offset") >= min_offset)
    )
    new_df = batch_df.join(existing_df, list(POSITION_COLUMNS), "left_anti")
    append_table(new_df, silver_path, ["date"], table_format)


def backfill_silver(
    bronze_df: DataFrame,
    silver_path: str,
    start: date,
    end: date,
    table_format: str = PARQUET,
) -> None:
    """Rebuild only the date partitions from `start` to `end`, inclusive."""
    in_range = col("date").between(start, end)
    backfill_df = materialize(to_silver(bronze_df).filter(in_range))
    overwrite_partitions(backfill_df, silver_path, "date", in_range, table_format)


def build_totals(silver_df: DataFrame, gold_path: str, by: Sequence[str]) -> None:
    """Initialize a gold table of row counts and sales per group for later loads to merge into."""
    totals_df = aggregate_sales(silver_df, by).withColumn("action", lit("unchanged"))
    KeyedTable(silver_df.sparkSession, gold_path, by).replace(totals_df)


def identify_load(messages_df: DataFrame) -> LoadId:
    """Derive a load ID by hashing the batch's offset range in each topic partition."""
    offset_bounds = F.min("msg_offset"), F.max("msg_offset")
    offset_ranges = messages_df.groupBy("partition_id").agg(*offset_bounds).collect()
    if any(None in row for row in offset_ranges):
        raise ValueError(
            "messages without a position can't be told from those loaded before"
        )
    return LoadId(
        hashlib.sha256(json.dumps(sorted(offset_ranges)).encode()).hexdigest()
    )


def merge_totals(
    batch_df: DataFrame, gold_path: str, by: Sequence[str], load_id: LoadId
) -> None:
    """Add a silver batch's row counts and sales to gold, unless the load was already applied.

    Only the affected groups are upserted. Their `action` records whether the latest load to
    affect them inserted or updated them.
    """
    gold_table = KeyedTable(batch_df.sparkSession, gold_path, by)
    if gold_table.has_applied(load_id):
        return
    totals_df = materialize(aggregate_sales(batch_df, by))
    gold_table.upsert(
        add_totals(gold_table.matching(totals_df, by), totals_df, by), load_id
    )
