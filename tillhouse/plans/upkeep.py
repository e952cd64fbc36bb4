"""Idempotent maintenance jobs for the bronze layer. Stop the bronze stream before running them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, least, lit, sequence

from tillhouse.functions.times import parse_purchase_date
from tillhouse.models.embedders import Embedder
from tillhouse.operators.messages import decode
from tillhouse.operators.skew import lookup_join, get_task_count
from tillhouse.plans.layers import Layers, rebuild_gold, rebuild_index
from tillhouse.schemas import POSITIONED_SILVER_SCHEMA, TRANSACTION_COLUMNS
from tillhouse.sources.bronze import (
    append_bronze,
    read_bronze,
    replace_bronze,
    list_retired_bronze_paths,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    PARQUET,
    recover_pending_overwrite,
    overwrite_table,
    read_table,
    list_retired_versions,
)
from tillhouse.sources.topics import Topic

_MAX_COPIES_PER_TASK = 100_000


def catch_up_bronze(
    spark: SparkSession, topic: Topic, bronze_path: str, table_format: str = PARQUET
) -> DataFrame:
    """Backfill bronze from the topic and return the distinct appended rows with `n_added` counts.

    Bronze stores no offsets, so rows are compared by value and count: a row that occurs three times
    in the topic and once in bronze is appended twice. The comparison is null-safe, and no cleaning
    is applied.
    """
    topic_df = decode(topic.read(spark)).withColumn("copies", lit(1))
    bronze_df = read_bronze(spark, bronze_path, table_format=table_format)
    missing_df = materialize(
        topic_df.unionByName(bronze_df.withColumn("copies", lit(-1)))
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(F.sum("copies").alias("n_added"))
        .filter("n_added > 0")
    )
    if not missing_df.isEmpty():
        append_bronze(_replicate_rows(missing_df), bronze_path, table_format)
    return missing_df


def erase_inactive_buyers(
    spark: SparkSession, layers: Layers, cut_off: date, embedder: Embedder | None = None
) -> list[str]:
    """Delete buyers whose latest purchase date is before `cut_off` from every layer.

    Buyers with no dated rows are retained. Inactive buyers are identified from bronze, so it is
    rewritten last to let a rerun complete an interrupted job. Returns the retired files and
    directories that are no longer visible to readers but still contain the deleted rows. The
    erasure is permanent only once these paths have been removed.
    """
    table_format = layers.table_format
    for path in layers.bronze, layers.silver:
        recover_pending_overwrite(spark, path)
    bronze_df = read_bronze(
        spark, layers.bronze, schema=None, table_format=table_format
    )
    last_seen = F.max(parse_purchase_date(col("timestamp"))).alias("last_seen")
    buyers_df = bronze_df.filter(isnotnull("user_id")).groupBy("user_id").agg(last_seen)
    inactive_buyers_df = materialize(buyers_df.filter(col("last_seen") < cut_off))

    def exclude_inactive_buyers(rows: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            rows,
            inactive_buyers_df,
            "user_id",
            spread_by=TRANSACTION_COLUMNS,
            how="left",
        )
        return joined_df.filter(isnull("last_seen")).select(*rows.columns)

    if not inactive_buyers_df.isEmpty():
        silver_df = read_table(
            spark, layers.silver, POSITIONED_SILVER_SCHEMA, table_format
        )
        overwrite_table(
            exclude_inactive_buyers(silver_df), layers.silver, ["date"], table_format
        )
        rebuild_gold(spark, layers.silver, layers.gold, table_format)
        rebuild_index(spark, layers.gold, layers.index, table_format, embedder)
        replace_bronze(exclude_inactive_buyers(bronze_df), layers.bronze, table_format)
    return [
        *list_retired_bronze_paths(spark, layers.bronze),
        *list_retired_versions(spark, layers.silver),
    ]


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row `n_added` times, splitting large counts across tasks to avoid skew."""
    chunk_start = col("first")
    total_copies = col("n_added")
    chunks_df = rows.withColumn(
        "first", explode(sequence(lit(1), total_copies, lit(_MAX_COPIES_PER_TASK)))
    )
    copy_index = explode(
        sequence(
            chunk_start, least(chunk_start + _MAX_COPIES_PER_TASK - 1, total_copies)
        )
    )
    repartitioned_df = chunks_df.repartition(
        get_task_count(rows.sparkSession), *TRANSACTION_COLUMNS, "first"
    )
    return repartitioned_df.withColumn("copy", copy_index).select(*TRANSACTION_COLUMNS)
