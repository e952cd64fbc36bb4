"""Queries for full and incremental builds of silver, gold and the index from bronze."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    monotonically_increasing_id,
)

from tillhouse.operators.cleaning import filter_complete_rows, to_silver
from tillhouse.operators.indexing import inspect_entries, explode_nonzero_weights
from tillhouse.operators.messages import decode
from tillhouse.operators.sales import aggregate_sales, sales_aggregates, total_sales
from tillhouse.operators.sentences import build_category_sentences
from tillhouse.plans import incremental
from tillhouse.plans.layers import (
    Layers,
    rebuild_gold,
    rebuild_index,
    rebuild_silver,
    rebuild_tables,
    refresh,
)
from tillhouse.plans.upkeep import erase_inactive_buyers
from tillhouse.queries.inputs import Inputs, split_into_periods
from tillhouse.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.indexes import load_index
from tillhouse.sources.keyed import read_keyed_table
from tillhouse.sources.scratch import materialize, create_scratch_dir
from tillhouse.sources.tables import (
    CHECK_FAILED_MESSAGE,
    append_table,
    overwrite_table,
    read_table,
)
from tillhouse.streaming.ingest import ingest_silver
from tillhouse.streaming.runs import CATCH_UP, await_all


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that have all six fields, with no further cleaning."""
    return filter_complete_rows(Inputs(spark, data_dir).bronze())


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze and return it."""
    silver_path = f"{create_scratch_dir(spark)}/silver"
    rebuild_silver(spark, Inputs(spark, data_dir).bronze_path, silver_path)
    return read_table(spark, silver_path, SILVER_SCHEMA)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze and return gold (all-time sales per category)."""
    bronze_path = Inputs(spark, data_dir).bronze_path
    return rebuild_tables(
        spark, Layers.under(create_scratch_dir(spark), bronze=bronze_path)
    )


def gold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sentences the next refresh would index, without writing or embedding them."""
    return build_category_sentences(total_sales(Inputs(spark, data_dir).silver()))


def gold_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the gold table and return each sentence with its non-zero embedding weights."""
    layers = Layers.under(create_scratch_dir(spark))
    overwrite_table(total_sales(Inputs(spark, data_dir).silver()), layers.gold)
    index = rebuild_index(spark, layers.gold, layers.index)
    return explode_nonzero_weights(index).select(
        "category", "position", "text", "weight"
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers, append the topic to bronze, and refresh again.

    Returns the silver row count, gold total and index entry for each category.
    """
    inputs = Inputs(spark, data_dir)
    layers = Layers.under(create_scratch_dir(spark))
    for transactions_df in (inputs.bronze(), decode(inputs.messages())):
        append_table(transactions_df, layers.bronze)
        index = refresh(spark, layers)

    silver_df = read_table(spark, layers.silver, SILVER_SCHEMA)
    return (
        read_table(spark, layers.gold, GOLD_SCHEMA)
        .join(
            silver_df.groupBy("category").agg(count("*").alias("silver_rows")),
            "category",
            "left",
        )
        .join(inspect_entries(index), "category", "left")
        .select("category", "silver_rows", "total_sales", "text", "checksum")
    )


def silver_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild after the history is removed from bronze and return silver counts and gold totals."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    rebuild_tables(spark, Layers.under(scratch_dir, bronze=inputs.bronze_path))

    layers = Layers.under(scratch_dir)
    append_table(decode(inputs.messages()), layers.bronze)
    gold_df = rebuild_tables(spark, layers).withColumnRenamed(
        "total_sales", "category_total"
    )
    counts_df = aggregate_sales(
        read_table(spark, layers.silver, SILVER_SCHEMA), ["date", "category"]
    )
    joined_df = counts_df.join(gold_df, "category", "left")
    return joined_df.select("date", "category", "n_rows", "category_total")


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    second_start: str = "2024-04-08",
    third_start: str = "2024-04-15",
) -> DataFrame:
    """Load the topic into silver in three batches, replaying the second, and return daily totals."""
    inputs = Inputs(spark, data_dir)
    silver_path = f"{create_scratch_dir(spark)}/silver"
    rebuild_silver(spark, inputs.bronze_path, silver_path)
    first_df, second_df, third_df = split_into_periods(
        inputs.messages(), "broker_time", second_start, third_start
    )
    for batch_df in (first_df, second_df, second_df, third_df):
        incremental.load_silver(batch_df, silver_path)

    n_rows, sales = sales_aggregates()
    by_date = incremental.read_loaded_silver(spark, silver_path).groupBy("date")
    return by_date.agg(n_rows, count("msg_offset").alias("added_rows"), sales)


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 25),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill silver with late arrivals from `start_date` to `end_date` and return daily totals."""
    inputs = Inputs(spark, data_dir)
    silver_path = f"{create_scratch_dir(spark)}/silver"
    rebuild_silver(spark, inputs.bronze_path, silver_path)
    combined_df = inputs.bronze().unionByName(decode(inputs.messages()))
    incremental.backfill_silver(combined_df, silver_path, start_date, end_date)
    return aggregate_sales(read_table(spark, silver_path, SILVER_SCHEMA), ["date"])


def gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the stored sales totals per product and return them.

    The merge runs twice to demonstrate that it is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    gold_path = f"{create_scratch_dir(spark)}/gold"
    incremental.build_totals(inputs.silver(), gold_path, ["product_id"])
    incoming_df = to_silver(decode(inputs.messages()))
    load_id = incremental.identify_load(inputs.messages())
    for _ in range(2):
        incremental.merge_totals(incoming_df, gold_path, ["product_id"], load_id)
    return read_keyed_table(spark, gold_path)


def rebuild_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rebuild that fails in silver, one that fails in gold, and one that succeeds.

    Returns a per-category snapshot of both tables after each of the three attempts.
    """
    inputs = Inputs(spark, data_dir)
    layers = Layers.under(create_scratch_dir(spark))
    append_table(inputs.bronze(), layers.bronze)
    rebuild_tables(spark, layers)
    append_table(decode(inputs.messages()), layers.bronze)

    failing_check = _inject_write_failure(to_silver(read_bronze(spark, layers.bronze)))
    snapshots = []
    for attempt, checks in enumerate(
        [{"silver_check": failing_check}, {"gold_check": failing_check}, {}], 1
    ):
        try:
            rebuild_tables(spark, layers, **checks)
        except Exception as error:
            if CHECK_FAILED_MESSAGE not in str(error):
                raise
        stored_df = _read_stored_sales(spark, layers, ["category"])
        snapshots.append(
            materialize(stored_df.select(lit(attempt).alias("attempt"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


def layers_one_format(
    spark: SparkSession,
    data_dir: str,
    table_format: str = "orc",
    loaded_until: str = "2024-04-08",
    start_date: date = date(2024, 3, 25),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Run a rebuild, incremental load, backfill and stream using a single table format.

    Returns batch and streamed silver totals by date and category, and gold totals by category.
    """
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    layers = Layers.under(scratch_dir, table_format=table_format)
    streamed_path = f"{scratch_dir}/streamed"
    quarantine_path = f"{scratch_dir}/quarantine"
    await_all(
        ingest_silver(
            spark, inputs.topic, streamed_path, quarantine_path, CATCH_UP, table_format
        )
    )

    append_table(inputs.bronze(), layers.bronze, table_format=table_format)
    rebuild_silver(spark, layers.bronze, layers.silver, table_format)
    batch_df, _ = split_into_periods(inputs.messages(), "broker_time", loaded_until)
    for _ in range(2):
        incremental.load_silver(batch_df, layers.silver, table_format)
    bronze_df = read_bronze(spark, layers.bronze, table_format=table_format)
    combined_df = bronze_df.unionByName(decode(inputs.messages()))
    incremental.backfill_silver(
        combined_df, layers.silver, start_date, end_date, table_format
    )
    rebuild_gold(spark, layers.silver, layers.gold, table_format)

    group_cols = ["date", "category"]
    streamed_df = aggregate_sales(
        read_table(spark, streamed_path, SILVER_SCHEMA, table_format), group_cols
    )
    return _read_stored_sales(spark, layers, group_cols).unionByName(
        streamed_df.withColumn("layer", lit("streamed"))
    )


def buyer_erasure(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 2, 1)
) -> DataFrame:
    """Erase buyers last active before `cutoff_date` and summarize each layer by category."""
    inputs = Inputs(spark, data_dir)
    layers = Layers.under(create_scratch_dir(spark))
    append_table(inputs.bronze(), layers.bronze)
    refresh(spark, layers)
    erase_inactive_buyers(spark, layers, cutoff_date)

    tables = {
        "given": inputs.bronze(),
        "bronze": read_bronze(spark, layers.bronze),
        "silver": read_table(spark, layers.silver, SILVER_SCHEMA),
    }
    category = lower("category").alias("category")
    tagged_dfs = (
        df.select(category, lit(name).alias("table")) for name, df in tables.items()
    )
    input_count, bronze_count, silver_count = (
        count_if(col("table") == name) for name in tables
    )
    count_exprs = (input_count - bronze_count).alias("erased_rows"), bronze_count.alias(
        "bronze_rows"
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("category")
        .agg(*count_exprs, silver_count.alias("silver_rows"))
        .join(read_table(spark, layers.gold, GOLD_SCHEMA), "category", "left")
        .join(
            load_index(spark, layers.index).entries.drop("embedding"),
            "category",
            "left",
        )
    )


def _inject_write_failure(silver_df: DataFrame) -> Column:
    """Return a check that fails for the last category in sort order.

    The nondeterministic row ID prevents Spark from pushing the check down ahead of the write tasks.
    """
    [last_category] = silver_df.agg(F.max("category")).first()
    return (col("category") != last_category) | (monotonically_increasing_id() < 0)


def _read_stored_sales(
    spark: SparkSession, layers: Layers, group_cols: list[str]
) -> DataFrame:
    silver_df = aggregate_sales(
        read_table(spark, layers.silver, SILVER_SCHEMA, layers.table_format), group_cols
    )
    gold_df = read_table(spark, layers.gold, GOLD_SCHEMA, layers.table_format)
    return silver_df.select(lit("silver").alias("layer"), "*").unionByName(
        gold_df.withColumns({"layer": lit("gold"), "n_rows": lit(1)}),
        allowMissingColumns=True,
    )
