"""Skew-resistant joins, rankings and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    input_file_block_start,
    input_file_name,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

_ROWS_PER_SALT = 500


def get_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_key(df: DataFrame, n_partitions: int, key: str) -> DataFrame:
    """Repartition evenly by hashing the unique `key`.

    Round-robin partitioning depends on the other columns. If those are nondeterministic, such as
    model output, a task retry could send rows to different partitions and drop or duplicate them.
    """
    return df.repartition(n_partitions, xxhash64(key))


def repartition_for_write(
    df: DataFrame, by: Sequence[str], min_rows: int = 10_000
) -> DataFrame:
    """Repartition a single-table scan for a write partitioned by the `by` columns.

    When an input split has at least `min_rows` rows for an output partition, those rows stay in
    the task that reads them. Only the remaining rows are shuffled, to avoid many small files.
    """
    group_hash = xxhash64(input_file_name(), input_file_block_start(), *by)
    tagged_df = df.withColumn("_run", group_hash)
    large_groups = (
        tagged_df.groupBy("_run").count().filter(col("count") >= min_rows).toArrow()
    )
    if len(large_groups) == 0:
        return df.hint("rebalance", *by)
    large_groups_df = broadcast(df.sparkSession.createDataFrame(large_groups))
    passthrough_df = tagged_df.join(large_groups_df, "_run", "left_semi").drop("_run")
    remaining_df = tagged_df.join(large_groups_df, "_run", "left_anti").drop("_run")
    return passthrough_df.union(remaining_df.hint("rebalance", *by))


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group according to `order_by`, with a 1-based `rank`.

    Spark applies the limit on both sides of the shuffle, so a task sends at most `k` rows per
    group regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one narrow row per `key`.

    Uses a broadcast join if `lookup_df` fits the broadcast threshold, and a salted join otherwise.
    """
    if (
        estimate_size_bytes(lookup_df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    gather: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with a sort-merge join, salting the hot keys.

    Unlike `lookup_join`, this never broadcasts the lookup table, so it suits text data, which can
    be far larger in memory than on disk.

    Rows with hot keys are salted by `spread_by`, and their lookup rows are replicated per salt.
    The hot key list is capped at the task count, as fewer keys than that can overload a task.
    The optional `gather` aggregate collapses a key's lookup rows into one, reusing the join's
    shuffle.
    """
    n_tasks = get_task_count(df.sparkSession)
    top_keys_df = df.groupBy(key).count().orderBy(desc("count"), key).limit(n_tasks)
    n_hot_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(4 * n_tasks))
    hot_keys_df = broadcast(top_keys_df.select(key, n_hot_salts.alias("_salts")))
    n_salts = coalesce("_salts", lit(1))

    # Null keys never match, but an outer join keeps their rows, so spread them across tasks.
    salt = pmod(xxhash64(*spread_by), when(isnull(key), n_tasks).otherwise(n_salts))
    salted_df = (
        df.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
    exploded_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn("_salt", salts)
        .drop("_salts")
    )
    if gather is not None:
        exploded_df = exploded_df.groupBy(key, "_salt").agg(gather)
    return salted_df.join(exploded_df.hint("merge"), [key, "_salt"], how).drop("_salt")


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add each group's cumulative sum of `amount` as `running` and its total as `overall`.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition is summed
    independently, then offset by the total of the preceding partitions. `order_by` must have no
    ties within a group, and the `by` columns must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]
    group_window = Window.partitionBy(*by or [lit(0)])
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *range_keys,
            (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("overall"),
        )
    )
    local_running_total = F.sum(amount).over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, range_keys)
        .withColumn("running", local_running_total + col("_before"))
        .drop("_range", "_before")
    )
