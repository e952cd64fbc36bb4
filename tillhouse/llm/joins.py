"""Helpers for filtering wide rows by key and partitioning groups into tiles of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

BROADCAST_ROWS_CONF = "spark.tillhouse.llm.broadcastRows"
TILE_COLUMNS = ["group", "low_block", "high_block"]


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows (a few numeric columns) to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "1000000"))


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi- or anti-join `df` on `key` against the single fixed-width column of `keys_df`.

    The keys are counted eagerly. A small key set is broadcast to avoid shuffling `df`; a large one
    uses a sort-merge join.
    """
    keys_df = materialize(keys_df.toDF("key").distinct())
    can_broadcast = keys_df.count() <= get_broadcast_row_limit(df.sparkSession)
    return df.join(
        keys_df.hint("broadcast" if can_broadcast else "merge"),
        key == keys_df["key"],
        how,
    )


def assign_tiles(
    members: DataFrame, weight: Column, block_weight: int, settled: Column | None = None
) -> DataFrame:
    """Assign `members` (group, node, ...) to tiles that cover each pair in a group exactly once.

    Each group is hash-partitioned into blocks of about `block_weight`. A tile is a pair of those
    blocks, identified by `TILE_COLUMNS`. Each member is replicated to all of its tiles and tagged
    with its `block`. `settled` members need no comparison with each other, so in a large group
    they go into separate blocks that are only paired with unsettled blocks.
    """
    settled = lit(False) if settled is None else settled

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight)) / block_weight)

    group_sizes = members.groupBy("group").agg(
        count_blocks(~settled).alias("n_open"),
        count_blocks(settled).alias("n_settled"),
        F.sum(weight).alias("total"),
    )
    large_groups = materialize(
        group_sizes.filter(col("total") > block_weight).drop("total")
    )
    n_open = coalesce("n_open", lit(1))
    n_settled = coalesce("n_settled", lit(0))
    member_hash = xxhash64("node", "group")
    block = when(settled & (n_settled > 0), n_open + pmod(member_hash, n_settled))
    n_partners = when(col("block") < n_open, n_open + n_settled).otherwise(n_open)
    return (
        lookup_join(members, large_groups, "group", spread_by=["node"], how="left")
        .withColumn("block", block.otherwise(pmod(member_hash, n_open)))
        .withColumn("partner", explode(sequence(lit(0).cast("long"), n_partners - 1)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )
    )
