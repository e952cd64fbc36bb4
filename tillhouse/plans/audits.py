"""Audit jobs that quarantine rejected records and reconcile the layers."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tillhouse.functions.money import revenue
from tillhouse.functions.rules import is_missing
from tillhouse.operators.cleaning import find_incomplete_rows
from tillhouse.operators.messages import find_invalid_messages
from tillhouse.plans.layers import Layers
from tillhouse.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.indexes import load_index
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table, overwrite_and_read
from tillhouse.sources.topics import Topic


class LayerMismatch(RuntimeError):
    """Raised when row counts or sales totals fail to reconcile between two layers."""


def quarantine_messages(messages_df: DataFrame, path: str) -> DataFrame:
    """Quarantine messages rejected from silver, with their position, raw bytes and reason."""
    return overwrite_and_read(find_invalid_messages(messages_df), path)


def quarantine_rows(bronze_df: DataFrame, path: str) -> DataFrame:
    """Quarantine bronze rows excluded from silver, with the names of their missing fields."""
    return overwrite_and_read(find_incomplete_rows(bronze_df), path)


def reconcile(spark: SparkSession, topic: Topic, layers: Layers) -> DataFrame:
    """Return (layer, n_rows, total_sales) per layer, or raise `LayerMismatch` on a discrepancy."""
    table_format = layers.table_format
    sources = {
        "topic": (topic.read(spark), None),
        "bronze": (
            read_bronze(spark, layers.bronze, table_format=table_format),
            when(~is_missing("price"), revenue()),
        ),
        "silver": (
            read_table(spark, layers.silver, SILVER_SCHEMA, table_format),
            revenue(),
        ),
        "gold": (
            read_table(spark, layers.gold, GOLD_SCHEMA, table_format),
            col("total_sales"),
        ),
        "index": (load_index(spark, layers.index).entries, None),
    }
    totals = (
        _aggregate_layer_totals(layer, df, sales)
        for layer, (df, sales) in sources.items()
    )
    report_df = materialize(reduce(DataFrame.unionByName, totals))

    stats = {row.layer: row for row in report_df.collect()}
    for source, target in (("topic", "bronze"), ("gold", "index")):
        if stats[source].n_rows != stats[target].n_rows:
            raise LayerMismatch(
                f"row counts differ: {stats[source]} against {stats[target]}"
            )
    if not _amounts_close(stats["silver"].total_sales, stats["gold"].total_sales):
        raise LayerMismatch(f"sales differ: {stats['silver']} against {stats['gold']}")
    return report_df


def _aggregate_layer_totals(
    layer: str, df: DataFrame, sales: Column | None
) -> DataFrame:
    total = lit(None).cast("double") if sales is None else zeroifnull(F.sum(sales))
    return df.agg(
        lit(layer).alias("layer"),
        count("*").alias("n_rows"),
        total.alias("total_sales"),
    )


def _amounts_close(left: float, right: float) -> bool:
    """Compare amounts, tolerating floating-point error from summation order. NaN equals NaN."""
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=0.005)
