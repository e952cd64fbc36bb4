"""Sessionize each buyer's purchases using an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, floor, isnotnull, lit, when

from tillhouse.functions.times import to_epoch_seconds, parse_purchase_time
from tillhouse.operators.sales import sales_aggregates

GAP_SECONDS = 30 * 60


def build_partial_sessions(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each buyer's rows with a valid timestamp into time buckets of `gap_seconds`.

    Rows in a bucket always belong to the same session. Even a high-volume buyer has only a few
    dozen partial sessions a day, so the date range bounds the per-buyer sort in `merge_sessions`.
    """
    timestamped = silver.withColumn(
        "time", parse_purchase_time(col("timestamp"))
    ).filter(isnotnull("time"))
    bucket = floor(to_epoch_seconds(col("time")) / gap_seconds).alias("slot")
    bounds = F.min("time").alias("session_start"), F.max("time").alias("session_end")
    return (
        timestamped.groupBy("user_id", bucket)
        .agg(*bounds, *sales_aggregates())
        .drop("slot")
    )


def merge_sessions(
    existing: DataFrame, partial_sessions: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions into `existing` and return new, updated and `superseded` sessions."""
    intervals = existing.withColumn("is_new", lit(False)).unionByName(
        partial_sessions.withColumn("is_new", lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = to_epoch_seconds(col("session_start")) - to_epoch_seconds(prev_end)
    sessionized = intervals.withColumn(
        "opens", coalesce(idle_seconds > gap_seconds, lit(True))
    ).withColumn(
        "opened_at", F.max(when(col("opens"), col("session_start"))).over(user_window)
    )

    def over_session(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("user_id", "opened_at"))

    merged = sessionized.withColumns(
        {
            "session_end": over_session(F.max("session_end")),
            "n_rows": over_session(F.sum("n_rows")),
            "total_sales": over_session(F.sum("total_sales")),
            "changed": over_session(bool_or("is_new")),
            "superseded": ~col("is_new") & (col("session_start") > col("opened_at")),
        }
    )
    affected = merged.filter(col("changed") & (col("opens") | col("superseded")))
    return affected.select(*partial_sessions.columns, "superseded")
