"""Approximate aggregations in bounded memory, using Spark's built-in sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillhouse.functions.money import is_finite, revenue

# HyperLogLog with 2^15 registers takes about 32 KiB and has a standard error of 0.6%.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Enough counters to keep a product's count error under 0.05% of all rows, for any input order.
_MAX_TRACKED_PRODUCTS = 6000


def buyer_sketches(silver: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of buyers per category and date."""
    # Prefix the id because the sketch ignores empty strings, which are valid buyer ids.
    sketch = hll_sketch_agg(concat(lit("#"), "user_id"), _REGISTER_BITS)
    return silver.groupBy("category", "date").agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by category and date (`scope` day) and by category (`scope` all)."""
    all_time = sketches.groupBy("category").agg(
        lit("all").alias("scope"),
        F.sum("n_rows").alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    daily = sketches.withColumn("scope", lit("day"))
    combined = daily.unionByName(all_time, allowMissingColumns=True)
    buyers = hll_sketch_estimate("sketch").alias("buyers")
    return combined.select("scope", "category", "date", "n_rows", buyers)


def estimate_revenue_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate percentiles of finite revenue per category, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = (
        silver.filter(is_finite(revenue()))
        .groupBy("category")
        .agg(
            count("*").alias("n_rows"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx(revenue(), probabilities, _QUANTILE_ACCURACY).alias(
                "revenue"
            ),
        )
    )
    exploded = summary.select(
        "category", "n_rows", inline(arrays_zip("percent", "revenue"))
    )
    return exploded.select("category", "percent", "n_rows", "revenue")


def frequent_products(transactions: DataFrame, min_support: float = 0.004) -> DataFrame:
    """Return the products whose estimated fraction of all rows is at least `min_support`.

    In a streaming query, the state is a single sketch regardless of product cardinality.
    """
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(round(2 / min_support)),
        lit(_MAX_TRACKED_PRODUCTS),
    )
    summary = transactions.agg(
        top_products.alias("leaders"), count("*").alias("total_rows")
    )
    exploded = summary.select(
        inline("leaders").alias("product_id", "estimate"), "total_rows"
    )
    return exploded.filter(col("estimate") >= min_support * col("total_rows"))
