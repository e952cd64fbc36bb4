"""Data quality reports. These do not filter the rows written to silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnan,
    lag,
    lower,
    min_by,
    shiftright,
    when,
)

from tillhouse.functions import rules
from tillhouse.functions.money import revenue
from tillhouse.functions.payloads import parse_top_level_fields, decode_utf8
from tillhouse.functions.times import hour_start
from tillhouse.operators.cleaning import filter_complete_rows
from tillhouse.operators.sales import aggregate_sales
from tillhouse.operators.skew import lookup_join, with_running_total
from tillhouse.schemas import TRANSACTION_COLUMNS
from tillhouse.sources.scratch import materialize

_OFFSET_BUCKET_BITS = 16


def count_violations(transactions: DataFrame) -> DataFrame:
    """Count violations of each transaction contract rule in one pass, as (rule, n_rows)."""
    checks = rules.get_contract_rules()
    counts = transactions.agg(
        *(count_if(violated).alias(rule) for rule, violated in checks.items())
    )
    return counts.unpivot([], list(checks), "rule", "n_rows")


def count_hourly_violations(transactions: DataFrame) -> DataFrame:
    """Count decoded messages that violate the transaction contract, per hour of `broker_time`."""
    checks = {
        "n_incomplete": rules.is_incomplete(),
        "n_unknown_category": rules.has_unknown_category(),
        "n_bad_quantity": rules.has_invalid_quantity(),
    }
    return transactions.groupBy(hour_start(col("broker_time")).alias("hour_start")).agg(
        count("*").alias("n_messages"),
        *(count_if(violated).alias(name) for name, violated in checks.items()),
        count_if(greatest(*checks.values())).alias("n_failing"),
    )


def lost_sales(rejected: DataFrame) -> DataFrame:
    """Aggregate row count and sales per set of `missing` fields; sales are null if unknown."""
    known_revenue = when(~rules.is_missing("price"), revenue())
    return rejected.groupBy("missing").agg(
        count("*").alias("n_rows"), F.sum(known_revenue).alias("lost_sales")
    )


def summarize_duplicate_sales(transactions: DataFrame) -> DataFrame:
    """Return sales per category before and after deduplicating on the bronze transaction fields."""
    n_copies = col("count")
    deduplicated = (
        filter_complete_rows(transactions).groupBy(*TRANSACTION_COLUMNS).count()
    )
    return deduplicated.groupBy(lower("category").alias("category")).agg(
        F.sum(n_copies).alias("n_rows"),
        F.sum(n_copies - 1).alias("n_repeats"),
        F.sum(revenue() * n_copies).alias("total_sales"),
        F.sum(revenue()).alias("distinct_sales"),
    )


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Return the count and first and last seen times of each top-level field name and JSON type."""
    fields = inline(parse_top_level_fields(decode_utf8(col("value"))))
    return (
        messages.select("broker_time", fields)
        .groupBy(col("name").alias("field"), "json_type")
        .agg(
            count("*").alias("n_messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*TRANSACTION_COLUMNS))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets within each topic partition.

    A topic has few partitions, so each is split into offset buckets that are sorted independently.
    Gaps between buckets are detected from one summary row per bucket.
    """
    bucket_keys = ["partition_id", "stretch"]
    bucketed = messages.withColumn(
        "stretch", shiftright("msg_offset", _OFFSET_BUCKET_BITS)
    )
    columns = ["partition_id", "msg_offset", "broker_time"]
    prev_offset = lag("msg_offset").over(
        Window.partitionBy(*bucket_keys).orderBy("msg_offset")
    )
    within_buckets = bucketed.select(*columns, prev_offset.alias("previous"))

    prev_offset = lag("last").over(
        Window.partitionBy("partition_id").orderBy("stretch")
    )
    between_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            min_by("broker_time", "msg_offset").alias("broker_time"),
            F.max("msg_offset").alias("last"),
        )
        .select(*columns, prev_offset.alias("previous"))
    )
    first_missing = col("previous") + 1
    current_offset = col("msg_offset")
    return (
        within_buckets.unionByName(between_buckets)
        .filter(first_missing < current_offset)
        .select(
            "partition_id",
            first_missing.alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - first_missing).alias("n_missing"),
            col("broker_time").alias("resumed_at"),
        )
    )


def find_price_outliers(silver: DataFrame, factor: float = 8.0) -> DataFrame:
    """Return prices over `factor` times above or below their product's exact, positive median."""
    prices = materialize(aggregate_sales(silver, ["product_id", "price"]))
    price = col("price")
    median = col("median_price")
    medians = _compute_median_prices(prices).filter((median > 0) & ~isnan(median))
    return (
        lookup_join(prices, medians, "product_id", spread_by=["price"])
        .filter((price > median * factor) | (price < median / factor))
        .select("product_id", "price", "median_price", "n_rows", "total_sales")
    )


def _compute_median_prices(prices: DataFrame) -> DataFrame:
    """Compute medians from running counts; `median` would collect a product's prices in one task."""
    cumulative = with_running_total(prices, ["product_id"], ["price"], col("n_rows"))
    running_count = col("running")
    total_count = col("overall")
    median_rows = cumulative.filter(
        (2 * running_count >= total_count)
        & (2 * (running_count - col("n_rows")) <= total_count)
    )
    return median_rows.groupBy("product_id").agg(avg("price").alias("median_price"))
