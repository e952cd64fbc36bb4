"""Sales metrics from silver rows. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    grouping,
    isnan,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.money import exact_sum, revenue
from tillhouse.functions.times import hour_start, parse_purchase_time
from tillhouse.operators.skew import top_k


def sales_aggregates() -> list[Column]:
    """Return the `n_rows` and `total_sales` aggregate expressions."""
    return [count("*").alias("n_rows"), F.sum(revenue()).alias("total_sales")]


def total_sales(
    silver: DataFrame, by: Sequence[str] = ("category",), exact: bool = False
) -> DataFrame:
    """Return all-time sales per group. With `exact`, totals are deterministic across reruns."""
    total = exact_sum(revenue()) if exact else F.sum(revenue())
    return silver.groupBy(*by).agg(total.alias("total_sales"))


def aggregate_sales(silver: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate row count and sales per group."""
    return silver.groupBy(*by).agg(*sales_aggregates())


def hourly_sales(silver: DataFrame) -> DataFrame:
    """Aggregate row count and sales by purchase hour (null if unknown) and category."""
    hour = hour_start(col("time")).alias("hour_start")
    timestamped = silver.withColumn("time", parse_purchase_time(col("timestamp")))
    return aggregate_sales(timestamped, [hour, "category"])


def daily_sales(silver: DataFrame) -> DataFrame:
    """Aggregate row count, units, distinct buyers and sales by date and category."""
    n_rows, sales = sales_aggregates()
    return silver.groupBy("date", "category").agg(
        n_rows,
        F.sum("quantity").alias("units"),
        count_distinct("user_id").alias("buyers"),
        sales,
    )


def rollup_sales(silver: DataFrame) -> DataFrame:
    """Roll up row count and sales at each `level`: category and month, each alone, and total."""
    monthly = aggregate_sales(
        silver, ["category", trunc("date", "month").alias("month")]
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("n_rows", "total_sales")]
    grouped_by = [when(grouping(name) == 0, name) for name in ("category", "month")]
    grouping_sets = [("category", "month"), ("category",), ("month",)]
    subtotals = monthly.groupingSets(grouping_sets, "category", "month").agg(
        concat_ws("_", *grouped_by).alias("level"), *sums
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = monthly.agg(lit("total").alias("level"), *sums)
    levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return levels.select("level", "category", "month", "n_rows", "total_sales")


def compute_sales_trend(silver: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return daily, rolling and cumulative sales per category and date."""
    daily = total_sales(silver.filter(isnotnull("date")), ["category", "date"])
    # After aggregation, the size of each window partition is bounded by the number of dates.
    date_window = Window.partitionBy("category").orderBy(unix_date("date"))
    return daily.select(
        "category",
        "date",
        col("total_sales").alias("day_sales"),
        F.sum("total_sales")
        .over(date_window.rangeBetween(1 - trailing_days, 0))
        .alias("week_sales"),
        F.sum("total_sales").over(date_window).alias("running_sales"),
    )


def rank_best_sellers(silver: DataFrame, k: int = 10) -> DataFrame:
    """Rank each category's top `k` products by sales rounded to cents; ties go to the lower id."""
    products = silver.groupBy("category", "product_id").agg(
        F.round(F.sum(revenue()), 2).alias("total_sales"),
        F.sum("quantity").alias("units"),
    )
    ranked = top_k(products, ["category"], [desc("total_sales"), "product_id"], k)
    return ranked.select("category", "rank", "product_id", "total_sales", "units")


def aggregate_customer_totals(silver: DataFrame) -> DataFrame:
    """Return row count, distinct products, spend, date range and top category for each buyer."""
    # Grouping sets aggregate by (buyer, product) and by (buyer, category) in a single scan.
    grouping_sets = [("user_id", "product_id"), ("user_id", "category")]
    subtotals = silver.groupingSets(
        grouping_sets, "user_id", "product_id", "category"
    ).agg(
        *sales_aggregates(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )

    def when_category_row(value: Column) -> Column:
        return when(isnotnull("category"), value)

    spend = F.round("total_sales", 2)
    sort_key = struct(~isnan(spend), -spend, "category")
    return subtotals.groupBy("user_id").agg(
        F.sum(when_category_row(col("n_rows"))).alias("n_rows"),
        count("product_id").alias("n_products"),
        F.round(F.sum(when_category_row(col("total_sales"))), 2).alias("total_sales"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(when_category_row(sort_key))["category"].alias("top_category"),
    )


def summarize_late_arrivals(silver: DataFrame) -> DataFrame:
    """Summarize total sales and late arrivals (`broker_time` on a later day) per purchase date."""
    delay = datediff(to_date("broker_time"), "date")
    return (
        silver.filter(isnotnull("date"))
        .groupBy("date")
        .agg(
            *sales_aggregates(),
            count_if(delay > 0).alias("late_rows"),
            F.sum(when(delay > 0, revenue()).otherwise(0)).alias("late_sales"),
            F.max(greatest(delay, lit(0))).alias("max_days_late"),
        )
    )


def compute_totals_as_of(
    history: DataFrame, arrivals: DataFrame, days: DataFrame
) -> DataFrame:
    """Return sales per category as of each `day` in `days`, with that day's count of new rows.

    Rows in `history` are always included; rows in `arrivals` count from their `known_on` date.
    """
    combined = arrivals.unionByName(history, allowMissingColumns=True)
    arrival_window = Window.partitionBy("category").orderBy(asc_nulls_first("known_on"))
    running_totals = aggregate_sales(combined, ["category", "known_on"]).withColumns(
        {
            "total_sales": F.sum("total_sales").over(arrival_window),
            "superseded_on": lead("known_on").over(arrival_window),
        }
    )

    def is_effective_on(day: Column) -> Column:
        has_started = isnull("known_on") | (day >= col("known_on"))
        return has_started & (isnull("superseded_on") | (day < col("superseded_on")))

    # This array is bounded by the number of dates and avoids cross joining categories with days.
    calendar = days.agg(collect_set("day")).scalar()
    new_rows = when(col("day") == col("known_on"), col("n_rows")).otherwise(0)
    return (
        running_totals.withColumn("calendar", calendar)
        .withColumn("day", explode(F.filter("calendar", is_effective_on)))
        .select("day", "category", "total_sales", new_rows.alias("new_rows"))
    )


def add_totals(existing: DataFrame, updates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the totals in `updates` to the same groups in `existing` and label the upsert `action`."""
    return (
        updates.unionByName(existing.select(*updates.columns))
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_sales").alias("total_sales"),
            when(count("*") > 1, "updated").otherwise("inserted").alias("action"),
        )
    )
