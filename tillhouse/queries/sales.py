"""Sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillhouse.operators import sales
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.forecast import forecast_sales
from tillhouse.operators.messages import decode
from tillhouse.plans import marts
from tillhouse.queries.inputs import Inputs
from tillhouse.sources.scratch import create_scratch_dir


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return row counts, units sold, buyer counts and sales by date and category."""
    path = f"{create_scratch_dir(spark)}/daily_sales"
    return marts.rebuild_daily_sales(Inputs(spark, data_dir).silver(), path)


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each buyer's purchases, total spend and top category."""
    path = f"{create_scratch_dir(spark)}/customer_sales"
    return marts.rebuild_customer_sales(Inputs(spark, data_dir).silver(), path)


def product_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one sales summary sentence per product."""
    path = f"{create_scratch_dir(spark)}/product_sentences"
    return marts.rebuild_product_sentences(Inputs(spark, data_dir).silver(), path)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales overall, by category, by month, and by category and month."""
    return sales.rollup_sales(Inputs(spark, data_dir).silver())


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily sales with its trailing 7-day sales and running total."""
    return sales.compute_sales_trend(Inputs(spark, data_dir).silver())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return sales.rank_best_sellers(Inputs(spark, data_dir).silver())


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's sales reached the topic too late for that day's refresh."""
    decoded_df = decode(Inputs(spark, data_dir).messages(), keep=["broker_time"])
    return sales.summarize_late_arrivals(to_silver(decoded_df))


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct gold as of the end-of-day refresh for each day with messages."""
    inputs = Inputs(spark, data_dir)
    arrival_date = to_date("broker_time")
    incoming_df = to_silver(decode(inputs.messages(), keep=["broker_time"]))
    dates_df = inputs.messages().select(arrival_date.alias("day"))
    return sales.compute_totals_as_of(
        inputs.silver(), incoming_df.withColumn("known_on", arrival_date), dates_df
    )


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Forecast the next week's sales per category using history from `start_date` to `end_date`."""
    return forecast_sales(Inputs(spark, data_dir).silver(), start_date, end_date)
