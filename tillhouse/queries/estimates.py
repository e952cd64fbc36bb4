"""Approximate aggregates and model predictions, tested against error bounds rather than SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sketches
from tillhouse.operators.categories import predict_categories
from tillhouse.operators.messages import decode
from tillhouse.operators.recommendations import mark_bought_later, filter_purchases
from tillhouse.plans import marts
from tillhouse.queries.inputs import Inputs
from tillhouse.schemas import POSITION_COLUMNS
from tillhouse.sources.keyed import read_keyed_table
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.streaming.runs import CATCH_UP
from tillhouse.streaming.totals import start_frequent_products_stream


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and day, and for all time, from stored sketches."""
    path = f"{create_scratch_dir(spark)}/buyer_sketches"
    sketches_df = marts.rebuild_buyer_sketches(Inputs(spark, data_dir).silver(), path)
    return sketches.estimate_buyers(sketches_df)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of transaction revenue per category."""
    return sketches.estimate_revenue_quantiles(Inputs(spark, data_dir).silver())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a sketch and return the most frequently purchased products."""
    path = f"{create_scratch_dir(spark)}/frequent_products"
    start_frequent_products_stream(
        spark, Inputs(spark, data_dir).topic, path, CATCH_UP
    ).awaitTermination()
    return read_keyed_table(spark, path)


def category_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a category model on bronze and return each message's predicted and actual category."""
    inputs = Inputs(spark, data_dir)
    model_df = marts.rebuild_category_model(
        inputs.bronze(), f"{create_scratch_dir(spark)}/category_model"
    )
    return predict_categories(
        decode(inputs.messages(), keep=POSITION_COLUMNS), model_df
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per buyer from bronze and flag those with a purchase in the topic."""
    inputs = Inputs(spark, data_dir)
    path = f"{create_scratch_dir(spark)}/recommendations"
    recommendations_df = marts.rebuild_recommendations(inputs.bronze(), path)
    return mark_bought_later(
        recommendations_df, filter_purchases(decode(inputs.messages()))
    )
