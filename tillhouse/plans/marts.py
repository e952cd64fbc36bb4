"""Data marts alongside gold. Each job overwrites its table and returns a DataFrame reading it."""

from pyspark.sql import DataFrame

from tillhouse.operators import sales
from tillhouse.operators.categories import fit_category_model
from tillhouse.operators.recommendations import filter_purchases, recommend
from tillhouse.operators.sentences import product_sentences
from tillhouse.operators.sketches import buyer_sketches
from tillhouse.sources.tables import overwrite_and_read


def rebuild_daily_sales(silver_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the row counts, units, buyers and sales per date and category."""
    return overwrite_and_read(sales.daily_sales(silver_df), path)


def rebuild_customer_sales(silver_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the purchases, total spend and top category per buyer."""
    return overwrite_and_read(sales.aggregate_customer_totals(silver_df), path)


def rebuild_product_sentences(silver_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the sales summary sentence for each product."""
    return overwrite_and_read(
        product_sentences(sales.total_sales(silver_df, ["product_id"])), path
    )


def rebuild_buyer_sketches(silver_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the mergeable sketches of distinct buyers per category and date."""
    return overwrite_and_read(buyer_sketches(silver_df), path)


def rebuild_category_model(bronze_df: DataFrame, path: str) -> DataFrame:
    """Rebuild the mapping from each product to its most frequent category."""
    return overwrite_and_read(fit_category_model(bronze_df), path)


def rebuild_recommendations(bronze_df: DataFrame, path: str) -> DataFrame:
    """Rebuild each buyer's recommendations of products they have not yet purchased."""
    return overwrite_and_read(recommend(filter_purchases(bronze_df)), path)
