"""Format sales totals as sentences for search indexing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, lit, when, zeroifnull

from tillhouse.functions.money import revenue, format_amount

# Template for indexed sentences. Placeholders: entity type, entity, sales total.
SENTENCE_TEMPLATE = "Total sales for %s %s is %s"


def build_category_sentences(gold: DataFrame) -> DataFrame:
    """Replace each category's `total_sales` with a summary sentence in `text`."""
    text = _format_sentence("category", "category", "total_sales")
    return gold.withColumn("text", text).drop("total_sales")


def product_sentences(gold: DataFrame) -> DataFrame:
    """Replace each product's `total_sales` with a summary sentence in `text`."""
    text = _format_sentence("product", "product_id", "total_sales")
    return gold.withColumn("text", text).drop("total_sales")


def compute_sentence_staleness(indexed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compare category sentences for the `indexed` silver rows with and without `arrivals`."""
    combined = indexed.select("category", revenue().alias("before")).unionByName(
        arrivals.select("category", revenue().alias("since")), allowMissingColumns=True
    )
    # Both sentences reuse the same sum, so rounding can't make an unchanged category look stale.
    totals = combined.groupBy("category").agg(
        F.sum("before").alias("before"),
        (zeroifnull(F.sum("before")) + zeroifnull(F.sum("since"))).alias("now"),
    )
    old = _format_sentence("category", "category", "before")
    new = _format_sentence("category", "category", "now")
    state = when(old.isNull(), "missing").when(old == new, "current").otherwise("stale")
    return totals.select(
        "category",
        old.alias("indexed_text"),
        new.alias("current_text"),
        state.alias("state"),
    )


def _format_sentence(entity_type: str, entity_col: str, total_col: str) -> Column:
    text = format_string(
        SENTENCE_TEMPLATE, lit(entity_type), entity_col, format_amount(col(total_col))
    )
    return when(isnotnull(entity_col) & isnotnull(total_col), text)
