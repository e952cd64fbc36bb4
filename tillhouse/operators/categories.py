"""Predict a transaction's category from its product's category history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from tillhouse.operators.skew import lookup_join, top_k
from tillhouse.schemas import KNOWN_CATEGORIES, POSITION_COLUMNS
from tillhouse.sources.scratch import materialize


def fit_category_model(transactions: DataFrame) -> DataFrame:
    """Return (product_id, predicted) with the most frequent known category for each product.

    Ties break alphabetically. The null-product row holds the global mode, used for unseen products.
    """
    label_counts = (
        _with_label(transactions)
        .filter(isnotnull("label"))
        .withColumn(
            "product_id", explode(array_distinct(array("product_id", lit(None))))
        )
        .groupBy("product_id", "label")
        .count()
    )
    top_labels = top_k(label_counts, ["product_id"], [desc("count"), "label"], 1)
    return top_labels.select("product_id", col("label").alias("predicted"))


def predict_categories(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Return the `predicted` and known `actual` category of each decoded message with a product."""
    labeled = _with_label(transactions).filter(isnotnull("product_id"))
    labeled = materialize(labeled.select(*POSITION_COLUMNS, "product_id", "label"))
    global_mode = model.filter(isnull("product_id")).select("predicted").scalar()
    predicted = coalesce("predicted", global_mode, lit(min(KNOWN_CATEGORIES)))
    return lookup_join(
        labeled, model, "product_id", spread_by=POSITION_COLUMNS, how="left"
    ).select(
        *POSITION_COLUMNS, predicted.alias("predicted"), col("label").alias("actual")
    )


def _with_label(transactions: DataFrame) -> DataFrame:
    category = lower("category")
    return transactions.withColumn(
        "label", when(category.isin(*KNOWN_CATEGORIES), category)
    )
