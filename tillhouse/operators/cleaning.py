"""Clean and standardize bronze rows for the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lower, when

from tillhouse.functions.rules import is_incomplete, is_missing
from tillhouse.functions.times import parse_purchase_date
from tillhouse.schemas import TRANSACTION_COLUMNS


def filter_complete_rows(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null transaction field or a NaN price. Other columns are not checked."""
    return transactions.filter(~is_incomplete())


def find_incomplete_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows `filter_complete_rows` drops, listing their missing fields in `missing`."""
    missing_fields = [
        when(is_missing(column), column) for column in TRANSACTION_COLUMNS
    ]
    return transactions.filter(is_incomplete()).withColumn(
        "missing", concat_ws(",", *missing_fields)
    )


def standardize(transactions: DataFrame) -> DataFrame:
    """Lowercase the category, without trimming, and add the purchase `date`."""
    return transactions.withColumns(
        {"category": lower("category"), "date": parse_purchase_date(col("timestamp"))}
    )


def to_silver(transactions: DataFrame) -> DataFrame:
    """Return complete, standardized rows. Duplicates, returns and unparseable dates are kept."""
    return standardize(filter_complete_rows(transactions))
