"""Data quality rules for transactions. Every predicate returns true or false, never null."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, isnull

from tillhouse.schemas import KNOWN_CATEGORIES, QUANTITY_RANGE, TRANSACTION_COLUMNS


def is_missing(column: str) -> Column:
    """Return whether the value is null (or NaN, for price). Empty strings don't count as missing."""
    return isnull(column) | isnan(column) if column == "price" else isnull(column)


def is_incomplete() -> Column:
    """Return whether any of the six required fields is missing, which excludes the row from silver."""
    return reduce(or_, map(is_missing, TRANSACTION_COLUMNS))


def has_unknown_category() -> Column:
    """Return whether the category is non-null and doesn't exactly match a known category."""
    return isnotnull("category") & ~col("category").isin(*KNOWN_CATEGORIES)


def has_invalid_quantity() -> Column:
    """Return whether the quantity is non-null and outside the allowed range."""
    return isnotnull("quantity") & ~col("quantity").between(*QUANTITY_RANGE)


def get_contract_rules() -> dict[str, Column]:
    """Return the data contract rules by name, as predicates that are true for violating rows."""
    return {
        **{f"missing_{column}": isnull(column) for column in TRANSACTION_COLUMNS},
        "unknown_category": has_unknown_category(),
        "nan_price": isnan("price"),
        "quantity_range": has_invalid_quantity(),
    }
