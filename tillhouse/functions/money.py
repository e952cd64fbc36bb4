"""Column expressions for calculating and formatting monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    isnan,
    lit,
    replace,
    when,
)


def revenue() -> Column:
    """Return a transaction's revenue as price times quantity."""
    return col("price") * col("quantity")


def is_finite(amount: Column) -> Column:
    """Return whether the amount is neither NaN nor infinite."""
    return F.abs(amount) < math.inf


def format_amount(amount: Column) -> Column:
    """Format the amount to two decimal places, e.g. 1234.50, -0.25, 0.00, inf, -inf or nan.

    `format_number` applies half-even rounding to the stored binary value, so 2.675 becomes 2.67.
    `round`, `bround` and `format_string` round the shortest decimal representation and give 2.68.
    """
    return (
        when(isnan(amount), "nan")
        .when(amount == math.inf, "inf")
        .when(amount == -math.inf, "-inf")
        .when(F.abs(amount) < 0.005, "0.00")
        .otherwise(replace(format_number(amount, 2), lit(",")))
    )


def round_to_cents(amount: Column) -> Column:
    """Round the amount to the nearest cent, matching `format_amount`."""
    return format_amount(amount).cast("double")


def exact_sum(amount: Column) -> Column:
    """Sum amounts as decimals with scale 6, so the result doesn't depend on row order."""
    finite_sum = F.sum(when(is_finite(amount), amount).cast("decimal(38,6)")).cast(
        "double"
    )
    non_finite_sum = F.sum(when(~is_finite(amount), amount))
    return coalesce(non_finite_sum, finite_sum)
