"""Helpers for evaluating an expensive expression once and reusing the result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` with `value` evaluated once per row.

    Spark doesn't eliminate common subexpressions across conditional branches or inside lambdas, so
    parsing or array construction would otherwise be repeated for every reference.
    """
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns when selected. A null struct yields all nulls.

    Unlike `struct.*`, this blocks predicate pushdown, which would recompute the whole struct for
    each downstream filter.
    """
    return inline(array(struct))
