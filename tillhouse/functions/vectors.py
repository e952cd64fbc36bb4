"""Vector operations on array columns, using double-precision arithmetic.

A dense vector is an array of numbers. A sparse vector is an array of (position, weight) terms sorted
by position. Sparse embeddings are either empty or have positive weights and unit norm.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    lit,
    size,
    struct,
    transform,
    zip_with,
)


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Return whether the dense vector consists of exactly `dimension` finite values; never null."""
    # NaN sorts above infinity, and `array_contains` returns null if there is no match but a null element.
    below_infinity = array_max(vector) < math.inf
    above_minus_infinity = ~array_contains(vector, lit(-math.inf).cast("float"))
    return (
        (size(vector) == dimension) & below_infinity & above_minus_infinity
    ).eqNullSafe(True)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two dense vectors."""
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def to_sparse_terms(vector: Column) -> Column:
    """Convert a dense vector to (position, weight) terms, including zeros."""

    def to_term(value: Column, position: Column) -> Column:
        return struct(position.alias("position"), value.cast("double").alias("weight"))

    return transform(vector, to_term)


def checksum(terms: Column) -> Column:
    """Return the sum of position times weight, as a checksum for comparing stored vectors."""

    def add_term(acc: Column, term: Column) -> Column:
        return acc + term["position"] * term["weight"]

    return aggregate(terms, lit(0.0), add_term)
