"""Aggregate a small matrix of statistics over a large table of vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.search import arrays


def sum_over_vectors(
    vectors: DataFrame, dimension: int, statistic_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `statistic_fn` over all batches of the `embedding` column, which must hold valid vectors.

    Each task emits one matrix of partial sums, and Spark adds those element-wise.
    """
    shape = statistic_fn(np.empty((0, dimension))).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            arrays.as_matrix(batch["embedding"], dimension) for batch in batches
        )
        partial = sum(map(statistic_fn, matrices), np.zeros(shape))
        yield pa.record_batch(
            {"place": np.arange(partial.size), "value": partial.ravel()}
        )

    partials = vectors.select("embedding").mapInArrow(
        sum_partition, "place long, value double"
    )
    summed = partials.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[summed["place"].to_numpy()] = summed["value"].to_numpy()
    return total
