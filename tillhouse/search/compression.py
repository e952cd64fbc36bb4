"""Scalar quantization of vectors to int8, with one scale factor per vector.

Each component is rounded to one of 255 levels in [-scale, scale], where scale is the vector's
largest absolute value. That component is exact and the others change by at most scale / 254, so in
d dimensions the squared error is at most (d - 1) / 254^2 of the squared norm: under 0.1% for 64
dimensions, at any scale.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, arrow_udf, greatest

from tillhouse.search import arrays
from tillhouse.search.index import VectorIndex

_QUANTIZATION_LEVELS = 127


def quantize_index(index: VectorIndex) -> VectorIndex:
    """Quantize the searchable entries, replacing `embedding` with `scale` and `codes`."""
    if index.is_sparse:
        raise ValueError("only dense vectors get smaller by this")
    dimension = index.dimension

    @arrow_udf("binary")
    def quantize(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        scale = scales.to_numpy()[:, None]
        normalized = arrays.as_matrix(vectors, dimension) / np.where(
            scale > 0, scale, 1
        )
        levels = np.rint(normalized * _QUANTIZATION_LEVELS).astype(np.int8)
        return pa.array(levels.view(f"V{dimension}").ravel().tolist(), pa.binary())

    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    scaled = index.searchable().withColumn("scale", max_abs)
    entries = scaled.withColumn(
        "codes", quantize.asNondeterministic()("embedding", "scale")
    )
    return replace(index, entries=entries.drop("embedding"))


def dequantize_index(index: VectorIndex) -> VectorIndex:
    """Reconstruct `embedding` from the output of `quantize_index`, up to rounding error."""
    dimension = index.dimension

    @arrow_udf("array<double>")
    def dequantize(codes: pa.Array, scales: pa.Array) -> pa.Array:
        levels = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(
            -1, dimension
        )
        return arrays.as_vectors(
            levels / _QUANTIZATION_LEVELS * scales.to_numpy()[:, None]
        )

    entries = index.entries.withColumn(
        "embedding", dequantize.asNondeterministic()("codes", "scale")
    )
    return replace(index, entries=entries.drop("codes", "scale"))
