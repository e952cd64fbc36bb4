"""Helpers for running NumPy code over text columns in blocks of bounded size."""

import ctypes
import gc
import pickle
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 128


def sanitize_text(text: Column | str) -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a size.

    The default batch of 10,000 rows holds tens of megabytes of documents. The JVM and the Python
    worker each hold several off-heap copies, and their allocators retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def blocks(*texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about `block_bytes` of text each. A single text is never split."""
    sizes = (
        sum(pc.binary_length(column).to_numpy() for column in texts) + _BYTES_PER_ROW
    )
    block_ids = (
        (np.cumsum(sizes) - sizes) * round(sizes.sum() / block_bytes) // sizes.sum()
    )
    boundaries = (np.flatnonzero(np.diff(block_ids)) + 1).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(sizes)])
    )


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *texts: Column | str
) -> Column:
    """Apply `func` to blocks of whole texts as an Arrow UDF that returns one value per row."""

    @arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            yield from (
                func(*(column[block] for column in columns))
                for block in blocks(*columns)
            )
        _release_memory()

    _use_small_batches(SparkSession.active())
    return process_blocks(struct(*map(sanitize_text, texts)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` on text rows with the same batch limit and memory cleanup as `map_texts`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _use_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Return freed memory to the OS after a task, so idle workers don't stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


class _SelfContainedPickle:
    """Unpickles as the wrapped object, even where this package isn't installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size; each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
