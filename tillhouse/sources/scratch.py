"""Store intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryDir

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the `scratch_scope` or application exits."""
    temp_dir = TemporaryDir(spark, _get_shared_dir(spark))
    register_cleanup(temp_dir.remove)
    return temp_dir.path


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the current `scratch_scope` exits. No-op outside a scope."""
    if scope := _scope.get():
        scope.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, **write_options: int | str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner an accurate size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
