"""Read and write plain path-based tables."""

import posixpath
import secrets
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import assert_true
from pyspark.sql.types import StructType

from tillhouse.sources import files

PARQUET = "parquet"
# Plain file formats. Any other format is assumed to support transactional overwrites.
FILE_FORMATS = PARQUET, "orc", "avro", "json", "csv"
CHECK_FAILED_MESSAGE = "a row has failed the table's check"


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    table_format: str = PARQUET,
) -> DataFrame:
    """Read a table. Pass `schema` for a partitioned table, which has no files when empty."""
    return spark.read.load(path, format=table_format, schema=schema)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = PARQUET,
    check: Column | None = None,
    arranged: bool = False,
) -> None:
    """Overwrite the entire table, including partitions that have no new rows.

    Rows are staged in a hidden sibling directory, which is swapped in once complete. Until then, or
    if the write fails or a row violates `check`, the existing table is unchanged, so `df` may be
    derived from it. After the swap, the previous version appears in `list_retired_versions`.
    Rows are first shuffled by partition; set `arranged` if the caller has already done so.
    """
    spark = df.sparkSession
    if files.list_matching_names(spark, f"{path}/_{{checkpoints,versions}}"):
        raise ValueError(f"{path} holds a stream's table, a keyed table or an index")
    writer = _build_writer(df, partition_by, table_format, check, arranged)
    if table_format not in FILE_FORMATS:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
        return
    recover_pending_overwrite(spark, path)
    with files.staging_dir(spark, _hidden_sibling_path(path, "draft")) as staging_path:
        writer.save(staging_path)
        files.move(spark, staging_path, _hidden_sibling_path(path, "ready"))
    recover_pending_overwrite(spark, path)


def recover_pending_overwrite(spark: SparkSession, path: str) -> None:
    """Swap in any fully written pending version, such as one left by an interrupted job."""
    if files.exists(spark, _hidden_sibling_path(path, "ready")):
        if files.exists(spark, path):
            files.move(
                spark, path, _hidden_sibling_path(path, f"retired-{time.time_ns()}")
            )
        files.move(spark, _hidden_sibling_path(path, "ready"), path)


def list_retired_versions(spark: SparkSession, path: str) -> list[str]:
    """List the paths of previous table versions, oldest first, for a retention job to delete."""
    pattern = _hidden_sibling_path(path, "retired-*")
    parent = posixpath.dirname(pattern)
    return [
        posixpath.join(parent, name)
        for name in files.list_matching_names(spark, pattern)
    ]


def overwrite_and_read(
    df: DataFrame, path: str, table_format: str = PARQUET, check: Column | None = None
) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    overwrite_table(df, path, table_format=table_format, check=check)
    return read_table(df.sparkSession, path, df.schema, table_format)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    partition_filter: Column,
    table_format: str = PARQUET,
) -> None:
    """Overwrite the partitions in `df` and empty any others that match `partition_filter`."""
    spark = df.sparkSession
    _require_not_streaming_sink(spark, path)
    existing_df = read_table(spark, path, df.schema, table_format).filter(
        partition_filter
    )
    stale_partitions = (
        existing_df.select(partition_col)
        .distinct()
        .subtract(df.select(partition_col).distinct())
        .collect()
    )
    writer = _build_writer(df, [partition_col], table_format)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    for (value,) in stale_partitions:
        empty_writer = _build_writer(df.drop(partition_col).limit(0), [], table_format)
        empty_writer.mode("overwrite").save(f"{path}/{partition_col}={value}")


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = PARQUET,
) -> None:
    """Append rows to a table, creating it if it doesn't exist."""
    _require_not_streaming_sink(df.sparkSession, path)
    recover_pending_overwrite(df.sparkSession, path)
    # Use a unique staging directory so this write can't commit files left by a killed job.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    _build_writer(df, partition_by, table_format).mode("append").options(
        **write_options
    ).save(path)


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """Return True for a streaming sink, where Spark reads only the files in the metadata log."""
    return files.exists(spark, f"{path}/_spark_metadata")


def _hidden_sibling_path(path: str, suffix: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}.{suffix}")


def _require_not_streaming_sink(spark: SparkSession, path: str) -> None:
    if is_streaming_sink(spark, path):
        raise ValueError(
            f"{path} belongs to a stream, whose readers would not see other files"
        )


def _build_writer(
    df: DataFrame,
    partition_by: Sequence[str],
    table_format: str,
    check: Column | None = None,
    arranged: bool = False,
) -> DataFrameWriter:
    if partition_by and not arranged:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df.hint("rebalance", *partition_by)
    if check is not None:
        df = df.filter(assert_true(check, CHECK_FAILED_MESSAGE).isNull())
    writer = df.write.format(table_format)
    return writer.partitionBy(*partition_by) if partition_by else writer
