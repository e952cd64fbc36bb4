"""The bronze table, and changing it by batch jobs while it belongs to a stream.

Spark reads a stream's table through the stream's own file log, which nothing here touches. A small
ledger adds what that log doesn't know, so only `read_bronze` sees earlier history, compactions,
appended rows and erasures. A plain Spark reader goes on reading the files that the stream wrote,
and fails once retired ones have been deleted.
"""

import json
import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import TRANSACTION_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.tables import (
    PARQUET,
    append_table,
    is_streaming_sink,
    overwrite_table,
    read_table,
    list_retired_versions,
)
from tillhouse.sources.versions import VersionLog

TARGET_FILE_BYTES = 128 << 20

# A manifest records the files that predate the stream, the directories written by batch jobs, and
# how many of the stream's oldest files those directories replace.
_EMPTY_MANIFEST = {"history": [], "folders": [], "n_replaced": 0}


def read_bronze(
    spark: SparkSession,
    path: str,
    schema: StructType | None = TRANSACTION_SCHEMA,
    table_format: str = PARQUET,
) -> DataFrame:
    """Read the full bronze table. If `schema` is None, merge the schemas of all its files."""
    version_log = _ledger(spark, path)
    paths = (
        _list_active_paths(spark, path, version_log) if version_log.current else path
    )
    if schema is None:
        return spark.read.load(paths, format=table_format, mergeSchema=True)
    return read_table(spark, paths, schema, table_format)


def register_existing_files(
    spark: SparkSession, path: str, table_format: str = PARQUET
) -> None:
    """Record existing files before a stream's first write, as its metadata log would hide them."""
    if not is_streaming_sink(spark, path):
        if existing_files := files.list_matching_names(
            spark, f"{path}/*.{table_format}"
        ):
            _ledger(spark, path).publish(_EMPTY_MANIFEST | {"history": existing_files})


def append_bronze(df: DataFrame, path: str, table_format: str = PARQUET) -> None:
    """Append rows to bronze, whether or not it is a streaming sink."""
    if not is_streaming_sink(df.sparkSession, path):
        return append_table(df, path, table_format=table_format)
    version_log = _ledger(df.sparkSession, path)
    return _publish(
        df, version_log, version_log.current or _EMPTY_MANIFEST, table_format
    )


def replace_bronze(df: DataFrame, path: str, table_format: str = PARQUET) -> None:
    """Overwrite bronze with `df`. Stop the stream before reading `df`; it can resume afterwards."""
    spark = df.sparkSession
    if not is_streaming_sink(spark, path):
        return overwrite_table(df, path, table_format=table_format)
    base_manifest = _EMPTY_MANIFEST | {
        "n_replaced": len(_list_committed_stream_files(spark, path))
    }
    return _publish(df, _ledger(spark, path), base_manifest, table_format)


def compact_bronze(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    table_format: str = PARQUET,
) -> list[str]:
    """Compact the stream's output since the last compaction into files of about `target_bytes`.

    Older files and directories under half that size are included. The input files are retired
    atomically once the output is complete, and the stream can keep running. Returns the retired
    paths, which a retention job may delete if all readers use `read_bronze`.
    """
    if not is_streaming_sink(spark, path):
        raise ValueError(f"no stream has written to {path}")
    version_log = _ledger(spark, path)
    stream_files = _list_committed_stream_files(spark, path)
    manifest = version_log.current or _EMPTY_MANIFEST
    batch_sizes = (
        (p, files.size(spark, p)) for p in _list_batch_paths(path, version_log)
    )
    input_sizes = {p: size for p, size in batch_sizes if size < target_bytes // 2}
    input_sizes.update(stream_files[manifest["n_replaced"] :])
    if len(input_sizes) < 2:
        return []
    base_manifest = {
        "history": [
            name for name in manifest["history"] if f"{path}/{name}" not in input_sizes
        ],
        "folders": [
            name
            for name in manifest["folders"]
            if version_log.locate(name) not in input_sizes
        ],
        "n_replaced": len(stream_files),
    }
    df = spark.read.load(list(input_sizes), format=table_format, mergeSchema=True)
    n_files = math.ceil(sum(input_sizes.values()) / target_bytes)
    _publish(df.repartition(n_files), version_log, base_manifest, table_format)
    return sorted(input_sizes)


def list_retired_bronze_paths(spark: SparkSession, path: str) -> list[str]:
    """List the retired bronze files and directories that are still in storage."""
    version_log = _ledger(spark, path)
    if version_log.current is None:
        return list_retired_versions(spark, path)
    replaced_paths = [
        p
        for p, _ in _list_committed_stream_files(spark, path)[
            : version_log.current["n_replaced"]
        ]
    ]
    retired_history = {*version_log.read(0)["history"]} - {
        *version_log.current["history"]
    }
    retired_paths = [
        *replaced_paths,
        *(f"{path}/{name}" for name in sorted(retired_history)),
    ]
    existing_paths = [p for p in retired_paths if files.exists(spark, p)]
    return [
        *list_retired_versions(spark, path),
        *existing_paths,
        *version_log.retired_folders(keep=1),
    ]


def _ledger(spark: SparkSession, path: str) -> VersionLog:
    return VersionLog(spark, f"{path}/_ledger")


def _publish(
    df: DataFrame, version_log: VersionLog, base_manifest: dict, table_format: str
) -> None:
    folder = version_log.new_folder()
    df.write.save(version_log.locate(folder), table_format)
    version_log.publish(
        base_manifest | {"folders": [*base_manifest["folders"], folder]}
    )


def _list_batch_paths(path: str, version_log: VersionLog) -> list[str]:
    manifest = version_log.current or _EMPTY_MANIFEST
    history_paths = [f"{path}/{name}" for name in manifest["history"]]
    return [*history_paths, *map(version_log.locate, manifest["folders"])]


def _list_active_paths(
    spark: SparkSession, path: str, version_log: VersionLog
) -> list[str]:
    stream_files = _list_committed_stream_files(spark, path)[
        version_log.current["n_replaced"] :
    ]
    return _list_batch_paths(path, version_log) + [p for p, _ in stream_files]


def _list_committed_stream_files(
    spark: SparkSession, path: str
) -> list[tuple[str, int]]:
    """Return the path and size of each file committed by the stream, oldest first.

    The metadata log has one file per micro-batch. Periodic .compact files include all earlier
    entries.
    """
    log_dir = f"{path}/_spark_metadata"
    log_names = files.list_matching_names(spark, f"{log_dir}/[0-9]*")
    log_names.sort(key=lambda name: int(name.partition(".")[0]))
    start_index = max(
        (i for i, name in enumerate(log_names) if name.endswith(".compact")), default=0
    )
    log_texts = (
        files.read_text(spark, f"{log_dir}/{name}") for name in log_names[start_index:]
    )
    entries = (json.loads(line) for text in log_texts for line in text.splitlines()[1:])
    return [
        (f"{path}/{posixpath.basename(entry['path'])}", entry["size"])
        for entry in entries
    ]
