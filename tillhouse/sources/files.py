"""Helpers for listings and small metadata files on Spark's configured Hadoop file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if `path` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to `new_path`, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}")


@contextmanager
def staging_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique staging path to write to and then move. Delete it if the block raises."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    except BaseException:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        raise


class TemporaryDir:
    """A new, uniquely named directory under `parent` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file atomically; raise if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
