"""The transaction topic, backed by Kafka or by a directory of message files."""

import re
import uuid
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    localtimestamp,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tillhouse.schemas import MESSAGE_SCHEMA
from tillhouse.sources import files

StartingOffsets = Literal["latest", "earliest"]

_MAX_WRITE_SECONDS = 24 * 3600


class Topic(Protocol):
    """A topic of unkeyed messages, read with the columns of `schemas.MESSAGE_SCHEMA`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish one message per row, using the `value` column as the payload."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(
        self, spark: SparkSession, checkpoint_path: str, start: StartingOffsets
    ) -> DataFrame:
        """Read the topic as a stream. `start` applies only on the first use of the checkpoint."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` are passed through to it."""

    servers: str
    name: str = "transactions"
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        options = self._options(topic=self.name)
        messages_df.select("value").write.save(format="kafka", mode="append", **options)

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.name)
        return _convert_kafka_records(spark.read.load(format="kafka", **options))

    def stream(
        self, spark: SparkSession, checkpoint_path: str, start: StartingOffsets
    ) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets=start)
        return _convert_kafka_records(spark.readStream.load(format="kafka", **options))

    def _options(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}


def _convert_kafka_records(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").cast("timestamp_ntz").alias("broker_time"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files of messages, such as a topic archive.

    There is no broker, so messages published here have a null partition and offset.
    """

    path: str
    files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame) -> None:
        timestamped_df = messages_df.select(
            localtimestamp().alias("broker_time"), "value"
        )
        timestamped_df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(
        self, spark: SparkSession, checkpoint_path: str, start: StartingOffsets
    ) -> DataFrame:
        messages_df = stream_files(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        if start not in ("latest", "earliest"):
            raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")
        start_position_path = f"{checkpoint_path}/start-position.json"
        if not files.exists(spark, start_position_path):
            backlog = (
                self._record_backlog(spark, checkpoint_path)
                if start == "latest"
                else {}
            )
            files.create_json(spark, start_position_path, backlog)
        backlog = files.read_json(spark, start_position_path)
        if "recent" not in backlog:
            return messages_df
        skipped_files_df = spark.read.schema("file string").parquet(
            f"{checkpoint_path}/{backlog['recent']}"
        )
        recent_messages_df = _filter_modified_since(messages_df, backlog["since"])
        return recent_messages_df.join(skipped_files_df, "file", "left_anti").drop(
            "file"
        )

    def _record_backlog(self, spark: SparkSession, checkpoint_path: str) -> dict:
        """Record the files to skip permanently, as a cutoff time and a table of newer files.

        Files older than the cutoff are never opened. Listing the newer ones by name ensures that a
        file still being written at the first start is processed once it becomes visible.
        """
        files_df = spark.read.format("binaryFile").load(self.path)
        [latest_mtime] = files_df.agg(unix_seconds(F.max("modificationTime"))).first()
        if latest_mtime is None:
            return {}
        cutoff = latest_mtime - _MAX_WRITE_SECONDS
        backlog_folder = f"backlog-{uuid.uuid4().hex}"
        _filter_modified_since(files_df, cutoff).select("file").write.parquet(
            f"{checkpoint_path}/{backlog_folder}"
        )
        return {"since": cutoff, "recent": backlog_folder}


def _filter_modified_since(df: DataFrame, epoch_seconds: int) -> DataFrame:
    """Keep rows from files modified at or after `epoch_seconds` and add the file name as `file`."""
    modified_at = col("_metadata.file_modification_time")
    recent_df = df.filter(modified_at >= timestamp_seconds(lit(epoch_seconds)))
    return recent_df.withColumn("file", col("_metadata.file_name"))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files that arrive in a directory."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)
