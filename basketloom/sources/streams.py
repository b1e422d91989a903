"""Streaming sources. Jobs see the same schema whether rows come from Kafka, a socket or files."""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from basketloom.sources import files, schemas

KAFKA, SOCKET = "kafka://", "socket://"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream a single file or a directory's existing and new files, at most ``max_files`` per micro-batch."""
    if files.is_file(spark, path):
        # Spark's file source accepts only directories and globs, so pass a single file as a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    reader = spark.readStream.format(file_format).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).load(path)


@dataclass(frozen=True)
class LineSource:
    """A source of text lines: ``socket://host:port``, or Parquet or ``text`` files at a path.

    Parquet rows already include ``received_at``; other lines use the micro-batch timestamp.
    Sockets are not replayable, so only file sources can restart without data loss.
    """

    location: str
    file_format: str = "parquet"
    max_files: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with columns ``received_at, line_text``."""
        if self.location.startswith(SOCKET):
            host, _, port = self.location.removeprefix(SOCKET).rpartition(":")
            lines = (
                spark.readStream.format("socket")
                .options(host=host, port=int(port))
                .load()
            )
        elif self.file_format == "text":
            lines = file_stream(
                spark, self.location, "value string", "text", self.max_files
            )
        else:
            return file_stream(
                spark,
                self.location,
                schemas.TEXT_LINES,
                self.file_format,
                self.max_files,
            )
        return lines.select(
            current_timestamp().alias("received_at"), col("value").alias("line_text")
        )

    def backlog_bytes(self, spark: SparkSession) -> int:
        """Return the current size of the source files in bytes, or 0 for a socket."""
        return (
            0
            if self.location.startswith(SOCKET)
            else files.total_bytes(spark, self.location)
        )


@dataclass(frozen=True)
class MessageSource:
    """A partitioned message log: ``kafka://broker,broker``, or Parquet files at a path.

    All topics are read if ``topics`` is empty. Files are read from the beginning. Kafka is read from
    ``starting_offsets`` and requires Spark's Kafka connector on the classpath. ``max_files`` and
    ``max_offsets`` limit the micro-batch size for files and Kafka, respectively.
    """

    location: str
    topics: Sequence[str] = ()
    group_id: str | None = None
    starting_offsets: str = "earliest"
    max_files: int | None = None
    max_offsets: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""
        if self._is_broker:
            return from_kafka_columns(
                spark.readStream.format("kafka")
                .options(**self.kafka_options(spark))
                .load()
            )
        return self._of_topics(
            file_stream(
                spark, self.location, schemas.ORDER_MESSAGES, max_files=self.max_files
            )
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return all messages currently in the log as a batch DataFrame."""
        if self._is_broker:
            options = replace(self, starting_offsets="earliest").kafka_options(spark)
            return from_kafka_columns(
                spark.read.format("kafka").options(**options).load()
            )
        return self._of_topics(
            spark.read.schema(schemas.ORDER_MESSAGES).parquet(self.location)
        )

    def backlog_bytes(self, spark: SparkSession) -> float:
        """Return the current size of the source files in bytes, or infinity for Kafka, whose backlog is unknown."""
        return math.inf if self._is_broker else files.total_bytes(spark, self.location)

    def seek(self, positions: DataFrame) -> MessageSource:
        """Return a source starting at each partition's ``start_offset``. File sources cannot seek and are unchanged."""
        if not self._is_broker:
            return self
        offsets: dict[str, dict[int, int]] = {}
        for topic, partition, offset in positions.select(
            "topic", "msg_partition", "start_offset"
        ).collect():
            offsets.setdefault(topic, {})[partition] = offset
        return replace(self, starting_offsets=json.dumps(offsets))

    def required_group(self) -> str:
        """Return the consumer group ID required to commit offsets; raise ``ValueError`` if it is unset."""
        if not self.group_id:
            raise ValueError("recording offsets needs a consumer group id")
        return self.group_id

    def kafka_options(self, spark: SparkSession) -> dict[str, str]:
        """Build the Kafka source options. ``minPartitions`` splits high-volume partitions across all cores."""
        return {
            "kafka.bootstrap.servers": self.location.removeprefix(KAFKA),
            **(
                {"subscribe": ",".join(self.topics)}
                if self.topics
                else {"subscribePattern": ".*"}
            ),
            **({"groupIdPrefix": self.group_id} if self.group_id else {}),
            **(
                {"maxOffsetsPerTrigger": str(self.max_offsets)}
                if self.max_offsets
                else {}
            ),
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    @property
    def _is_broker(self) -> bool:
        return self.location.startswith(KAFKA)

    def _of_topics(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(col("topic").isin(*self.topics))
            if self.topics
            else messages
        )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message log schema.

    The record timestamp fills both ``sent_at`` and ``received_at``, so batch assignment is independent of read time.
    """
    return records.select(
        "topic",
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("sent_at"),
        col("timestamp").alias("received_at"),
    )
