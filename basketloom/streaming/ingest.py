"""Jobs that ingest a stream of JSON orders into a catalog table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, when

from basketloom import reporting
from basketloom.functions.time_spans import window_start_seconds
from basketloom.operators.order_events import (
    decode_orders,
    ingest_rows,
    format_position,
    repair_rows,
)
from basketloom.operators.partitioning import repartition_if_small
from basketloom.sources import files, schemas
from basketloom.sources.merge_table import MergeTable
from basketloom.sources.streams import MessageSource
from basketloom.sources.tables import overwrite_table
from basketloom.streaming.runner import (
    COUNT_INTERVAL,
    INGEST_INTERVAL,
    append_to_table,
    cached,
    run_batches,
)
from basketloom.streaming.windows import BATCH_SECONDS

# Sentinel earlier than any batch start time, in Unix seconds.
BEFORE_ALL_TIME = -(2**62)


def ingest_orders(
    spark: SparkSession,
    source: MessageSource,
    table: str,
    checkpoint: str,
    interval: str | None = INGEST_INTERVAL,
    folder: str | None = None,
) -> DataFrame:
    """Append one row per message to ``table``. Malformed messages are flagged and kept with their raw text."""
    messages = repartition_if_small(source.stream(spark), source.backlog_bytes(spark))
    return append_to_table(ingest_rows(messages), table, checkpoint, interval, folder)


def ingest_orders_strictly(
    spark: SparkSession,
    source: MessageSource,
    table: str,
    folder: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    grace_seconds: int = 0,
    log_is_complete: bool = False,
) -> DataFrame:
    """Atomically append two-second batches to ``table``, rejecting any batch with a corrupt message.

    Messages are buffered until their batch closes, which happens once the stream has advanced more than
    ``grace_seconds`` past it. A run that drains its source closes batches only at the end, so file
    order does not matter. Set ``log_is_complete`` when no more messages will arrive, to close the final
    batches too. Failed batches are reported and listed in ``<folder>/failed``. A late message is not
    ingested and cannot fail its closed batch; it is reported and stored in :func:`late_messages`.
    """
    buffer = _BatchBuffer(
        spark,
        table,
        files.qualify_path(spark, folder),
        posixpath.join(checkpoint, "waiting"),
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        buffer.admit(messages, batch_id)
        if interval:
            buffer.close(lag_seconds=grace_seconds)

    run_batches(source.stream(spark), process_batch, checkpoint, interval)
    if not interval:
        buffer.close(lag_seconds=-BATCH_SECONDS if log_is_complete else grace_seconds)
    return spark.table(table).drop("closed_until")


def late_messages(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of raw messages that reached :func:`ingest_orders_strictly` after their batch closed."""
    return MergeTable(spark, posixpath.join(folder, "late"), schemas.ORDER_MESSAGES)


def repair_orders(
    spark: SparkSession, table: str, folder: str | None = None
) -> DataFrame:
    """Reparse the corrupt rows of an ingested table and replace those whose order and user can be recovered.

    The whole table is rewritten, into ``folder`` if given, and swapped in. Run this only after its
    stream has ended: :func:`ingest_orders` refuses to append to a rewritten table.
    """
    repaired = overwrite_table(repair_rows(spark.table(table)), table, folder)
    outcomes = repaired.filter(col("is_corrupt") | col("repaired_by").isNotNull())
    counts = (
        outcomes.fillna("still corrupt", ["repaired_by"]).groupBy("repaired_by").count()
    )
    reporting.show("Malformed messages", counts)
    return repaired


class _BatchBuffer:
    """Buffers decoded messages and publishes complete batches.

    Each publish adds a table partition keyed by the cutoff, in Unix seconds, before which batches
    are closed. The partition directories are the only record of progress, so progress stays
    consistent with the data after a crash.
    """

    def __init__(
        self, spark: SparkSession, table: str, folder: str, waiting_room: str
    ) -> None:
        self._spark, self._table = spark, table
        self._landed = posixpath.join(folder, "landed")
        self._failed = posixpath.join(folder, "failed")
        self._late = late_messages(spark, folder)
        buffer_schema = (
            "batch_second bigint, order_id string, user_id string, bad_position string"
        )
        self._waiting = MergeTable(spark, waiting_room, buffer_schema, self._unreleased)
        partition_specs = [
            name.partition("=") for name in files.list_names(spark, self._landed)
        ]
        cutoffs = [
            int(value)
            for column, _, value in partition_specs
            if column == "closed_until"
        ]
        self._closed_until = max(cutoffs, default=BEFORE_ALL_TIME)
        spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) "
            "(batch_start timestamp, order_id string, user_id string, closed_until bigint) "
            "USING parquet PARTITIONED BY (closed_until) LOCATION :folder",
            args={"table": table, "folder": self._landed},
        )
        if cutoffs:
            spark.catalog.recoverPartitions(table)

    def admit(self, messages: DataFrame, batch_id: int) -> None:
        """Decode and buffer a micro-batch, routing late messages to a separate table."""
        if batch_id == self._waiting.last_batch:
            return
        messages = messages.withColumn(
            "batch_second", window_start_seconds(col("received_at"), BATCH_SECONDS)
        )
        late_rows = messages.filter(col("batch_second") < self._closed_until)
        if self._closed_until > BEFORE_ALL_TIME and (late_cnt := late_rows.count()):
            self._late.merge(late_rows, batch_id)
            reporting.show(
                f"{late_cnt} late messages, all kept in {self._late.folder}",
                late_rows.select(format_position()),
            )
        orders = decode_orders(
            repartition_if_small(self._unreleased(messages)), ["order_id", "user_id"]
        )
        self._waiting.merge(
            orders.withColumn(
                "bad_position", when(col("is_corrupt"), format_position())
            ),
            batch_id,
        )

    def close(self, lag_seconds: int) -> None:
        """Validate and publish the batches that start more than ``lag_seconds`` before the latest batch."""
        pending_rows = self._unreleased(self._waiting.read())
        earliest_start, latest_start = pending_rows.agg(
            F.min("batch_second"), F.max("batch_second")
        ).first()
        if latest_start is None or latest_start - lag_seconds <= earliest_start:
            return
        cutoff = latest_start - lag_seconds
        partition = f"closed_until={cutoff}"
        ready_rows = pending_rows.filter(col("batch_second") < cutoff)
        ready_rows = ready_rows.withColumn(
            "batch_start", timestamp_seconds("batch_second")
        )
        failures = (
            ready_rows.filter(col("bad_position").isNotNull())
            .groupBy("batch_start")
            .agg(
                count("*").alias("corrupt_cnt"),
                F.min("bad_position").alias("bad_position"),
            )
        )
        with cached(failures):
            if failed_cnt := failures.count():
                files.publish_atomically(
                    self._spark,
                    posixpath.join(self._failed, partition),
                    failures.write.parquet,
                )
                reporting.show(
                    f"{failed_cnt} failed batches, all listed in {self._failed}",
                    failures,
                )
            valid_rows = ready_rows.join(failures, "batch_start", "left_anti").select(
                "batch_start", "order_id", "user_id"
            )
            files.publish_atomically(
                self._spark,
                posixpath.join(self._landed, partition),
                valid_rows.write.parquet,
            )
        self._spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS PARTITION ({partition})",
            args={"table": self._table},
        )
        self._closed_until = cutoff

    def _unreleased(self, df: DataFrame) -> DataFrame:
        return df.filter(col("batch_second") >= self._closed_until)
