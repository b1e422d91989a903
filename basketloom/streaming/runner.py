"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from basketloom import reporting
from basketloom.sources import files

COUNT_INTERVAL = "2 seconds"
INGEST_INTERVAL = "5 seconds"
PREVIEW_ROWS = 10


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    table_name: str | None = None,
) -> None:
    """Trigger a streaming query every ``interval`` until stopped. With no interval, process available data and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.toTable(table_name) if table_name else writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch. The last one is replayed after a crash."""
    run_stream(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def append_to_table(
    stream_df: DataFrame,
    table_name: str,
    checkpoint: str,
    interval: str | None = INGEST_INTERVAL,
    folder: str | None = None,
) -> DataFrame:
    """Append a stream to a Parquet catalog table by column name, with exactly-once semantics.

    The table is created on first use, in ``folder`` if one is given. A table that contains files from
    any other writer is rejected, because the file sink's metadata log would hide them from readers.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.format("parquet")
    for path in (
        spark.table(table_name).inputFiles()[:1]
        if spark.catalog.tableExists(table_name)
        else ()
    ):
        if not files.exists(
            spark, posixpath.join(posixpath.dirname(unquote(path)), "_spark_metadata")
        ):
            raise ValueError(
                f"{table_name} was not written by a stream, so a stream cannot append to it"
            )
    if folder:
        writer = writer.option("path", files.qualify_path(spark, folder))
    run_stream(writer, checkpoint, interval, table_name)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def preview_stream(
    stream_df: DataFrame,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    output_mode: str = "append",
    rows: int = PREVIEW_ROWS,
) -> None:
    """Print the first rows of each micro-batch without storing the results."""

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query must compute every partition, which showing a few rows would not do.
        with cached(batch_df) as cached_df:
            reporting.show(
                f"Micro-batch {batch_id}: {cached_df.count()} rows", cached_df, rows
            )

    run_batches(stream_df, show_batch, checkpoint, interval, output_mode)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for reuse across a micro-batch's outputs. Lost blocks are recomputed.

    Spark does not coalesce small partitions in a cached plan, so they are coalesced here to one per core.
    """
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        yield rows
    finally:
        rows.unpersist()
