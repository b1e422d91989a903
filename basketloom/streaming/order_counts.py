"""Streaming jobs that compute windowed counts of order messages and track consumer offsets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode_outer,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from basketloom import reporting
from basketloom.functions.text import words
from basketloom.functions.time_spans import MICROS_PER_SECOND, window_start_timestamp
from basketloom.operators import offsets
from basketloom.operators.order_events import decode_orders
from basketloom.operators.partitioning import repartition_if_small
from basketloom.sources import files, schemas
from basketloom.sources.merge_table import MergeTable, sum_by_keys
from basketloom.sources.streams import MessageSource
from basketloom.sources.tables import read_table
from basketloom.streaming import windows
from basketloom.streaming.counters import accumulate
from basketloom.streaming.runner import (
    COUNT_INTERVAL,
    PREVIEW_ROWS,
    cached,
    run_batches,
)

WINDOW_SECONDS = 300
LATE_AFTER_SECONDS = 60
OFFSET_RANGE_SCHEMA = "topic string, msg_partition bigint, from_offset bigint, until_offset bigint, message_cnt bigint"
NEXT_OFFSET_SCHEMA = "topic string, msg_partition bigint, next_offset bigint"
LEDGER_SCHEMA = f"group_id string, batch_start timestamp, {OFFSET_RANGE_SCHEMA}"


def weekday_counts(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
) -> DataFrame:
    """Count orders by weekday in each two-second batch. Corrupt messages are skipped and reported."""
    totals_table = _weekday_table(spark, output)

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        _merge_weekday_counts(totals_table, repartition_if_small(messages_df), batch_id)

    run_batches(_payloads(spark, source), process_batch, checkpoint, interval)
    return totals_table.read()


def offset_store(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table that stores the next offset for each consumer group and partition."""
    return MergeTable(spark, folder, schemas.OFFSET_COMMITS, offsets.latest_commits)


def consumed_ranges(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of offset ranges consumed by :func:`resumed_weekday_counts`, per micro-batch and partition."""
    return MergeTable(
        spark,
        posixpath.join(output, "offset_ranges"),
        f"batch_id bigint, {OFFSET_RANGE_SCHEMA}",
    )


def resumed_weekday_counts(
    spark: SparkSession,
    source: MessageSource,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    commits: str | None = None,
    reset: str = "latest",
) -> DataFrame:
    """Like :func:`weekday_counts`, but resume from the committed offsets of the source's consumer group.

    Starting offsets come from ``store`` and, optionally, from a table of earlier ``commits``.
    They are resolved once per checkpoint. New offsets are committed only after the counts are
    written, so a crash can never skip a message, and they never fall behind this checkpoint's
    previous commits. Each micro-batch's offset ranges are recorded in :func:`consumed_ranges`.
    """
    group_id = source.required_group()
    totals_table = _weekday_table(spark, output)
    offsets_table = offset_store(spark, store)
    start_positions_path = posixpath.join(checkpoint, "start_positions")
    if not files.exists(spark, start_positions_path):
        commits_df = offsets_table.read()
        if commits:
            commits_df = commits_df.unionByName(
                read_table(spark, commits, schemas.OFFSET_COMMITS)
            )
        positions_df = offsets.start_positions(
            source.snapshot(spark), commits_df, group_id, reset
        )
        files.publish_atomically(
            spark, start_positions_path, positions_df.write.parquet
        )
    positions_df = spark.read.parquet(start_positions_path)
    out_of_range_df = positions_df.filter(col("reason").isin("too_low", "too_high"))
    if out_of_range_count := out_of_range_df.count():
        reporting.show(
            f"Warning: {out_of_range_count} stored offsets lie outside the log; see {start_positions_path}",
            out_of_range_df,
        )
    ranges_table = consumed_ranges(spark, output)
    progress_table = MergeTable(
        spark,
        posixpath.join(checkpoint, "reached"),
        NEXT_OFFSET_SCHEMA,
        offsets.furthest_offsets,
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        unread_df = offsets.unread_messages(
            repartition_if_small(messages_df), positions_df, read_other_partitions=True
        )
        _merge_weekday_counts(totals_table, unread_df, batch_id)
        with cached(offsets.offset_ranges(unread_df)) as ranges_df:
            ranges_table.merge(
                ranges_df.withColumn("batch_id", lit(batch_id)), batch_id
            )
            reporting.show(
                f"Offsets of micro-batch {batch_id}, all stored in {ranges_table.folder}",
                ranges_df,
            )
            next_offsets_df = ranges_df.select(
                *offsets.PARTITION, col("until_offset").alias("next_offset")
            )
            if batch_id == 0:
                # Commit offsets for idle partitions too, or their topic would be reset on the next start.
                previous_offsets_df = positions_df.select(
                    *offsets.PARTITION, "start_offset"
                )
            else:
                previous_offsets_df = progress_table.read(
                    keys=ranges_df.select(offsets.PARTITION)
                )
            next_offsets_df = offsets.furthest_offsets(
                next_offsets_df.union(previous_offsets_df)
            )
            progress_table.merge(next_offsets_df, batch_id)
            offsets_table.merge(
                next_offsets_df.withColumns(
                    {"group_id": lit(group_id), "committed_at": current_timestamp()}
                )
            )

    run_batches(
        source.seek(positions_df).stream(spark).drop("msg_key", "sent_at"),
        process_batch,
        checkpoint,
        interval,
    )
    return totals_table.read()


def offset_ledger(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
) -> DataFrame:
    """Maintain an audit table of the offset ranges consumed per two-second batch and partition."""
    group_cols = [lit(source.required_group()).alias("group_id"), windows.batch_start()]
    ledger_table = MergeTable(spark, output, LEDGER_SCHEMA, offsets.merge_ranges)
    positions_df = source.stream(spark).select(
        *offsets.PARTITION, "msg_offset", "received_at"
    )

    def record_offset_ranges(messages_df: DataFrame, batch_id: int) -> None:
        ledger_table.merge(offsets.offset_ranges(messages_df, group_cols), batch_id)

    run_batches(positions_df, record_offset_ranges, checkpoint, interval)
    return ledger_table.read()


def batch_message_counts(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
) -> DataFrame:
    """Count identical messages within each two-second batch, which exposes retry storms."""

    def count_messages(messages_df: DataFrame) -> DataFrame:
        return windows.batch_counts(messages_df, "msg_value")

    return accumulate(
        _payloads(spark, source),
        count_messages,
        ["batch_start", "msg_value"],
        output,
        checkpoint,
        interval,
    )


def sliding_weekday_counts(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count orders by weekday over a window of ``window_seconds`` that slides every two seconds."""

    def count_by_weekday(messages_df: DataFrame) -> DataFrame:
        counts_df = windows.batch_counts(
            decode_orders(repartition_if_small(messages_df), ["order_dow"]), "order_dow"
        )
        return windows.sliding_counts(counts_df, "order_dow", window_seconds)

    keys = ["window_start", "window_end", "order_dow"]
    return accumulate(
        _payloads(spark, source), count_by_weekday, keys, output, checkpoint, interval
    )


def sliding_order_repeats(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report the orders that were sent more than once within a sliding window.

    Nearly every order is sent once, and materializing all its windows would take 150 rows. Only
    per-batch counts are stored instead, and each micro-batch recomputes windows only for its own orders.
    """
    window_keys = ["window_start", "window_end", "order_id"]
    arrivals_table = MergeTable(
        spark,
        posixpath.join(output, "arrivals"),
        "batch_start timestamp, order_id string, cnt bigint",
        sum_by_keys(["batch_start", "order_id"]),
    )
    # Window counts never decrease, so the maximum is always the latest value.
    duplicates_table = MergeTable(
        spark,
        posixpath.join(output, "repeats"),
        "window_start timestamp, window_end timestamp, order_id string, cnt bigint",
        lambda df: df.groupBy(window_keys).agg(F.max("cnt").alias("cnt")),
    )

    def update_duplicate_counts(messages_df: DataFrame, batch_id: int) -> None:
        with cached(
            windows.batch_counts(
                decode_orders(repartition_if_small(messages_df), ["order_id"]),
                "order_id",
            )
        ) as counts_df:
            batch_epoch = unix_seconds("batch_start")
            min_epoch, max_epoch = counts_df.agg(
                F.min(batch_epoch) - window_seconds, F.max(batch_epoch) + window_seconds
            ).first()
            is_in_range = col("batch_start").between(
                *[
                    timestamp_seconds(lit(bound or 0))
                    for bound in (min_epoch, max_epoch)
                ]
            )
            previous_df = arrivals_table.read(
                before_batch=batch_id, keys=counts_df.select("order_id")
            ).filter(is_in_range)
            duplicates_table.merge(
                windows.sliding_repeats(
                    previous_df.unionByName(counts_df), "order_id", window_seconds
                ),
                batch_id,
            )
            arrivals_table.merge(counts_df, batch_id)

    run_batches(_payloads(spark, source), update_duplicate_counts, checkpoint, interval)
    return duplicates_table.read()


def event_time_hour_counts(
    spark: SparkSession,
    source: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Count on-time and late orders separately by hour of day, in tumbling windows of event (send) time."""
    event_time = coalesce("sent_at", "received_at")
    is_late = (
        unix_micros("received_at") - unix_micros(event_time)
        > late_after_seconds * MICROS_PER_SECOND
    )

    def count_by_hour(messages_df: DataFrame) -> DataFrame:
        return (
            decode_orders(repartition_if_small(messages_df), ["hour"])
            .filter(col("hour").isNotNull())
            .groupBy(
                window_start_timestamp(event_time, window_seconds).alias(
                    "window_start"
                ),
                "hour",
            )
            .agg(
                count_if(~is_late).alias("on_time_cnt"),
                count_if(is_late).alias("late_cnt"),
            )
        )

    stream_df = source.stream(spark).select("msg_value", "sent_at", "received_at")
    return accumulate(
        stream_df, count_by_hour, ["window_start", "hour"], output, checkpoint, interval
    )


def _payloads(spark: SparkSession, source: MessageSource) -> DataFrame:
    return source.stream(spark).select("msg_value", "received_at")


def _weekday_table(spark: SparkSession, folder: str) -> MergeTable:
    schema = "batch_start timestamp, order_dow string, cnt bigint"
    return MergeTable(spark, folder, schema, sum_by_keys(["batch_start", "order_dow"]))


def _merge_weekday_counts(
    totals_table: MergeTable, messages_df: DataFrame, batch_id: int
) -> None:
    """Merge one micro-batch's counts. Corrupt messages are counted in the same pass, under a null weekday."""
    aggregated_df = (
        decode_orders(messages_df, ["order_dow"])
        .withColumn("order_dow", explode_outer(words(col("order_dow"))))
        .groupBy(windows.batch_start(), "order_dow")
        .agg(count("*").alias("cnt"), count_if("is_corrupt").alias("corrupt_cnt"))
    )
    with cached(aggregated_df) as aggregated_df:
        counts_df = aggregated_df.filter(col("order_dow").isNotNull()).drop(
            "corrupt_cnt"
        )
        totals_table.merge(counts_df, batch_id)
        corrupt_count = aggregated_df.agg(F.sum("corrupt_cnt")).first()[0] or 0
        reporting.show(
            f"Micro-batch {batch_id}: {corrupt_count} corrupt messages skipped",
            counts_df,
            PREVIEW_ROWS,
        )
