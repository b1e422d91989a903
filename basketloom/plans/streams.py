"""Queries that run a streaming job over an entire source table and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs.classification import train_classifier
from basketloom.plans.messages import CONSUMER_GROUP
from basketloom.sources.scratch import scratch_path, unique_name
from basketloom.sources.streams import LineSource, MessageSource
from basketloom.sources.tables import table_path
from basketloom.streaming import ingest, lines, order_counts, upserts


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of cumulative word counts for the line stream."""
    return lines.running_word_count(
        spark, _lines(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in each two-second batch."""
    return lines.batch_word_counts(
        spark, _lines(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over a ten-second window that slides every two seconds."""
    return lines.sliding_word_counts(
        spark, _lines(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words that make up at least 0.2% of the stream) using fixed-size state."""
    return lines.frequent_words(
        spark, _lines(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines by minute and predicted news section."""
    model_path = scratch_path(spark, "news_classifier")
    train_classifier(spark, table_path(data_dir, "news_labeled"), model_path)
    return lines.classify_lines(
        spark,
        _lines(data_dir),
        model_path,
        _output_path(spark),
        **_run_once_args(spark),
    )


def stream_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by weekday in each two-second batch."""
    return order_counts.weekday_counts(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_weekday_counts_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by weekday in each batch, resuming from the consumer group's committed offsets."""
    offset_store = scratch_path(spark, "offset_store")
    commits_path = table_path(data_dir, "offset_commits")
    return order_counts.resumed_weekday_counts(
        spark,
        _message_source(data_dir),
        offset_store,
        _output_path(spark),
        commits=commits_path,
        **_run_once_args(spark),
    )


def stream_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range consumed from each partition in each two-second batch."""
    return order_counts.offset_ledger(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_batch_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by payload in each two-second batch."""
    return order_counts.batch_message_counts(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_sliding_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by weekday over a five-minute window that slides every two seconds."""
    return order_counts.sliding_weekday_counts(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_sliding_order_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs within a five-minute window that slides every two seconds."""
    return order_counts.sliding_order_repeats(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_event_time_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late orders by hour of day, in five-minute windows of event time (send time)."""
    return order_counts.event_time_hour_counts(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages into a table, flagging malformed ones as corrupt."""
    table_name = unique_name("ingested_orders")
    return ingest.ingest_orders(
        spark,
        _message_source(data_dir),
        table_name,
        folder=_output_path(spark),
        **_run_once_args(spark),
    )


def repair_corrupt_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages, then repair the corrupt records whose order and user IDs are recoverable."""
    table_name = unique_name("ingested_orders")
    ingest.ingest_orders(
        spark,
        _message_source(data_dir),
        table_name,
        folder=_output_path(spark),
        **_run_once_args(spark),
    )
    return ingest.repair_orders(spark, table_name, _output_path(spark))


def stream_ingest_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the two-second batches that contain no malformed messages."""
    table_name = unique_name("validated_orders")
    return ingest.ingest_orders_strictly(
        spark,
        _message_source(data_dir),
        table_name,
        _output_path(spark),
        log_is_complete=True,
        **_run_once_args(spark),
    )


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders, keeping the latest record per order after all retries and corrections."""
    return upserts.upsert_orders(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_user_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order count and mean days between orders, deduplicating retried orders."""
    return upserts.user_order_gaps(
        spark, _message_source(data_dir), _output_path(spark), **_run_once_args(spark)
    )


def stream_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product feature table incrementally from a stream of order lines."""
    return upserts.product_features(
        spark,
        table_path(data_dir, "priors"),
        _output_path(spark),
        **_run_once_args(spark),
    )


def _lines(data_dir: str) -> LineSource:
    return LineSource(table_path(data_dir, "text_lines"))


def _message_source(data_dir: str) -> MessageSource:
    return MessageSource(
        table_path(data_dir, "order_messages"), group_id=CONSUMER_GROUP
    )


def _output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream_output")


def _run_once_args(spark: SparkSession) -> dict[str, str | None]:
    """Return job arguments for a single pass over the source with a fresh checkpoint."""
    return {"checkpoint": scratch_path(spark, "checkpoint"), "interval": None}
