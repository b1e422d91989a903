"""Batch queries over the archived order message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs.replay import replay_unread
from basketloom.operators import offsets, order_events
from basketloom.operators.order_events import ORDER_FIELDS, POSITION_COLUMNS
from basketloom.operators.partitioning import repartition_if_small
from basketloom.sources.tables import load, table_path

CONSUMER_GROUP = "group1"


def parse_order_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each message into seven string fields. If ``strict`` is set, a corrupt message fails the query."""
    decoded = order_events.decode_orders(_load_messages(spark, data_dir), strict=strict)
    return decoded.select(*POSITION_COLUMNS, *ORDER_FIELDS, "is_corrupt")


def corrupt_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and fraction of corrupt messages per topic and minute."""
    return order_events.corruption_by_minute(_load_messages(spark, data_dir))


def reconcile_streamed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed orders against the stored order headers to find new and conflicting orders."""
    streamed_orders = order_events.latest_per_order(
        order_events.decode_orders(_load_messages(spark, data_dir))
    )
    return order_events.reconcile(
        streamed_orders, load(spark, data_dir, "basket_orders")
    )


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resume offset and consumer lag per consumer group and partition."""
    return offsets.consumer_lag(
        load(spark, data_dir, "order_messages"), load(spark, data_dir, "offset_commits")
    )


def replay_unread_messages(
    spark: SparkSession, data_dir: str, group_id: str = CONSUMER_GROUP
) -> DataFrame:
    """Return the messages that a stopped consumer group has not yet consumed."""
    log_path = table_path(data_dir, "order_messages")
    commits_path = table_path(data_dir, "offset_commits")
    return replay_unread(spark, log_path, commits_path, group_id)


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "order_messages"))
