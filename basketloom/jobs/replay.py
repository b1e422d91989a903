"""Replay the messages that a stopped consumer has not read from an archived log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import offsets
from basketloom.sources import schemas
from basketloom.sources.tables import empty_table, read_table


def replay_unread(
    spark: SparkSession,
    log: str,
    commits: str | None = None,
    group_id: str | None = None,
    reset: str = "latest",
    ignore_stored: bool = False,
    start_offsets: Mapping[tuple[str, int], int] | None = None,
) -> DataFrame:
    """Return messages starting at a consumer group's committed offsets, or at explicit ``start_offsets``.

    Without a group, or with ``ignore_stored``, the ``reset`` policy applies to every topic:
    ``earliest`` returns all messages and ``latest`` returns none.
    """
    messages = read_table(spark, log, schemas.ORDER_MESSAGES)
    if start_offsets is not None:
        return offsets.unread_messages(
            messages, offsets.explicit_positions(spark, start_offsets)
        )
    schema = schemas.OFFSET_COMMITS
    commits_df = (
        read_table(spark, commits, schema) if commits else empty_table(spark, schema)
    )
    return offsets.unread_messages(
        messages,
        offsets.start_positions(messages, commits_df, group_id, reset, ignore_stored),
    )
