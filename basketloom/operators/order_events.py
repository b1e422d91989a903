"""Parsing and deduplication of JSON order messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from basketloom.functions.json_text import (
    parse_json_values,
    extract_json_fields,
    get_valid_json_prefix,
)
from basketloom.functions.time_spans import window_start_timestamp

ORDER_FIELDS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "hour",
    "day",
)
POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
# Sort key for deduplication: an order's latest message has the highest values in these columns.
RECENCY_COLUMNS = ("sent_at", "received_at", *POSITION_COLUMNS)
# Sentinel order id for malformed messages.
CORRUPT_MARKER = "wrong"
# Maps message fields to the header columns they are reconciled against.
HEADER_COLUMNS = {
    "user_id": "user_id",
    "eval_set": "eval_set",
    "order_number": "order_number",
    "order_dow": "order_dow",
    "hour": "order_hour_of_day",
}


def format_position() -> Column:
    """Format a message's log position as ``topic/partition/offset``."""
    return concat_ws("/", *[col(name).cast("string") for name in POSITION_COLUMNS])


def decode_orders(
    messages: DataFrame, fields: Sequence[str] = ORDER_FIELDS, strict: bool = False
) -> DataFrame:
    """Parse ``fields`` from ``msg_value`` as strings and add ``is_corrupt``, for batch or streaming input.

    A message is corrupt unless it is exactly one JSON object. Corrupt messages get null fields or,
    with ``strict``, fail the query with an error that reports their position.
    """
    parsed = extract_json_fields(col("msg_value"), fields)
    if strict:
        parsed = coalesce(
            parsed, raise_error(concat(lit("corrupt message at "), format_position()))
        )
    # Use a generator to parse once; Spark would inline a projection into every filter that uses it.
    decoded = messages.withColumn("members", explode(array(parsed)))
    field_cols = [
        col("members")[index].alias(field) for index, field in enumerate(fields)
    ]
    return decoded.select(
        *messages.columns, *field_cols, col("members").isNull().alias("is_corrupt")
    )


def ingest_rows(messages: DataFrame) -> DataFrame:
    """Return ``order_id, user_id, is_corrupt``; corrupt rows hold the sentinel and raw payload in place of the ids."""
    is_corrupt = col("is_corrupt")
    return decode_orders(messages, ["order_id", "user_id"]).select(
        when(is_corrupt, CORRUPT_MARKER).otherwise(col("order_id")).alias("order_id"),
        when(is_corrupt, col("msg_value")).otherwise(col("user_id")).alias("user_id"),
        is_corrupt,
    )


def repair_rows(ingested: DataFrame) -> DataFrame:
    """Recover both ids of corrupt :func:`ingest_rows` records where possible, recording the rule in ``repaired_by``.

    ``cut_json`` parses the complete fields of a truncated JSON object. ``bare_values`` parses a
    positional list of order values without field names. The repair is idempotent.
    """

    def build_repair(rule: str) -> Column:
        order_id, user_id = col(rule)[0], col(rule)[1]
        repair = struct(
            order_id.alias("order_id"),
            user_id.alias("user_id"),
            lit(rule).alias("repaired_by"),
        )
        return when(order_id.isNotNull() & user_id.isNotNull(), repair)

    def evaluate_if_corrupt(expr: Column) -> Column:
        return explode(array(when(col("is_corrupt"), expr)))

    if "repaired_by" not in ingested.columns:
        ingested = ingested.withColumn("repaired_by", lit(None).cast("string"))
    repair_attempts = (
        ingested.withColumn(
            "whole_members", evaluate_if_corrupt(get_valid_json_prefix(col("user_id")))
        )
        .withColumn(
            "cut_json",
            evaluate_if_corrupt(
                extract_json_fields(col("whole_members"), ORDER_FIELDS[:2])
            ),
        )
        .withColumn(
            "bare_values",
            evaluate_if_corrupt(parse_json_values(col("user_id"), len(ORDER_FIELDS))),
        )
        .withColumn(
            "repair", coalesce(build_repair("cut_json"), build_repair("bare_values"))
        )
    )
    repaired_cols = {
        name: coalesce(col("repair")[name], name)
        for name in ("order_id", "user_id", "repaired_by")
    }
    still_corrupt = col("is_corrupt") & col("repair").isNull()
    return repair_attempts.withColumns(
        {**repaired_cols, "is_corrupt": still_corrupt}
    ).select(ingested.columns)


def corruption_by_minute(messages: DataFrame) -> DataFrame:
    """Compute total, corrupt and empty message counts and the corruption rate per topic and arrival minute."""
    return (
        decode_orders(messages, ["order_id"])
        .groupBy(
            "topic",
            window_start_timestamp(col("received_at"), 60).alias("minute_start"),
        )
        .agg(
            count("*").alias("message_cnt"),
            count_if("is_corrupt").alias("corrupt_cnt"),
            count_if(coalesce("msg_value", lit("")) == "").alias("empty_cnt"),
        )
        .withColumn("corrupt_share", col("corrupt_cnt") / col("message_cnt"))
    )


def current_orders(versions: DataFrame) -> DataFrame:
    """Deduplicate by order, keeping the latest message's fields and summing ``message_cnt``.

    The output is also valid input, so partial results can be merged in any order.
    """
    latest = F.max(struct(*RECENCY_COLUMNS, *ORDER_FIELDS[1:]))
    return (
        versions.groupBy("order_id")
        .agg(latest.alias("latest"), F.sum("message_cnt").alias("message_cnt"))
        .select("order_id", "latest.*", "message_cnt")
    )


def latest_per_order(decoded: DataFrame) -> DataFrame:
    """Apply :func:`current_orders` to decoded messages, skipping those without an order id."""
    return current_orders(
        decoded.filter(col("order_id").isNotNull()).withColumn("message_cnt", lit(1))
    )


def reconcile(streamed_orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Label each streamed order ``new``, ``same`` or ``changed`` by string comparison with its stored header."""
    header_struct = struct(
        *[
            col(column).cast("string").alias(field)
            for field, column in HEADER_COLUMNS.items()
        ]
    )
    headers = headers.select(
        col("order_id").cast("string"), header_struct.alias("header")
    )
    has_header = col("header").isNotNull()
    differences = [
        when(has_header & ~col(field).eqNullSafe(col("header")[field]), field)
        for field in HEADER_COLUMNS
    ]
    outcome = (
        when(~has_header, "new")
        .when(size("changed_fields") == 0, "same")
        .otherwise("changed")
    )
    return (
        streamed_orders.join(headers, "order_id", "left")
        .withColumn("changed_fields", array_compact(array(*differences)))
        .select("order_id", outcome.alias("outcome"), "changed_fields")
    )
