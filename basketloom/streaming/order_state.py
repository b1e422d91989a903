"""Track each order's latest user and gap in keyed streaming state, so micro-batches need no table lookup.

The overhead of a Python call and a state row far exceeds the cost of processing one order, so orders
are hashed into buckets to amortize both. A micro-batch touches only the buckets of its own orders.
The module is pickled by value, so executors need pandas and PyArrow but not this package.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketloom.functions.numbers import parse_gap_days
from basketloom.operators.order_events import POSITION_COLUMNS, RECENCY_COLUMNS

CONTRIBUTION_COLUMNS = ("user_id", "gap_sum", "gap_cnt")
CHANGE_SCHEMA = "user_id string, gap_sum bigint, gap_cnt bigint, u_ord_cnt bigint"
# Changing this breaks existing checkpoints: stored orders would be looked up in the wrong bucket.
STATE_BUCKETS = 1 << 13
# Sentinel that makes a message without a send time sort as the oldest.
UNKNOWN_TIME = -(2**63)


def user_gap_changes(orders_df: DataFrame) -> DataFrame:
    """Return a stream of ``user_id, gap_sum, gap_cnt, u_ord_cnt`` deltas to add to the per-user totals.

    When a newer version of an order arrives, the old contribution is retracted and the new one added.
    Each task first deduplicates by order, so a frequently retried order does not become a hot key.
    """
    gap_days = parse_gap_days(col("day")).cast("long")
    versions_df = orders_df.filter(col("order_id").isNotNull()).select(
        "order_id",
        *[
            coalesce(unix_micros(name), lit(UNKNOWN_TIME)).alias(name)
            for name in ("sent_at", "received_at")
        ],
        *POSITION_COLUMNS,
        "user_id",
        coalesce(gap_days, lit(0)).alias("gap_sum"),
        gap_days.isNotNull().cast("long").alias("gap_cnt"),
    )
    latest_df = versions_df.mapInPandas(_deduplicate_orders, versions_df.schema)
    bucketed_df = latest_df.withColumn(
        "bucket", pmod(xxhash64("order_id"), lit(STATE_BUCKETS))
    )
    return bucketed_df.groupBy("bucket").applyInPandasWithState(
        _update_bucket_state,
        CHANGE_SCHEMA,
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _deduplicate_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.sort_values(list(RECENCY_COLUMNS)).drop_duplicates(
            "order_id", keep="last"
        )


def _update_bucket_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one bucket's state and yield the resulting deltas.

    The state is compressed JSON that maps each order ID to its recency and contribution values.
    """
    latest_by_order = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    has_changed = False
    num_recency_cols = len(RECENCY_COLUMNS)
    for batch in batches:
        deltas = []
        for order_id, *version, _bucket in batch.to_numpy(object).tolist():
            stored_version = latest_by_order.get(order_id)
            if (
                stored_version is None
                or version[:num_recency_cols] > stored_version[:num_recency_cols]
            ):
                latest_by_order[order_id] = version
                deltas.append((*version[num_recency_cols:], 1))
                if stored_version:
                    user_id, gap_sum, gap_cnt = stored_version[num_recency_cols:]
                    deltas.append((user_id, -gap_sum, -gap_cnt, -1))
        if deltas:
            has_changed = True
            yield pd.DataFrame(deltas, columns=[*CONTRIBUTION_COLUMNS, "u_ord_cnt"])
    if has_changed:
        state.update(
            (zlib.compress(json.dumps(latest_by_order).encode(), zlib.Z_BEST_SPEED),)
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
