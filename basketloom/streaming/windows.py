"""Tumbling and sliding window counts.

Rows are pre-aggregated into short tumbling windows, called *batches*. Sliding windows are then built
from those counts, so a five-minute window that slides by two seconds replicates each count 150 times
rather than each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)

from basketloom.functions.time_spans import window_start_timestamp

BATCH_SECONDS = 2


def batch_start(batch_seconds: int = BATCH_SECONDS) -> Column:
    """Return the start timestamp of the batch in which a row was received."""
    return window_start_timestamp(col("received_at"), batch_seconds).alias(
        "batch_start"
    )


def batch_counts(
    df: DataFrame, key: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count rows per batch and non-null key, returning ``batch_start, <key>, cnt``."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(batch_start(batch_seconds), key)
        .agg(count("*").alias("cnt"))
    )


def sliding_counts(
    counts_df: DataFrame,
    key: str,
    window_seconds: int,
    slide_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Roll up batch counts into sliding windows, returning ``window_start, window_end, <key>, cnt``.

    ``counts_df`` is the output of :func:`batch_counts` for batches of ``slide_seconds``.
    """
    _validate_window(window_seconds, slide_seconds)
    last_start = unix_seconds("batch_start")
    window_starts = explode(
        sequence(
            last_start - (window_seconds - slide_seconds),
            last_start,
            lit(slide_seconds),
        )
    )
    totals_df = (
        counts_df.withColumn("start", window_starts)
        .groupBy("start", key)
        .agg(F.sum("cnt").alias("cnt"))
    )
    return _with_window_bounds(totals_df, key, window_seconds)


def sliding_repeats(
    counts_df: DataFrame,
    key: str,
    window_seconds: int,
    slide_seconds: int = BATCH_SECONDS,
    min_count: int = 2,
) -> DataFrame:
    """Return the rows of :func:`sliding_counts` with ``cnt >= min_count``, without generating the others.

    A key's count changes only when one of its batches enters or exits the window. A running sum
    over those events gives intervals of constant count, and only those that meet the threshold are
    exploded into windows. A key has at most two events per batch, regardless of its row count.
    """
    _validate_window(window_seconds, slide_seconds)
    batch_epoch = unix_seconds("batch_start")
    cnt = col("cnt")
    entry_event = struct(
        (batch_epoch - (window_seconds - slide_seconds)).alias("since"),
        cnt.alias("change"),
    )
    exit_event = struct(
        (batch_epoch + slide_seconds).alias("since"), (-cnt).alias("change")
    )
    window_spec = Window.partitionBy(key).orderBy("since")
    intervals_df = (
        counts_df.select(key, inline(array(entry_event, exit_event)))
        .withColumns(
            {
                "cnt": F.sum("change").over(window_spec),
                "until": lead("since").over(window_spec),
            }
        )
        .filter((cnt >= min_count) & (col("until") > col("since")))
    )
    window_starts = explode(
        sequence("since", col("until") - slide_seconds, lit(slide_seconds))
    )
    return _with_window_bounds(
        intervals_df.withColumn("start", window_starts), key, window_seconds
    )


def watermarked_counts(
    stream_df: DataFrame,
    key: str,
    window_seconds: int,
    watermark_delay: str,
    slide_seconds: int = BATCH_SECONDS,
    time_col: str = "received_at",
) -> DataFrame:
    """Compute sliding window counts in Spark's state store, for live views that need no history.

    State is bounded, because windows are evicted once the stream is ``watermark_delay`` past their end.
    The trade-off is that later rows may be dropped, which never happens with the table-backed counts.
    """
    return (
        stream_df.filter(col(key).isNotNull())
        .withWatermark(time_col, watermark_delay)
        .groupBy(
            window(time_col, f"{window_seconds} seconds", f"{slide_seconds} seconds"),
            key,
        )
        .agg(count("*").alias("cnt"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            key,
            "cnt",
        )
    )


def _validate_window(window_seconds: int, slide_seconds: int) -> None:
    if (
        slide_seconds < 1
        or window_seconds < slide_seconds
        or window_seconds % slide_seconds
    ):
        raise ValueError(
            f"a window of {window_seconds} s is not a whole number of {slide_seconds} s steps"
        )


def _with_window_bounds(
    totals_df: DataFrame, key: str, window_seconds: int
) -> DataFrame:
    start = timestamp_seconds("start")
    end = timestamp_seconds(col("start") + window_seconds)
    return totals_df.select(
        start.alias("window_start"), end.alias("window_end"), key, "cnt"
    )
