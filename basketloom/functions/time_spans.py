"""Tumbling windows aligned to the Unix epoch, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros, unix_seconds

MICROS_PER_SECOND = 1_000_000


def window_start_seconds(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the half-open window containing ``timestamp``, in Unix seconds."""
    return unix_seconds(window_start_timestamp(timestamp, window_seconds))


def window_start_timestamp(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the half-open window containing ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(window_seconds * MICROS_PER_SECOND))
    )
