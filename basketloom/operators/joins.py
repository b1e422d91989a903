"""Lookup joins for large tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketloom.operators.partitioning import (
    estimated_bytes,
    repartition_by_keys,
    is_file_scan,
)
from basketloom.sources.scratch import materialize

# A key is hot if it holds more than 1 / SALT_SLICES of the rows, so there are fewer than SALT_SLICES hot keys.
SALT_SLICES = 10_000


def can_broadcast(df: DataFrame, allowance: int = 0) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    A larger ``allowance`` in bytes takes its place, unless the session has switched broadcasts off.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(df) <= max(threshold, allowance)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame to get its actual size, unless its plan shows it can be broadcast."""
    return df if can_broadcast(df) or is_file_scan(df) else materialize(df, "lookup")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    allowance: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` table that has one row per key.

    The lookup is broadcast only if :func:`can_broadcast` allows. If its plan estimate is too large, it is
    materialized to get its actual size. If it is still too large, a shuffle join is used and hot keys are split:

    * by salting, if ``frequency`` names a lookup column proportional to each key's row count.
      If given, ``tasks`` sets the number of partitions in which the rows are sorted;
    * otherwise by adaptive query execution (AQE). This requires both sides to be plain shuffles, which
      holds for a materialized lookup but not for an unmaterialized aggregate on the same key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = materialize_if_large(lookup)
    if can_broadcast(lookup, allowance):
        return df.join(broadcast(lookup), keys, how)
    if frequency is None:
        return df.join(lookup, keys, how)
    return _salted_join(df, lookup, keys, how, frequency, tasks)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    frequency: str,
    tasks: int | None,
) -> DataFrame:
    """Join with hot keys salted by row hash, replicating each lookup row once per salt bucket."""
    total_frequency = lookup.agg(F.sum(frequency)).first()[0] or 1
    num_buckets = greatest(ceil(col(frequency) / total_frequency * SALT_SLICES), lit(1))
    hot_keys = lookup.select(*keys, num_buckets.alias("_slices")).filter(
        col("_slices") > 1
    )
    salt = coalesce(pmod(xxhash64(*df.columns), col("_slices")), lit(0))
    salted_df = df.join(broadcast(hot_keys), keys, "left").withColumn("_salt", salt)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_keys = [*keys, "_salt"]
    return (
        repartition_by_keys(salted_df, tasks, salted_keys)
        .join(salted_lookup, salted_keys, how)
        .drop("_salt", "_slices")
    )
