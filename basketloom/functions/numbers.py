"""Numeric expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, regexp_extract, rint, when, xxhash64

RANK_PLACES = 9
SPLIT_RESOLUTION = 1_000_000
DAY_GAP = r"\A(-?[0-9]{1,9})(?:[.][0-9]*+)?\z"


def rank_key(score: Column) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties.

    Floating-point rounding error depends on summation order, and therefore on partitioning.
    It must not affect top-N results.
    """
    return rint(score * 10.0**RANK_PLACES)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark sorts above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def parse_gap_days(text: Column) -> Column:
    """Parse a gap as whole days: ``''`` becomes 0, ``'15.9'`` becomes 15 and invalid input becomes null."""
    return when(text == "", 0).otherwise(
        regexp_extract(text, DAY_GAP, 1).try_cast("int")
    )


def split_name(key_columns: Sequence[str], train_share: float, seed: int) -> Column:
    """Assign each row to ``'train'`` or ``'test'`` by hashing the seed and key columns.

    Unlike ``randomSplit``, the assignment is deterministic across runs, file layouts and task retries.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    bucket = pmod(xxhash64(lit(seed).cast("long"), *key_columns), lit(SPLIT_RESOLUTION))
    return when(bucket < train_share * SPLIT_RESOLUTION, "train").otherwise("test")
