"""Deterministic fold assignment and sampling of documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

HASH_RANGE = 1 << 52


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def clean_binary_labels(labels: DataFrame, column: str, on_conflict: int) -> DataFrame:
    """Return one ``doc_id, label`` row per id, dropping null ids and labels other than 0 and 1."""
    label = col(column).try_cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        (F.max if on_conflict else F.min)(label).alias("label")
    )


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``doc_id`` hashes, ordered by hash.

    The input is scanned twice, so it should be materialized. Its row count determines a pre-filter
    that leaves only slightly more than ``limit`` rows to sort.
    """
    id_hash = pmod(xxhash64("doc_id"), lit(HASH_RANGE))
    fraction = (limit + 6 * math.sqrt(limit) + 20) / max(1, df.count())
    return (
        df.filter(id_hash < fraction * HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )
