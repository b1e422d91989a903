"""Cleaning, loading and summarising ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    timestamp_seconds,
    when,
)

from basketloom.functions.numbers import is_finite
from basketloom.operators.joins import join_lookup

RATING_KEY = ["user_id", "item_id"]

# The tab-separated fields of an export line, in order, and the regex each must match.
EXPORT_FIELDS = {
    "user_id": "[0-9]{1,18}",
    "item_id": "[0-9]{1,18}",
    "rating": "[0-9]{1,9}([.][0-9]+)?",
    "rated_at": "[0-9]{1,10}",
}


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid rating per user and item, breaking ties by highest rating.

    Rows with a null id or a null or non-finite rating are dropped. Null timestamps sort as oldest.
    """
    valid_ratings = ratings.dropna(subset=RATING_KEY).filter(is_finite(col("rating")))
    return (
        valid_ratings.groupBy(RATING_KEY)
        .agg(F.max(struct("rated_at", "rating")).alias("latest"))
        .select(*RATING_KEY, "latest.rating", "latest.rated_at")
    )


def user_ratings(ratings: DataFrame, user_id: int | str) -> DataFrame:
    """Return all rows for one user, without validation or deduplication."""
    return ratings.filter(col("user_id") == user_id)


def shared_ratings(
    ratings: DataFrame, user_id: int | str, other_user_id: int | str
) -> DataFrame:
    """Return the items both users rated, with the rating products that contribute to their similarity."""
    other_ratings = user_ratings(ratings, other_user_id).select(
        col("user_id").alias("user_v"), "item_id", col("rating").alias("rating_v")
    )
    return (
        user_ratings(ratings, user_id)
        .join(other_ratings, "item_id")
        .select("user_id", "user_v", "item_id", "rating", "rating_v")
        .withColumn("prod", col("rating") * col("rating_v"))
    )


def user_norms(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, sum of squared ratings and L2 norm."""
    return (
        ratings.groupBy("user_id")
        .agg(
            count("*").alias("rating_cnt"),
            F.sum(col("rating") * col("rating")).alias("sum_pow_rating"),
        )
        .withColumn("sqrt_rating", sqrt("sum_pow_rating"))
    )


def with_user_norms(ratings: DataFrame) -> DataFrame:
    """Add the user's ``rating_cnt`` and ``norm`` to each rating."""
    norms = user_norms(ratings).select(
        "user_id", "rating_cnt", col("sqrt_rating").alias("norm")
    )
    return join_lookup(ratings, norms, "user_id", frequency="rating_cnt")


def rater_counts(ratings: DataFrame) -> DataFrame:
    """Count the ``raters`` of each item."""
    return ratings.groupBy("item_id").agg(count("*").alias("raters"))


def with_rater_counts(ratings: DataFrame, reference_ratings: DataFrame) -> DataFrame:
    """Add the item's ``raters`` count, computed from ``reference_ratings``, to each rating."""
    return join_lookup(
        ratings, rater_counts(reference_ratings), "item_id", frequency="raters"
    )


def user_item_lists(ratings: DataFrame) -> DataFrame:
    """Collect each user's ``(item_id, rating)`` entries into an array sorted by item and bounded by catalog size."""
    entries = sort_array(collect_list(struct("item_id", "rating")))
    return ratings.groupBy("user_id").agg(entries.alias("item_rating_arr"))


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse an export's ``line_text``, adding four typed columns and a ``reject_reason``.

    Rejected lines have nulls in all four columns. The reason is ``field_count`` or the name of the
    first invalid field.
    """
    fields = col("fields")
    reject_reason = when(size(fields) != len(EXPORT_FIELDS), "field_count")
    for position, (name, pattern) in enumerate(EXPORT_FIELDS.items()):
        reject_reason = reject_reason.when(
            ~get(fields, position).rlike(rf"\A{pattern}\z"), name
        )
    valid_fields = when(col("reject_reason").isNull(), fields)
    return (
        lines.withColumn("fields", split(coalesce("line_text", lit("")), "\t"))
        .withColumn("reject_reason", reject_reason)
        .select(
            *lines.columns,
            get(valid_fields, 0).cast("long").alias("user_id"),
            get(valid_fields, 1).cast("long").alias("item_id"),
            get(valid_fields, 2).cast("double").alias("rating"),
            timestamp_seconds(get(valid_fields, 3).cast("long")).alias("rated_at"),
            "reject_reason",
        )
    )


def rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming ratings to upsert, with ``outcome`` set to inserted or updated."""
    version = struct("rated_at", "rating")
    existing_versions = existing.select(*RATING_KEY, version.alias("before"))
    return (
        current_ratings(incoming)
        .join(existing_versions, RATING_KEY, "left")
        .filter(col("before").isNull() | (version > col("before")))
        .withColumn(
            "outcome", when(col("before").isNull(), "inserted").otherwise("updated")
        )
        .drop("before")
    )
