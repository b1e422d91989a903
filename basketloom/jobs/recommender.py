"""Jobs that keep ratings and neighbours up to date and recommend items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from basketloom import reporting
from basketloom.operators.neighbors import (
    NEIGHBORS,
    NeighborSearch,
    exact_neighbors,
    link_changes,
)
from basketloom.operators.ratings import (
    RATING_KEY,
    current_ratings,
    parse_export,
    rating_changes,
)
from basketloom.operators.recommendations import LIST_LENGTH, recommend
from basketloom.operators.similarity import USER_PAIR
from basketloom.sources import files, schemas
from basketloom.sources.merge_table import MergeTable
from basketloom.sources.scratch import materialize
from basketloom.sources.tables import read_table

NEIGHBOR_VERSIONS_SCHEMA = "user_id bigint, user_v bigint, version bigint, sim double, neighbor_rank int, removed boolean"


def recommend_items(
    spark: SparkSession,
    ratings: str,
    neighbors: int = NEIGHBORS,
    list_length: int = LIST_LENGTH,
    strategy: str = "sum",
) -> DataFrame:
    """Recommend the top unrated items for each user with user-based collaborative filtering.

    IDs may be numbers or strings. If ``rated_at`` is missing, the highest rating per user and item is used.
    """
    valid_ratings = current_ratings(
        read_table(spark, ratings, schemas.RATINGS, text_ids=True)
    ).drop("rated_at")
    ranked_items = recommend(
        materialize(valid_ratings, "ratings"), neighbors, list_length, [strategy]
    )
    recommendations = materialize(ranked_items.drop("strategy"), "recommendations")
    reporting.show("Recommendations", recommendations)
    return recommendations


def load_export(
    spark: SparkSession, export: str, output: str, quarantine: str
) -> DataFrame:
    """Write the valid lines of a ratings export to a typed table and quarantine the rest.

    Returns the validation result for every line.
    """
    parsed_lines = _read_and_validate_export(spark, export, quarantine)
    _filter_valid_ratings(parsed_lines).write.parquet(output)
    return parsed_lines.drop("line_text")


def rating_store(spark: SparkSession, folder: str) -> MergeTable:
    """Return the merge table holding the latest rating per user and item."""
    return MergeTable(spark, folder, schemas.RATINGS, current_ratings)


def store_ratings(spark: SparkSession, ratings: str, store: str) -> DataFrame:
    """Upsert raw ratings into a rating store, creating it if needed."""
    rating_table = rating_store(spark, store)
    rating_table.merge(current_ratings(read_table(spark, ratings, schemas.RATINGS)))
    return rating_table.read()


def merge_export(
    spark: SparkSession, export: str, store: str, quarantine: str
) -> DataFrame:
    """Upsert a ratings export into a rating store without overwriting newer ratings.

    Only changed rows are written, and the write is atomic. Returns all rows in the store with
    an ``outcome`` of ``inserted``, ``updated`` or ``kept``.
    """
    rating_table = rating_store(spark, store)
    incoming_ratings = _filter_valid_ratings(
        _read_and_validate_export(spark, export, quarantine)
    )
    existing_ratings = rating_table.read(keys=incoming_ratings.select(RATING_KEY))
    changes = materialize(
        rating_changes(existing_ratings, incoming_ratings), "rating_changes"
    )
    rating_table.merge(changes)
    outcomes = changes.select(*RATING_KEY, "outcome")
    return (
        rating_table.read()
        .join(outcomes, RATING_KEY, "left")
        .fillna("kept", ["outcome"])
    )


def read_current_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by :func:`refresh_neighbors`, excluding soft-deleted rows."""
    links = _get_neighbor_table(spark, folder).read()
    return links.filter(~col("removed")).select(*USER_PAIR, "sim", "neighbor_rank")


def refresh_neighbors(
    spark: SparkSession, store: str, links: str, neighbors: int = NEIGHBORS
) -> DataFrame:
    """Incrementally refresh the neighbour table at ``links`` from a rating store.

    The first run builds the full table. Later runs must use the same number of ``neighbors``. They
    limit the search to users affected by rating changes and write only the changed links. Each
    batch reuses the ID of the rating batch it reflects, so no merge can be missed.
    Returns every old and new link with its ``outcome``.
    """
    rating_table = rating_store(spark, store)
    neighbor_table = _get_neighbor_table(spark, links)
    old_links = read_current_neighbors(spark, links)
    latest_ratings = materialize(rating_table.read().drop("rated_at"), "ratings")
    if neighbor_table.last_batch < 0:
        new_links = exact_neighbors(latest_ratings, neighbors)
    else:
        changed_ratings = rating_table.written_after(neighbor_table.last_batch)
        changed_users = materialize(
            changed_ratings.select("user_id").distinct(), "changed_users"
        )
        new_links = NeighborSearch(latest_ratings, neighbors).refresh(
            old_links, changed_users
        )

    changes = materialize(link_changes(old_links, new_links), "link_changes")
    is_unchanged = col("old_sim").eqNullSafe(col("new_sim")) & col(
        "old_rank"
    ).eqNullSafe(col("new_rank"))
    neighbor_table.merge(
        changes.filter(~is_unchanged).select(
            *USER_PAIR,
            lit(rating_table.last_batch).alias("version"),
            col("new_sim").alias("sim"),
            col("new_rank").alias("neighbor_rank"),
            (col("outcome") == "removed").alias("removed"),
        ),
        rating_table.last_batch,
    )
    return changes.select(*USER_PAIR, "outcome", "old_sim", "new_sim")


def _get_neighbor_table(spark: SparkSession, folder: str) -> MergeTable:
    def get_latest_links(links: DataFrame) -> DataFrame:
        latest_link = F.max(struct("version", "sim", "neighbor_rank", "removed"))
        return (
            links.groupBy(USER_PAIR)
            .agg(latest_link.alias("link"))
            .select(*USER_PAIR, "link.*")
        )

    return MergeTable(spark, folder, NEIGHBOR_VERSIONS_SCHEMA, get_latest_links)


def _read_and_validate_export(
    spark: SparkSession, export: str, quarantine: str
) -> DataFrame:
    parsed_lines = materialize(
        parse_export(read_table(spark, export, schemas.RATING_FILE)), "export"
    )
    rejected = parsed_lines.filter(col("reject_reason").isNotNull()).select(
        "line_no", "line_text", "reject_reason"
    )
    if files.exists(spark, quarantine):
        # Skip lines that are already quarantined so reruns do not append duplicates.
        quarantined = (
            spark.read.schema(rejected.schema)
            .parquet(quarantine)
            .select(struct("*").alias("held"))
        )
        rejected = rejected.join(
            quarantined, struct(*rejected.columns) == col("held"), "left_anti"
        )
    rejected.write.mode("append").parquet(quarantine)
    return parsed_lines


def _filter_valid_ratings(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(col("reject_reason").isNull()).select(
        schemas.RATINGS.names
    )
