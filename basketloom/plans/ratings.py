"""Queries for ratings, user similarity and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketloom.jobs import recommender
from basketloom.operators import (
    baskets,
    neighbors,
    ratings,
    recommendations,
    similarity,
)
from basketloom.operators.candidates import CandidateGenerator
from basketloom.sources.scratch import materialize, scratch_path
from basketloom.sources.tables import load, table_path


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 50 unrated items per user, scored by the ratings of their five nearest neighbours."""
    return recommender.recommend_items(spark, table_path(data_dir, "ratings"))


def user_ratings_lookup(
    spark: SparkSession, data_dir: str, user_id: int = 196
) -> DataFrame:
    """Return all raw rating records for one user."""
    return ratings.user_ratings(load(spark, data_dir, "ratings"), user_id)


def user_pair_shared_ratings(
    spark: SparkSession, data_dir: str, user_id: int = 196, user_v: int = 721
) -> DataFrame:
    """Return the co-rated items that contribute to two users' similarity."""
    return ratings.shared_ratings(
        _load_current_ratings(spark, data_dir), user_id, user_v
    )


def user_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each user's rating vector, used in the cosine similarity denominator."""
    return ratings.user_norms(_load_current_ratings(spark, data_dir)).drop("rating_cnt")


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's items and ratings into a single profile row."""
    return ratings.user_item_lists(_load_current_ratings(spark, data_dir))


def user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each pair of users with at least one co-rated item."""
    return similarity.user_cosine(_materialize_ratings(spark, data_dir))


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each user."""
    return neighbors.exact_neighbors(_materialize_ratings(spark, data_dir))


def top_neighbors_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbours per user, pairing only the 50 most recent raters of each item."""
    return neighbors.capped_neighbors(
        materialize(_load_current_ratings(spark, data_dir), "ratings")
    )


def top_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per user, at a cost linear in the number of ratings."""
    return neighbors.approximate_neighbors(_materialize_ratings(spark, data_dir))


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbour's score contribution to each candidate item."""
    materialized_ratings = _materialize_ratings(spark, data_dir)
    return CandidateGenerator(materialized_ratings).all(
        neighbors.exact_neighbors(materialized_ratings)
    )


def recommend_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-50 recommendations, aggregating neighbour scores by mean, maximum and minimum."""
    return recommendations.recommend(
        _materialize_ratings(spark, data_dir), strategies=["avg", "max", "min"]
    )


def recommend_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and MRR for each scoring strategy, holding out each user's latest rating."""
    return recommendations.holdout_quality(
        materialize(_load_current_ratings(spark, data_dir), "ratings")
    )


def recommend_from_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unpurchased products to each user, based on users who buy the same long-tail products."""
    order_lines = baskets.order_lines(
        load(spark, data_dir, "basket_orders"), load(spark, data_dir, "priors")
    )
    implicit_ratings = baskets.count_purchases_by_pair(order_lines).select(
        "user_id",
        col("product_id").alias("item_id"),
        col("purchases").cast("double").alias("rating"),
    )
    recommended_items = recommendations.recommend_by_niche_taste(
        materialize(implicit_ratings, "ratings")
    )
    return recommended_items.drop("strategy").withColumnsRenamed(
        {"item_id": "product_id", "item_rank": "product_rank"}
    )


def load_rating_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of a ratings export into typed columns or a rejection reason."""
    return recommender.load_export(
        spark,
        table_path(data_dir, "rating_file"),
        scratch_path(spark, "loaded_ratings"),
        scratch_path(spark, "quarantine"),
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the rating store and return each rating with its merge outcome."""
    store = scratch_path(spark, "rating_store")
    recommender.store_ratings(spark, table_path(data_dir, "ratings"), store)
    return _merge_export(spark, data_dir, store)


def refresh_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour pairs added, removed and kept after upserting the export."""
    rating_store = scratch_path(spark, "rating_store")
    neighbor_store = scratch_path(spark, "neighbor_store")
    recommender.store_ratings(spark, table_path(data_dir, "ratings"), rating_store)
    recommender.refresh_neighbors(spark, rating_store, neighbor_store)
    _merge_export(spark, data_dir, rating_store)
    return recommender.refresh_neighbors(spark, rating_store, neighbor_store)


def _load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.current_ratings(load(spark, data_dir, "ratings"))


def _materialize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_current_ratings(spark, data_dir).drop("rated_at"), "ratings"
    )


def _merge_export(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    export_path = table_path(data_dir, "rating_file")
    return recommender.merge_export(
        spark, export_path, store, scratch_path(spark, "quarantine")
    )
