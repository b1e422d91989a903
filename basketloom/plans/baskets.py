"""Feature engineering queries over order headers and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs import basket_features
from basketloom.operators import baskets
from basketloom.operators.basket_faults import run_basket_quality_checks
from basketloom.sources.scratch import scratch_path, unique_name
from basketloom.sources.tables import load, table_path


def clean_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with the days since the prior order parsed as an integer."""
    return baskets.clean_order_gaps(load(spark, data_dir, "basket_orders"))


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior order lines enriched with the user, order number and order hour."""
    return baskets.build_purchase_lines(
        load(spark, data_dir, "basket_orders"), load(spark, data_dir, "priors")
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by their number of prior order lines."""
    return baskets.rank_product_sales(load(spark, data_dir, "priors"))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order line count, reorder count and reorder rate per product."""
    return baskets.product_features(load(spark, data_dir, "priors"))


def product_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per product."""
    return baskets.estimate_product_buyers(purchase_lines(spark, data_dir))


def user_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order count and mean days between orders, with and without the order to predict."""
    return baskets.user_order_gaps(load(spark, data_dir, "basket_orders"))


def user_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean number of products per prior order."""
    profiles = baskets.build_user_order_profiles(
        load(spark, data_dir, "basket_orders"), load(spark, data_dir, "priors")
    )
    return profiles.select("user_id", "u_avg_ord_prods")


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order frequency, purchased products and basket size."""
    return basket_features.build_features(spark, *_source_paths(data_dir)).users


def user_product_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the catalog table of each user's purchased products."""
    table_name = unique_name("user_product_records")
    output_path = scratch_path(spark, "user_product_records")
    return basket_features.rebuild_product_records(
        spark, *_source_paths(data_dir), table_name, output_path
    )


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase frequency and mean cart position per user and product."""
    return baskets.compute_user_product_stats(purchase_lines(spark, data_dir))


def user_product_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order per user and product."""
    return baskets.get_user_product_last_order(purchase_lines(spark, data_dir))


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count, cart position, last order and purchase rate per user and product."""
    return baskets.compute_user_product_features(purchase_lines(spark, data_dir))


def purchase_history_lookup(
    spark: SparkSession, data_dir: str, key_prefix: str = "163668"
) -> DataFrame:
    """Look up purchases by user-product key prefix and rank them by order ID."""
    return baskets.get_purchase_history(purchase_lines(spark, data_dir), key_prefix)


def validate_basket_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, orphaned rows and duplicates in order headers and order lines."""
    return run_basket_quality_checks(
        *[load(spark, data_dir, name) for name in ("basket_orders", "priors", "trains")]
    )


def _source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "basket_orders"), table_path(data_dir, "priors")
