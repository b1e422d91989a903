"""Jobs that build the basket feature tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketloom import reporting
from basketloom.operators import baskets
from basketloom.sources import schemas
from basketloom.sources.tables import overwrite_table, read_table

HEADER_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_hour_of_day",
    "days_since_prior_order",
]


class FeatureTables(NamedTuple):
    """User, product and user-product feature tables, each evaluated lazily."""

    users: DataFrame
    products: DataFrame
    user_products: DataFrame


def build_features(spark: SparkSession, orders: str, priors: str) -> FeatureTables:
    """Build the user, product and user-product feature tables."""
    order_headers = read_table(
        spark, orders, schemas.BASKET_ORDERS, HEADER_COLUMNS, text_ids=True
    )
    order_lines = read_table(spark, priors, schemas.PRIORS, text_ids=True)
    return FeatureTables(
        users=baskets.compute_user_features(order_headers, order_lines),
        products=baskets.product_features(order_lines),
        user_products=baskets.compute_user_product_features(
            baskets.build_purchase_lines(order_headers, order_lines)
        ),
    )


def rebuild_product_records(
    spark: SparkSession, orders: str, priors: str, table: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the catalog table of products purchased by each user.

    If ``folder`` is set, the table's files are stored there instead of in the warehouse directory.
    """
    order_headers = read_table(
        spark, orders, schemas.BASKET_ORDERS, HEADER_COLUMNS, text_ids=True
    )
    order_lines = read_table(spark, priors, schemas.PRIORS, text_ids=True)
    purchase_counts = baskets.count_purchases_by_pair(
        baskets.order_lines(order_headers, order_lines)
    )
    records = overwrite_table(
        baskets.user_product_records(purchase_counts), table, folder
    )

    basket_sizes = baskets.build_user_order_profiles(order_headers, order_lines).select(
        "user_id", "u_avg_ord_prods"
    )
    reporting.show("Product reorders", baskets.product_features(order_lines))
    reporting.show("Mean basket sizes", basket_sizes)
    return records
