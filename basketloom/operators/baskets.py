"""Product, user and user-product features from order headers and order lines.

A *purchase* is an order line with a non-null product whose header has a non-null user. Duplicate
lines are counted separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from basketloom.functions.numbers import parse_gap_days
from basketloom.operators.joins import join_lookup, can_broadcast
from basketloom.operators.partitioning import (
    repartition_for_aggregation,
    repartition_by_keys,
    join_task_count,
)
from basketloom.operators.ranking import number_rows, running_totals
from basketloom.sources.scratch import materialize

PAIR_KEY = ["user_id", "product_id"]
# A sketch of 2**12 hashes is exact up to 4,096 buyers and has a standard error of 1.6% above that.
BUYER_SKETCH_BITS = 12


def clean_order_gaps(orders: DataFrame) -> DataFrame:
    """Replace the string column ``days_since_prior_order`` with ``dspo``, the gap in whole days."""
    source_col = "days_since_prior_order"
    return orders.withColumn("dspo", parse_gap_days(col(source_col))).drop(source_col)


def order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join ``lines`` to their order headers, keeping only purchases.

    Headers are the build side of the hash join because there are far fewer of them; lines are
    streamed without sorting. The build side cannot spill to disk, so larger tables get more partitions.
    """
    headers = _drop_null_users(orders)
    lines = _drop_null_products(lines)
    keys = ["order_id"]
    if can_broadcast(headers):
        return lines.join(headers, keys)
    tasks = join_task_count(lines, headers)
    return repartition_by_keys(lines, tasks, keys).join(
        repartition_by_keys(headers, tasks, keys).hint("shuffle_hash"), keys
    )


def build_purchase_lines(orders: DataFrame, priors: DataFrame) -> DataFrame:
    """Build the purchase table used as input to the user-product features."""
    return order_lines(orders, priors).select(
        *PAIR_KEY, "order_number", "order_id", "order_hour_of_day", "add_to_cart_order"
    )


def count_purchases_by_pair(purchases: DataFrame) -> DataFrame:
    """Count ``purchases`` for each distinct user-product pair."""
    return (
        repartition_for_aggregation(purchases, PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(count("*").alias("purchases"))
    )


def compute_product_totals(priors: DataFrame) -> DataFrame:
    """Count lines, reorders and non-null reorder flags per product. The totals are additive."""
    return (
        _drop_null_products(priors)
        .groupBy("product_id")
        .agg(
            F.sum("reordered").alias("prod_sum_rod"),
            count("*").alias("prod_cnt"),
            count("reordered").alias("flagged_cnt"),
        )
    )


def with_reorder_rate(totals: DataFrame) -> DataFrame:
    """Add the reorder rate to the output of :func:`compute_product_totals`. The rate excludes null flags."""
    return totals.withColumn(
        "prod_rod_rate", try_divide("prod_sum_rod", "flagged_cnt")
    ).drop("flagged_cnt")


def product_features(priors: DataFrame) -> DataFrame:
    """Compute reorder count, line count and reorder rate per product, including lines without a header."""
    return with_reorder_rate(compute_product_totals(priors))


def rank_product_sales(priors: DataFrame) -> DataFrame:
    """Return each product's line count and ``sales_rank``; ties share a rank.

    Only the distinct counts are ranked, since there are far fewer of them than products.
    """
    sales = materialize(
        compute_product_totals(priors).select("product_id", "prod_cnt"), "sales"
    )
    histogram = sales.groupBy("prod_cnt").agg(count("*").alias("products"))
    histogram = running_totals(
        histogram, [desc("prod_cnt")], {"at_least": col("products")}
    )
    return join_lookup(sales, histogram, "prod_cnt", frequency="products").select(
        "product_id",
        "prod_cnt",
        (col("at_least") - col("products") + 1).alias("sales_rank"),
    )


def estimate_product_buyers(purchases: DataFrame) -> DataFrame:
    """Compute the exact purchase count and approximate distinct ``buyers`` per product.

    A theta sketch has a bounded size, is merged before the shuffle, and gives the same estimate
    regardless of input order or duplicates.
    """
    sketch = theta_sketch_agg("user_id", BUYER_SKETCH_BITS)
    return purchases.groupBy("product_id").agg(
        count("*").alias("purchase_cnt"), theta_sketch_estimate(sketch).alias("buyers")
    )


def user_order_gaps(orders: DataFrame) -> DataFrame:
    """Compute order count and mean gap per user, over all orders and over prior orders only.

    Only the prior-order metrics avoid data leakage from the order being predicted.
    """
    is_prior = col("eval_set") == "prior"
    return (
        clean_order_gaps(_drop_null_users(orders))
        .groupBy("user_id")
        .agg(
            *_order_frequency_aggs(),
            count_if(is_prior).alias("prior_ord_cnt"),
            avg(when(is_prior, col("dspo"))).alias("prior_avg_day_gap"),
        )
    )


def build_user_order_profiles(orders: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute order count, mean gap and mean basket size for each user with at least one purchase.

    Order count and mean gap cover all of the user's orders; basket size covers only orders with a purchase.
    """
    lines = repartition_for_aggregation(_drop_null_products(priors), ["order_id"])
    basket_sizes = lines.groupBy("order_id").agg(count("*").alias("basket_size"))
    return (
        clean_order_gaps(_drop_null_users(orders))
        .join(basket_sizes, "order_id", "left")
        .groupBy("user_id")
        .agg(*_order_frequency_aggs(), avg("basket_size").alias("u_avg_ord_prods"))
        .filter(col("u_avg_ord_prods").isNotNull())
    )


def collect_user_product_sets(pair_counts: DataFrame) -> DataFrame:
    """Collect each user's distinct products in ascending order, with product and purchase counts.

    The input comes from :func:`count_purchases_by_pair`, so even the most active user collects
    only one id per product.
    """
    return pair_counts.groupBy("user_id").agg(
        sort_array(collect_list("product_id")).alias("u_prod_records"),
        count("*").cast("int").alias("u_prod_uni_size"),
        F.sum("purchases").alias("u_prod_size"),
    )


def user_product_records(pair_counts: DataFrame) -> DataFrame:
    """Return :func:`collect_user_product_sets` with products as a comma-separated string, for flat schemas."""
    return collect_user_product_sets(pair_counts).select(
        "user_id",
        col("u_prod_uni_size").alias("prod_uni_size"),
        array_join(col("u_prod_records").cast("array<string>"), ",").alias(
            "prod_records"
        ),
        col("u_prod_size").alias("prod_size"),
    )


def compute_user_features(orders: DataFrame, priors: DataFrame) -> DataFrame:
    """Build the user feature table with a single scan and join of the order lines.

    Products are deduplicated before the shuffle, so even the most active user holds only one id per product.
    """
    purchase_stats = (
        order_lines(orders, priors)
        .groupBy("user_id")
        .agg(
            sort_array(collect_set("product_id")).alias("u_prod_records"),
            size(collect_set("product_id")).alias("u_prod_uni_size"),
            count("*").alias("u_prod_size"),
            (count("*") / count_distinct("order_id")).alias("u_avg_ord_prods"),
        )
    )
    order_frequency = (
        clean_order_gaps(_drop_null_users(orders))
        .groupBy("user_id")
        .agg(*_order_frequency_aggs())
    )
    return order_frequency.select("user_id", "u_avg_day_gap", "u_ord_cnt").join(
        purchase_stats, "user_id"
    )


def compute_user_product_stats(purchases: DataFrame) -> DataFrame:
    """Compute purchase count, distinct orders, mean cart position and share of the user's purchases per pair."""
    stats = (
        repartition_for_aggregation(purchases, PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("orders_cnt"),
            count_distinct("order_id").alias("distinct_orders"),
            avg("add_to_cart_order").alias("avg_pos_in_cart"),
        )
    )
    stats = materialize(stats, "pair_stats")
    user_totals = stats.groupBy("user_id").agg(
        F.sum("orders_cnt").alias("total"), count("*").alias("pairs")
    )
    return join_lookup(stats, user_totals, "user_id", frequency="pairs").select(
        *stats.columns, (col("orders_cnt") / col("total")).alias("purchase_share")
    )


def compute_user_product_features(purchases: DataFrame) -> DataFrame:
    """Compute purchase count, mean cart position, last order and purchases per 100 orders for each pair.

    The last order has the highest order number, with ties broken by highest id. The rate is returned as
    a number and as a string such as ``13.0%``; both are null unless that order number is positive.
    """
    last_order = struct(
        col("order_number").alias("max_ord_num"),
        col("order_id").alias("last_order_id"),
        col("order_hour_of_day").alias("last_order_hour"),
    )
    percent = when(col("max_ord_num") > 0, 100 * col("orders_cnt") / col("max_ord_num"))
    percent_text = concat(
        F.round("user_prod_pct").cast("long").cast("string"), lit(".0%")
    )
    return (
        repartition_for_aggregation(purchases, PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("orders_cnt"),
            avg("add_to_cart_order").alias("avg_pos_in_cart"),
            F.max(last_order).alias("last_order"),
        )
        .select(*PAIR_KEY, "orders_cnt", "avg_pos_in_cart", "last_order.*")
        .withColumn("user_prod_pct", percent)
        .withColumn("user_prod_rate", percent_text)
    )


def get_user_product_last_order(purchases: DataFrame) -> DataFrame:
    """Return the number, id and hour of the latest order for each user-product pair."""
    return compute_user_product_features(purchases).select(
        *PAIR_KEY, "max_ord_num", "last_order_id", "last_order_hour"
    )


def get_purchase_history(purchases: DataFrame, key_prefix: str) -> DataFrame:
    """Return the purchases whose ``<user>_<product>`` key starts with ``key_prefix``.

    ``id_rank`` and ``id_text_rank`` rank the matching orders by descending id, numerically and
    lexicographically. The user part of the prefix is also applied as a separate predicate, so
    Spark can push it down to the headers before the join.
    """
    user = col("user_id").cast("string")
    product = col("product_id").cast("string")
    matches = (
        purchases.filter(user.startswith(key_prefix.partition("_")[0]))
        .withColumn("user_prod", concat_ws("_", user, product))
        .filter(col("user_prod").startswith(key_prefix))
        .select(
            "user_prod",
            "order_id",
            "order_number",
            "order_hour_of_day",
            "add_to_cart_order",
        )
    )
    matches = materialize(matches, "history")
    ranks = number_rows(
        matches.select("order_id").distinct(), [desc("order_id")], "id_rank"
    )
    ranks = number_rows(ranks, [col("order_id").cast("string").desc()], "id_text_rank")
    return join_lookup(matches, ranks, "order_id").select(
        *matches.columns, "id_rank", "id_text_rank"
    )


def _drop_null_products(lines: DataFrame) -> DataFrame:
    return lines.filter(col("product_id").isNotNull())


def _drop_null_users(orders: DataFrame) -> DataFrame:
    return orders.filter(col("user_id").isNotNull())


def _order_frequency_aggs() -> list[Column]:
    return [count("*").alias("u_ord_cnt"), avg("dspo").alias("u_avg_day_gap")]
