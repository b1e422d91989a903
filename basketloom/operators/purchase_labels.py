"""Labels and features of user-product pairs for training the purchase model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from basketloom.operators.baskets import (
    PAIR_KEY,
    order_lines,
    product_features,
    build_user_order_profiles,
    collect_user_product_sets,
)
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import (
    repartition_for_aggregation,
    small_task_count,
)
from basketloom.sources.scratch import materialize

# Model features, in feature vector order.
USER_FEATURES = [
    "u_avg_day_gap",
    "u_ord_cnt",
    "u_prod_size",
    "u_prod_uni_size",
    "u_avg_ord_prods",
]
PRODUCT_FEATURES = ["prod_sum_rod", "prod_rod_rate", "prod_cnt"]
FEATURES = USER_FEATURES + PRODUCT_FEATURES
# User-product interaction features, available only for products the user has bought before.
PAIR_FEATURES = ["orders_cnt", "avg_pos_in_cart", "max_ord_num", "user_prod_pct"]


def label_pairs(orders: DataFrame, priors: DataFrame, trains: DataFrame) -> DataFrame:
    """Return every user-product pair in ``priors`` or ``trains``, with ``label`` 1 if it is in the target order."""
    return _pair_history(orders, priors, trains).drop("purchases")


def training_set(orders: DataFrame, priors: DataFrame, trains: DataFrame) -> DataFrame:
    """Return the labelled pairs with all eight ``FEATURES`` non-null. No feature is derived from ``trains``."""
    history = materialize(_pair_history(orders, priors, trains), "pair_history")
    product_sets = collect_user_product_sets(history.filter(col("purchases") > 0))
    user_features = (
        build_user_order_profiles(orders, priors)
        .join(product_sets, "user_id")
        .select("user_id", *USER_FEATURES)
        .dropna()
    )
    tasks = small_task_count(history)
    pairs = join_lookup(
        history, user_features, "user_id", frequency="u_prod_uni_size", tasks=tasks
    )
    pairs = join_lookup(
        pairs,
        product_features(priors).dropna(),
        "product_id",
        frequency="prod_cnt",
        tasks=tasks,
    )
    return pairs.select(*PAIR_KEY, "label", *FEATURES)


def _pair_history(orders: DataFrame, priors: DataFrame, trains: DataFrame) -> DataFrame:
    """Compute labels and prior purchase counts in one join and one aggregation over prior and train lines."""
    lines = priors.select("order_id", "product_id", lit(0).alias("in_train")).union(
        trains.select("order_id", "product_id", lit(1))
    )
    return (
        repartition_for_aggregation(order_lines(orders, lines), PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            F.max("in_train").alias("label"),
            count_if(col("in_train") == 0).alias("purchases"),
        )
    )
