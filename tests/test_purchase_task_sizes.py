"""Purchase model stages scale their task count with the input size without changing their results."""

import random

import pytest
from pyspark.sql.functions import col, expr, when

from basketloom.operators import baskets, partitioning, purchase_labels, roc
from basketloom.plans import baskets as basket_queries
from basketloom.plans import baskets_sql, purchases, purchases_sql
from basketloom.sources.tables import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write synthetic order tables in which each user has several prior orders and one order to predict."""
    rng = random.Random(1)
    orders = []
    lines = {"prior": [], "train": [], "test": []}
    for user_id in range(120):
        for order_number, eval_set in enumerate(
            ["prior"] * rng.randint(2, 6) + ["train" if user_id % 3 else "test"], 1
        ):
            orders.append(
                (
                    order_id := len(orders),
                    user_id,
                    eval_set,
                    order_number,
                    1,
                    9,
                    str(rng.randint(1, 30)),
                )
            )
            products = rng.sample(range(30), rng.randint(1, 8))
            lines[eval_set] += [
                (order_id, product, position, rng.randint(0, 1))
                for position, product in enumerate(products, 1)
            ]
    input_dir = tmp_path_factory.mktemp("shop")
    return write_tables(
        input_dir, basket_orders=orders, priors=lines["prior"], trains=lines["train"]
    )


def mock_large_table_sizes(session, monkeypatch):
    """Mock every table's size to require more tasks than there are shuffle partitions, and return the task count."""
    num_tasks = partitioning.adjust_task_count(
        session, 2 * int(session.conf.get("spark.sql.shuffle.partitions"))
    )
    monkeypatch.setattr(
        partitioning,
        "input_bytes",
        lambda _: num_tasks * partitioning.GROUPED_BYTES_PER_TASK,
    )
    return num_tasks


def test_basket_size_aggregation_parallelism_scales_with_order_lines(
    unbroadcast, shop_dir, monkeypatch
):
    tables = [load(unbroadcast, shop_dir, name) for name in ("basket_orders", "priors")]
    expected = collect_sorted_rows(baskets.build_user_order_profiles(*tables))
    num_tasks = mock_large_table_sizes(unbroadcast, monkeypatch)
    profiles_df = baskets.build_user_order_profiles(*tables)
    assert f", {num_tasks}), REPARTITION_BY_NUM" in get_physical_plan(profiles_df)
    assert_same_rows(profiles_df, expected)


def test_feature_join_parallelism_scales_with_pairs(unbroadcast, shop_dir, monkeypatch):
    num_tasks = mock_large_table_sizes(unbroadcast, monkeypatch)
    pairs_df = purchases.purchase_training_set(unbroadcast, shop_dir)
    assert pairs_df.rdd.getNumPartitions() == num_tasks
    assert_matches_sql(pairs_df, purchases_sql.PURCHASE_TRAINING_SET, shop_dir)


def test_next_basket_ranking_parallelism_scales_with_pairs(
    unbroadcast, shop_dir, monkeypatch
):
    expected = collect_sorted_rows(purchases.predict_next_basket(unbroadcast, shop_dir))
    num_tasks = mock_large_table_sizes(unbroadcast, monkeypatch)
    ranked_df = purchases.predict_next_basket(unbroadcast, shop_dir)
    assert len(ranked_df.inputFiles()) == num_tasks
    assert_same_rows(ranked_df, expected)


def test_feature_auc_is_independent_of_task_count(unbroadcast, shop_dir, monkeypatch):
    num_tasks = mock_large_table_sizes(unbroadcast, monkeypatch)
    score_steps = roc.score_steps
    partition_counts = []

    def score_steps_spy(scored_df, *args):
        partition_counts.append(scored_df.rdd.getNumPartitions())
        return score_steps(scored_df, *args)

    monkeypatch.setattr(roc, "score_steps", score_steps_spy)
    auc_df = purchases.purchase_feature_auc(unbroadcast, shop_dir)
    assert partition_counts == [num_tasks]
    assert_matches_sql(auc_df, purchases_sql.PURCHASE_FEATURE_AUC, shop_dir)


def test_frequent_rare_and_missing_scores_are_each_counted_once(unbroadcast):
    score = expr(
        "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN -0.0D WHEN 3 THEN 0.0D END"
    )
    score = (
        when(col("id") % 10 < 4, score)
        .when(col("id") % 2 == 0, 0.5)
        .otherwise(col("id") % 3001 / 3001)
    )
    scored_df = unbroadcast.range(20_000).select(
        score.alias("score"), (col("id") % 3 == 0).cast("int").alias("label")
    )
    for df in (scored_df, scored_df.limit(9), scored_df.limit(0)):
        assert_same_rows(roc.score_steps(df, tasks=16), roc.score_steps(df))


def assert_score_aggregation_parallelism(query, session, shop_dir, monkeypatch):
    expected = collect_sorted_rows(query(session, shop_dir))
    num_tasks = mock_large_table_sizes(session, monkeypatch)
    running_totals = roc.running_totals
    partition_counts = []

    def running_totals_spy(counts_df, *args):
        partition_counts.append(counts_df.rdd.getNumPartitions())
        return running_totals(counts_df, *args)

    monkeypatch.setattr(roc, "running_totals", running_totals_spy)
    assert_same_rows(query(session, shop_dir), expected)
    assert expected and min(partition_counts) >= num_tasks


def test_model_score_aggregation_parallelism_scales_with_pairs(
    unbroadcast, shop_dir, monkeypatch
):
    assert_score_aggregation_parallelism(
        purchases.purchase_model_auc, unbroadcast, shop_dir, monkeypatch
    )


def test_score_aggregation_parallelism_scales_with_pairs_for_both_feature_sets(
    unbroadcast, shop_dir, monkeypatch
):
    query = purchases.purchase_model_cross_features
    assert_score_aggregation_parallelism(query, unbroadcast, shop_dir, monkeypatch)


def mock_input_bytes(monkeypatch, size_bytes):
    monkeypatch.setattr(partitioning, "input_bytes", lambda _: size_bytes)


def test_order_header_join_parallelism_scales_with_both_inputs(
    unbroadcast, shop_dir, odd_dir, monkeypatch
):
    assert "REPARTITION_BY_NUM" not in get_physical_plan(
        basket_queries.purchase_lines(unbroadcast, odd_dir)
    )
    num_tasks = 4 * unbroadcast.sparkContext.defaultParallelism
    mock_input_bytes(monkeypatch, num_tasks * 8 * partitioning.MEGABYTE)
    lines_df = basket_queries.purchase_lines(unbroadcast, odd_dir)
    assert lines_df.rdd.getNumPartitions() == num_tasks
    assert "Sort" not in get_physical_plan(lines_df)
    assert_matches_sql(lines_df, baskets_sql.PURCHASE_LINES, odd_dir)
    auc_df = purchases.purchase_feature_auc(unbroadcast, shop_dir)
    assert_matches_sql(auc_df, purchases_sql.PURCHASE_FEATURE_AUC, shop_dir)


@pytest.mark.parametrize(
    "megabytes, tasks", [(20, None), (48, 24), (500, 192), (3_000, 192), (4_000, 384)]
)
def test_small_task_count_is_capped_until_tasks_grow_too_large(
    spark, monkeypatch, megabytes, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    mock_input_bytes(monkeypatch, megabytes * partitioning.MEGABYTE)
    assert partitioning.small_task_count(spark.range(1)) == tasks


def test_elastic_net_weights_are_independent_of_header_join_parallelism(
    unbroadcast, shop_dir, monkeypatch
):
    expected = collect_sorted_rows(
        purchases.purchase_model_elastic_net(unbroadcast, shop_dir)
    )
    num_tasks = 4 * unbroadcast.sparkContext.defaultParallelism
    partition_counts = []

    def order_lines_spy(orders_df, lines_df):
        joined_df = baskets.order_lines(orders_df, lines_df)
        partition_counts.append(joined_df.rdd.getNumPartitions())
        return joined_df

    mock_input_bytes(monkeypatch, num_tasks * 8 * partitioning.MEGABYTE)
    monkeypatch.setattr(purchase_labels, "order_lines", order_lines_spy)
    assert_same_rows(
        purchases.purchase_model_elastic_net(unbroadcast, shop_dir), expected
    )
    assert len(expected) == 27 and partition_counts == [num_tasks]
