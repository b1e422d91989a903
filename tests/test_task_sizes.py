"""Order line aggregations scale their task count with input size without changing their results."""

import os

import pytest

from basketloom.operators import partitioning
from basketloom.plans import baskets, baskets_sql, purchases, purchases_sql
from basketloom.sources.tables import table_path
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture
def tasks(spark, small_dir, monkeypatch):
    """Lower the target bytes per task and return a task count that queries on the small tables should exceed."""
    default_parallelism = spark.sparkContext.defaultParallelism
    input_bytes = os.path.getsize(table_path(small_dir, "priors"))
    monkeypatch.setattr(
        partitioning,
        "GROUPED_BYTES_PER_TASK",
        input_bytes // (2 * default_parallelism + 6),
    )
    return max(default_parallelism, 3)


def count_input_files(df, path_substring):
    return sum(path_substring in path for path in df.inputFiles())


def test_joining_order_lines_to_headers_avoids_sort(unbroadcast, small_dir):
    assert "Sort" not in get_physical_plan(
        baskets.purchase_lines(unbroadcast, small_dir)
    )


def test_user_product_stats_partitions_scale_with_input_size(
    unbroadcast, small_dir, tasks
):
    stats = baskets.user_product_stats(unbroadcast, small_dir)
    assert count_input_files(stats, "pair_stats") > tasks
    assert_matches_sql(stats, baskets_sql.USER_PRODUCT_STATS, small_dir)


def test_label_partitions_scale_with_input_size(unbroadcast, small_dir, tasks):
    labels = purchases.label_pairs(unbroadcast, small_dir)
    assert labels.rdd.getNumPartitions() > tasks
    assert_matches_sql(labels, purchases_sql.LABEL_PAIRS, small_dir)


def test_split_assignment_is_independent_of_partition_count(
    unbroadcast, small_dir, tasks, monkeypatch
):
    splits = purchases.split_purchase_pairs(unbroadcast, small_dir)
    assert splits.rdd.getNumPartitions() > tasks
    monkeypatch.undo()
    assert_same_rows(splits, purchases.split_purchase_pairs(unbroadcast, small_dir))


def test_order_line_validation_partitions_scale_with_input_size(
    unbroadcast, small_dir, tasks
):
    violations = baskets.validate_basket_tables(unbroadcast, small_dir)
    assert count_input_files(violations, "order_faults") > 2 * tasks
    assert_matches_sql(violations, baskets_sql.VALIDATE_BASKET_TABLES, small_dir)


def test_training_set_partitions_scale_with_input_size(unbroadcast, small_dir, tasks):
    training_set = purchases.purchase_training_set(unbroadcast, small_dir)
    assert count_input_files(training_set, "pair_history") > tasks
    assert_matches_sql(training_set, purchases_sql.PURCHASE_TRAINING_SET, small_dir)
