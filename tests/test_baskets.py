import pytest
from pyspark.sql.functions import col

from basketloom.jobs import basket_features
from basketloom.operators import baskets
from basketloom.plans import baskets as basket_queries
from basketloom.plans import baskets_sql, purchases
from basketloom.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

A, B, C, D = 1, 2, 3, 4


@pytest.fixture(scope="module")
def one_user(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("one_user"),
        basket_orders=[
            (10, 5, "prior", 1, 0, 8, ""),
            (11, 5, "prior", 2, 0, 9, "15.9"),
            (9, 5, "prior", 10, 0, 10, "6.0"),
            (13, 5, "train", 11, 0, 11, None),
        ],
        priors=[
            (10, A, 1, 0),
            (10, B, 2, 0),
            (11, A, 1, 1),
            (9, C, 1, 0),
            (9, A, 2, 1),
        ],
        trains=[(13, A), (13, D)],
    )


def get_source_paths(data_dir):
    return table_path(data_dir, "basket_orders"), table_path(data_dir, "priors")


def test_build_features_returns_all_feature_tables(spark, one_user):
    tables = basket_features.build_features(spark, *get_source_paths(one_user))
    assert_same_rows(tables.users, [(5, 7.0, 4, [A, B, C], 3, 5, 5 / 3)])
    assert_same_rows(
        tables.products, [(A, 2, 3, 2 / 3), (B, 0, 1, 0.0), (C, 0, 1, 0.0)]
    )
    assert_same_rows(
        tables.user_products.select("product_id", "last_order_id", "user_prod_rate"),
        [(A, 9, "30.0%"), (B, 10, "100.0%"), (C, 9, "10.0%")],
    )


def test_new_product_is_labelled_but_excluded_from_training_set(spark, one_user):
    assert collect_sorted_rows(purchases.label_pairs(spark, one_user)) == [
        (5, A, 1),
        (5, B, 0),
        (5, C, 0),
        (5, D, 1),
    ]
    assert collect_sorted_rows(
        purchases.purchase_training_set(spark, one_user).select("product_id")
    ) == [(A,), (B,), (C,)]


def test_history_lookup_prefix_can_include_product_id(spark, one_user):
    history_df = basket_queries.purchase_history_lookup(spark, one_user, "5_1")
    assert_same_rows(
        history_df.select("order_id", "id_rank", "id_text_rank"),
        [(11, 1, 2), (10, 2, 3), (9, 3, 1)],
    )


@pytest.mark.parametrize("external", [False, True])
def test_rebuild_product_records_overwrites_existing_table(
    spark, one_user, odd_dir, tmp_path, external
):
    table_name = f"records_{external}"
    location = str(tmp_path) if external else None
    basket_features.rebuild_product_records(
        spark, *get_source_paths(odd_dir), table_name, location
    )
    basket_features.rebuild_product_records(
        spark, *get_source_paths(one_user), table_name, location
    )
    assert collect_sorted_rows(spark.table(table_name)) == [(5, 3, "1,2,3", 5)]


def test_approx_buyer_count_is_exact_at_low_cardinality(spark, odd_dir):
    assert_matches_sql(
        basket_queries.product_buyers_approx(spark, odd_dir),
        baskets_sql.EXACT_PRODUCT_BUYERS,
        odd_dir,
    )


def test_approx_buyer_count_is_invariant_to_partitioning_and_duplicates(spark):
    purchases_df = spark.range(300_000).select(
        col("id").alias("user_id"), (col("id") % 3).alias("product_id")
    )
    baseline = collect_sorted_rows(
        baskets.estimate_product_buyers(purchases_df.coalesce(1)).select(
            "product_id", "buyers"
        )
    )
    with_duplicates = collect_sorted_rows(
        baskets.estimate_product_buyers(
            purchases_df.union(purchases_df).repartition(5)
        ).select("product_id", "buyers")
    )
    assert baseline == with_duplicates
    assert [buyers for _, buyers in baseline] == pytest.approx([100_000] * 3, rel=0.05)


def test_product_features_prunes_columns_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(basket_queries.product_features(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint,reordered:int>" in plan
    assert plan.count("Exchange") == 1
