"""Tests for the data skew helpers that spread hot keys and large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from basketloom.operators.joins import join_lookup
from basketloom.operators.ranking import (
    running_totals,
    materialize_with_ids,
    top_per_group,
)
from tests.support import assert_same_rows, get_physical_plan

NUM_ROWS = 30_000


def make_skewed_dataframe(session):
    """Return a DataFrame in which half of the rows share one hot key and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 1001)
    return session.range(0, NUM_ROWS, 1, 6).select("id", key.alias("key"))


def count_by_key(df):
    return df.filter(col("key") != 5).groupBy("key").count()


def get_largest_task_fraction(df):
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts().max() / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_is_salted_without_changing_results(unbroadcast, how):
    df = make_skewed_dataframe(unbroadcast)
    unsalted_df = df.join(count_by_key(df), "key", how)
    salted_df = join_lookup(df, count_by_key(df), "key", how, "count")
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_largest_task_fraction(salted_df)
        < 0.45
        < get_largest_task_fraction(unsalted_df)
    )


def test_only_small_lookups_are_broadcast(spark, unbroadcast):
    for session, expect_broadcast in ((spark, True), (unbroadcast, False)):
        df = make_skewed_dataframe(session)
        assert (
            "Broadcast" in get_physical_plan(join_lookup(df, count_by_key(df), "key"))
        ) == expect_broadcast


def test_lookup_without_key_frequencies_falls_back_to_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined_df = join_lookup(
        make_skewed_dataframe(session),
        count_by_key(make_skewed_dataframe(session)),
        "key",
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_match_window_sum_when_groups_span_range_partitions(
    unbroadcast, group
):
    df = make_skewed_dataframe(unbroadcast)
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*group).orderBy(desc("id")))
    )
    totals_df = running_totals(df, [desc("id")], {"total": col("id")}, group)
    assert_same_rows(totals_df, expected_df)
    assert len(totals_df.inputFiles()) > 1


def test_running_totals_span_arrow_batches_without_second_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "777")
    totals_df = running_totals(
        make_skewed_dataframe(session), [col("id")], {"place": lit(1)}, ["key"]
    )
    assert (
        totals_df.filter("key = 0 AND id % 2 = 0").agg(F.max("place")).first()[0]
        == NUM_ROWS // 2
    )
    assert "Exchange" not in get_physical_plan(totals_df).split("BroadcastExchange")[0]


def test_materialized_ids_are_contiguous_with_empty_partitions(spark):
    indexed_df, count = materialize_with_ids(
        make_skewed_dataframe(spark).filter("id BETWEEN 7000 AND 7999 OR id >= 22000"),
        "number",
    )
    assert count == 9000 and sorted(row.number for row in indexed_df.collect()) == list(
        range(count)
    )
    assert (
        materialize_with_ids(make_skewed_dataframe(spark).filter("id < 0"), "number")[1]
        == 0
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_per_group(make_skewed_dataframe(spark), ["key"], [desc("id")], 3)
    )
    assert plan.index("Exchange") < plan.index("3, Partial")
