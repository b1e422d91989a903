"""Data quality checks for order header and line issues that would distort the basket features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from basketloom.operators.baskets import clean_order_gaps
from basketloom.operators.partitioning import repartition_for_aggregation
from basketloom.sources.scratch import materialize


def run_basket_quality_checks(
    orders: DataFrame, priors: DataFrame, trains: DataFrame
) -> DataFrame:
    """Return ``table_name, check_name, bad_rows, total_rows`` for every check, including those that pass.

    Lines are aggregated to one row per order before they are joined with the headers, in either direction.
    """
    is_invalid_flag = ~coalesce(col("reordered").isin(0, 1), lit(False))
    prior_violations = _count_violations_per_order(
        priors, bad_reordered=is_invalid_flag
    )
    train_violations = _count_violations_per_order(trains)
    reports = [
        _build_header_report(
            orders, {"prior": prior_violations, "train": train_violations}
        ),
        _build_duplicate_order_number_report(orders),
        _build_line_report("priors", prior_violations, orders),
        _build_line_report("trains", train_violations, orders),
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_violations_per_order(lines: DataFrame, **row_checks: Column) -> DataFrame:
    has_product = col("product_id").isNotNull()
    per_product = (
        repartition_for_aggregation(lines, ["order_id"])
        .groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("row_cnt"),
            *[count_if(failed).alias(name) for name, failed in row_checks.items()],
        )
    )
    per_order = per_product.groupBy("order_id").agg(
        F.sum(when(~has_product, col("row_cnt"))).alias("null_product"),
        F.sum(when(has_product, col("row_cnt") - 1)).alias("repeated_line"),
        *[F.sum(name).alias(name) for name in [*row_checks, "row_cnt"]],
    )
    return materialize(per_order, "order_faults")


def _build_line_report(
    table_name: str, per_order: DataFrame, orders: DataFrame
) -> DataFrame:
    headers = orders.select("order_id", lit(True).alias("has_header"))
    checks = {
        name: col(name)
        for name in per_order.columns
        if name not in ("order_id", "row_cnt")
    }
    checks["no_header"] = when(col("has_header").isNull(), col("row_cnt"))
    return _build_report(
        table_name, per_order.join(headers, "order_id", "left"), col("row_cnt"), checks
    )


def _build_header_report(
    orders: DataFrame, counts_by_eval_set: dict[str, DataFrame]
) -> DataFrame:
    headers = clean_order_gaps(orders)
    has_no_lines = lit(False)
    for eval_set, per_order in counts_by_eval_set.items():
        line_cnt_col = f"{eval_set}_lines"
        headers = headers.join(
            per_order.select("order_id", col("row_cnt").alias(line_cnt_col)),
            "order_id",
            "left",
        )
        has_no_lines |= (col("eval_set") == eval_set) & col(line_cnt_col).isNull()
    checks = {
        "null_user": col("user_id").isNull(),
        "null_gap": col("dspo").isNull(),
        "no_lines": has_no_lines,
    }
    return _build_report(
        "basket_orders",
        headers,
        lit(1),
        {name: failed.cast("int") for name, failed in checks.items()},
    )


def _build_duplicate_order_number_report(orders: DataFrame) -> DataFrame:
    order_number_counts = orders.groupBy("user_id", "order_number").agg(
        F.count("*").alias("row_cnt")
    )
    has_non_null_key = col("user_id").isNotNull() & col("order_number").isNotNull()
    checks = {"repeated_number": when(has_non_null_key, col("row_cnt") - 1)}
    return _build_report("basket_orders", order_number_counts, col("row_cnt"), checks)


def _build_report(
    table_name: str, df: DataFrame, row_cnt: Column, violation_counts: dict[str, Column]
) -> DataFrame:
    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    results = [
        struct(lit(name).alias("check_name"), sum_or_zero(count).alias("bad_rows"))
        for name, count in violation_counts.items()
    ]
    return df.agg(
        array(*results).alias("results"), sum_or_zero(row_cnt).alias("total_rows")
    ).select(lit(table_name).alias("table_name"), inline("results"), "total_rows")
