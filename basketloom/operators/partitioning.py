"""Partition sizing for stages that do far more work than their input size suggests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20
SPLIT_BYTES = 64 * MEGABYTE
MAX_TASKS_PER_CORE = 32
BYTES_PER_TASK = 16 * MEGABYTE
# Narrow rows take dozens of times more space in an aggregation hash table than on disk.
GROUPED_BYTES_PER_TASK = 2 * MEGABYTE


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(table: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, since the optimizer estimates a join as the product of its sides."""
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_file_scan(table: DataFrame) -> bool:
    """Return whether the plan is a file scan with only projections and filters on top."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def adjust_task_count(spark: SparkSession, wanted: int) -> int:
    """Cap ``wanted`` to limit scheduling overhead, then round it up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(
        cores * MAX_TASKS_PER_CORE, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return cores * max(1, math.ceil(min(max_tasks, wanted) / cores))


def task_count(table: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Return a task count that uses every core and targets about ``bytes_per_task`` per task."""
    return adjust_task_count(
        table.sparkSession, estimated_bytes(table) // bytes_per_task
    )


def join_task_count(left: DataFrame, right: DataFrame) -> int | None:
    """Return a task count based on the combined input size of a join.

    Returns ``None`` if the session's shuffle partitions suffice, since Spark can coalesce and split those.
    """
    spark = left.sparkSession
    target_tasks = (input_bytes(left) + input_bytes(right)) // BYTES_PER_TASK
    return (
        None
        if target_tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        else adjust_task_count(spark, target_tasks)
    )


def small_task_count(rows: DataFrame) -> int | None:
    """Return a task count based on input size, for stages that hold an entire partition in memory.

    Returns ``None`` if the input is too small to fill one task per core. Above
    ``spark.shuffle.sort.bypassMergeThreshold`` partitions, Spark buffers all rows of a file split, so
    the count is capped at that threshold as long as no task exceeds ``BYTES_PER_TASK``.
    """
    spark, size = rows.sparkSession, input_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    target_tasks = size // GROUPED_BYTES_PER_TASK
    if target_tasks < cores:
        return None
    max_bypass_tasks = (
        int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        // cores
        * cores
    )
    return adjust_task_count(
        spark,
        (
            min(target_tasks, max_bypass_tasks)
            if size <= max_bypass_tasks * BYTES_PER_TASK
            else target_tasks
        ),
    )


def repartition_for_aggregation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a high-cardinality aggregation with nearly as many groups as rows.

    By default, partial aggregation holds all groups of a file split in memory and still shuffles
    most of them. This shuffles first, with a partition count based on input size. Inputs too
    small to fill one task per core are returned unchanged.
    """
    return repartition_by_keys(rows, small_task_count(rows), keys)


def repartition_by_keys(
    rows: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, which Spark will not coalesce; ``None`` is a no-op."""
    return rows.repartition(tasks, *keys) if tasks else rows


def repartition_if_small(table: DataFrame, size: float | None = None) -> DataFrame:
    """Repartition a table across all cores if it is too small to have a file split for each.

    Large tables are returned unchanged, without a shuffle. Streaming DataFrames have no size
    estimate, so their ``size`` in bytes must be provided.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(table) if size is None else size
    return table.repartition(cores) if size < cores * SPLIT_BYTES else table
