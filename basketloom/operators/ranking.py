"""Top-N, running totals and row numbering that avoid shuffling an entire group into one partition."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import LongType, StructField, StructType

from basketloom.functions.numbers import rank_key
from basketloom.sources.scratch import materialize

# `monotonically_increasing_id` stores the row offset in these low bits and the partition id in the rest.
ROW_BITS = 33


def order_by_score_desc(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return sort expressions for descending score, breaking ties by ascending ``tiebreak_col``."""
    return [rank_key(col(score_col)).desc(), col(tiebreak_col).asc()]


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the limit below the shuffle, so even a heavily skewed group shuffles only
    ``limit`` rows per task.
    """
    if limit < 1:
        raise ValueError(f"a top list needs at least one place, not {limit}")
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def running_totals(
    rows: DataFrame,
    order: Sequence[Column],
    totals: Mapping[str, Column],
    group: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add an inclusive integer running total for each ``name: amount`` in ``totals``.

    A plain window would sort each group in a single task. Instead, one shuffle range-partitions the
    rows, each task computes cumulative sums over its sorted partition, and each group's total from
    preceding partitions is added as an offset. Only one group can span each partition boundary, so
    there are fewer offsets than partitions and they can be broadcast. ``order`` must be unique within
    a group, and amounts must be non-null. ``tasks`` is the partition count, chosen by Spark by default.
    """
    partitioned = (
        rows.repartitionByRange(tasks, *group, *order)
        if tasks
        else rows.repartitionByRange(*group, *order)
    )
    partitioned = partitioned.sortWithinPartitions(*group, *order)
    group_key = to_json(struct(*group)) if group else lit("")
    amounts = [amount.cast("long") for amount in totals.values()]
    partition_sums = _partition_running_sums(list(totals))(group_key, *amounts)
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_sums": partition_sums}
    )
    partitioned = materialize(partitioned, "ranged").withColumn(
        "_group", struct(*group, lit(0))
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(amount).alias(name) for name, amount in totals.items()])
        .select(
            "_group",
            "_range",
            count("*").over(preceding_window).alias("_earlier"),
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carry"),
        )
        .filter(col("_earlier") > 0)
    )
    return partitioned.join(broadcast(offsets), ["_group", "_range"], "left").select(
        *rows.columns,
        *[
            (col("_sums")[name] + coalesce(col("_carry")[name], lit(0))).alias(name)
            for name in totals
        ],
    )


def _partition_running_sums(field_names: Sequence[str]) -> Callable[..., Column]:
    """Build an Arrow UDF that takes a group key and amounts and returns running sums within a sorted partition.

    A window function would require another shuffle. The UDF is nested so that it is serialized
    by value with the task.
    """

    def accumulate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        last_key = None
        last_sums = np.zeros(len(field_names), np.int64)
        for keys, *amounts in batches:
            group_ids = keys.dictionary_encode().indices.to_numpy()
            sums = np.cumsum(
                [np.append(0, amount.to_numpy()) for amount in amounts], axis=1
            )
            sums = sums[:, 1:] - sums[:, np.searchsorted(group_ids, group_ids)]
            if keys[0].as_py() == last_key:
                sums[:, group_ids == 0] += last_sums[:, None]
            last_key = keys[-1].as_py()
            last_sums = sums[:, -1]
            yield pa.StructArray.from_arrays(list(sums), field_names)

    return arrow_udf(
        accumulate, StructType([StructField(name, LongType()) for name in field_names])
    ).asNondeterministic()


def number_rows(
    rows: DataFrame,
    order: Sequence[Column],
    output_col: str,
    group: Sequence[str] = (),
    start: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add per-group row numbers as the integer column ``output_col``, scaling to very large groups."""
    numbered = running_totals(rows, order, {output_col: lit(1)}, group, tasks)
    return numbered.withColumn(output_col, (col(output_col) + (start - 1)).cast("int"))


def materialize_with_ids(rows: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Materialize a table, assign consecutive ids from 0 in arbitrary order, and return it with its row count.

    An id is the row's offset in its partition plus the row count of all preceding partitions. This
    avoids a sort and collects only one count per partition; rows look up their offset by partition id.
    """
    materialized = materialize(
        rows.withColumn(id_col, monotonically_increasing_id()), id_col
    )
    partition_id = shiftright(id_col, ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
        ]
    ).tolist()
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    return (
        materialized.withColumn(id_col, offset + col(id_col) % (1 << ROW_BITS)),
        offsets[-1],
    )
