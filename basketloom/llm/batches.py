"""Apply vectorized functions to a DataFrame of texts in blocks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketloom.llm.arrays import iter_balanced_slices
from basketloom.operators.partitioning import MEGABYTE, estimated_bytes
from basketloom.sources.scratch import unique_name

# A block's intermediate arrays use about 30 times as much memory as its text.
BLOCK_BYTES = MEGABYTE
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * MEGABYTE

Fields = Mapping[str, "np.ndarray | pa.Array"]


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to give every core a file split; larger ones are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores) if estimated_bytes(df) < cores * MIN_SPLIT_BYTES else df
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts with similar byte sizes, each at most ``block_bytes`` plus one text."""
    return iter_balanced_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def with_text_fields(
    docs: DataFrame,
    compute: Callable[..., Fields],
    schema_ddl: str,
    extra_columns: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by calling ``compute(texts, *extra_columns)`` on each block of rows.

    Only the text and ``extra_columns`` are sent to Python workers. Ids are not required, so they may repeat or be null.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_text_blocks(columns[0], block_bytes):
                outputs = compute(*[column[block] for column in columns])
                arrays = [
                    pa.array(outputs[field.name]).cast(field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            # Workers are reused across tasks, and Arrow's pool would otherwise retain memory that NumPy cannot use.
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer re-evaluating it for every filter.
    fields_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_column = unique_name("result")
    computed = repartition_if_small(docs).withColumn(
        result_column, fields_udf(sanitize_text(), *extra_columns)
    )
    return computed.withColumns(
        {name: col(result_column)[name] for name in schema.names}
    ).drop(result_column)


def stash_columns(docs: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Nest columns in a struct so operators cannot overwrite them; ``text`` and ``keep_columns`` stay top-level."""
    stashed = [col(_quote_identifier(name)) for name in docs.columns if name != "text"]
    return docs.select("text", *keep_columns, struct(*stashed, lit(0)).alias("_aside"))


def restore_columns(stashed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo :func:`stash_columns`, returning ``stashed_df`` with exactly the columns of ``original_df``."""
    columns = {name: col("_aside")[name] for name in original_df.columns} | {
        "text": col("text")
    }
    return stashed_df.select([column.alias(name) for name, column in columns.items()])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sum_over_partitions(
    df: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate`` returns for each partition.

    The sum runs in Spark, so the driver collects one vector regardless of the number of tasks.
    """

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = aggregate(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "place": indices.astype(np.int32),
                "amount": vector[indices].astype(np.float64),
            }
        )

    sums = (
        df.mapInArrow(emit_nonzero_entries, "place int, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total
