"""Utilities for reading and overwriting tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import DataType, StructType

from basketloom import reporting
from basketloom.sources import files, schemas
from basketloom.sources.scratch import unique_name


def open_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet path (any source containing a slash) or a catalog table with its stored schema."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def read_table(
    spark: SparkSession,
    source: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Read a table and apply a declared schema with :func:`conform_to_schema`."""
    return conform_to_schema(
        open_table(spark, source), source, schema, columns, text_ids
    )


def conform_to_schema(
    df: DataFrame,
    source: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Select the schema's ``columns`` (all by default) and cast them to their declared types.

    String-typed input is supported. A missing column raises an error unless it is in
    ``schemas.OPTIONAL_COLUMNS``, in which case it is filled with nulls. If any column needs a cast,
    the table is scanned once to count cast failures. These become null and are reported, except in
    ID columns, where they raise an error. With ``text_ids``, string ID columns are not cast.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    target_types = {name: schema[name].dataType for name in columns or schema.names}
    if missing := [
        name
        for name in target_types
        if name.lower() not in source_types and name not in schemas.OPTIONAL_COLUMNS
    ]:
        raise ValueError(f"{source} lacks the columns {missing}; it has {df.columns}")

    select_exprs, failure_counts = [], []
    for name, target_type in target_types.items():
        source_type = source_types.get(name.lower())
        if source_type is None:
            expr = lit(None).cast(target_type)
        elif source_type == target_type or (
            text_ids and _is_id(name) and source_type == schemas.STRING
        ):
            expr = col(name)
        else:
            expr = _cast(col(name), target_type)
            failure_counts.append(
                count_if(col(name).isNotNull() & expr.isNull()).alias(name)
            )
        select_exprs.append(expr.alias(name))

    for name, count in (
        df.agg(*failure_counts).first().asDict().items() if failure_counts else ()
    ):
        message = f"{count} values of {name} in {source} cannot be read as {target_types[name].simpleString()}"
        if count and _is_id(name):
            raise ValueError(message)
        if count:
            reporting.print_message(f"Warning: {message} and count as null")
    return df.select(select_exprs)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.BY_TABLE[name])


def overwrite_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Create or replace the catalog table ``name`` and return it.

    The table is managed by default. With ``folder`` it is external, and each call writes a new
    subdirectory. In both cases the new data is fully written before the old table is modified. An
    external table with an unchanged schema then has its location updated in one step. Any other table
    is swapped with two renames; if the job fails between them, both versions remain in the catalog.
    """
    spark = df.sparkSession
    staging_table = f"{name}{unique_name('_new')}"
    exists = spark.catalog.tableExists(name)
    if folder is None:
        df.write.format("parquet").saveAsTable(staging_table)
    else:
        path = posixpath.join(files.qualify_path(spark, folder), unique_name("build"))
        df.write.parquet(path)
        if (
            exists
            and spark.catalog.getTable(name).tableType == "EXTERNAL"
            and spark.table(name).dtypes == df.dtypes
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                args={"name": name, "path": path},
            )
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.catalog.createTable(staging_table, path, "parquet", df.schema)

    backup_table = f"{name}{unique_name('_old')}"
    for old, new in (
        [(name, backup_table), (staging_table, name)]
        if exists
        else [(staging_table, name)]
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            args={"old": old, "new": new},
        )
    spark.sql(
        "DROP TABLE IF EXISTS IDENTIFIER(:retired)", args={"retired": backup_table}
    )
    return spark.table(name)


def _is_id(name: str) -> bool:
    return name.endswith("_id")


def _cast(column: Column, data_type: DataType) -> Column:
    """Cast a column, or yield null. Ints go through double, since exports often write ``1.0``, which an int cast rejects."""
    return (
        column.try_cast("double").try_cast(data_type)
        if data_type == schemas.INT
        else column.try_cast(data_type)
    )
