"""Helpers for building small tables and comparing results."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.sources import schemas
from basketloom.sources.tables import table_path

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START_TIME``, or None if ``seconds`` is None."""
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **rows_by_table):
    """Write the given rows to Parquet tables in ``folder``; unspecified tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for table_name, schema in schemas.BY_TABLE.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table_name, []), schema),
            table_path(str(folder), table_name),
        )
    return str(folder)


def run_sql(statement, data_dir):
    """Run a DuckDB SQL statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.BY_TABLE:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two tables have the same rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, statement, data_dir):
    """Assert that a DataFrame's column names, types and rows match the result of a SQL statement."""
    expected = run_sql(statement, data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected)


def run_checks_concurrently(check, cases):
    """Run ``check(*case)`` for all named cases concurrently, since small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = {name: pool.submit(check, *case) for name, case in cases.items()}
    for name, future in futures.items():
        if future.exception():
            raise AssertionError(
                f"case {name!r}: {future.exception()}"
            ) from future.exception()
    return {name: future.result() for name, future in futures.items()}


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    non_float_keys = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        repr(round(value, 6)) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
