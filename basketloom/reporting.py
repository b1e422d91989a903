"""Console output helpers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

CELL_WIDTH = 80


def print_message(message: str) -> None:
    """Print a message and flush stdout."""
    print(message, flush=True)


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Print a title and the first rows of ``df``. Materialize it first to avoid running its plan just for display."""
    print_message(title)
    df.show(num_rows, truncate=CELL_WIDTH)
