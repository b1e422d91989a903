"""Word count job for text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.corpus import word_count
from basketloom.sources.text_files import (
    read_count_lines,
    read_lines,
    write_count_lines,
)


def count_words(
    spark: SparkSession, source: str, output: str, drop_empty: bool = False
) -> DataFrame:
    """Count the words of the text files in ``source`` and write ``(word,count)`` lines to ``output``.

    Fails without writing if ``output`` already exists. Returns the counts read back from ``output``.
    """
    write_count_lines(word_count(read_lines(spark, source), drop_empty), output)
    return read_count_lines(spark, output)
