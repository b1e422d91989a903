"""I/O for plain text files and the ``(word,count)`` line format used by the word count jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    replace,
    rtrim,
    substring,
    substring_index,
)

# A line break inside a word would split the record across lines, so it is escaped as the Unicode
# noncharacter U+FDD0 plus a letter. Words from files or sockets never need this.
LINE_BREAK_ESCAPES = (("\ufdd0", "\ufdd0e"), ("\n", "\ufdd0n"), ("\r", "\ufdd0r"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into one ``line_text`` row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def write_count_lines(counts: DataFrame, path: str) -> None:
    """Write ``word, cnt`` rows as unquoted ``(word,count)`` lines; fails if ``path`` exists."""
    word = _replace_all(col("word"), LINE_BREAK_ESCAPES)
    line = concat(lit("("), word, lit(","), col("cnt").cast("string"), lit(")"))
    counts.select(line).write.mode("errorifexists").text(path)


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word,count)`` lines. The count follows the last comma, so words may contain commas."""
    line = col("line_text")
    count_suffix = substring_index(line, ",", -1)
    word = substring(line, 2, length(line) - length(count_suffix) - 2)
    unescapes = [(escape, text) for text, escape in reversed(LINE_BREAK_ESCAPES)]
    return read_lines(spark, path).select(
        _replace_all(word, unescapes).alias("word"),
        rtrim(count_suffix, lit(")")).cast("long").alias("cnt"),
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
