"""Expressions for tokenization and term extraction. All run in linear time in the text length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    pmod,
    regexp_extract_all,
    rtrim,
    split,
    substring,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"
HAN = r"\p{IsHan}"
OTHER_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]"
HASH_BUCKETS = 1 << 18


def tokens(text: Column) -> Column:
    """Split on single spaces, keeping empty tokens so the original text can be reconstructed."""
    return split(text, " ")


def words(line: Column) -> Column:
    """Split on single spaces and drop trailing empty tokens. ``''`` yields one empty token."""
    return _split_without_trailing_empties(line, " ", " ")


def split_on_whitespace(line: Column) -> Column:
    """Split like :func:`words`, but on runs of ASCII whitespace."""
    return _split_without_trailing_empties(line, r"\s+", ASCII_WHITESPACE)


def extract_han_windows(text: Column, min_length: int, max_length: int) -> Column:
    """Extract a window of candidate text at each possible term start position, in order.

    Han script has no spaces, so a sliding window of ``min_length`` to ``max_length`` Han characters
    starts at each Han character. A run of two or more non-Han letters or digits forms a single window.
    """
    window_pattern = (
        f"{HAN}{{{min_length},{max_length}}}+|{OTHER_LETTER_OR_DIGIT}{{2,}}+"
    )
    step_pattern = f"{HAN}|{OTHER_LETTER_OR_DIGIT}++"
    return regexp_extract_all(
        coalesce(text, lit("")), lit(f"(?=({window_pattern}))(?:{step_pattern})"), 1
    )


def extract_bigram_terms(text: Column) -> Column:
    """Extract Han bigrams and non-Han alphanumeric runs as index terms, without a dictionary."""
    return extract_han_windows(text, 2, 2)


def starts_with_han(text: Column) -> Column:
    """Check whether the first character is in the Han script."""
    return substring(text, 1, 1).rlike(HAN)


def hash_bucket(term: Column, num_buckets: int = HASH_BUCKETS) -> Column:
    """Map a term to a bucket using Spark SQL's 32-bit Murmur3 hash, preserving nulls."""
    return when(term.isNotNull(), pmod(F.hash(term), lit(num_buckets)))


def _split_without_trailing_empties(
    line: Column, separator_pattern: str, trim_chars: str
) -> Column:
    trimmed = rtrim(line, lit(trim_chars))
    has_only_separators = (trimmed == "") & (line != "")
    return when(has_only_separators, array().cast("array<string>")).otherwise(
        split(trimmed, separator_pattern)
    )
