"""Text quality rules based on repeated n-grams and duplicate lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from basketloom.llm.arrays import RollingHash, sizes_to_offsets
from basketloom.llm.batches import Fields, with_text_fields
from basketloom.llm.words import NON_NEWLINE, Words, build_byte_mask, translate

SYMBOLS = build_byte_mask(rb"[#*$%&|<>]")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WIDTH = 3
TOP_WIDTHS = range(2, 5)
COVERAGE_WIDTHS = range(5, 11)

# Maximum allowed fractions, as published for MassiveText (Rae et al. 2021, table A1).
THRESHOLDS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Add the metrics named in ``COUNT_COLUMNS`` and ``THRESHOLDS`` in one pass, without a shuffle.

    Words are split on ASCII whitespace. Character counts include only the code points in words.

    * ``n_dup_lines``, ``dup_line_*``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any occurrence of a repeated trigram.
    * ``dup_<n>gram_char_share``: fraction of characters covered by repeated n-grams, counting overlaps once.
    * ``top_<n>gram_char_share``: the same fraction for the repeated n-gram with the highest coverage.

    Rows are processed independently, so ids may be null or duplicated. Null or empty text yields zeros.
    Texts are never truncated, empty input returns no rows, and existing columns with the same names
    are overwritten.
    """
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in THRESHOLDS
    ]
    return with_text_fields(docs, _compute_repetition_metrics, ", ".join(fields))


def apply_repetition_rules(
    docs: DataFrame,
    thresholds: Mapping[str, float] = THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the metrics from :func:`measure_repetition` and flag rows that fail the quality rules.

    ``base_failed`` flags texts that are too short (including null and empty ones) or consist mostly of
    repeated trigrams. ``broken_rules`` lists the metrics that exceed their threshold; a value equal
    to its threshold passes. ``kept`` is true if both checks pass. No rows are dropped.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    violations = array_compact(
        array(*[when(col(name) > limit, name) for name, limit in thresholds.items()])
    )
    return measure_repetition(docs).withColumns(
        {
            "base_failed": base_failed,
            "broken_rules": violations,
            "kept": ~base_failed & (size(violations) == 0),
        }
    )


def _compute_repetition_metrics(texts: pa.Array) -> Fields:
    words = Words(texts)
    word_ids, vocabulary = words.encode()
    char_offsets = sizes_to_offsets(pc.utf8_length(vocabulary).to_numpy()[word_ids])
    char_counts = np.diff(char_offsets[words.first])
    symbol_positions = np.flatnonzero(translate(words.data, SYMBOLS))
    line_counts, dup_lines, dup_line_chars = _count_duplicate_lines(
        texts, words, char_offsets
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": char_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_starts)),
        "n_dup_lines": dup_lines,
        "dup_line_share": dup_lines / np.maximum(line_counts, 1),
        "dup_line_char_share": dup_line_chars / np.maximum(char_counts, 1),
    }
    for width, starts, ngram_ids in _find_repeated_ngrams(words, word_ids):
        text_indices = words.owner[starts]
        ends = _non_overlapping_ends(starts, width)
        if width == REPEAT_WIDTH:
            metrics["n_repeat_words"] = np.bincount(
                text_indices, ends - starts, len(texts)
            )
        if width in COVERAGE_WIDTHS:
            covered_chars = np.bincount(
                text_indices, char_offsets[ends] - char_offsets[starts], len(texts)
            )
            metrics[f"dup_{width}gram_char_share"] = covered_chars / np.maximum(
                char_counts, 1
            )
        else:
            covered_chars = np.zeros(len(texts))
            np.maximum.at(
                covered_chars,
                text_indices,
                _compute_ngram_coverage(starts, ngram_ids, width, char_offsets)[
                    ngram_ids
                ],
            )
            metrics[f"top_{width}gram_char_share"] = covered_chars / np.maximum(
                char_counts, 1
            )
    return metrics


def _find_repeated_ngrams(
    words: Words, word_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the sorted start positions and ids of the n-grams repeated within a text.

    An n-gram can repeat only if its prefix does, so each width checks only the previous width's matches.
    """
    rolling_hash = RollingHash((words.owner << 32) + word_ids)
    starts = np.arange(len(words))
    for width in (*TOP_WIDTHS, *COVERAGE_WIDTHS):
        starts = starts[starts + width <= words.first[words.owner[starts] + 1]]
        _, ngram_ids, counts = np.unique(
            rolling_hash.at(starts, width), return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        yield width, starts, ngram_ids[is_repeated]


def _non_overlapping_ends(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the end of each window, clipped to the start of the next. ``starts`` must be sorted."""
    ends = starts + width
    np.minimum(ends[:-1], starts[1:], out=ends[:-1])
    return ends


def _compute_ngram_coverage(
    starts: np.ndarray, ngram_ids: np.ndarray, width: int, char_offsets: np.ndarray
) -> np.ndarray:
    """Count the characters covered by the occurrences of each n-gram."""
    stride = len(char_offsets) + width
    packed_starts = np.sort(ngram_ids * stride + starts)
    char_counts = (
        char_offsets[_non_overlapping_ends(packed_starts, width) % stride]
        - char_offsets[packed_starts % stride]
    )
    return np.bincount(packed_starts // stride, char_counts)


def _count_duplicate_lines(
    texts: pa.Array, words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-text counts of non-blank lines, duplicate lines and characters in duplicate lines."""
    lines = Words(texts, NON_NEWLINE)
    starts, ends = (
        char_offsets[np.searchsorted(words.starts, bounds)]
        for bounds in (lines.starts, lines.ends)
    )
    is_duplicate = ends > starts
    is_duplicate[
        np.unique((lines.owner << 32) + lines.encode()[0], return_index=True)[1]
    ] = False
    return (
        lines.totals(ends > starts),
        lines.totals(is_duplicate),
        lines.totals((ends - starts) * is_duplicate),
    )
