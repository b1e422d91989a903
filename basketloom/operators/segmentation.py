"""Word segmentation for text without spaces, implemented as joins against a dictionary table.

Document DataFrames have a ``doc_id`` and a text ``body``; any other columns are passed through.
Runs of non-Han letters and digits are emitted unchanged as single terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from basketloom.functions.text import extract_han_windows, starts_with_han
from basketloom.operators.corpus import repartition_by_document
from basketloom.operators.joins import join_lookup
from basketloom.operators.lattice import best_edges
from basketloom.operators.partitioning import MEGABYTE
from basketloom.sources.scratch import materialize

MIN_TERM_LENGTH = 2
# Entries up to this length are matched in one window. Longer ones are extracted only where their prefix matches.
MAX_WINDOW = 12
# Prefix that distinguishes a dictionary word from a sequence of unmatched characters.
WORD_MARK = "="
# Broadcast threshold for dictionaries. A shuffle join would move one row per character of the corpus.
DICTIONARY_BYTES = 24 * MEGABYTE


class Segmenter:
    """Segments documents using a ``term, freq`` dictionary of any size."""

    def __init__(self, dictionary: DataFrame) -> None:
        entries = (
            dictionary.filter(col("term").isNotNull())
            .groupBy("term")
            .agg(greatest(F.max("freq"), lit(1)).cast("double").alias("weight"))
        )
        entries = materialize(entries, "dictionary")
        is_han = starts_with_han(col("term"))
        total_weight, max_length = entries.agg(
            F.sum("weight"), F.max(when(is_han, length("term")))
        ).first()
        self.total_weight = total_weight or 1.0
        self._longest = max(max_length or 0, MIN_TERM_LENGTH)
        # Windows include one lookahead character to detect whether a word ends its Han run.
        self._window = min(self._longest, MAX_WINDOW) + 1
        self.entries = entries.filter(is_han)

    def term_occurrences(self, documents: DataFrame) -> DataFrame:
        """Return one row with ``position`` and ``term`` per index term, including overlapping matches.

        Every document produces at least one row, whose ``term`` may be null.
        """
        return self._matches(documents, MIN_TERM_LENGTH).select(
            *_passthrough_columns(documents), "position", "term"
        )

    def index_terms(self, documents: DataFrame) -> DataFrame:
        """Collect each document's index terms into the array ``seg``, sorted by position and then length."""
        occurrence = when(col("term").isNotNull(), struct("position", "term"))
        return (
            self.term_occurrences(documents)
            .groupBy(_passthrough_columns(documents))
            .agg(sort_array(collect_list(occurrence))["term"].alias("seg"))
        )

    def best_path(
        self, documents: DataFrame, min_length: int = MIN_TERM_LENGTH
    ) -> DataFrame:
        """Return each document's most probable non-overlapping segmentation as the array ``seg``.

        A word's probability is its frequency divided by the dictionary's total frequency. An
        out-of-vocabulary character counts as a word with frequency 1. Words shorter than
        ``min_length`` are dropped from the result.
        """
        words = F.filter(col("path")["term"], lambda word: length(word) >= min_length)
        return self._paths(documents).select(
            *_passthrough_columns(documents), words.alias("seg")
        )

    def neighbours(self, documents: DataFrame) -> DataFrame:
        """Return the ``unit, follower`` bigrams in the Han runs of each document's best path.

        A unit is either a word prefixed with ``WORD_MARK`` or a maximal sequence of adjacent single
        characters. ``follower`` is an empty string at the end of a run.
        """

        def format_edge(edge: Column) -> Column:
            term = edge["term"]
            unit = when(length(term) == 1, term).otherwise(
                concat(lit(f" {WORD_MARK}"), term, lit(" "))
            )
            return when(
                starts_with_han(term),
                concat(unit, when(edge["ends_run"], "/").otherwise("")),
            )

        runs = explode(
            split(array_join(transform("path", format_edge), ""), "/")
        ).alias("run")
        units = (
            self._paths(documents)
            .select(runs)
            .select(array_remove(split("run", " "), "").alias("unit"))
        )
        next_units = F.slice(array_append("unit", ""), 2, size("unit")).alias(
            "follower"
        )
        return units.select(inline(arrays_zip("unit", next_units)))

    def _paths(self, documents: DataFrame) -> DataFrame:
        """Build a lattice of candidate words for each document and select its most probable ``path``."""
        log_probability = log(coalesce("weight", lit(1.0))) - math.log(
            self.total_weight
        )
        edge = struct(
            "position",
            "span",
            log_probability.alias("log_probability"),
            "term",
            "ends_run",
        )
        edges = col("edges")
        return (
            self._matches(documents, 1)
            .groupBy(_passthrough_columns(documents))
            .agg(
                sort_array(collect_list(when(col("term").isNotNull(), edge))).alias(
                    "edges"
                )
            )
            .withColumn(
                "chosen",
                arrow_udf(best_edges, "array<int>")(
                    edges["span"], edges["log_probability"]
                ),
            )
            .select(
                *_passthrough_columns(documents),
                transform("chosen", lambda index: edges[index]).alias("path"),
            )
        )

    def _matches(self, documents: DataFrame, min_length: int) -> DataFrame:
        """Find all candidate words, with their ``position``, ``span`` (in positions), ``term`` and ``weight``.

        The first join, on a two-character prefix, narrows down the candidate lengths at each position.
        The second looks up those substrings in the dictionary. If ``min_length`` is 1, every single
        character is also a candidate.
        """
        lengths_by_prefix = (
            self.entries.filter(length("term").between(2, self._window - 1))
            .groupBy(substring("term", 1, 2).alias("head"))
            .agg(collect_set(length("term")).alias("spans"))
        )
        windows = repartition_by_document(documents).select(
            *_passthrough_columns(documents),
            posexplode_outer(
                extract_han_windows(col("body"), min_length, self._window)
            ).alias("position", "window"),
        )
        windows = windows.withColumns(
            {
                "head": substring("window", 1, 2),
                "is_han": starts_with_han(col("window")),
            }
        )

        spans = col("spans")
        if min_length == 1:
            spans = coalesce(array_append(spans, 1), array(lit(1)))
        is_han, span = col("is_han"), col("span")
        candidates = (
            join_lookup(
                windows, lengths_by_prefix, "head", "left", allowance=DICTIONARY_BYTES
            )
            .withColumn("span", explode_outer(spans))
            .withColumn(
                "term",
                when(is_han, substring("window", 1, span)).otherwise(col("window")),
            )
        )
        in_dictionary = col("weight").isNotNull() & (length("term") == span)
        is_word = in_dictionary | ~is_han | (span == 1)
        matches = (
            join_lookup(
                candidates, self.entries, "term", "left", allowance=DICTIONARY_BYTES
            )
            .filter(is_word | (coalesce("position", lit(0)) == 0))
            .select(
                *_passthrough_columns(documents),
                "position",
                coalesce(span, lit(1)).alias("span"),
                when(is_word, col("term")).alias("term"),
                "weight",
                (length("window") == span).alias("ends_run"),
            )
        )
        return (
            matches.unionByName(self._long_matches(documents, min_length))
            if self._longest > MAX_WINDOW
            else matches
        )

    def _long_matches(self, documents: DataFrame, min_length: int) -> DataFrame:
        """Match entries longer than ``MAX_WINDOW`` by appending one character from each subsequent window."""
        width = self._window
        long_entries = self.entries.filter(length("term") > MAX_WINDOW)
        lengths_by_prefix = long_entries.groupBy(
            left("term", lit(width)).alias("window")
        ).agg(collect_set(length("term")).alias("spans"))
        windows = extract_han_windows(col("body"), min_length, width)
        positions = documents.select(
            "doc_id", posexplode(windows).alias("position", "window")
        )
        prefix_matches = (
            join_lookup(
                positions, lengths_by_prefix, "window", allowance=DICTIONARY_BYTES
            )
            .select("doc_id", "position", explode("spans").alias("span"))
            .groupBy("doc_id")
            .agg(collect_list(struct("position", "span")).alias("places"))
        )

        def with_term(candidate: Column) -> Column:
            first = candidate["position"]
            last = candidate["position"] + candidate["span"] - width
            suffix_chars = transform(
                sequence(first, last),
                lambda index: substring(get("windows", index), width, 1),
            )
            term = concat(
                substring(get("windows", first), 1, width - 1),
                array_join(suffix_chars, ""),
            )
            return candidate.withField("term", term).withField(
                "ends_run", length(get("windows", last + 1)) < width
            )

        candidates = join_lookup(documents, prefix_matches, "doc_id").withColumn(
            "windows", windows
        )
        candidates = candidates.select(
            *_passthrough_columns(documents), inline(transform("places", with_term))
        )
        return join_lookup(
            candidates.filter(length("term") == col("span")), long_entries, "term"
        )


def _passthrough_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "body"]
