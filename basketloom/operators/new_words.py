"""Discovery of names and other out-of-vocabulary words of any length in a corpus.

Dictionary-based segmentation splits such a word in one of two ways.

* Into single characters. True single-character words usually appear alone between longer words,
  whereas the characters of a name almost always appear next to other unmatched characters. A run
  of unmatched characters that contains no standalone character is therefore treated as a word,
  unless its frequency suggests a chance co-occurrence of shorter words.
* Into two parts, at least one of which is in the dictionary. Such parts have high cohesion: they
  co-occur far more often than by chance, and in a large share of the rarer part's occurrences.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    right,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from basketloom.operators.joins import join_lookup
from basketloom.operators.segmentation import WORD_MARK, Segmenter
from basketloom.sources.scratch import materialize

# A character is standalone if it appears alone in at least this share of the runs that contain it,
MIN_STANDALONE_SHARE = 0.5
# or if it accounts for at least this share of the dictionary's total frequency.
COMMON_SHARE = 0.0005
# A cohesive bigram needs at least this count, and this share of the rarer part's occurrences.
MIN_COOCCURRENCES = 3
MIN_COHESION = 0.2


def discover_words(documents: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return ``term, term_cnt, freq`` for each new word, with ``freq`` scaled to match the dictionary."""
    adjacency_counts = (
        segmenter.neighbours(documents)
        .groupBy("unit", "follower")
        .agg(count("*").alias("cnt"))
    )
    adjacency_counts = materialize(adjacency_counts, "neighbours")
    total_count = adjacency_counts.agg(F.sum("cnt")).first()[0] or 1
    standalone_chars = _find_standalone_characters(adjacency_counts, segmenter)
    unit_parts = _split_into_parts(col("unit"), standalone_chars)
    next_part = F.slice(_split_into_parts(col("follower"), standalone_chars), 1, 1)
    split_units = adjacency_counts.select(
        "cnt",
        unit_parts.alias("term"),
        F.slice(concat(unit_parts, next_part), 2, size(unit_parts)).alias("next"),
    )
    bigrams = split_units.select("cnt", inline(arrays_zip("term", "next")))
    part_counts = materialize(
        bigrams.groupBy("term").agg(F.sum("cnt").alias("cnt")), "parts"
    )
    return (
        _filter_independent_parts(part_counts)
        .union(_cohesive_pairs(bigrams, part_counts, total_count))
        .groupBy("term")
        .agg(F.sum("cnt").alias("term_cnt"))
        .join(segmenter.entries, "term", "left_anti")
        .withColumn(
            "freq", ceil(col("term_cnt") * (segmenter.total_weight / total_count))
        )
    )


def segment_with_new_words(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Extend the dictionary with the corpus's new words and return each document's most probable segmentation."""
    new_words = discover_words(documents, Segmenter(dictionary))
    return Segmenter(
        dictionary.unionByName(new_words.select("term", "freq"))
    ).best_path(documents)


def _filter_independent_parts(part_counts: DataFrame) -> DataFrame:
    """Keep parts not explained by a more frequent prefix or suffix, or by a one-off co-occurrence of two words."""
    term = col("term")
    cnt = col("cnt")
    length = F.length("term")
    candidates = _with_counts(
        part_counts.filter(length > 1),
        part_counts,
        head=left(term, lit(2)),
        tail=right(term, lit(2)),
    )
    affix_count = when(length > 2, greatest("head", "tail")).otherwise(0)
    is_dominant = (cnt > affix_count) & ((cnt > 1) | (length < 4))
    return candidates.filter(
        is_dominant
        | (cnt >= greatest(MIN_COHESION * affix_count, lit(MIN_COOCCURRENCES)))
    ).select(term, cnt)


def _cohesive_pairs(
    bigrams: DataFrame, part_counts: DataFrame, total_count: int
) -> DataFrame:
    cnt = col("cnt")
    left_count = col("left")
    right_count = col("right")
    frequent_bigrams = (
        bigrams.dropna()
        .groupBy("term", "next")
        .agg(F.sum(cnt).alias("cnt"))
        .filter(cnt >= MIN_COOCCURRENCES)
    )
    # Significance of the co-occurrence count, as the negative log of a Poisson tail bound.
    significance = cnt * (log(cnt / left_count * total_count / right_count) - 1)
    return (
        _with_counts(frequent_bigrams, part_counts, left=col("term"), right=col("next"))
        .filter(
            (cnt >= MIN_COHESION * least(left_count, right_count))
            & (significance > math.log(total_count))
        )
        .select(concat("term", "next").alias("term"), cnt)
    )


def _with_counts(
    df: DataFrame, part_counts: DataFrame, **lookup_keys: Column
) -> DataFrame:
    """Add one column per keyword argument with the count of its text in ``part_counts``, or 0 if absent."""
    for name, lookup_key in lookup_keys.items():
        counts = part_counts.toDF("part", name)
        df = join_lookup(
            df.withColumn("part", lookup_key), counts, "part", "left", frequency=name
        ).drop("part")
    return df.fillna(0, list(lookup_keys))


def _split_into_parts(unit: Column, standalone_chars: str) -> Column:
    """Split an unmatched run around its standalone characters, leaving dictionary words intact."""

    def pad_if_standalone(character: Column) -> Column:
        # `translate` uses a hash lookup, whereas a regex would test the characters one by one.
        is_standalone = translate(character, standalone_chars, "") == ""
        return when(is_standalone, concat(lit(" "), character, lit(" "))).otherwise(
            character
        )

    run_parts = array_remove(
        split(array_join(transform(split(unit, ""), pad_if_standalone), ""), " "), ""
    )
    return when(unit.startswith(WORD_MARK), array(substr(unit, lit(2)))).otherwise(
        run_parts
    )


def _find_standalone_characters(
    adjacency_counts: DataFrame, segmenter: Segmenter
) -> str:
    """Collect the standalone characters into a string, bounded by Unicode's roughly 100,000 Han characters."""
    characters = (
        adjacency_counts.filter(~col("unit").startswith(WORD_MARK))
        .select("cnt", (F.length("unit") == 1).alias("is_alone"), "unit")
        .select("cnt", "is_alone", explode(split("unit", "")).alias("term"))
        .groupBy("term")
        .agg(
            (F.sum(when(col("is_alone"), col("cnt"))) / F.sum("cnt")).alias(
                "alone_share"
            )
        )
        .join(segmenter.entries, "term", "left")
        .filter(
            (col("alone_share") >= MIN_STANDALONE_SHARE)
            | (col("weight") >= COMMON_SHARE * segmenter.total_weight)
        )
    )
    return characters.agg(concat_ws("", collect_list("term"))).first()[0]
