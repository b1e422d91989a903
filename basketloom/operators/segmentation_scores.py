"""Evaluation of segmenters against gold-standard tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from basketloom.functions.text import HAN
from basketloom.operators.corpus import repartition_by_document
from basketloom.operators.joins import join_lookup

KEY = ["doc_id", "segmenter"]


def count_correct_words(segmented: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the gold, predicted and correct Han words for each ``doc_id, segmenter, seg, tokens`` row.

    Counts every occurrence of words with two or more characters. The ``new_`` columns cover only
    out-of-vocabulary words. ``segmented`` is scanned twice.
    """

    def tag_words(column_name: str, is_gold: bool) -> Column:
        return transform(
            column_name,
            lambda word: struct(word.alias("term"), lit(is_gold).alias("is_true")),
        )

    gold_count = count_if("is_true")
    predicted_count = count_if(~col("is_true"))
    count_exprs = {
        "true_cnt": gold_count,
        "found_cnt": predicted_count,
        "right_cnt": least(gold_count, predicted_count),
    }
    word_counts = (
        repartition_by_document(segmented)
        .select(
            *KEY, inline(concat(tag_words("tokens", True), tag_words("seg", False)))
        )
        .filter(col("term").rlike(rf"\A{HAN}{{2,}}+\z"))
        .groupBy(*KEY, "term")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    vocabulary = dictionary.select("term", lit(True).alias("is_known")).distinct()
    sum_exprs = {name: F.sum(name) for name in count_exprs}
    sum_exprs |= {
        f"new_{name}": F.sum(when(col("is_known").isNull(), col(name)))
        for name in count_exprs
    }
    totals = (
        join_lookup(word_counts, vocabulary, "term", "left")
        .groupBy(KEY)
        .agg(*[expr.alias(name) for name, expr in sum_exprs.items()])
    )
    return segmented.drop("tokens").join(totals, KEY, "left").fillna(0, list(sum_exprs))


def precision_and_recall(counts: DataFrame) -> DataFrame:
    """Compute micro-averaged precision and recall per segmenter, overall and for out-of-vocabulary words."""
    return counts.groupBy("segmenter").agg(
        *[
            try_divide(
                F.sum(f"{prefix}right_cnt"), F.sum(f"{prefix}{denominator}")
            ).alias(f"{prefix}{metric}")
            for prefix in ("", "new_")
            for metric, denominator in (
                ("precision", "found_cnt"),
                ("recall", "true_cnt"),
            )
        ]
    )
