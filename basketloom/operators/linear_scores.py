"""Dot products of sparse document vectors with model weights stored in a DataFrame, for any vocabulary size.

Classes are indexed from 0 and grouped into fixed-size *pages*. Each term stores a dense weight
array for every page in which it has a weight. Scoring a document against all classes therefore
takes one join and one aggregation, with one sum per page offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from basketloom.operators.joins import join_lookup

CLASSES_PER_PAGE = 32


def group_weights_by_term(weights: DataFrame, class_count: int) -> DataFrame:
    """Aggregate ``class_no, term, weight, frequency`` rows into one row per term.

    The summed ``frequency`` should increase with term usage, as joins use it to detect hot keys.
    """
    page_size = _classes_per_page(class_count)
    offset = col("class_no") % page_size
    page_weights = array(
        *[
            F.sum(when(offset == i, col("weight")).otherwise(0.0))
            for i in range(page_size)
        ]
    )
    return (
        weights.groupBy(
            "term", (col("class_no") - offset).cast("int").alias("page_start")
        )
        .agg(page_weights.alias("weights"), F.sum("frequency").alias("frequency"))
        .groupBy("term")
        .agg(
            map_from_entries(collect_list(struct("page_start", "weights"))).alias(
                "pages"
            ),
            F.sum("frequency").alias("frequency"),
        )
    )


def is_model_term() -> Column:
    """Check whether the row's term is in the model. For use in the ``extra_sums`` of :func:`score_classes`."""
    return col("pages").isNotNull()


def get_document_columns(term_values: DataFrame) -> list[str]:
    """Return the document-level column names of a long-format DataFrame."""
    return [
        name
        for name in term_values.columns
        if name not in ("term", "value", "position")
    ]


def score_classes(
    term_values: DataFrame,
    terms: DataFrame,
    classes: DataFrame,
    class_count: int,
    extra_sums: Mapping[str, Column],
) -> DataFrame:
    """Return one row per document and class, with the columns of both, their ``dot`` product and ``extra_sums``.

    ``term_values`` has ``term``, ``value`` and the document key columns. ``terms`` comes from
    :func:`group_weights_by_term`, and ``classes`` has one row per ``class_no``. ``extra_sums`` maps
    output column names to additional expressions to sum per document.
    """
    page_size = _classes_per_page(class_count)
    doc_cols = get_document_columns(term_values)
    page_starts = sequence(lit(0), lit(max(class_count - 1, 0)), lit(page_size))
    dot_products = array(
        *[F.sum(col("value") * col("weights")[offset]) for offset in range(page_size)]
    )
    scores = (
        join_lookup(term_values, terms, "term", "left", frequency="frequency")
        .withColumn("page_start", explode(page_starts))
        .withColumn("weights", try_element_at("pages", col("page_start")))
        .groupBy(*doc_cols, "page_start")
        .agg(
            dot_products.alias("dots"),
            *[F.sum(expr).alias(name) for name, expr in extra_sums.items()],
        )
        .select(
            *doc_cols,
            "page_start",
            *extra_sums,
            posexplode("dots").alias("place", "dot"),
        )
        .select(
            *doc_cols,
            (col("page_start") + col("place")).alias("class_no"),
            "dot",
            *extra_sums,
        )
        .fillna(0, ["dot", *extra_sums])
    )
    return join_lookup(scores, classes, "class_no")


def _classes_per_page(class_count: int) -> int:
    return max(1, min(class_count, CLASSES_PER_PAGE))
