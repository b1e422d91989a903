"""Labeled corpus parsing, label indexing and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    raise_error,
    substr,
    substring_index,
    when,
)

from basketloom.functions.text import split_on_whitespace
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import MEGABYTE, task_count
from basketloom.operators.ranking import number_rows

LABEL_SEPARATOR = "##@@##"
# Once exploded and sorted, text grows to more than 100 times its size on disk.
TEXT_BYTES_PER_TASK = MEGABYTE


def parse_labeled_text(
    corpus: DataFrame, separator: str = LABEL_SEPARATOR
) -> DataFrame:
    """Replace ``sentence`` with its first two fields, ``body`` and ``label``; missing fields are null."""
    sentence = col("sentence")
    body = substring_index(sentence, separator, 1)
    remainder = substr(sentence, length(body) + len(separator) + 1)
    label = when(sentence.contains(separator), substring_index(remainder, separator, 1))
    return corpus.withColumns({"body": body, "label": label}).drop("sentence")


def parse_labeled_documents(corpus: DataFrame) -> DataFrame:
    """Parse the corpus and keep documents with a non-empty label."""
    return parse_labeled_text(corpus).filter(col("label") != "")


def extract_document_bodies(corpus: DataFrame) -> DataFrame:
    """Return ``doc_id, body`` for each document with non-null text, stripping any label."""
    return parse_labeled_text(corpus.filter(col("sentence").isNotNull())).select(
        "doc_id", "body"
    )


def repartition_by_document(documents: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` before exploding text into terms.

    Raw text is much smaller than its exploded terms, and later per-document aggregations need no
    further shuffle. Partitions are kept small enough for their terms to fit in memory.
    """
    return documents.repartition(task_count(documents, TEXT_BYTES_PER_TASK), "doc_id")


def limit_corpus(corpus: DataFrame, size: int = 300) -> DataFrame:
    """Return the documents with the smallest ids as a deterministic sample for trial runs."""
    return corpus.orderBy("doc_id").limit(size)


def index_labels(documents: DataFrame) -> DataFrame:
    """Assign zero-based label indices by descending frequency, breaking ties by ascending label."""
    counts = documents.groupBy("label").agg(count("*").alias("doc_cnt"))
    return number_rows(counts, [desc("doc_cnt"), col("label")], "label_index", start=0)


def apply_label_index(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``label_index``. Evaluating it for a null or unknown label raises an error."""
    error_message = concat(
        lit("label is not in the index: "), coalesce("label", lit("null"))
    )
    indexed = join_lookup(documents, index, "label", "left", frequency="doc_cnt")
    return indexed.select(
        *documents.columns,
        coalesce("label_index", raise_error(error_message)).alias("label_index"),
    )


def word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Return case-sensitive ``word, cnt`` for ``line_text``. An empty or indented line yields one empty token."""
    words = lines.select(explode(split_on_whitespace(col("line_text"))).alias("word"))
    if drop_empty:
        words = words.filter(col("word") != "")
    return words.groupBy("word").agg(count("*").alias("cnt"))
