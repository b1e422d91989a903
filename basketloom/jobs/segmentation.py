"""Word segmentation jobs for tables of unsegmented text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    size,
    unhex,
    xxhash64,
)

from basketloom import reporting
from basketloom.functions.text import extract_bigram_terms, tokens
from basketloom.operators.corpus import extract_document_bodies
from basketloom.operators.joins import join_lookup
from basketloom.operators.new_words import segment_with_new_words
from basketloom.operators.partitioning import repartition_if_small
from basketloom.operators.ranking import running_totals
from basketloom.operators.segmentation import Segmenter
from basketloom.operators.segmentation_scores import (
    count_correct_words,
    precision_and_recall,
)
from basketloom.sources import schemas
from basketloom.sources.scratch import materialize, unique_name
from basketloom.sources.tables import conform_to_schema, open_table, read_table


def read_texts(
    spark: SparkSession, table: str, text_column: str = "sentence", use_ids: bool = True
) -> DataFrame:
    """Read ``doc_id`` and the text column from a table.

    If the table has no ``doc_id``, or ``use_ids`` is false, rows are numbered in text hash
    order, so the generated ids do not depend on the table's physical layout.
    """
    df = open_table(spark, table)
    schema = schemas.document_schema(text_column)
    if use_ids and "doc_id" in map(str.lower, df.columns):
        return conform_to_schema(df, table, schema)
    texts = conform_to_schema(df, table, schema, [text_column]).withColumn(
        "_copy", monotonically_increasing_id()
    )
    sort_keys = [xxhash64(text_column), col(text_column), col("_copy")]
    return running_totals(
        materialize(texts, "texts"), sort_keys, {"doc_id": lit(1)}
    ).select("doc_id", text_column)


def read_documents(
    spark: SparkSession, table: str, text_column: str = "sentence"
) -> DataFrame:
    """Read a table of unlabelled text as ``doc_id, body``."""
    return read_texts(spark, table, text_column).withColumnRenamed(text_column, "body")


def read_segmenter(spark: SparkSession, dictionary: str) -> Segmenter:
    """Build a segmenter from a ``term, freq`` dictionary table."""
    return Segmenter(read_table(spark, dictionary, schemas.DICTIONARY))


def segment_text(
    spark: SparkSession,
    table: str,
    dictionary: str | None = None,
    text_column: str = "sentence",
    separator: str = "/",
) -> DataFrame:
    """Segment each text into index terms: dictionary words, or character bigrams if no dictionary is given."""
    documents = read_documents(spark, table, text_column)
    if dictionary:
        terms = read_segmenter(spark, dictionary).index_terms(documents)
    else:
        terms = repartition_if_small(documents).withColumn(
            "seg", extract_bigram_terms(col("body"))
        )
    segmented = terms.select(
        "doc_id",
        array_join("seg", separator).alias("seg"),
        size("seg").alias("term_count"),
    )
    segmented = materialize(segmented, "segmented")
    reporting.show("Segmented documents", segmented)
    return segmented


def add_index_terms(
    spark: SparkSession,
    table: str,
    dictionary: str,
    text_column: str = "sentence",
    separator: str = "/",
) -> DataFrame:
    """Add a ``seg`` column of index terms to any table with a text column, preserving all rows and other columns.

    No id column is required. Texts are deduplicated first, so each distinct text is segmented once.
    """
    df = open_table(spark, table)
    join_key = unique_name("text")
    texts = conform_to_schema(
        df, table, schemas.document_schema(text_column), [text_column]
    ).toDF("body")

    def hash_text(column: str) -> Column:
        return unhex(sha2(coalesce(col(column).cast("string"), lit("")), 224))

    distinct_texts = texts.fillna("").distinct().withColumn("doc_id", hash_text("body"))
    terms = read_segmenter(spark, dictionary).index_terms(distinct_texts)
    terms = terms.select(
        col("doc_id").alias(join_key), array_join("seg", separator).alias("seg")
    )
    return join_lookup(
        df.withColumn(join_key, hash_text(text_column)).drop("seg"), terms, join_key
    ).drop(join_key)


def assess_segmenters(spark: SparkSession, corpus: str, dictionary: str) -> DataFrame:
    """Evaluate both word segmenters against a pre-segmented corpus, with spaces removed from their input."""
    documents = extract_document_bodies(read_texts(spark, corpus))
    entries = read_table(spark, dictionary, schemas.DICTIONARY)
    unsegmented = documents.withColumn("body", replace("body", lit(" ")))
    best_path_df = (
        Segmenter(entries)
        .best_path(unsegmented)
        .withColumn("segmenter", lit("best_path"))
    )
    new_words_df = segment_with_new_words(unsegmented, entries).withColumn(
        "segmenter", lit("unknown_words")
    )
    ground_truth = documents.select("doc_id", tokens(col("body")).alias("tokens"))
    segmented = materialize(
        best_path_df.unionByName(new_words_df).join(ground_truth, "doc_id"), "segmented"
    )
    counts = materialize(count_correct_words(segmented, entries), "word_counts")
    reporting.show("Precision and recall", precision_and_recall(counts))
    return counts
