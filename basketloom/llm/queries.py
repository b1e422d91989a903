"""Predefined queries that apply each operator to a full table in a data directory.

Every query takes ``(spark, data_dir)``. The directory contains the Parquet tables ``documents`` (``doc_id,
text, lang, source, n_chars``), ``labels`` (``doc_id, quality, toxic``), ``benchmark`` (``item_id,
text``) and ``pages`` (``page_id, url, html``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from basketloom.llm import (
    decontamination,
    language_model,
    licenses,
    packing,
    quality,
    repetition,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from basketloom.llm.encoders import get_tokenizer_path
from basketloom.llm.sampling import in_fold
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the four corpus tables from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality from its text, its metadata and both combined."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "score", "kept", "text_score", "metadata_score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near-duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicates as revisit records, and read back the record metadata."""
    records = warc.plan_records(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_archives(records, scratch_path(spark, "archives"))
    record_metadata = warc.describe_records(warc.read_chunks(archives))
    return record_metadata.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "digest_matches",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of their notices."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    metrics = repetition.apply_repetition_rules(
        read_corpus_table(spark, data_dir, "documents")
    )
    return metrics.select(
        "doc_id",
        *repetition.COUNT_COLUMNS,
        "base_failed",
        "kept",
        *repetition.THRESHOLDS,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    packed = packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID, content=[checksum]
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_spans"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
