"""Jobs that process a stream of text lines.

Lines are tokenized on single spaces, so extra spaces produce empty tokens unless ``drop_empty``
is set.
"""

from __future__ import annotations

import math
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, sha2, unhex

from basketloom import reporting
from basketloom.functions.text import words
from basketloom.functions.time_spans import window_start_timestamp
from basketloom.operators.naive_bayes import NaiveBayesModel
from basketloom.operators.partitioning import repartition_if_small
from basketloom.operators.term_weights import as_values, token_occurrences
from basketloom.sources import files
from basketloom.sources.streams import LineSource
from basketloom.sources.tables import empty_table
from basketloom.sources.text_files import read_count_lines, write_count_lines
from basketloom.streaming import windows
from basketloom.streaming.counters import accumulate
from basketloom.streaming.runner import (
    COUNT_INTERVAL,
    PREVIEW_ROWS,
    preview_stream,
    run_batches,
)

WINDOW_SECONDS = 10
# A frequent-items sketch that tracks n words has a count error below SKETCH_ERROR / n * total_words.
SKETCH_ERROR = 3.5


def running_word_count(
    spark: SparkSession,
    source: LineSource,
    prefix: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    drop_empty: bool = False,
) -> DataFrame:
    """Maintain cumulative word counts and write a full snapshot to ``<prefix>-<n>`` after micro-batch n.

    Returns the latest snapshot.
    """

    def write_snapshot(totals: DataFrame, batch_id: int) -> None:
        folder = f"{prefix}-{batch_id}"
        files.publish_atomically(
            spark, folder, lambda staging_path: write_count_lines(totals, staging_path)
        )
        reporting.show(
            f"Word totals after micro-batch {batch_id}",
            read_count_lines(spark, folder),
            PREVIEW_ROWS,
        )

    totals = (
        _word_stream(spark, source, drop_empty)
        .groupBy("word")
        .agg(count("*").alias("cnt"))
    )
    run_batches(totals, write_snapshot, checkpoint, interval, "complete")
    latest_path = _latest_snapshot(spark, prefix)
    return (
        read_count_lines(spark, latest_path)
        if latest_path
        else empty_table(spark, totals.schema)
    )


def frequent_words(
    spark: SparkSession,
    source: LineSource,
    prefix: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    min_share: float = 0.002,
) -> DataFrame:
    """Track the words that make up at least ``min_share`` of the stream, using fixed-size state.

    The state is a single frequent-items sketch, built per task and merged. The count error is at most
    ``min_share / 8`` of the exact ``total_words``, so a reporting threshold of ``0.75 * min_share``
    includes every frequent word and excludes any with a share below ``min_share / 2``. Each
    micro-batch's report is written to ``<prefix>-<n>``, and the latest one is returned.
    """
    max_items_tracked = math.ceil(8 * SKETCH_ERROR / min_share)
    top_k = math.ceil(2 / min_share)
    report = (
        _word_stream(spark, source)
        .agg(
            expr(f"approx_top_k(word, {top_k}, {max_items_tracked})").alias("top"),
            count("*").alias("total_words"),
        )
        .select(inline("top").alias("word", "cnt"), "total_words")
        .filter(col("cnt") >= 0.75 * min_share * col("total_words"))
    )

    def write_report(df: DataFrame, batch_id: int) -> None:
        files.publish_atomically(spark, f"{prefix}-{batch_id}", df.write.parquet)

    run_batches(report, write_report, checkpoint, interval, "complete")
    latest_path = _latest_snapshot(spark, prefix)
    return (
        spark.read.schema(report.schema).parquet(latest_path)
        if latest_path
        else empty_table(spark, report.schema)
    )


def batch_word_counts(
    spark: SparkSession,
    source: LineSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    drop_empty: bool = False,
) -> DataFrame:
    """Count words per two-second batch."""

    def count_words(lines: DataFrame) -> DataFrame:
        return windows.batch_counts(
            _words(repartition_if_small(lines), drop_empty), "word"
        )

    return accumulate(
        source.stream(spark),
        count_words,
        ["batch_start", "word"],
        output,
        checkpoint,
        interval,
    )


def sliding_word_counts(
    spark: SparkSession,
    source: LineSource,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count words in windows of ``window_seconds`` that slide every two seconds, retaining all windows."""

    def count_words(lines: DataFrame) -> DataFrame:
        return windows.sliding_counts(
            windows.batch_counts(_words(repartition_if_small(lines)), "word"),
            "word",
            window_seconds,
        )

    return accumulate(
        source.stream(spark),
        count_words,
        ["window_start", "window_end", "word"],
        output,
        checkpoint,
        interval,
    )


def watch_words(
    spark: SparkSession,
    source: LineSource,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
    window_seconds: int = WINDOW_SECONDS,
    lateness: str = "1 minute",
) -> None:
    """Print sliding word count updates without persisting them. Lines behind the watermark are dropped."""
    counts = windows.watermarked_counts(
        _word_stream(spark, source), "word", window_seconds, lateness
    )
    preview_stream(counts, checkpoint, interval, "update")


def classify_lines(
    spark: SparkSession,
    source: LineSource,
    model_path: str,
    output: str,
    checkpoint: str,
    interval: str | None = COUNT_INTERVAL,
) -> DataFrame:
    """Classify lines with a saved naive Bayes model and count them by minute and predicted label.

    Lines with no words in the model's vocabulary are skipped.
    """
    model = NaiveBayesModel.load(spark, model_path)

    def count_predictions(lines: DataFrame) -> DataFrame:
        # Deduplicate lines so each is scored once. The content hash is an ID that is stable across task retries.
        distinct_lines = (
            lines.filter(col("line_text").isNotNull())
            .groupBy(
                window_start_timestamp(col("received_at"), 60).alias("minute_start"),
                col("line_text").alias("body"),
            )
            .agg(count("*").alias("copies"))
            .withColumn("doc_id", unhex(sha2("body", 256)))
        )
        features = as_values(token_occurrences(distinct_lines))
        return (
            model.predict(features, needs_known=col("term") != "")
            .groupBy("minute_start", "pre_label")
            .agg(F.sum("copies").alias("line_cnt"))
        )

    return accumulate(
        source.stream(spark),
        count_predictions,
        ["minute_start", "pre_label"],
        output,
        checkpoint,
        interval,
    )


def _words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    tokens = lines.select("received_at", explode(words(col("line_text"))).alias("word"))
    return tokens.filter(col("word") != "") if drop_empty else tokens


def _word_stream(
    spark: SparkSession, source: LineSource, drop_empty: bool = False
) -> DataFrame:
    return _words(
        repartition_if_small(source.stream(spark), source.backlog_bytes(spark)),
        drop_empty,
    )


def _latest_snapshot(spark: SparkSession, prefix: str) -> str | None:
    folder, stem = posixpath.split(prefix)
    matches = [
        re.fullmatch(rf"{re.escape(stem)}-(\d+)", name)
        for name in files.list_names(spark, folder or ".")
    ]
    batch_ids = [int(match[1]) for match in matches if match]
    return f"{prefix}-{max(batch_ids)}" if batch_ids else None
