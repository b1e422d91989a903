"""Document toxicity scoring with a token-level conditional random field."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    octet_length,
    signum,
    struct,
    transform,
)

from basketloom.llm.batches import (
    restore_columns,
    stash_columns,
    sanitize_text,
    with_text_fields,
)
from basketloom.llm.sampling import clean_binary_labels, sample_by_hash
from basketloom.llm.toxic_tagger import (
    Tokens,
    ToxicTagger,
    tags_from_spans,
    tags_from_document_labels,
)
from basketloom.operators.partitioning import MEGABYTE, task_count
from basketloom.sources.scratch import materialize

THRESHOLD = 0.3
MAX_DOCUMENTS = 10_000
MAX_BYTES = 8 * MEGABYTE
PENALTY = 0.1
OPTIMIZER_STEPS = 40


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ToxicTagger:
    """Train the tagger on the ``doc_id, toxic`` (0 or 1) rows of ``labels``, using only text features.

    Token labels are derived from document labels (see
    :func:`basketloom.llm.toxic_tagger.tags_from_document_labels`). Training uses whole documents
    sampled by id hash, capped at ``max_documents`` documents and ``max_bytes`` of text. Toxic
    documents may use up to a third of each limit.

    Null labels, null ids and labels with no matching document are ignored, and conflicting labels
    resolve to 1. For duplicate ids, the longest text is used. If either class is missing, the
    tagger flags nothing as toxic.
    """
    sample = _collect_training_sample(
        docs,
        clean_binary_labels(labels, "toxic", on_conflict=1),
        max_documents,
        max_bytes,
    )
    tokens = Tokens(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy() == 1
    return ToxicTagger.fit(
        tokens,
        tags_from_document_labels(tokens, is_toxic),
        is_toxic,
        PENALTY,
        OPTIMIZER_STEPS,
    )


def fit_toxicity_model_on_spans(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_bytes: int = MAX_BYTES
) -> ToxicTagger:
    """Train the tagger on documents with human-annotated ``toxic_spans`` (``start, end``).

    Sampling works as in :func:`fit_toxicity_model`. Rows with null ``toxic_spans`` are treated as unlabelled.
    """
    labels = docs.select("doc_id", signum(array_size("toxic_spans")).alias("toxic"))
    spans = transform("toxic_spans", lambda span: struct(span["start"], span["end"]))
    annotated_docs = docs.select(
        "doc_id",
        "text",
        spans.cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    sample = _collect_training_sample(
        annotated_docs,
        clean_binary_labels(labels, "toxic", on_conflict=1),
        max_documents,
        max_bytes,
        "spans",
    )
    tokens = Tokens(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy() == 1
    return ToxicTagger.fit(
        tokens,
        tags_from_spans(tokens, sample["spans"].combine_chunks()),
        is_toxic,
        PENALTY,
        OPTIMIZER_STEPS,
    )


def score_toxicity(
    docs: DataFrame, tagger: ToxicTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``toxic_spans`` (``start, end, probability``).

    The score pools the tokens' forward-backward marginals into the probability that the text is
    toxic. Null or empty text scores 0 and has no spans. Rows are scored independently and without
    a shuffle, so ids may be null or duplicated. Texts are never truncated, empty input returns no
    rows, and existing columns with the same names are overwritten.
    """
    fields = "score double, toxic_spans array<struct<start: long, end: long, probability: double>>"
    scored = with_text_fields(docs, partial(tagger.tag, threshold=threshold), fields)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, tagger: ToxicTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, returning only the input columns."""
    return restore_columns(
        score_toxicity(stash_columns(docs), tagger, threshold).filter("predicted = 0"),
        docs,
    )


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    *extra_columns: str,
) -> pa.Table:
    """Collect sampled ``label, text`` and ``extra_columns``. Sizes are fetched first so only texts that fit are collected."""
    size = octet_length(sanitize_text()).alias("size")
    doc_sizes = (
        docs.groupBy("doc_id").agg(F.max(size).alias("size")).join(labels, "doc_id")
    )
    doc_sizes = materialize(doc_sizes.coalesce(task_count(labels)), "labelled")
    class_samples = []
    remaining_docs = max_documents
    remaining_bytes = max_bytes
    for label, budget_divisor in ((1, 3), (0, 1)):
        eligible = doc_sizes.filter(
            (col("label") == label) & (col("size") <= remaining_bytes // budget_divisor)
        )
        candidates = sample_by_hash(
            eligible, remaining_docs // budget_divisor
        ).toArrow()
        class_samples.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy())
                <= remaining_bytes // budget_divisor
            )
        )
        remaining_docs = remaining_docs - len(class_samples[-1])
        remaining_bytes = remaining_bytes - int(
            class_samples[-1]["size"].to_numpy().sum()
        )
    sampled_labels = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples).combine_chunks().select(["doc_id", "label"])
    )
    rows = docs.select(
        "doc_id",
        struct(size, sanitize_text().alias("text"), *extra_columns).alias("row"),
    )
    sample = (
        rows.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("row").alias("row"))
    )
    return sample.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
