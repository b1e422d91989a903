"""A document quality classifier based on co-training (Blum and Mitchell 1998).

The text view is a logistic regression on text features. The metadata view is naive Bayes on page
metadata, such as source, language and size. In each round, both views pseudo-label the unlabelled
documents they predict with high confidence, and each is refitted with the other's pseudo-labels.

The labelled set is a bounded sample, and all other documents are treated as unlabelled. Each round is
one aggregation over their materialized features, and only fixed-size sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    log2,
    lower,
    pmod,
    rint,
    signum,
    struct,
    try_parse_url,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from basketloom.llm.arrays import buffer_to_strings, strings_to_buffer, sigmoid
from basketloom.llm.batches import (
    Fields,
    restore_columns,
    stash_columns,
    sum_over_partitions,
    with_text_fields,
)
from basketloom.llm.quality_features import NUM_FEATURES, extract_text_features
from basketloom.llm.quality_views import (
    METADATA_BUCKETS,
    PseudoLabelStats,
    MetadataView,
    TextView,
)
from basketloom.llm.sampling import clean_binary_labels, sample_by_hash
from basketloom.operators.partitioning import task_count
from basketloom.sources.scratch import materialize

METADATA_COLUMNS = ("source", "lang", "n_chars")
MIN_SCORE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Both fitted views, the prior log odds of good quality, and each view's pseudo-label count per round."""

    metadata: tuple[str, ...]
    text_view: TextView
    metadata_view: MetadataView
    prior: float
    exchanged: tuple[tuple[int, int], ...] = ()

    def score(self, texts: pa.Array, metadata_keys: pa.ListArray) -> Fields:
        """Return the probability of good quality per calibrated view and combined, assuming independent views."""
        features = extract_text_features(texts)
        text_logits = self.text_view.log_odds(features)
        metadata_logits = self.metadata_view.log_odds(_lists_to_matrix(metadata_keys))
        has_words = features.any(axis=1)
        return {
            "text_score": sigmoid(text_logits) * has_words,
            "metadata_score": sigmoid(metadata_logits),
            "score": sigmoid(text_logits + metadata_logits - self.prior) * has_words,
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    rounds: int = 3,
    confidence: float = 0.95,
    pseudo_label_weight: float = 0.5,
    max_labelled: int = 20_000,
) -> QualityModel:
    """Co-train a quality model on ``docs``, using ``labels`` with columns ``doc_id, quality`` (0 or 1).

    ``metadata_cols`` names columns of ``docs``. Numbers are bucketed on a log scale, URLs are reduced
    to their host, and null is its own category. At most ``max_labelled`` labelled documents, sampled
    by id hash, are collected. A view emits a pseudo-label if its calibrated probability is at least
    ``confidence``. Pseudo-labels are weighted by ``pseudo_label_weight`` relative to true labels.

    Null labels, null ids and labels without a matching document are ignored, and conflicting labels
    resolve to 0. Labelled rows are deduplicated by id. Texts without words are excluded from training.
    With no labels, every text that has words scores 0.5.
    """
    featurized = docs.select(
        "doc_id", "text", _hash_metadata(docs, metadata_cols).alias("keys")
    )
    featurized = materialize(
        with_text_fields(featurized, _pack_features, "features binary").drop("text"),
        "features",
    )
    matched_labels = (
        featurized.select("doc_id")
        .distinct()
        .join(clean_binary_labels(labels, "quality", on_conflict=0), "doc_id")
    )
    matched_labels = materialize(
        matched_labels.coalesce(task_count(labels)), "labelled"
    )
    sampled_labels = broadcast(
        materialize(sample_by_hash(matched_labels, max_labelled), "sample")
    )

    min_row = F.min(struct("features", "keys")).alias("row")
    sample = (
        featurized.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(min_row)
    )
    sample = (
        sample.select(xxhash64("doc_id").alias("draw"), "label", "row.*")
        .toArrow()
        .sort_by("draw")
    )
    features = _unpack_features(sample["features"].combine_chunks())
    metadata_keys = sample["keys"].combine_chunks()
    has_words = features.any(axis=1)
    features = features[has_words]
    metadata_keys = _lists_to_matrix(metadata_keys)[has_words]
    targets = sample["label"].to_numpy()[has_words].astype(float)

    prior = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    model = QualityModel(
        tuple(metadata_cols),
        TextView.fit(features, targets),
        MetadataView.fit(metadata_keys, targets),
        prior,
    )
    unlabelled = featurized.join(sampled_labels, "doc_id", "left_anti").select(
        "features", "keys"
    )
    for _ in range(rounds):
        accumulate_stats = partial(
            _accumulate_pseudo_label_stats, model=model, confidence=confidence
        )
        pseudo_stats = PseudoLabelStats(
            sum_over_partitions(unlabelled, accumulate_stats, PseudoLabelStats.SIZE)
        )
        model = replace(
            model,
            text_view=TextView.fit(
                features, targets, pseudo_stats, pseudo_label_weight
            ),
            metadata_view=MetadataView.fit(
                metadata_keys, targets, pseudo_stats, pseudo_label_weight
            ),
            exchanged=(
                *model.exchanged,
                tuple(int(count) for count in pseudo_stats.labels_given),
            ),
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``text_score``, ``metadata_score``, the combined ``score``, and ``kept`` (``score >= min_score``).

    Null, empty and whitespace-only texts score 0. Rows are scored independently without a shuffle,
    so ids may be null or duplicated. Texts are never truncated, empty input returns no rows, and
    the added columns overwrite existing columns of the same name.
    """
    schema = "text_score double, metadata_score double, score double"
    scored = with_text_fields(
        docs, model.score, schema, [_hash_metadata(docs, model.metadata)]
    )
    return scored.withColumn("kept", col("score") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with only the input columns."""
    return restore_columns(
        score_quality(stash_columns(docs, model.metadata), model, min_score).filter(
            "kept"
        ),
        docs,
    )


def _hash_metadata(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Return an array with the hash bucket of each metadata value."""

    def normalize(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            number = col(name).cast("double")
            return rint(2 * signum(number) * log2(1 + F.abs(number)))
        text = col(name).cast("string")
        return when(
            text.contains("://"), lower(try_parse_url(text, lit("HOST")))
        ).otherwise(text)

    buckets = [
        pmod(xxhash64(lit(name), normalize(name)), lit(METADATA_BUCKETS))
        for name in metadata_cols
    ]
    return array(*buckets).cast("array<int>")


def _accumulate_pseudo_label_stats(
    batches: Iterator[pa.RecordBatch], model: QualityModel, confidence: float
) -> np.ndarray:
    pseudo_stats = PseudoLabelStats()
    logit_threshold = np.log(confidence / (1 - confidence))
    for batch in batches:
        features = _unpack_features(batch["features"])
        metadata_keys = _lists_to_matrix(batch["keys"])
        has_words = features.any(axis=1)
        text_logits = model.text_view.log_odds(features)
        metadata_logits = model.metadata_view.log_odds(metadata_keys)
        is_confident = has_words & (np.abs(text_logits) >= logit_threshold)
        pseudo_stats.teach_metadata_view(
            metadata_keys[is_confident], text_logits[is_confident] > 0
        )
        is_confident = has_words & (np.abs(metadata_logits) >= logit_threshold)
        pseudo_stats.teach_text_view(
            model.text_view, features[is_confident], metadata_logits[is_confident] > 0
        )
    return pseudo_stats.sums


def _pack_features(texts: pa.Array) -> Fields:
    features = extract_text_features(texts)
    return {
        "features": buffer_to_strings(
            features.view(np.uint8), np.arange(len(texts) + 1) * features.strides[0]
        )
    }


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return strings_to_buffer(packed)[0].view(np.float16).reshape(-1, NUM_FEATURES)


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(1, len(lists)))
