"""Naive Bayes with the model stored as two DataFrames, so the vocabulary need not fit on one machine.

Documents use the long format ``doc_id, term, value``; training documents also have a ``label``.
Both variants reduce to the same linear form, in which only observed label-term pairs need a weight::

    score = bias + unseen * (sum of the document's values) + sum(value * weight)
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
)

from basketloom.functions.numbers import rank_key
from basketloom.operators.joins import join_lookup
from basketloom.operators.linear_scores import (
    get_document_columns,
    is_model_term,
    score_classes,
    group_weights_by_term,
)
from basketloom.operators.ranking import materialize_with_ids
from basketloom.sources.scratch import materialize


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted naive Bayes classifier.

    ``classes`` contains each label's ``bias``, its ``unseen`` score for vocabulary terms not observed
    with that label, and its ``unknown`` score for out-of-vocabulary terms. ``terms`` contains the
    weight of each observed label-term pair as an offset from ``unseen``.
    """

    classes: DataFrame
    terms: DataFrame
    class_count: int

    def predict(
        self, term_values: DataFrame, needs_known: Column | None = None
    ) -> DataFrame:
        """Return each document's predicted label ``pre_label``, score ``raw_pred`` and posterior ``prob``.

        Ties are broken by the smallest label. A model with no labels returns no rows. If ``needs_known``
        is set, a document is scored only if one of its in-vocabulary terms satisfies that condition.
        """
        doc_cols = get_document_columns(term_values)
        value = col("value")
        extra_sums = {
            "known": when(is_model_term(), value),
            "other": when(~is_model_term(), value),
        }
        has_evidence = lit(True)
        if needs_known is not None:
            extra_sums["evidence"] = when(is_model_term() & needs_known, 1)
            has_evidence = col("evidence") > 0

        score = (
            col("bias")
            + col("unseen") * col("known")
            + col("unknown") * col("other")
            + col("dot")
        )
        top_prediction = F.min(
            struct(-rank_key(col("raw_pred")), "pre_label", "raw_pred")
        )
        # Subtract the best score before exponentiating to avoid underflow on long documents.
        normalizer = aggregate(
            "scores", lit(0.0), lambda acc, x: acc + exp(x - col("best.raw_pred"))
        )
        return (
            score_classes(
                term_values, self.terms, self.classes, self.class_count, extra_sums
            )
            .filter(has_evidence)
            .withColumn("raw_pred", score)
            .groupBy(doc_cols)
            .agg(top_prediction.alias("best"), collect_list("raw_pred").alias("scores"))
            .select(
                *doc_cols,
                "best.pre_label",
                "best.raw_pred",
                (1 / normalizer).alias("prob"),
            )
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.classes.write.parquet(posixpath.join(path, "classes"))
        self.terms.write.parquet(posixpath.join(path, "terms"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        """Load a model written by :meth:`save`."""
        classes = spark.read.parquet(posixpath.join(path, "classes"))
        return cls(
            classes, spark.read.parquet(posixpath.join(path, "terms")), classes.count()
        )


class LabelStatistics:
    """Sufficient statistics for naive Bayes, computed in one aggregation over the training data.

    ``documents`` has one ``label`` row per training document and ``term_values`` contains their terms.
    """

    def __init__(
        self, documents: DataFrame, term_values: DataFrame, smoothing: float = 1.0
    ) -> None:
        if smoothing <= 0:
            raise ValueError(f"smoothing must be positive, not {smoothing}")
        self.smoothing = smoothing
        is_term = col("term").isNotNull()
        amount = col("amount")
        # Add a null-term row per document so that the same aggregation also counts documents.
        rows = term_values.filter(is_term).select("label", "term", "value")
        rows = rows.union(documents.select("label", lit(None), lit(1)))
        sums = materialize(
            rows.groupBy("label", "term").agg(F.sum("value").alias("amount")),
            "label_sums",
        )

        document_cnt = coalesce(F.sum(when(~is_term, amount)), lit(0)).alias(
            "document_cnt"
        )
        labels = sums.groupBy("label").agg(
            document_cnt, F.sum(when(is_term, amount).otherwise(0)).alias("total")
        )
        self._labels, self._label_count = materialize_with_ids(labels, "class_no")
        self._document_count, self._term_count = sums.agg(
            document_cnt, count_distinct("term")
        ).first()
        self._cells = join_lookup(sums.filter(is_term), self._labels, "label")

    def multinomial(self, hash_buckets: int | None = None) -> NaiveBayesModel:
        """Fit a multinomial model, where a document is a bag of terms drawn from its label's distribution.

        Terms absent from the training data are ignored unless feature hashing is used. In that case,
        all ``hash_buckets`` count as part of the vocabulary, including empty ones.
        """
        unseen = self._log_unseen(hash_buckets or self._term_count)
        scores = {
            "bias": self._log_prior(),
            "unseen": unseen,
            "unknown": unseen if hash_buckets else lit(0.0),
        }
        return self._model(self._labels.withColumns(scores), self._log_gain())

    def bernoulli(self) -> NaiveBayesModel:
        """Fit a Bernoulli model, where each vocabulary term is present or absent. All values must be 1.

        The bias is the score of an empty document. Each term that is present adds its log-odds,
        which replaces the contribution of its absence to the bias.
        """
        document_cnt = col("document_cnt")
        smoothing = self.smoothing
        log_unseen_absence = log1p(-smoothing / (document_cnt + 2 * smoothing))
        # Log ratio of a term's absence probability to that of a term never observed with the label.
        log_absence_ratio = log1p(-col("amount") / (document_cnt + smoothing))
        absence_sums = self._cells.groupBy("class_no").agg(
            F.sum(log_absence_ratio).alias("absences")
        )
        scores = {
            "bias": self._log_prior()
            + self._term_count * log_unseen_absence
            + coalesce("absences", lit(0.0)),
            "unseen": log(smoothing / (document_cnt + smoothing)),
            "unknown": lit(0.0),
        }
        classes = self._labels.join(absence_sums, "class_no", "left").withColumns(
            scores
        )
        return self._model(classes, self._log_gain() - log_absence_ratio)

    def parameter_table(self) -> DataFrame:
        """Return the multinomial parameters in readable form, with one row per observed label-token pair."""
        unseen = self._log_unseen(self._term_count)
        return self._cells.select(
            "label",
            col("term").alias("token"),
            col("amount").alias("token_cnt"),
            (unseen + self._log_gain()).alias("log_likelihood"),
            unseen.alias("log_unseen"),
            self._log_prior().alias("log_prior"),
        )

    def _log_prior(self) -> Column:
        smoothed_total = (
            self._document_count + max(self._label_count, 1) * self.smoothing
        )
        return log(col("document_cnt") + self.smoothing) - math.log(smoothed_total)

    def _log_unseen(self, vocabulary_size: int) -> Column:
        return log(
            self.smoothing / (col("total") + max(vocabulary_size, 1) * self.smoothing)
        )

    def _log_gain(self) -> Column:
        return log1p(col("amount") / self.smoothing)

    def _model(self, classes: DataFrame, weight: Column) -> NaiveBayesModel:
        weights = self._cells.select(
            "class_no", "term", weight.alias("weight"), col("amount").alias("frequency")
        )
        return NaiveBayesModel(
            classes.select(
                "class_no", col("label").alias("pre_label"), "bias", "unseen", "unknown"
            ),
            group_weights_by_term(weights, self._label_count),
            self._label_count,
        )
