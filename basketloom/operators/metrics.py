"""Classification metrics computed from a true ``label`` column and a predicted ``pre_label`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count documents by true and predicted label, including each count's fraction of the true label's total."""
    label_total = F.sum("doc_cnt").over(Window.partitionBy("label"))
    return (
        predictions.groupBy("label", "pre_label")
        .agg(count("*").alias("doc_cnt"))
        .withColumn("label_share", col("doc_cnt") / label_total)
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    A label that is never predicted has precision 0. All metrics are null for empty input.
    """
    exploded_labels = predictions.select(
        (col("label") == col("pre_label")).alias("is_right"),
        posexplode(array("label", "pre_label")).alias("role", "name"),
    )
    is_true_label = col("role") == 0
    label_counts = exploded_labels.groupBy("name").agg(
        count_if(is_true_label).alias("actual"),
        count_if(~is_true_label).alias("predicted"),
        count_if(is_true_label & col("is_right")).alias("correct"),
    )
    actual = col("actual")
    predicted = col("predicted")
    correct = col("correct")
    label_scores = {
        "accuracy": try_divide(correct, actual),
        "weighted_precision": try_divide(correct, predicted),
        "weighted_recall": try_divide(correct, actual),
        "f1": 2 * correct / (actual + predicted),
    }
    weighted_averages = [
        struct(
            lit(name).alias("metric"),
            (F.sum(coalesce(score, lit(0.0)) * actual) / F.sum(actual)).alias(
                "metric_value"
            ),
        )
        for name, score in label_scores.items()
    ]
    return label_counts.agg(array(*weighted_averages).alias("averages")).select(
        inline("averages")
    )
