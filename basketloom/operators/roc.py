"""ROC curves and AUC for DataFrames with a numeric ``score`` and a ``label`` of 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    from_json,
    lit,
    try_divide,
)

from basketloom.functions.numbers import rank_key
from basketloom.operators.joins import join_lookup
from basketloom.operators.ranking import running_totals
from basketloom.sources.scratch import materialize

QUANTILE_ACCURACY = 10_000
# Relative epsilon subtracted from each bin threshold, so that scores that differ only by
# floating-point error land in the same bin.
THRESHOLD_NUDGE = 1e-12
# Fraction of rows sampled to detect frequent scores. Affects only where a score is counted, not the result.
FREQUENT_SCORE_SAMPLE = 0.01


def score_steps(
    scored: DataFrame, group: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Materialize label counts and their running totals per distinct score, in descending score order.

    Each distinct value of the ``group`` columns gets a separate curve. For high-cardinality scores,
    such as model predictions, set ``tasks`` to the number of partitions to aggregate and sort with.
    ``scored`` is then scanned three times, so it should be materialized.
    """
    counts = (
        _repartitioned_label_counts(scored, group, tasks)
        if tasks
        else _label_counts(scored, group)
    )
    totals = {
        "point_no": lit(1),
        "true_pos": col("positives"),
        "false_pos": col("negatives"),
    }
    return materialize(
        running_totals(counts, [desc("threshold")], totals, group, tasks), "score_steps"
    )


def roc_points(steps: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve from :func:`score_steps`: the origin plus one point per distinct score.

    Groups that contain only one class are omitted.
    """
    totals = steps.groupBy(*group).agg(
        F.max("true_pos").alias("all_pos"), F.max("false_pos").alias("all_neg")
    )
    if group:
        steps = join_lookup(steps, totals, group)
    else:
        steps = steps.withColumns(
            {name: lit(cnt or 0) for name, cnt in totals.first().asDict().items()}
        )

    points = steps.filter((col("all_pos") > 0) & (col("all_neg") > 0))
    origins = points.filter(col("point_no") == 1).withColumns(
        {
            "point_no": lit(0),
            "threshold": lit(None),
            "true_pos": lit(0),
            "false_pos": lit(0),
        }
    )
    return origins.unionByName(points).select(
        *group,
        "point_no",
        "threshold",
        "true_pos",
        "false_pos",
        try_divide("true_pos", "all_pos").alias("tpr"),
        try_divide("false_pos", "all_neg").alias("fpr"),
    )


def roc_auc(steps: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC from :func:`score_steps`: the probability that a positive ranks above a negative.

    Ties count as 0.5. ``auc`` is null for groups that contain only one class.
    """
    concordant_pairs = col("negatives") * (col("true_pos") - col("positives") / 2)
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return steps.groupBy(*group).agg(
        positives.alias("positive_cnt"),
        negatives.alias("negative_cnt"),
        try_divide(F.sum(concordant_pairs), positives.cast("double") * negatives).alias(
            "auc"
        ),
    )


def auc_per_feature(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact univariate AUC of each feature, comparing values at nine decimal places."""
    rounded = df.select(
        "label", *[rank_key(col(name)).alias(name) for name in features]
    )
    scored = rounded.unpivot("label", list(features), "feature", "score")
    feature_aucs = roc_auc(score_steps(scored, ["feature"]), ["feature"])
    feature_names = df.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    return feature_names.join(feature_aucs, "feature", "left").fillna(
        0, ["positive_cnt", "negative_cnt"]
    )


def binned_roc_points(scored: DataFrame, max_points: int = 1_000) -> DataFrame:
    """Approximate the ROC curve with the origin plus at most ``max_points`` points.

    Half of the thresholds are quantiles of the positive scores and half of the negative scores.
    Each bin therefore holds only a small fraction of either class, regardless of class imbalance,
    which bounds the AUC error to about ``2 / max_points``. TPR and FPR are exact at each threshold.
    ``scored`` is scanned twice, so it should be materialized.
    """
    bins_per_label = max_points // 2
    probabilities = [i / bins_per_label for i in range(1, bins_per_label)]
    quantiles = expr(
        f"percentile_approx(score, array({', '.join(map(str, probabilities))}), {QUANTILE_ACCURACY})"
    )
    label_quantiles = scored.groupBy(col("label") == 1).agg(
        array_append(quantiles, F.min("score"))
    )
    scores = {
        score for _, label_scores in label_quantiles.collect() for score in label_scores
    }
    thresholds = sorted({score - abs(score) * THRESHOLD_NUDGE for score in scores}) or [
        0.0
    ]

    splits = [float("-inf"), *thresholds, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(
        scored
    )
    points = roc_points(score_steps(binned.select("label", col("bin").alias("score"))))
    bin_thresholds = from_json(lit(str(thresholds)), "array<double>")
    return points.select(
        col("point_no").cast("int"),
        element_at(bin_thresholds, col("threshold").cast("int")).alias("threshold"),
        "tpr",
        "fpr",
    )


def _label_counts(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group, col("score").alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _repartitioned_label_counts(
    scored: DataFrame, group: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by score before counting labels, so that no task holds every score of an input split.

    Any score frequent enough to fill a partition appears among the ``tasks`` quantiles. Those few
    hot keys are pre-aggregated before the shuffle instead, to avoid skew.
    """
    sample = scored.select("score").sample(FREQUENT_SCORE_SAMPLE, seed=0)
    quantiles = sample.approxQuantile(
        "score", [i / tasks for i in range(tasks)], 1 / QUANTILE_ACCURACY
    )
    is_frequent = col("score").isNull() | col("score").isin(quantiles)
    infrequent = scored.filter(~is_frequent).repartition(tasks, *group, "score")
    return _label_counts(infrequent, group).union(
        _label_counts(scored.filter(is_frequent), group)
    )
