"""Jobs that predict whether a user buys a product in their next order."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from basketloom import reporting
from basketloom.functions.numbers import split_name
from basketloom.operators import baskets, logistic, roc
from basketloom.operators.baskets import PAIR_KEY
from basketloom.operators.joins import join_lookup
from basketloom.operators.logistic import LogisticModel, fit_logistic
from basketloom.operators.partitioning import small_task_count
from basketloom.operators.purchase_labels import FEATURES, PAIR_FEATURES, training_set
from basketloom.operators.ranking import order_by_score_desc, number_rows
from basketloom.sources import schemas
from basketloom.sources.scratch import materialize
from basketloom.sources.tables import read_table

SEED = 42
TRAIN_SHARE = 0.7
QUICK_ITERATIONS = 10
L1_SHARES = {"l2": 0.0, "mixed": 0.5, "l1": 1.0}


class EvaluationResult(NamedTuple):
    """Predictions, coefficients and evaluation metrics from one training run."""

    predictions: DataFrame
    coefficients: DataFrame
    losses: DataFrame
    roc_points: DataFrame
    roc_areas: DataFrame


def build_training_set(
    spark: SparkSession, orders: str, priors: str, trains: str
) -> DataFrame:
    """Build features and labels from the raw tables. IDs may be numbers or strings."""
    read_input = partial(read_table, spark, text_ids=True)
    return training_set(
        read_input(
            orders,
            schemas.BASKET_ORDERS,
            ["order_id", "user_id", "days_since_prior_order"],
        ),
        read_input(priors, schemas.PRIORS, ["order_id", "product_id", "reordered"]),
        read_input(trains, schemas.TRAINS),
    )


def materialize_training_set(
    spark: SparkSession, orders: str, priors: str, trains: str
) -> DataFrame:
    """Materialize the result of :func:`build_training_set` to avoid recomputing it on each training pass."""
    return materialize(
        build_training_set(spark, orders, priors, trains), "training_set"
    )


def train_and_assess(
    spark: SparkSession,
    orders: str,
    priors: str,
    trains: str,
    seed: int = SEED,
    max_iterations: int = QUICK_ITERATIONS,
) -> EvaluationResult:
    """Fit the purchase model on 70% of the user-product pairs and evaluate it on both splits.

    All result tables are empty unless the training split contains both classes.
    """
    pairs = materialize_training_set(spark, orders, priors, trains)
    pairs = pairs.withColumn("split_name", split_name(PAIR_KEY, TRAIN_SHARE, seed))
    model = fit_logistic(
        pairs.filter(col("split_name") == "train"), FEATURES, max_iterations
    )
    predictions = _score_pairs(pairs, model).select(
        *PAIR_KEY, "label", "split_name", "probability"
    )

    scored_pairs = predictions.withColumnRenamed("probability", "score")
    roc_steps = roc.score_steps(scored_pairs, ["split_name"], small_task_count(pairs))
    evaluation = EvaluationResult(
        predictions,
        logistic.coefficient_table(spark, model),
        logistic.loss_table(spark, model),
        roc.roc_points(roc_steps, ["split_name"]),
        roc.roc_auc(roc_steps, ["split_name"]),
    )
    reporting.show("Weights and intercept", evaluation.coefficients)
    reporting.show("Loss per iteration", evaluation.losses, max_iterations + 1)
    for split in ("train", "test"):
        reporting.show(
            f"ROC points, {split}",
            evaluation.roc_points.filter(col("split_name") == split),
        )
    reporting.show("Area under the ROC curve", evaluation.roc_areas)
    return evaluation


def compare_penalties(
    spark: SparkSession, orders: str, priors: str, trains: str, strength: float = 0.01
) -> DataFrame:
    """Fit ridge, elastic net and lasso models on all pairs to compare which coefficients stay non-zero."""
    pairs = materialize_training_set(spark, orders, priors, trains)
    fit = partial(fit_logistic, pairs, FEATURES, penalty=strength)
    models = logistic.fit_concurrently(
        spark,
        {name: partial(fit, l1_share=l1_ratio) for name, l1_ratio in L1_SHARES.items()},
    )
    coefficient_tables = [
        logistic.coefficient_table(spark, model).select(lit(name).alias("penalty"), "*")
        for name, model in models.items()
    ]
    return reduce(DataFrame.unionByName, coefficient_tables)


def compare_feature_sets(
    spark: SparkSession, orders: str, priors: str, trains: str
) -> DataFrame:
    """Evaluate on held-out users whether user-product features improve repeat purchase predictions.

    Users whose ID ends in 0 to 6 form the training split and all others form the test split.
    The result is empty unless both splits contain both classes.
    """
    order_headers = read_table(spark, orders, schemas.BASKET_ORDERS)
    order_lines = read_table(spark, priors, schemas.PRIORS)
    pair_features = baskets.compute_user_product_features(
        baskets.build_purchase_lines(order_headers, order_lines)
    )
    pairs = training_set(
        order_headers, order_lines, read_table(spark, trains, schemas.TRAINS)
    )
    pairs = pairs.join(
        pair_features.select(*PAIR_KEY, *PAIR_FEATURES).dropna(), PAIR_KEY
    )
    pairs = materialize(pairs, "repeat_pairs")

    is_train = pmod("user_id", lit(10)) < 7
    feature_sets = {"base": FEATURES, "cross": FEATURES + PAIR_FEATURES}
    models = logistic.fit_concurrently(
        spark,
        {
            name: partial(fit_logistic, pairs.filter(is_train), columns)
            for name, columns in feature_sets.items()
        },
    )
    if None in models.values() or not logistic.has_both_labels(pairs.filter(~is_train)):
        pairs = pairs.limit(0)
    scored_pairs = pairs.select(
        "label",
        when(is_train, "train").otherwise("test").alias("split_name"),
        *[_probability(model).alias(name) for name, model in models.items()],
    ).unpivot(["label", "split_name"], list(models), "feature_set", "score")
    group_columns = ["feature_set", "split_name"]
    return roc.roc_auc(
        roc.score_steps(scored_pairs, group_columns, small_task_count(pairs)),
        group_columns,
    ).select(
        *group_columns,
        (col("positive_cnt") + col("negative_cnt")).alias("pair_cnt"),
        "positive_cnt",
        "auc",
    )


def predict_next_basket(
    spark: SparkSession, orders: str, priors: str, trains: str, model_path: str
) -> DataFrame:
    """Rank previously purchased products for users whose next order is unknown.

    Target users have an order in the ``test`` set. The model is fitted on all other users, saved to
    ``model_path`` and reloaded for scoring.
    """
    target_users = (
        read_table(
            spark, orders, schemas.BASKET_ORDERS, ["user_id", "eval_set"], text_ids=True
        )
        .filter(col("eval_set") == "test")
        .select("user_id", lit(True).alias("is_target"))
        .distinct()
    )
    pairs = join_lookup(
        build_training_set(spark, orders, priors, trains),
        target_users,
        "user_id",
        "left",
    )
    pairs = materialize(pairs, "training_set")
    model = fit_logistic(pairs.filter(col("is_target").isNull()), FEATURES)
    if model:
        model.save(spark, model_path)
        model = LogisticModel.load(spark, model_path)
    scored_pairs = _score_pairs(pairs.filter("is_target"), model).select(
        *PAIR_KEY, "probability"
    )
    sort_order = order_by_score_desc("probability", "product_id")
    return number_rows(
        scored_pairs,
        sort_order,
        "product_rank",
        ["user_id"],
        tasks=small_task_count(pairs),
    )


def _probability(model: LogisticModel | None) -> Column:
    return model.probability() if model else lit(None).cast("double")


def _score_pairs(pairs: DataFrame, model: LogisticModel | None) -> DataFrame:
    return (pairs if model else pairs.limit(0)).withColumn(
        "probability", _probability(model)
    )
