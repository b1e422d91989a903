"""Queries that label user-product pairs and train and evaluate the purchase model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketloom.functions.numbers import RANK_PLACES, split_name
from basketloom.jobs import purchase_model as jobs
from basketloom.operators import logistic, purchase_labels, roc
from basketloom.operators.baskets import PAIR_KEY
from basketloom.operators.purchase_labels import FEATURES
from basketloom.sources.scratch import materialize, scratch_path
from basketloom.sources.tables import load, table_path

TABLES = ("basket_orders", "priors", "trains")


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user-product pair by whether it appears in the target order."""
    return purchase_labels.label_pairs(
        *[load(spark, data_dir, name) for name in TABLES]
    )


def split_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled pairs to a 70/30 train/test split that stays stable as the data grows."""
    split_col = split_name(PAIR_KEY, jobs.TRAIN_SHARE, jobs.SEED)
    return label_pairs(spark, data_dir).withColumn("split_name", split_col)


def purchase_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled pairs with five user and three product features, as columns and as an array."""
    pairs = purchase_labels.training_set(
        *[load(spark, data_dir, name) for name in TABLES]
    )
    return pairs.withColumn("features", logistic.feature_array(FEATURES))


def purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of all pairs with a model trained on 70% of them."""
    return jobs.train_and_assess(spark, *_source_paths(data_dir)).predictions


def purchase_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the purchase model on the train and test splits."""
    return jobs.train_and_assess(spark, *_source_paths(data_dir)).roc_areas


def purchase_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model to convergence on all pairs and return its coefficients."""
    pairs = jobs.materialize_training_set(spark, *_source_paths(data_dir))
    return logistic.coefficient_table(spark, logistic.fit_logistic(pairs, FEATURES))


def purchase_model_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss over ten iterations, for checking convergence."""
    pairs = jobs.materialize_training_set(spark, *_source_paths(data_dir))
    return logistic.loss_table(
        spark, logistic.fit_logistic(pairs, FEATURES, jobs.QUICK_ITERATIONS)
    )


def purchase_model_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchase model's coefficients under L2, elastic net and L1 regularization."""
    return jobs.compare_penalties(spark, *_source_paths(data_dir))


def purchase_model_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area under the ROC curve with and without user-by-product features."""
    return jobs.compare_feature_sets(spark, *_source_paths(data_dir))


def predict_next_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank previously ordered products by purchase probability for users whose next order is unknown."""
    return jobs.predict_next_basket(
        spark, *_source_paths(data_dir), scratch_path(spark, "purchase_model")
    )


def purchase_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of a baseline that ranks pairs by product reorder rate."""
    pairs = purchase_training_set(spark, data_dir)
    return roc.roc_points(
        roc.score_steps(
            pairs.withColumn("score", F.round("prod_rod_rate", RANK_PLACES))
        )
    )


def purchase_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ROC curve (at most 1,000 bins) for reorder rate divided by the user's distinct product count."""
    score = (col("prod_rod_rate") / col("u_prod_uni_size")).alias("score")
    scored_pairs = purchase_training_set(spark, data_dir).select("label", score)
    return roc.binned_roc_points(materialize(scored_pairs, "scores"))


def purchase_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact area under the ROC curve of each feature used alone."""
    return roc.auc_per_feature(purchase_training_set(spark, data_dir), FEATURES)


def _source_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in TABLES]
