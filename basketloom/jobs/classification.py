"""Jobs that classify news by section using naive Bayes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from basketloom import reporting
from basketloom.functions.numbers import split_name
from basketloom.functions.text import HASH_BUCKETS
from basketloom.jobs.segmentation import read_documents, read_segmenter, read_texts
from basketloom.operators.corpus import parse_labeled_documents, parse_labeled_text
from basketloom.operators.naive_bayes import LabelStatistics, NaiveBayesModel
from basketloom.operators.partitioning import repartition_if_small
from basketloom.operators.term_weights import (
    WeightedCorpus,
    as_values,
    hash_terms,
    token_occurrences,
)
from basketloom.sources import schemas
from basketloom.sources.scratch import materialize
from basketloom.sources.tables import read_table

SEED = 42
TRAIN_FRACTION = 0.8
HOLDOUT_MODULUS = 5
NUM_FOLDS = 5


def classify_hashed(
    spark: SparkSession, corpus: str, seed: int = SEED, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Train and evaluate a classifier on hashed token counts with a random 80% training split.

    Returns every labelled document with its split; only test documents have a prediction.
    """
    parsed = materialize(
        parse_labeled_text(repartition_if_small(read_texts(spark, corpus))), "parsed"
    )
    documents = parsed.filter(col("label") != "").withColumn(
        "split_name", split_name(["doc_id"], TRAIN_FRACTION, seed)
    )
    train, test = [
        documents.filter(col("split_name") == split) for split in ("train", "test")
    ]

    model = LabelStatistics(
        train, as_values(hash_terms(token_occurrences(train), buckets))
    ).multinomial(buckets)
    predictions = model.predict(
        as_values(hash_terms(token_occurrences(test.select("doc_id", "body")), buckets))
    )
    results = documents.drop("body").join(
        predictions.drop("raw_pred"), "doc_id", "left"
    )
    results = materialize(results, "classified")

    is_correct = col("pre_label").eqNullSafe(col("label")).cast("double")
    labeled_count, accuracy = results.agg(
        count("*"), avg(when(col("split_name") == "test", is_correct))
    ).first()
    reporting.print_message(
        f"Documents without a label: {parsed.count() - labeled_count}"
    )
    reporting.print_message(f"Test accuracy: {accuracy}")
    return results


def cross_validate(
    spark: SparkSession, corpus: str, seed: int = SEED, folds: int = NUM_FOLDS
) -> DataFrame:
    """Compute out-of-fold predictions for all labelled sentences and report the accuracy.

    Only the ``sentence`` column is required. Folds are assigned by hashing the body, so duplicates cannot
    leak across folds. Tokens are counted once per fold, and each model sums the counts of its training folds.
    """
    fold = pmod(xxhash64(lit(seed).cast("long"), "body"), lit(folds)).cast("int")
    documents = parse_labeled_documents(
        repartition_if_small(read_table(spark, corpus, schemas.NEWS, ["sentence"]))
    )
    documents = materialize(
        documents.withColumns({"fold": fold, "doc_id": monotonically_increasing_id()}),
        "folds",
    )
    token_counts = (
        token_occurrences(documents)
        .groupBy("fold", "label", "term")
        .agg(count("*").alias("value"))
    )
    token_counts = materialize(token_counts, "fold_counts")

    def predict_fold(fold_index: int) -> DataFrame:
        is_test_fold = col("fold") == fold_index
        model = LabelStatistics(
            documents.filter(~is_test_fold), token_counts.filter(~is_test_fold)
        ).multinomial()
        return model.predict(
            as_values(
                token_occurrences(
                    documents.filter(is_test_fold).select("doc_id", "body")
                )
            )
        )

    predictions = documents.join(
        reduce(DataFrame.unionByName, map(predict_fold, range(folds))), "doc_id", "left"
    )
    results = materialize(
        predictions.select("body", "label", "fold", "pre_label", "prob"),
        "cross_validated",
    )
    accuracy = avg(col("pre_label").eqNullSafe(col("label")).cast("double")).alias(
        "accuracy"
    )
    reporting.show(
        "Accuracy per fold and overall",
        results.rollup("fold").agg(accuracy).orderBy("fold"),
        folds + 1,
    )
    return results


def is_held_out() -> Column:
    """Check whether a document is in the fixed holdout set (every fifth ID) used to compare model variants."""
    return col("doc_id") % HOLDOUT_MODULUS == 0


def compute_token_statistics(spark: SparkSession, corpus: str) -> LabelStatistics:
    """Compute token counts per label on the fixed training split."""
    train = _read_labeled_documents(spark, corpus).filter(~is_held_out())
    return LabelStatistics(train, as_values(token_occurrences(train)))


def train_classifier(spark: SparkSession, corpus: str, model_path: str) -> None:
    """Fit multinomial naive Bayes on the fixed training split and save the model."""
    compute_token_statistics(spark, corpus).multinomial().save(model_path)


def predict_held_out(spark: SparkSession, corpus: str, model_path: str) -> DataFrame:
    """Score the holdout set with a saved model."""
    test = _read_labeled_documents(spark, corpus).filter(is_held_out())
    return NaiveBayesModel.load(spark, model_path).predict(
        as_values(token_occurrences(test))
    )


def classify_with_bernoulli_nb(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the holdout set with Bernoulli naive Bayes, which ignores term frequency."""
    documents = _read_labeled_documents(spark, corpus)
    train = documents.filter(~is_held_out())
    test = documents.filter(is_held_out())
    model = LabelStatistics(
        train, as_values(token_occurrences(train).distinct())
    ).bernoulli()
    return model.predict(as_values(token_occurrences(test).distinct()))


def classify_with_tf_idf(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the holdout set with multinomial naive Bayes on TF-IDF weights.

    Document frequencies are computed over both splits; they do not use labels.
    """
    documents = _read_labeled_documents(spark, corpus)
    tf_idf = WeightedCorpus.fit(
        token_occurrences(documents), documents.count()
    ).values()
    model = LabelStatistics(
        documents.filter(~is_held_out()), tf_idf.filter(~is_held_out())
    ).multinomial()
    return model.predict(tf_idf.filter(is_held_out()))


def label_unsegmented(
    spark: SparkSession, corpus: str, unlabeled: str, dictionary: str
) -> DataFrame:
    """Classify unsegmented documents with a model trained on the full labelled corpus.

    The corpus is re-segmented with the same dictionary, so training and inference use consistent terms.
    """
    segmenter = read_segmenter(spark, dictionary)
    train = _read_labeled_documents(spark, corpus)
    model = LabelStatistics(
        train, as_values(segmenter.term_occurrences(train))
    ).multinomial()
    return model.predict(
        as_values(segmenter.term_occurrences(read_documents(spark, unlabeled)))
    ).drop("raw_pred")


def _read_labeled_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return parse_labeled_documents(read_texts(spark, corpus))
