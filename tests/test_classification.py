import math
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from basketloom.jobs.classification import classify_hashed
from basketloom.operators import corpus, linear_scores
from basketloom.operators.naive_bayes import LabelStatistics
from basketloom.plans import news, news_sql
from basketloom.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_checks_concurrently,
    read_table_rows,
    write_tables,
)

UINT32_MASK = 0xFFFFFFFF


def bucket(token, num_buckets=1 << 18):
    """Return the token's Murmur3 hash bucket (seed 42), sign-extending each trailing byte and mixing it as a block."""

    def rotate_left(value, bits):
        value &= UINT32_MASK
        return (value << bits | value >> 32 - bits) & UINT32_MASK

    data, state = token.encode(), 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = (state ^ len(data)) & UINT32_MASK
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & UINT32_MASK
    return state % num_buckets


def count_tokens_by_bucket(data_dir, num_buckets=1 << 18):
    return {
        doc_id: Counter(
            bucket(token, num_buckets) for token in text.split("##@@##")[0].split(" ")
        )
        for doc_id, text in read_table_rows(data_dir, "news_labeled")
        if text is not None
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hashed_term_counts_match_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = [
        (doc_id, *entry)
        for doc_id, counts in count_tokens_by_bucket(folder).items()
        for entry in counts.items()
    ]
    assert bucket("") == 249180
    assert_same_rows(news.hashed_term_counts(spark, folder), expected)
    assert_same_rows(
        news.hashed_term_counts(spark, folder, binary=True),
        [(*row[:2], 1) for row in expected],
    )


def test_naive_bayes_parameters_match_known_values(spark):
    documents_df = make_dataframe(spark, [("x",), ("y",), ("y",)], "label string")
    term_counts = [("x", "a", 3), ("y", "b", 3), ("y", "a", 1), ("y", "b", 3)]
    term_counts_df = make_dataframe(
        spark, term_counts, "label string, term string, value int"
    )
    assert_same_rows(
        LabelStatistics(documents_df, term_counts_df).parameter_table(),
        [
            ("x", "a", 3, math.log(0.8), math.log(0.2), math.log(0.4)),
            ("y", "a", 1, math.log(2 / 9), math.log(1 / 9), math.log(0.6)),
            ("y", "b", 6, math.log(7 / 9), math.log(1 / 9), math.log(0.6)),
        ],
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hashed_classifier_matches_mllib(spark, request, folder):
    folder, num_buckets = request.getfixturevalue(folder), 512
    results = collect_sorted_rows(
        classify_hashed(spark, table_path(folder, "news_labeled"), buckets=num_buckets)
    )
    vectors = {
        doc_id: Vectors.sparse(num_buckets, dict(counts))
        for doc_id, counts in count_tokens_by_bucket(folder, num_buckets).items()
    }
    train_rows = [
        (doc_id, label) for doc_id, label, split, _, _ in results if split == "train"
    ]
    labels = sorted({label for _, label in train_rows})
    examples = [
        (float(labels.index(label)), vectors[doc_id]) for doc_id, label in train_rows
    ]
    model = NaiveBayes().fit(spark.createDataFrame(examples, ["label", "features"]))

    assert len(train_rows) < len(results)
    for doc_id, _, split, predicted_label, probability in results:
        if split == "train":
            assert (predicted_label, probability) == (None, None)
        else:
            probabilities = model.predictProbability(vectors[doc_id])
            assert (
                probability
                == pytest.approx(max(probabilities))
                == probabilities[labels.index(predicted_label)]
            )


def test_hashed_classifier_exceeds_min_accuracy_and_reports_metrics(
    spark, data_dir, capsys
):
    results = collect_sorted_rows(news.classify_news(spark, data_dir))
    is_correct = [
        label == predicted_label
        for _, label, split, predicted_label, _ in results
        if split == "test"
    ]
    accuracy = sum(is_correct) / len(is_correct)
    report = capsys.readouterr().out
    assert abs(len(is_correct) - 0.2 * len(results)) <= 4 * math.sqrt(
        0.16 * len(results)
    )
    assert accuracy > 0.5
    assert f"Test accuracy: {accuracy}" in report
    assert (
        f"without a label: {len(read_table_rows(data_dir, 'news_labeled')) - len(results)}"
        in report
    )


def test_hashed_classifier_handles_empty_input(spark, empty_dir):
    assert news.classify_news(spark, empty_dir).count() == 0


def test_predictions_match_sql_when_classes_span_multiple_pages(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(linear_scores, "CLASSES_PER_PAGE", 2)
    assert_matches_sql(
        news.naive_bayes_predictions(spark, odd_dir),
        news_sql.NAIVE_BAYES_PREDICTIONS,
        odd_dir,
    )


def test_label_index_rejects_null_and_unknown_labels(spark):
    label_index = corpus.index_labels(
        make_dataframe(spark, [("b",), ("b",), ("a",)], "label string")
    )
    known_labels_df = make_dataframe(spark, [("a",), ("b",)], "label string")
    assert collect_sorted_rows(
        corpus.apply_label_index(known_labels_df, label_index)
    ) == [("a", 1), ("b", 0)]
    for label in ("c", None):
        with pytest.raises(Exception, match="label is not in the index"):
            corpus.apply_label_index(
                make_dataframe(spark, [(label,)], "label string"), label_index
            ).collect()


def test_cross_validation_returns_out_of_fold_predictions(
    spark, unbroadcast, small_dir, odd_dir, empty_dir, tmp_path, capsys
):
    def predict(body, train_rows):
        doc_counts = Counter(row.label for row in train_rows)
        term_counts_by_label = defaultdict(Counter)
        for row in train_rows:
            term_counts_by_label[row.label].update(row.body.split(" "))
        vocabulary = set().union(*term_counts_by_label.values())
        known_tokens = [token for token in body.split(" ") if token in vocabulary]
        scores = {}
        for label, term_counts in sorted(term_counts_by_label.items()):
            likelihoods = [
                (term_counts[token] + 1) / (term_counts.total() + len(vocabulary))
                for token in known_tokens
            ]
            scores[label] = math.log(doc_counts[label] + 1) + sum(
                map(math.log, likelihoods)
            )
        best_label = max(
            scores, key=lambda label: round(scores[label], 9), default=None
        )
        return best_label, best_label and 1 / sum(
            math.exp(score - scores[best_label]) for score in scores.values()
        )

    def check(session, input_dir):
        rows = news.cross_validate_news_classifier(session, input_dir).collect()
        fields = [
            text.split("##@@##")
            for _, text in read_table_rows(input_dir, "news_labeled")
            if text
        ]
        assert sorted(row[:2] for row in rows) == sorted(
            tuple(parts[:2]) for parts in fields if any(parts[1:2])
        )
        assert len({(row.body, row.fold) for row in rows}) == len(
            {row.body for row in rows}
        )
        train_rows_by_fold = {
            fold: [row for row in rows if row.fold != fold] for fold in range(5)
        }
        assert_same_rows(
            rows,
            [
                (*row[:3], *predict(row.body, train_rows_by_fold[row.fold]))
                for row in rows
            ],
        )

    duplicates_dir = write_tables(
        tmp_path, news_labeled=[(1, "a b##@@##x"), (2, "a b##@@##y")]
    )
    cases = {
        "ordinary": (spark, small_dir),
        "awkward": (unbroadcast, odd_dir),
        "empty": (spark, empty_dir),
    }
    run_checks_concurrently(check, {**cases, "only reprints": (spark, duplicates_dir)})
    assert "Accuracy per fold and overall" in capsys.readouterr().out
