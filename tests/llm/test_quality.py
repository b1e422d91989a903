import random

import numpy as np
import pytest

from basketloom.llm import quality
from basketloom.llm.arrays import sigmoid
from basketloom.llm.quality_views import calibrate
from basketloom.llm.queries import read_corpus_table
from basketloom.llm.sampling import sample_by_hash
from tests.llm.corpora import (
    SCHEMAS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    junk,
    prose,
    stored,
)
from tests.support import make_dataframe, collect_sorted_rows


def test_held_out_accuracy(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = index_rows_by_key(
        quality.score_quality(
            docs, quality.fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
        )
    )
    held_out = [row for row in stored(data_dir, "labels") if row["doc_id"] % 3 == 0]
    is_correct = [rows[row["doc_id"]]["kept"] == row["quality"] for row in held_out]
    assert np.mean(is_correct) > 0.97


def test_co_training_improves_both_views(spark):
    def make_page(doc_id):
        """Build a page row. Odd-numbered hosts are low quality; hosts 4+ and synthetic spam words occur only in unlabelled pages."""
        host = doc_id % (4 if doc_id < 200 else 8)
        rng = random.Random(doc_id)
        spam_text = " ".join(
            rng.choice([word, "pils", "bonu", "wina"])
            for word in prose(doc_id).split(" ")
        )
        text = (
            prose(doc_id)
            if host % 2 == 0
            else spam_text if doc_id >= 200 and host < 4 else junk(doc_id)
        )
        return doc_id, text, f"https://host{host}.example/{doc_id}"

    docs = make_dataframe(
        spark, list(map(make_page, range(1000))), "doc_id long, text string, url string"
    )
    labels = make_dataframe(
        spark, [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(200)], SCHEMAS["labels"]
    )
    models = [
        quality.fit_quality_model(docs, labels, ["url"], rounds) for rounds in (0, 3)
    ]
    baseline, co_trained = (
        index_rows_by_key(quality.score_quality(docs, model)) for model in models
    )
    unseen_bad_host_doc_id = 205
    spam_ids = range(201, 1000, 8)
    assert all(
        count > 0
        for pseudo_label_counts in models[1].exchanged
        for count in pseudo_label_counts
    )
    assert (
        co_trained[unseen_bad_host_doc_id]["metadata_score"]
        < 0.1
        < baseline[unseen_bad_host_doc_id]["metadata_score"]
    )
    assert (
        np.mean([co_trained[n]["text_score"] for n in spam_ids])
        < 0.2
        < np.mean([baseline[n]["text_score"] for n in spam_ids])
    )
    assert all(row["kept"] == (doc_id % 2 == 0) for doc_id, row in co_trained.items())


def test_calibration_recovers_true_odds_and_zeroes_anticorrelated_view():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits / 3 + 1)).astype(float)
    assert calibrate(logits, labels) == pytest.approx((1 / 3, 1), abs=0.05)
    assert calibrate(-logits, labels)[0] == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = collect_sorted_rows(sample_by_hash(ids_df, 50))
    assert len(sample) == 50 and sample == collect_sorted_rows(
        sample_by_hash(ids_df.repartition(3), 50)
    )


def test_model_without_labels_drops_only_texts_without_words(spark):
    docs = documents(spark, [None, "", " \n", prose(1), prose(2, 30_000)])
    rows = index_rows_by_key(
        quality.score_quality(
            docs,
            quality.fit_quality_model(
                docs, make_dataframe(spark, [], SCHEMAS["labels"])
            ),
        )
    )
    assert [(rows[n]["score"], rows[n]["kept"]) for n in range(5)] == [
        (0, False)
    ] * 3 + [(0.5, True)] * 2


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "score", "kept", "features", "keys", "label")
    labels = make_dataframe(
        spark,
        [(1, 1, 0), (1, 1, 0), (2, 1, 0), (2, None, 0), (None, 0, 0), (9, 0, 0)],
        SCHEMAS["labels"],
    )
    filtered_df = quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, labels, rounds=1)
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("text IS NOT NULL")
    )
