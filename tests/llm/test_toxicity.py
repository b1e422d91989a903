import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from basketloom.llm import crf, queries, toxicity
from basketloom.llm.toxic_tagger import Tokens, tags_from_document_labels
from tests.llm.corpora import (
    INSULTS,
    SCHEMAS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    insulting,
    prose,
    stored,
    write_corpus,
)
from tests.support import make_dataframe

TEXTS = [insulting(seed) if seed % 6 == 0 else prose(seed) for seed in range(100, 400)]
LABELS = [(doc_id, 1, int((doc_id + 100) % 6 == 0)) for doc_id in range(len(TEXTS))]


@pytest.fixture(scope="module")
def tagger(spark):
    return toxicity.fit_toxicity_model(
        documents(spark, TEXTS), make_dataframe(spark, LABELS, SCHEMAS["labels"])
    )


@pytest.mark.parametrize("step", [3, 1000])
def test_forward_backward_matches_brute_force(monkeypatch, step):
    monkeypatch.setattr(crf, "TOKENS_PER_STEP", step)
    rng = np.random.default_rng(0)
    starts = np.array([0, 4, 5])
    scores = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 1, (2, 2))
    tags = np.array(list(product([0, 1], repeat=11)))
    previous_tags = np.roll(tags, 1, axis=1)
    previous_tags[:, starts] = 0
    weights = np.exp(tags @ scores + transitions[previous_tags, tags].sum(axis=1))
    posterior = crf.forward_backward(scores, transitions, starts)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals == pytest.approx(weights @ tags / weights.sum())
    assert posterior.pairs[1, 0] == pytest.approx(
        weights @ (previous_tags > tags).sum(axis=1) / weights.sum()
    )


def test_span_offsets_locate_insults_anywhere_in_text(spark, tagger):
    texts = [
        insulting(1),
        f"{prose(2, 30_000)} 😀 Zorkhead, BLARG!",
        prose(2, 30_000),
        prose(3),
        "",
        None,
    ]
    rows = index_rows_by_key(toxicity.score_toxicity(documents(spark, texts), tagger))
    assert [rows[doc_id]["predicted"] for doc_id in range(6)] == [1, 1, 0, 0, 0, 0]
    span_texts = [
        [texts[n][span["start"] : span["end"]] for span in rows[n]["toxic_spans"]]
        for n in range(6)
    ]
    assert span_texts == [
        re.findall("|".join(INSULTS), texts[0]),
        ["Zorkhead, BLARG"],
        [],
        [],
        [],
        [],
    ]
    assert rows[4]["score"] == rows[5]["score"] == 0


def test_model_learns_context_from_annotated_spans(spark):
    # Synthetic data: "muddy" is toxic only when followed by "newt".
    texts = [
        f"{prose(n, 9)} muddy {'newt' if n % 3 == 0 else prose(-n, 1)} {prose(n + 1, 9)}"
        for n in range(150)
    ]
    rows = [
        (n, text, [match.span() for match in re.finditer("muddy newt", text)])
        for n, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, toxic_spans array<struct<start: int, end: int>>"
    annotated_df = make_dataframe(
        spark, [*rows, (200, "muddy newt", None), (201, None, [(None, 5)])], schema
    )
    predictions = toxicity.fit_toxicity_model_on_spans(annotated_df).tag(
        pa.array(["ka muddy newt lo", "ka muddy lo"]), 0.3
    )
    span_offsets = [
        [(span["start"], span["end"]) for span in spans]
        for spans in predictions["toxic_spans"].to_pylist()
    ]
    assert span_offsets == [[(3, 13)], []]


def test_benign_words_in_duplicated_toxic_text_are_not_tagged():
    texts = [*TEXTS, *[f"{insulting(7)} harmless {index}" for index in range(40)]]
    tokens = Tokens(pa.array(texts))
    tags = tags_from_document_labels(
        tokens, np.array([label for _, _, label in LABELS] + [1] * 40) == 1
    )
    assert set(tokens.words.strings().filter(tags).to_pylist()) == set(INSULTS)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    rows = index_rows_by_key(queries.toxicity_scores(spark, data_dir))
    labels = stored(data_dir, "labels")
    label_prediction_pairs = [
        (row["toxic"], rows[row["doc_id"]]["predicted"])
        for row in labels
        if rows[row["doc_id"]]["held_out"]
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / np.sum(label_prediction_pairs) > 0.85
    )
    flipped_labels = [
        (row["doc_id"], 1, row["toxic"] ^ rows[row["doc_id"]]["held_out"])
        for row in labels
    ]
    document_rows = [
        (row["doc_id"], row["text"], None, None, None)
        for row in stored(data_dir, "documents")
    ]
    rescored_rows = index_rows_by_key(
        queries.toxicity_scores(
            spark,
            write_corpus(tmp_path, documents=document_rows, labels=flipped_labels),
        )
    )
    assert [rescored_rows[doc_id]["score"] for doc_id in rows] == pytest.approx(
        [row["score"] for row in rows.values()]
    )


def test_training_sample_respects_size_limits(spark):
    docs = documents(spark, TEXTS)
    labels = make_dataframe(spark, LABELS, SCHEMAS["labels"])
    assert not len(toxicity.fit_toxicity_model(docs, labels, max_bytes=100).keys)
    assert not len(toxicity.fit_toxicity_model(docs, labels, max_documents=6).keys)


def test_handles_edge_case_rows(spark, tagger):
    docs = make_edge_case_documents(spark, "score", "predicted", "label", "size")
    assert [
        row.predicted for row in toxicity.score_toxicity(docs, tagger).collect()
    ] == [0] * 7
    untrained_tagger = toxicity.fit_toxicity_model(
        docs,
        make_dataframe(spark, [(1, 1, 1), (1, 1, 0), (None, 1, 0)], SCHEMAS["labels"]),
    )
    filtered_df = toxicity.drop_toxic(docs, untrained_tagger)
    assert (
        filtered_df.columns == docs.columns
        and [row.score for row in filtered_df.collect()] == ["mine"] * 7
    )
