import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketloom.llm import gru, queries
from basketloom.llm.language_model import (
    fit_language_model,
    score_documents,
    encode_by_spelling,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    prose,
    tokenize,
)

SMALL_SHAPE = gru.NetworkShape(
    hidden=5, embedding=3, shortlist=9, groups=3, spellings=6, class_size=4
)
SINGLE_ROUND_SCHEDULE = [(1, 0.05)]


def make_random_network():
    return gru.Network(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(gru.Network(SMALL_SHAPE).values)),
    )


def score_token_by_token(network, token_ids):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    shape = network.shape
    state = np.zeros(network.shape.hidden)
    log_prob = 0.0
    for previous_id, token_id in zip([gru.END, *token_ids], token_ids):
        input_proj = (
            network.from_input @ np.append(network.embeddings[previous_id], 1)
        ).reshape(3, -1)
        hidden_proj = (network.from_state @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, index_in_class = divmod(network.output_of[token_id], shape.class_size)
        log_prob += math.log(softmax(network.to_class @ np.append(state, 1))[class_id])
        log_prob += math.log(
            softmax(network.to_output[class_id] @ np.append(state, 1))[index_in_class]
        )
    return log_prob


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 14, (6, 4))
    targets = rng.integers(0, 14, (6, 4))
    state = rng.normal(size=(5, 4))
    inputs[3, 1] = gru.END

    def loss(weights):
        return (
            -gru.Window(gru.Network(SMALL_SHAPE, weights), inputs, targets, state)
            .log_probabilities()
            .sum()
        )

    steps = np.eye(len(network.values)) * 1e-6
    numerical_gradient = [
        (loss(network.values + step) - loss(network.values - step)) / 2e-6
        for step in steps
    ]
    assert gru.Window(network, inputs, targets, state).gradient() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_large_logits_do_not_overflow():
    network = make_random_network()
    token_ids = np.array([3, 12, 7, gru.END])
    shifted_network = gru.Network(SMALL_SHAPE, network.values.astype(np.float32))
    shifted_network.to_class[:, -1] += 500
    shifted_network.to_output[:, :, -1] -= 500
    (log_prob,) = shifted_network.log_probabilities(token_ids, np.array([4]))
    assert log_prob == pytest.approx(score_token_by_token(network, token_ids), rel=1e-4)


def test_hidden_state_carries_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "TOKENS_PER_STEP", 8)
    network = make_random_network()
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, 14), k=length), gru.END] for length in (5, 0, 61, 5, 17)
    ]
    log_probs = network.log_probabilities(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert log_probs == pytest.approx(
        [score_token_by_token(network, sequence) for sequence in sequences]
    )


def test_scores_match_brute_force_when_most_words_are_not_broadcast(unbroadcast):
    train_texts = [*map(prose, range(30)), None, "x" * 5000]
    texts = [*EDGE_CASE_TEXTS[:-1], prose(2, 1500)]
    model = fit_language_model(
        documents(unbroadcast, train_texts),
        SMALL_SHAPE,
        SINGLE_ROUND_SCHEDULE,
        broadcast_words=1,
    )
    assert len(model.lexicon.words) == SMALL_SHAPE.shortlist
    shortlist = model.lexicon.words.to_pylist()
    rare_counts = Counter(
        word for text in train_texts for word in tokenize(text) if word not in shortlist
    )
    network = gru.Network(SMALL_SHAPE, model.weights.astype(float))

    def encode_word(word):
        return (
            shortlist.index(word)
            if word in shortlist
            else encode_by_spelling(pa.array([word]), SMALL_SHAPE)[0]
        )

    group_totals = Counter()
    for word, count in rare_counts.items():
        group_totals[network.output_of[encode_word(word)]] += count + 1
    for doc_id, row in index_rows_by_key(
        score_documents(documents(unbroadcast, texts), model)
    ).items():
        words = [*tokenize(texts[doc_id]), ""]
        in_group_probs = [
            (rare_counts[w] + 1) / (group_totals[network.output_of[encode_word(w)]] + 1)
            for w in words
            if w not in shortlist
        ]
        expected = (
            score_token_by_token(network, list(map(encode_word, words))) / math.log(10)
            + np.log10(in_group_probs).sum()
        )
        assert row["score"] == pytest.approx(expected, rel=1e-5)


def test_frequent_long_word_is_in_broadcast_lexicon(spark):
    url = "http://a.example/" + "x" * 40
    docs = documents(spark, [*[f"{prose(n, 10)} {url}" for n in range(60)], "y" * 5000])
    model = fit_language_model(
        docs, SMALL_SHAPE, SINGLE_ROUND_SCHEDULE, broadcast_words=1000
    )
    words = model.lexicon.words.to_pylist()
    assert words[-1] == url and "y" * 5000 not in words
    row = score_documents(documents(spark, [url]), model).first()
    assert row.n_known == 2
    assert row.base_score == pytest.approx(
        math.log10(61 * 62 / (model.tokens + model.distinct + 1) ** 2)
    )


def test_learns_word_order_regardless_of_partitioning(spark, unbroadcast):
    texts = [
        " ".join(f"w{(start + step) % 12}" for step in range(60))
        for start in range(400)
    ]
    model = fit_language_model(
        documents(spark, texts), schedule=SINGLE_ROUND_SCHEDULE * 2
    )
    repartitioned_model = fit_language_model(
        documents(unbroadcast, texts).repartition(5),
        schedule=SINGLE_ROUND_SCHEDULE * 2,
        broadcast_words=2,
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-4)
    shuffled_text = " ".join(random.Random(0).sample(texts[0].split(), 60))
    rows = index_rows_by_key(
        score_documents(documents(spark, [texts[0], shuffled_text]), model)
    )
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
    assert rows[0]["perplexity"] < 1.5 and rows[1]["perplexity"] > 12


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = (
        queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.95


def test_scores_edge_case_rows_with_empty_training_set(spark):
    model = fit_language_model(documents(spark, []), SMALL_SHAPE, SINGLE_ROUND_SCHEDULE)
    rows = score_documents(
        make_edge_case_documents(spark, "score", "rare", "word"), model
    ).collect()
    assert (
        sorted((row.n_tokens, row.n_known, row.base_score) for row in rows)
        == [(1, 0, 0)] + [(81, 0, 0)] * 6
    )
    assert all(-math.inf < row.score < 0 for row in rows)
