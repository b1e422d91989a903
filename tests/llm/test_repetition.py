import random
from collections import defaultdict

import pytest

from basketloom.llm.repetition import apply_repetition_rules, measure_repetition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    prose,
    tokenize,
)


def brute_force_repetition_metrics(text):
    words = tokenize(text, lower=False)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(map(len, tokenize(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        position_sets = [
            {s + offset for s in starts for offset in range(n)}
            for starts in starts_by_ngram.values()
            if len(starts) > 1
        ]
        if n == 3:
            metrics["n_repeat_words"] = len(set().union(*position_sets))
        prefix, candidates = (
            ("top", position_sets) if n < 5 else ("dup", [set().union(*position_sets)])
        )
        covered_chars = max(
            (sum(len(words[index]) for index in positions) for positions in candidates),
            default=0,
        )
        metrics[f"{prefix}_{n}gram_char_share"] = covered_chars / max(word_chars, 1)
    return metrics


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "bé ", "a ", "\n", "c# "], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    for doc_id, row in index_rows_by_key(
        measure_repetition(documents(spark, texts))
    ).items():
        expected = brute_force_repetition_metrics(texts[doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_rules_reject_short_and_repetitive_documents(spark):
    texts = [
        prose(1, 200),
        prose(1, 49),
        "buy it now " * 30,
        f"{prose(2, 200)} {prose(3, 20)} x {prose(3, 20)}",
        None,
    ]
    rows = index_rows_by_key(apply_repetition_rules(documents(spark, texts)))
    assert [(rows[n]["base_failed"], rows[n]["kept"]) for n in range(5)] == [
        (False, True),
        (True, False),
        (True, False),
        (False, False),
        (True, False),
    ]
    assert "dup_10gram_char_share" in rows[3]["broken_rules"]


def test_share_equal_to_threshold_passes(spark):
    docs = documents(spark, ["a\nb\nc\na", "a\nb\na"])
    rows = index_rows_by_key(
        apply_repetition_rules(docs, {"dup_line_share": 0.25}, min_words=1)
    )
    assert rows[0]["kept"] and not rows[1]["kept"]


def test_preserves_edge_case_rows_and_replaces_conflicting_columns(spark):
    rows = apply_repetition_rules(
        make_edge_case_documents(spark, "kept", "N_WORDS")
    ).collect()
    expected = [(0, False, "mine"), *[(80, True, "mine")] * 6]
    assert sorted((row.n_words, row.kept, row["a.b"]) for row in rows) == expected
