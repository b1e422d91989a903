import random

import numpy as np
import pytest

from basketloom.llm.decontamination import WindowSet, decontaminate, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    prose,
    tokenize,
)
from tests.support import make_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return make_dataframe(spark, items, SCHEMAS["benchmark"])


def brute_force_overlap(text, items, window):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item, WORD_PATTERN)
        ngram_size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if item else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 150], ids=["whole", "in_parts"])
def test_overlap_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_random_text(length_limit):
        return "".join(
            rng.choices(
                ["a ", "B,", "é ", "1-", "c\n"], k=rng.randrange(2, length_limit)
            )
        )

    items = [
        *[(i % 11, make_random_text(9)) for i in range(14)],
        (None, "c c"),
        (50, None),
        (51, "!"),
        (52, prose(2, 9)),
    ]
    texts = [*EDGE_CASE_TEXTS, *[make_random_text(40) for _ in range(150)]]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        4,
        broadcast_bytes=broadcast_bytes,
    )
    for doc_id, row in index_rows_by_key(result_df).items():
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == brute_force_overlap(
            texts[doc_id], items, 4
        )
        assert sum(span["n_words"] for span in row["hit_spans"]) == row["n_hit"]


def test_hash_collisions_do_not_cause_false_matches():
    window_set = WindowSet(
        np.array([1, 2, 3, 4]),
        np.array([0, 2]),
        np.array([0, 1]),
        np.zeros(2, np.uint64),
        2,
    )
    positions, _ = window_set.find(
        np.array([3, 4, 9, 1, 2]), np.arange(4), np.zeros(4, np.uint64)
    )
    assert positions.tolist() == [0, 3]


def test_drops_documents_at_five_percent_overlap(spark):
    item = " ".join(f"q{i}" for i in range(13))
    docs = documents(
        spark, [f"{prose(1, 247)} {item}", f"{prose(1, 248)} {item}", item[:-1], None]
    )
    assert sorted(
        index_rows_by_key(decontaminate(docs, benchmark(spark, [(1, item)])))
    ) == [1, 2, 3]


def test_removes_contaminated_spans(spark):
    docs = documents(
        spark, ["é😀 What is, TWO? so what is two", "clean", None, "what is two"]
    )
    cleaned = index_rows_by_key(
        decontaminate(docs, benchmark(spark, [(1, "what is two")]), remove="spans")
    )
    assert [cleaned[doc_id]["text"] for doc_id in range(4)] == [
        "é😀 ? so ",
        "clean",
        None,
        "",
    ]


def test_edge_case_rows_preserve_input_columns(spark):
    docs = make_edge_case_documents(spark, "contaminated", "item_ids", "hit_spans")
    clean_df = decontaminate(docs, benchmark(spark, [(1, prose(3))]))
    assert clean_df.columns == docs.columns
    assert [row.contaminated for row in clean_df.collect()] == ["mine"] * 6
    assert not any(
        row.contaminated
        for row in find_contamination(docs, benchmark(spark, [])).collect()
    )
