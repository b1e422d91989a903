import random

import pytest

from basketloom.llm.license_templates import TEMPLATES
from basketloom.llm.licenses import compute_band_count, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    prose,
)
from tests.support import collect_sorted_rows


def test_detects_and_distinguishes_all_default_licenses(spark):
    texts = [
        f"{prose(n, 20 + n)}\n{text.upper()}\n{prose(n)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    negative_texts = [
        *EDGE_CASE_TEXTS,
        "He lost his license under the bridge, and all rights with it.",
    ]
    rows = index_rows_by_key(
        scan_licenses(
            documents(
                spark,
                [*texts, f"{prose(2, 30_000)} All rights reserved", *negative_texts],
            )
        )
    )
    expected = [
        *[[name] for name, _ in TEMPLATES],
        ["All-Rights-Reserved"],
        *[[]] * len(negative_texts),
    ]
    assert [rows[doc_id]["licenses"] for doc_id in range(len(rows))] == expected
    assert rows[0]["matches"] == [
        {"start_word": 20, "end_word": 25, "license": "MIT", "containment": 1.0}
    ]


def test_containment_of_edited_notices_matches_brute_force(unbroadcast):
    rng = random.Random(2)
    notices = {
        f"L{size}": [f"w{size}x{n}" for n in range(size)]
        for size in (3, 7, 12, 19, 33, 90)
    }
    texts, expected = [], []
    for name, words in list(notices.items()) * 25:
        edited = list(words)
        for _ in range(rng.randrange(2 + len(words) // 10)):
            edited[rng.randrange(len(edited))] = rng.choice(["other", ""])
        text = f"{prose(len(texts), rng.randrange(40))} {' '.join(filter(None, edited))} end"
        containment = sum(
            f" {' '.join(words[n : n + 3])} " in text for n in range(len(words) - 2)
        ) / (len(words) - 2)
        texts.append(text)
        expected.append([(name, containment)] if containment >= 0.8 else [])
    rows = index_rows_by_key(
        scan_licenses(
            documents(unbroadcast, texts),
            [(name, " ".join(w)) for name, w in notices.items()],
        )
    )
    assert [
        [(m["license"], m["containment"]) for m in rows[n]["matches"]]
        for n in range(len(texts))
    ] == expected
    assert sum(bool(match) and match[0][1] < 1 for match in expected) > 20


def test_band_count_is_minimum_for_target_recall():
    bands = compute_band_count(0.25, 2, 0.999)
    assert 1 - (1 - 0.25**2) ** bands >= 0.999 > 1 - (1 - 0.25**2) ** (bands - 1)


def test_handles_edge_case_rows_and_tied_templates(spark):
    result_df = scan_licenses(
        make_edge_case_documents(spark, "licenses", "doc", "hash"),
        [("B", prose(1, 9)), ("A", prose(1, 9))],
    )
    expected = [(None, [])] * 3 + [(1, ["A", "B"])] * 2 + [(2, [])] * 2
    assert collect_sorted_rows(result_df.select("doc_id", "licenses")) == expected


@pytest.mark.parametrize("templates", [[], [("X", "too short")], [("X", None)]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, ["a"]), templates)


def test_fragments_of_different_notices_do_not_cause_false_matches(spark):
    texts = [
        f"GNU General Public License, version 2. {prose(1)} GNU Affero General Public License, version 3.",
        "GNU Lesser General Public License, version 2.1, or GNU General Public License, version 3.",
        f"Licensed under the sun. {prose(2, 46)} Licensed under the MIT License. Licensed under the MIT License.",
    ]
    rows = index_rows_by_key(scan_licenses(documents(spark, texts)))
    assert [rows[n]["licenses"] for n in range(2)] == [
        ["AGPL-3.0", "GPL-2.0"],
        ["GPL-3.0", "LGPL-2.1"],
    ]
    assert rows[2]["matches"] == [
        {"start_word": 50, "end_word": 55, "license": "MIT", "containment": 1.0}
    ]


def test_containment_with_inserted_words_matches_exhaustive_window_search(spark):
    def make_shingles(words):
        return list(zip(words, words[1:], words[2:]))

    rng = random.Random(5)
    notices = {
        f"L{size}": [f"w{size}x{n % 40}" for n in range(size)]
        for size in (5, 12, 17, 22, 33, 60)
    }
    texts, expected = [], []
    for name, words in list(notices.items()) * 25:
        edited = list(words)
        for _ in range(rng.randrange(2 + len(words) // 15)):
            position = rng.randrange(len(edited))
            edited[position:position] = ["other"] * rng.randrange(1, 8)
        edited = [*words[:4], *prose(len(texts), rng.randrange(1, 40)).split(), *edited]
        doc_shingles, template_shingles = make_shingles(edited), make_shingles(words)
        windows = [
            set(
                doc_shingles[
                    start : start + len(template_shingles) + len(template_shingles) // 5
                ]
            )
            for start in range(len(doc_shingles))
        ]
        containment = max(
            sum(shingle in window for shingle in template_shingles)
            for window in windows
        ) / len(template_shingles)
        texts.append(" ".join(edited))
        expected.append([(name, containment)] if containment >= 0.8 else [])
    rows = index_rows_by_key(
        scan_licenses(
            documents(spark, texts),
            [(name, " ".join(w)) for name, w in notices.items()],
        )
    )
    assert [
        [(m["license"], m["containment"]) for m in rows[n]["matches"]]
        for n in range(len(texts))
    ] == expected
    assert sum(bool(match) and match[0][1] < 1 for match in expected) > 20
