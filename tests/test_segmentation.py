import math
import random
from collections import Counter

import pytest
import regex

from basketloom.jobs.segmentation import add_index_terms, segment_text
from basketloom.operators.corpus import repartition_by_document
from basketloom.operators.new_words import discover_words, segment_with_new_words
from basketloom.operators.partitioning import MEGABYTE, estimated_bytes
from basketloom.operators.segmentation import Segmenter
from basketloom.plans import news
from basketloom.sources import schemas
from basketloom.sources.tables import load, table_path
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    run_checks_concurrently,
    read_table_rows,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id bigint, body string"
CHARACTER_RUN_PATTERN = regex.compile(r"(?V1)(\p{Han}+)|([[\p{L}\p{Nd}]--\p{Han}]+)")


def find_best_segmentation(text, dictionary):
    """Return the most probable segmentation, using dynamic programming to store the best word list per suffix."""
    frequencies = {}
    for term, freq in dictionary:
        if term is not None:
            frequencies[term] = max(frequencies.get(term, 1), freq or 1)
    total, words = sum(frequencies.values()) or 1, []
    for han, non_han in CHARACTER_RUN_PATTERN.findall(text or ""):
        best_paths = {len(han): (0.0, [])}
        for start in reversed(range(len(han))):
            candidates = [
                (
                    best_paths[end][0]
                    + math.log(frequencies.get(han[start:end], 1) / total),
                    [han[start:end], *best_paths[end][1]],
                )
                for end in range(min(len(han), start + 30), start, -1)
                if end == start + 1 or han[start:end] in frequencies
            ]
            max_score = max(score for score, _ in candidates)
            best_paths[start] = next(
                candidate
                for candidate in candidates
                if candidate[0] >= max_score - 1e-9
            )
        words += best_paths[0][1] or [non_han]
    return [word for word in words if len(word) > 1]


def test_index_terms_include_overlapping_matches(spark):
    dictionary_df = make_dataframe(
        spark,
        [(term, 1) for term in ("研究", "研究生", "生命", "命")],
        schemas.DICTIONARY,
    )
    documents_df = make_dataframe(
        spark, [(1, "研究生命 AI x"), (2, None)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted_rows(Segmenter(dictionary_df).index_terms(documents_df)) == [
        (1, ["研究", "研究生", "生命", "AI"]),
        (2, []),
    ]


def test_document_partitions_hold_about_one_megabyte(spark):
    num_rows = 200_000 * spark.sparkContext.defaultParallelism
    documents_df = spark.range(num_rows).selectExpr(
        "id AS doc_id", "string(id) AS body"
    )
    assert (
        estimated_bytes(documents_df)
        / repartition_by_document(documents_df).rdd.getNumPartitions()
        < 1.5 * MEGABYTE
    )


def test_join_with_medium_sized_dictionary_does_not_shuffle_characters(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    dictionary_df = make_dataframe(
        session, [("研究", 2), ("生命", 2)], schemas.DICTIONARY
    )
    segmented_df = Segmenter(dictionary_df).best_path(
        make_dataframe(session, [(1, "研究生命")], DOCUMENTS_SCHEMA)
    )
    assert get_physical_plan(segmented_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(segmented_df) == [(1, ["研究", "生命"])]


def test_segment_text_falls_back_to_bigrams_without_dictionary(spark, odd_dir):
    segmented_df = segment_text(spark, table_path(odd_dir, "news_raw"), separator="|")
    assert (1, "研究|究生|生命|命起|起源", 5) in collect_sorted_rows(segmented_df)


def test_best_path_matches_reference_implementation(
    spark, unbroadcast, small_dir, odd_dir, empty_dir, tmp_path
):
    rng = random.Random(4)
    entries = [
        ("".join(rng.choices("甲乙丙", k=rng.randint(1, 4))), rng.choice([1, 2, 4]))
        for _ in range(25)
    ]
    ties_dir = write_tables(
        tmp_path,
        seg_dictionary=entries,
        news_raw=[
            (doc_id, "".join(rng.choices("甲乙丙甲乙丙丁，a", k=40)))
            for doc_id in range(200)
        ],
    )

    def check(session, input_dir):
        dictionary = read_table_rows(input_dir, "seg_dictionary")
        expected = [
            (doc_id, find_best_segmentation(text, dictionary))
            for doc_id, text in read_table_rows(input_dir, "news_raw")
        ]
        assert collect_sorted_rows(
            news.segment_news_best_path(session, input_dir)
        ) == collect_sorted_rows(expected)

    cases = {
        "ordinary": (spark, small_dir),
        "awkward": (unbroadcast, odd_dir),
        "ties": (spark, ties_dir),
        "empty": (spark, empty_dir),
    }
    run_checks_concurrently(check, cases)


def test_long_text_without_delimiters_is_fully_segmented(spark):
    segmenter = Segmenter(
        make_dataframe(
            spark, [("研究", 5), ("生命", 5), ("𠀀𠀁", 5)], schemas.DICTIONARY
        )
    )
    documents_df = make_dataframe(
        spark, [(1, "研究𠀀𠀁" * 50_000 + "生命" + "a𝐀" * 50_000)], DOCUMENTS_SCHEMA
    )
    expected = ["研究", "𠀀𠀁"] * 50_000 + ["生命", "a𝐀" * 50_000]
    assert segmenter.index_terms(documents_df).first().seg == expected
    assert segmenter.best_path(documents_df).first().seg == expected


def test_terms_of_any_length_match_only_within_one_character_run(unbroadcast):
    run = "".join(chr(ord("甲") + offset) for offset in range(30))
    entries = [(run[:length], 9) for length in (2, 12, 13, 14, 29)] + [
        ("丁" * 4_000, 1),
        (run[:14] + "ab", 1),
    ]
    texts = [
        run,
        run[:13],
        f"{run[:13]}，{run[13:]}",
        f"{run[:28]}，{run[28:]}{run}",
        run[:14] + "ab",
        "丁" * 4_001,
    ]
    segmenter = Segmenter(make_dataframe(unbroadcast, entries, schemas.DICTIONARY))
    documents_df = make_dataframe(unbroadcast, enumerate(texts), DOCUMENTS_SCHEMA)
    lengths = [
        list(map(len, terms))
        for _, terms in collect_sorted_rows(segmenter.index_terms(documents_df))
    ]
    all_lengths = [2, 12, 13, 14, 29]
    assert lengths == [
        all_lengths,
        all_lengths[:3],
        all_lengths[:3],
        all_lengths[:4] + all_lengths,
        [*all_lengths[:4], 2],
        [4_000] * 2,
    ]
    best_paths = collect_sorted_rows(
        segmenter.best_path(documents_df.filter("doc_id < 5"))
    )
    assert best_paths == [
        (doc_id, find_best_segmentation(text, entries))
        for doc_id, text in enumerate(texts[:5])
    ]


def test_tables_without_id_column_preserve_duplicate_rows(spark, odd_dir):
    rows = [
        ("研究生命", {"k": 1}, "x"),
        ("研究生命", {"k": 1}, "x"),
        ("ab", None, "y"),
        (None, None, None),
    ]
    make_dataframe(
        spark, rows, "sentence string, tags map<string, int>, body string"
    ).createTempView("no_ids")
    dictionary_path = table_path(odd_dir, "seg_dictionary")
    terms = collect_sorted_rows(
        segment_text(spark, "no_ids", dictionary_path).select("seg")
    )
    indexed_df = add_index_terms(spark, "no_ids", dictionary_path)
    assert collect_sorted_rows(indexed_df.drop("seg")) == collect_sorted_rows(
        spark.table("no_ids")
    )
    assert (
        collect_sorted_rows(indexed_df.select("seg"))
        == terms
        == [("",), ("ab",), *[("研究/研究生/生命",)] * 2]
    )
    with pytest.raises(ValueError, match="lacks the columns .'title'."):
        add_index_terms(spark, "no_ids", dictionary_path, "title")


def test_discovers_long_words_but_ignores_chance_cooccurrences(spark):
    dictionary_df = make_dataframe(
        spark, [("研究", 5000), ("生命", 5000), ("起源", 50)], schemas.DICTIONARY
    )
    expected_words = ["甲乙丙丁", "子丑寅卯辰巳", "天地", "玄黄", "起源市"]
    rng = random.Random(1)
    texts = [
        "".join(
            [*rng.choices(["研究", "生命"], k=9), word, rng.choice(["研究", "生命"])]
        )
        for word in expected_words * 50
    ]
    documents_df = make_dataframe(
        spark,
        enumerate([*texts, *["研究天地玄黄生命"] * 3, "生命宇宙洪荒"]),
        DOCUMENTS_SCHEMA,
    )
    assert {
        row.term
        for row in discover_words(documents_df, Segmenter(dictionary_df)).collect()
    } == set(expected_words)


def test_discovers_name_without_adjacent_particle(spark):
    dictionary_df = make_dataframe(
        spark, [("研究", 5000), ("生命", 5000), ("的", 2)], schemas.DICTIONARY
    )
    texts = ["研究的生命", "生命的研究", "甲乙丙的研究", "研究甲乙丙", "丁，戊", None]
    documents_df = make_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    assert collect_sorted_rows(
        discover_words(documents_df, Segmenter(dictionary_df)).select(
            "term", "term_cnt"
        )
    ) == [("甲乙丙", 2)]
    assert collect_sorted_rows(segment_with_new_words(documents_df, dictionary_df))[
        2:
    ] == [
        (2, ["甲乙丙", "研究"]),
        (3, ["研究", "甲乙丙"]),
        (4, []),
        (5, []),
    ]


def test_new_word_segmentation_recovers_word_boundaries(spark, data_dir):
    """Strip the spaces from the pre-segmented corpus and use the original word boundaries as ground truth."""
    ground_truth = {
        doc_id: text.split("##@@##")[0].split()
        for doc_id, text in read_table_rows(data_dir, "news_labeled")
        if text
    }
    vocabulary = {term for term, _ in read_table_rows(data_dir, "seg_dictionary")}
    documents_df = make_dataframe(
        spark,
        [(doc_id, "".join(words)) for doc_id, words in ground_truth.items()],
        DOCUMENTS_SCHEMA,
    )
    predictions = dict(
        collect_sorted_rows(
            segment_with_new_words(
                documents_df, load(spark, data_dir, "seg_dictionary")
            )
        )
    )

    def extract_han_words(words_by_doc):
        entries = {
            (doc_id, word) for doc_id, words in words_by_doc.items() for word in words
        }
        return {
            (doc_id, word)
            for doc_id, word in entries
            if regex.fullmatch(r"\p{Han}{2,}", word)
        }

    expected = extract_han_words(ground_truth)
    actual = extract_han_words(predictions)
    expected_oov, actual_oov = [
        {entry for entry in words if entry[1] not in vocabulary}
        for words in (expected, actual)
    ]
    assert len(expected_oov & actual_oov) > 0.7 * len(expected_oov)
    assert len(expected_oov & actual_oov) > 0.9 * len(actual_oov)
    assert len(expected & actual) > 0.96 * max(len(expected), len(actual))


def test_segmentation_quality_reports_word_level_counts(
    spark, data_dir, odd_dir, empty_dir
):
    def check(input_dir):
        texts = {
            doc_id: text
            for doc_id, text in read_table_rows(input_dir, "news_labeled")
            if text is not None
        }
        vocabulary = {term for term, _ in read_table_rows(input_dir, "seg_dictionary")}
        totals = Counter()
        rows = news.segmentation_quality(spark, input_dir).collect()
        assert len(rows) == len({row[:2] for row in rows}) == 2 * len(texts)
        for row in rows:
            true_counts, predicted_counts = [
                Counter(word for word in words if regex.fullmatch(r"\p{Han}{2,}", word))
                for words in (texts[row.doc_id].split("##@@##")[0].split(" "), row.seg)
            ]
            counts = [true_counts, predicted_counts, true_counts & predicted_counts]
            oov_counts = [
                sum(cnt for word, cnt in words.items() if word not in vocabulary)
                for words in counts
            ]
            assert list(row[3:]) == [*map(Counter.total, counts), *oov_counts]
            totals.update(
                {(row.segmenter, index): cnt for index, cnt in enumerate(row[3:])}
            )
        return [
            [totals[name, index] for index in range(6)]
            for name in ("best_path", "unknown_words")
        ]

    cases = {"ordinary": (data_dir,), "awkward": (odd_dir,), "empty": (empty_dir,)}
    baseline_totals, discovery_totals = run_checks_concurrently(check, cases)[
        "ordinary"
    ]
    assert (
        discovery_totals[2] > baseline_totals[2]
        and discovery_totals[5] > 0.85 * discovery_totals[3]
        and discovery_totals[5] > 0.93 * discovery_totals[4]
    )


def test_new_word_queries_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir):
    def check(input_dir):
        assert news.segment_news_unknown_words(spark, input_dir).count() == len(
            read_table_rows(input_dir, "news_raw")
        )
        return collect_sorted_rows(
            news.dictionary_candidates(spark, input_dir).select("term")
        )

    assert run_checks_concurrently(
        check, {"awkward": (odd_dir,), "empty": (empty_dir,)}
    ) == {"awkward": [("市场",)], "empty": []}
