import subprocess
import sys
import zlib

import pytest
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.llm import language_model, quality, queries, queries_sql, toxic_tagger
from tests.llm.corpora import run_corpus_sql, stored
from tests.support import assert_same_rows, get_physical_plan, run_checks_concurrently
from tests.test_task_code import UNPICKLE_WITHOUT_PACKAGE_SCRIPT

PER_DOCUMENT_QUERIES = [
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.license_notices,
    queries.benchmark_overlap,
    queries.repetition_report,
    queries.toxicity_scores,
    queries.document_token_counts,
    queries.language_model_scores,
]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repetition_report, queries_sql.REPETITION_COUNTS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=["archives", "overlap", "repetition", "unigrams"],
)
def test_query_matches_reference_sql(
    spark, unbroadcast, small_dir, odd_corpus, query, statement
):
    def check(session, corpus_dir):
        training_ids = [
            row["doc_id"]
            for row in stored(corpus_dir, "documents")
            if zlib.crc32(b"%d" % row["doc_id"]) % 7 != 2
        ]
        expected = run_corpus_sql(
            statement,
            corpus_dir,
            training_ids=f"SELECT unnest({training_ids}) AS doc_id",
        )
        result_df = query(session, corpus_dir).select(expected.column_names)
        assert (
            result_df.schema.simpleString()
            == from_arrow_schema(expected.schema).simpleString()
        )
        assert_same_rows(result_df, expected)

    run_checks_concurrently(
        check, {"ordinary": (spark, small_dir), "awkward": (unbroadcast, odd_corpus)}
    )


def test_queries_return_one_row_without_nulls_per_edge_case_document(spark, odd_corpus):
    def check(query):
        result = query(spark, odd_corpus).toArrow()
        assert sorted(result["doc_id"].to_pylist()) == sorted(
            row["doc_id"] for row in stored(odd_corpus, "documents")
        )
        assert not any(column.null_count for column in result.columns)

    run_checks_concurrently(
        check, {query.__name__: (query,) for query in PER_DOCUMENT_QUERIES}
    )


def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus):
    cases = {
        query.__name__: (query,)
        for query in [
            *PER_DOCUMENT_QUERIES,
            queries.archived_pages,
            queries.packed_pieces,
        ]
    }
    assert not any(
        run_checks_concurrently(
            lambda query: query(spark, empty_corpus).collect(), cases
        ).values()
    )


def test_filter_does_not_duplicate_udf_evaluation(spark, small_dir):
    plan = get_physical_plan(queries.repetition_report(spark, small_dir).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1
    assert "struct<doc_id:bigint,text:string>" in plan


def test_executors_do_not_need_the_package():
    pickled_classes = cloudpickle.dumps(
        [quality.QualityModel, toxic_tagger.ToxicTagger, language_model.Lexicon]
    )
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=pickled_classes,
        check=True,
    )
