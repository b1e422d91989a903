import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from basketloom.llm.queries import read_corpus_table
from basketloom.sources.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_documents,
    index_rows_by_key,
    make_document_rows,
    insulting,
    junk,
    prose,
    write_corpus,
)
from tests.support import run_checks_concurrently


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_ids = range(200)
    low_quality_ids = range(200, 260)
    toxic_ids = range(260, 320)
    texts = [
        *map(prose, clean_ids),
        *map(junk, low_quality_ids),
        *map(insulting, toxic_ids),
    ]
    texts += [
        None,
        prose(500, 900),
        prose(500, 901),
        prose(3),
        f"{prose(501)} {prose(600, 20)}",
        prose(502, 30_000),
    ]
    labels = [
        (n, int(n not in low_quality_ids), int(n in toxic_ids))
        for n in range(320)
        if n % 5
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(texts),
        labels=labels,
        benchmark=[(1, prose(600, 20))],
    )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = index_rows_by_key(docs), materialize(
            stage(spark, docs, corpus_dir)
        )
        output_rows = index_rows_by_key(docs)
        assert all(input_rows[doc_id] == row for doc_id, row in output_rows.items())
        removed_ids.append(input_rows.keys() - output_rows.keys())
    assert removed_ids == [{*low_quality_ids, 320}, set(toxic_ids), {322, 323}, {324}]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == output_rows.keys()
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


def test_every_stage_handles_edge_case_rows(spark, empty_corpus):
    docs = make_edge_case_documents(
        spark, "score", "kept", "fingerprint", "contaminated", "offset"
    )

    def count_output_rows(stage):
        result_df = stage(spark, docs, empty_corpus)
        assert stage is corpus_pipeline.pack or result_df.dtypes == docs.dtypes
        return result_df.count()

    counts = run_checks_concurrently(
        count_output_rows, {name: (stage,) for name, stage in corpus_pipeline.STAGES}
    )
    assert counts == {
        "quality": 6,
        "toxicity": 7,
        "near_dedup": 6,
        "decontamination": 7,
        "packing": 7,
    }


def test_pipeline_runs_end_to_end(spark, odd_corpus, empty_corpus):
    cases = {"odd": (odd_corpus,), "empty": (empty_corpus,)}
    packed_ids = run_checks_concurrently(
        lambda corpus_dir: {
            row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
        },
        cases,
    )
    assert packed_ids == {"odd": {-7, 3, 6, 7, 8, 9, 10, 11, 12, 15}, "empty": set()}


def test_failed_run_resumes_from_incomplete_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, corpus_dir: docs.filter(condition)

    failing_stage = make_filter_stage(raise_error("stage broke").cast("boolean"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id < 4")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stage broke"):
        corpus_pipeline.run_resumably(spark, odd_corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id > 1"))],
    )
    assert sorted(
        index_rows_by_key(
            corpus_pipeline.run_resumably(spark, odd_corpus, str(tmp_path))
        )
    ) == [2, 3]
