"""Test clustering against a dense-matrix reference implementation of Lloyd's algorithm."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketloom.functions.text import hash_bucket
from basketloom.jobs import clustering
from basketloom.operators import kmeans, sparse_blocks
from basketloom.operators.term_weights import WeightedCorpus
from basketloom.plans import news, news_sql
from basketloom.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    run_checks_concurrently,
    read_table_rows,
    write_tables,
)


class DenseCorpus:
    def __init__(self, folder):
        self.folder = folder
        self.texts = {
            doc_id: text
            for doc_id, text in read_table_rows(folder, "news_labeled")
            if text is not None
        }
        self.ids = list(self.texts)
        weights = collect_sorted_rows(
            run_sql(news_sql.NEWS_TF_IDF, folder).drop(["tf"])
        )
        self.terms = sorted({term for _, term, weight in weights if weight})
        self.matrix = self.vectors(self.ids, weights)

    def vectors(self, doc_ids, weights):
        row_index, column_index = [
            {key: i for i, key in enumerate(keys)} for keys in (doc_ids, self.terms)
        ]
        matrix = np.zeros((len(row_index), len(column_index)))
        for doc_id, term, weight in weights:
            if weight:
                matrix[row_index[doc_id], column_index[term]] = weight
        return matrix

    def means(self, assignments):
        return {
            int(cluster): self.matrix[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        }

    def lloyd(self, k, max_iterations=20):
        assignments = np.array(self.ids, int) % k
        for _ in range(max_iterations):
            assignments = np.array(
                [
                    cluster
                    for cluster, _ in nearest(self.matrix, self.means(assignments))
                ],
                int,
            )
        return assignments

    def results(self, assignments):
        centroids = self.means(assignments)
        return [
            (doc_id, int(cluster), float(((vector - centroids[cluster]) ** 2).sum()))
            for doc_id, cluster, vector in zip(self.ids, assignments, self.matrix)
        ]


def nearest(matrix, centroids):
    sq_dists = {
        cluster: ((matrix - centroid) ** 2).sum(axis=1)
        for cluster, centroid in centroids.items()
    }
    assignments = [
        min(centroids, key=lambda cluster: round(sq_dists[cluster][row], 9))
        for row in range(len(matrix))
    ]
    return [
        (cluster, float(sq_dists[cluster][row]))
        for row, cluster in enumerate(assignments)
    ]


@pytest.fixture(scope="module")
def corpora(small_dir, odd_dir, empty_dir):
    folders = {"ordinary": small_dir, "awkward": odd_dir, "empty": empty_dir}
    return {name: (DenseCorpus(folder),) for name, folder in folders.items()}


def test_fixed_init_kmeans_matches_reference(spark, corpora, data_dir):
    def check(corpus):
        assert_same_rows(
            news.kmeans_fixed_start(spark, corpus.folder),
            corpus.results(corpus.lloyd(10)),
        )

    run_checks_concurrently(check, {**corpora, "larger": (DenseCorpus(data_dir),)})


def test_cost_by_k_matches_reference(spark, corpora):
    def check(corpus):
        assignments_by_k = {k: corpus.lloyd(k) for k in news.COMPARED_KS}
        expected = [
            (
                k,
                len(set(assignments)),
                sum(sq_dist for _, _, sq_dist in corpus.results(assignments)),
            )
            for k, assignments in assignments_by_k.items()
        ]
        assert_same_rows(news.cluster_cost_by_k(spark, corpus.folder), expected)

    run_checks_concurrently(check, corpora)


def test_centroids_match_reference(spark, corpora):
    def check(corpus):
        expected = [
            (cluster, term, float(weight))
            for cluster, centroid in corpus.means(corpus.lloyd(10)).items()
            for term, weight in zip(corpus.terms, centroid)
            if weight
        ]
        assert_same_rows(news.cluster_centers(spark, corpus.folder), expected)

    run_checks_concurrently(check, corpora)


def test_cluster_profiles_match_reference(spark, corpora):
    def check(corpus):
        assignments, expected = corpus.lloyd(10), []
        for cluster, centroid in corpus.means(assignments).items():
            fields = [
                text.split("##@@##")
                for text, doc_cluster in zip(corpus.texts.values(), assignments)
                if doc_cluster == cluster
            ]
            label_counts = Counter(
                parts[1] for parts in fields if len(parts) > 1 and parts[1]
            )
            top_label = min(
                label_counts,
                key=lambda label: (-label_counts[label], label),
                default=None,
            )
            ranked_terms = sorted(
                (-round(weight, 9), term)
                for term, weight in zip(corpus.terms, centroid)
                if weight
            )
            purity = (
                label_counts[top_label] / label_counts.total() if label_counts else None
            )
            expected.append(
                (
                    cluster,
                    len(fields),
                    [term for _, term in ranked_terms[:10]],
                    top_label,
                    purity,
                )
            )
        assert_same_rows(news.cluster_profiles(spark, corpus.folder), expected)

    run_checks_concurrently(check, corpora)


def test_new_documents_are_assigned_to_nearest_saved_centroid(spark, corpora):
    def check(corpus):
        doc_ids = [doc_id for doc_id, _ in read_table_rows(corpus.folder, "news_raw")]
        vectors = corpus.vectors(
            doc_ids,
            collect_sorted_rows(run_sql(news_sql.RAW_NEWS_TF_IDF, corpus.folder)),
        )
        expected = [
            (doc_id, *assignment)
            for doc_id, assignment in zip(
                doc_ids, nearest(vectors, corpus.means(corpus.lloyd(10)))
            )
        ]
        assert_same_rows(news.assign_news_to_clusters(spark, corpus.folder), expected)

    run_checks_concurrently(check, corpora)


def test_kmeans_matches_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, corpora
):
    (corpus,) = corpora["awkward"]
    source_paths = [
        table_path(corpus.folder, name) for name in ("news_labeled", "seg_dictionary")
    ]
    weighted_corpus = clustering.build_weighted_corpus(spark, *source_paths)

    def check(max_iterations, max_dense_cells):
        assignments_df = kmeans.fixed_init_kmeans(
            weighted_corpus, [3, 7], max_iterations, max_dense_cells
        )
        expected = [
            (k, *row)
            for k in (3, 7)
            for row in corpus.results(corpus.lloyd(k, max_iterations))
        ]
        assert_same_rows(assignments_df, expected)

    partial_broadcast_limit = 10 * len(corpus.terms) - 1
    cases = {
        "joins": (20, 0),
        "both": (20, partial_broadcast_limit),
        "cut short": (1, 0),
        "dense, cut short": (1, 10**6),
    }
    run_checks_concurrently(check, cases)


def test_kmeans_matches_reference_when_partial_sums_are_merged_on_executors(
    spark, corpora, monkeypatch
):
    monkeypatch.setattr(kmeans, "MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(sparse_blocks, "CELLS_PER_PIECE", 500)
    monkeypatch.setattr(sparse_blocks, "DOCUMENTS_PER_BLOCK", 3)
    (corpus,) = corpora["ordinary"]
    assert_same_rows(
        news.kmeans_fixed_start(spark, corpus.folder), corpus.results(corpus.lloyd(10))
    )


def test_partial_sums_are_merged_before_collect(spark, monkeypatch):
    occurrences_df = spark.range(80_000).selectExpr(
        "id % 63 AS doc_id", "string(id % 20000) AS term"
    )
    collected_tables = []
    original_to_arrow = type(occurrences_df).toArrow
    monkeypatch.setattr(
        type(occurrences_df),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    assert (
        kmeans.fixed_init_kmeans(
            WeightedCorpus.fit(occurrences_df, 63), [20], max_iterations=1
        ).count()
        == 63
    )
    assert len(collected_tables) == 2
    for arrow_table in collected_tables:
        assert len(set(arrow_table["start"].to_pylist())) == arrow_table.num_rows


def test_ties_resolve_to_lowest_cluster_id_and_leave_other_cluster_empty(spark):
    duplicate_corpus = WeightedCorpus.fit(
        make_dataframe(
            spark, [(doc_id, "a") for doc_id in range(4)], "doc_id bigint, term string"
        ),
        9,
    )
    assert collect_sorted_rows(kmeans.fixed_init_kmeans(duplicate_corpus, [2])) == [
        (2, doc_id, 0, 0.0) for doc_id in range(4)
    ]


def test_hashed_clusters_remain_valid_in_unhashed_feature_space(
    spark, data_dir, odd_dir, capsys
):
    def check(corpus):
        results_by_doc = {
            doc_id: rest
            for doc_id, *rest in collect_sorted_rows(
                news.cluster_news(spark, corpus.folder)
            )
        }
        assert results_by_doc.keys() == corpus.texts.keys()
        assignments = np.array([results_by_doc[doc_id][0] for doc_id in corpus.ids])
        nearest_clusters = np.array(
            [
                cluster
                for cluster, _ in nearest(corpus.matrix, corpus.means(assignments))
            ]
        )
        cost = sum(sq_dist for _, _, sq_dist in corpus.results(assignments))
        assert len(set(assignments)) >= 5 and set(assignments) <= set(range(10))
        assert len(set(zip(corpus.texts.values(), assignments))) == len(
            set(corpus.texts.values())
        )
        assert np.mean(nearest_clusters == assignments) >= 0.95
        assert sum(sq_dist for _, sq_dist in results_by_doc.values()) == pytest.approx(
            cost, rel=0.03
        )

    run_checks_concurrently(
        check,
        {"ordinary": (DenseCorpus(data_dir),), "awkward": (DenseCorpus(odd_dir),)},
    )
    assert "Within-cluster sum of squares" in capsys.readouterr().out


def test_saved_centroids_reproduce_all_distances(spark, small_dir, tmp_path):
    source_paths = [
        table_path(small_dir, name) for name in ("news_labeled", "seg_dictionary")
    ]
    actual = collect_sorted_rows(
        clustering.cluster_hashed(
            spark, *source_paths, centres_path=str(tmp_path / "centres")
        )
    )
    centroid_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "centres")))
    term_counts = collect_sorted_rows(
        news.news_tf_idf(spark, small_dir).select(
            "doc_id", hash_bucket(col("term")), "tf"
        )
    )
    row_index = {doc_id: i for i, (doc_id, _, _) in enumerate(actual)}
    column_index = {
        bucket: i for i, bucket in enumerate({bucket for _, bucket, _ in term_counts})
    }
    matrix, centroids = np.zeros((len(row_index), len(column_index))), defaultdict(
        lambda: np.zeros(len(column_index))
    )
    for doc_id, bucket, tf in term_counts:
        matrix[row_index[doc_id], column_index[bucket]] += tf
    doc_freq = (matrix > 0).sum(axis=0)
    matrix *= np.log((len(row_index) + 1) / (doc_freq + 1)) * (doc_freq > 1)
    for cluster, bucket, weight, _ in centroid_rows:
        centroids[cluster][column_index.get(bucket, 0)] = weight
    assert_same_rows(
        actual,
        [
            (doc_id, *assignment)
            for doc_id, assignment in zip(row_index, nearest(matrix, centroids))
        ],
    )
    cluster_sizes = {cluster: size for cluster, _, _, size in centroid_rows}
    assert sum(
        size * centroids[cluster] for cluster, size in cluster_sizes.items()
    ) == pytest.approx(matrix.sum(axis=0))


def test_seeded_centroids_are_invariant_to_doc_ids_and_partitioning(
    spark, data_dir, tmp_path, monkeypatch
):
    expected = collect_sorted_rows(news.hashed_cluster_centers(spark, data_dir))
    assert len({cluster for cluster, _, _, size in expected if size >= 10}) >= 6
    monkeypatch.setattr(kmeans, "task_count", lambda _: 3)
    spark.read.parquet(table_path(data_dir, "news_labeled")).select(
        "sentence"
    ).repartition(5).createTempView("bare")
    actual_df = clustering.hashed_centres(
        spark, "bare", table_path(data_dir, "seg_dictionary"), str(tmp_path / "centres")
    )
    assert_same_rows(actual_df, expected)


def test_empty_clusters_are_reinitialised_for_collinear_documents(spark, tmp_path):
    documents = [(doc_id, "aa " * (doc_id % 10)) for doc_id in range(60)]
    assignments_df = news.cluster_news(
        spark, write_tables(tmp_path, news_labeled=documents)
    )
    assert assignments_df.select("cluster_id").distinct().count() == 10


def test_hashed_clustering_of_trial_sample_is_deterministic(spark, small_dir):
    source_paths = [
        table_path(small_dir, name) for name in ("news_labeled", "seg_dictionary")
    ]
    runs = run_checks_concurrently(
        lambda: collect_sorted_rows(
            clustering.cluster_hashed(spark, *source_paths, k=3, trial_size=30)
        ),
        {1: (), 2: ()},
    )
    assert_same_rows(runs[1], runs[2])
    assert 25 <= len(runs[1]) <= 30


def test_hashed_clustering_handles_zero_weights_and_empty_input(
    spark, empty_dir, tmp_path
):
    zero_weight_dir = write_tables(
        tmp_path, news_labeled=[(1, ""), (2, "once##@@##x"), (3, None)]
    )
    assert collect_sorted_rows(news.cluster_news(spark, zero_weight_dir)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]
    assert news.cluster_news(spark, empty_dir).count() == 0
    assert collect_sorted_rows(news.hashed_cluster_centers(spark, zero_weight_dir)) == [
        (0, 0, 0.0, 2)
    ]
    assert news.hashed_cluster_centers(spark, empty_dir).count() == 0
