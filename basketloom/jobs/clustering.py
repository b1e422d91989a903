"""Jobs that cluster news with k-means on TF-IDF vectors. Labels are stripped before terms are counted."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import reporting
from basketloom.jobs.segmentation import read_documents, read_segmenter, read_texts
from basketloom.operators import kmeans, term_weights
from basketloom.operators.corpus import extract_document_bodies, limit_corpus
from basketloom.operators.kmeans import ClusterModel
from basketloom.operators.term_weights import WeightedCorpus
from basketloom.sources.scratch import materialize, scratch_path, write_and_read


def build_weighted_corpus(
    spark: SparkSession, corpus: str, dictionary: str
) -> WeightedCorpus:
    """Segment a corpus once and fit its inverse document frequencies."""
    documents = extract_document_bodies(read_texts(spark, corpus))
    return WeightedCorpus.fit(
        read_segmenter(spark, dictionary).term_occurrences(documents), documents.count()
    )


def cluster_hashed(
    spark: SparkSession,
    corpus: str,
    dictionary: str,
    k: int = kmeans.CLUSTERS,
    max_iterations: int = kmeans.MAX_ITERATIONS,
    seed: int = kmeans.SEED,
    trial_size: int | None = None,
    centres_path: str | None = None,
) -> DataFrame:
    """Cluster documents on hashed TF-IDF vectors with random initialization.

    Uses all documents unless ``trial_size`` sets a limit. All non-zero centroid entries are written
    to a new table at ``centres_path``, which defaults to a scratch directory.
    """
    documents = read_texts(spark, corpus)
    if trial_size is not None:
        documents = limit_corpus(documents, trial_size)
    return _cluster_and_report(
        documents, dictionary, k, max_iterations, seed, centres_path
    )[0]


def hashed_centres(
    spark: SparkSession,
    corpus: str,
    dictionary: str,
    centres_path: str,
    k: int = kmeans.CLUSTERS,
    max_iterations: int = kmeans.MAX_ITERATIONS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Cluster a table of sentences without IDs, then save and return all non-zero centroid entries."""
    documents = read_texts(spark, corpus, use_ids=False)
    return _cluster_and_report(
        documents, dictionary, k, max_iterations, seed, centres_path
    )[1]


def cluster_with_fixed_init(
    corpus: WeightedCorpus,
    k: int = kmeans.CLUSTERS,
    max_iterations: int = kmeans.MAX_ITERATIONS,
) -> tuple[DataFrame, ClusterModel]:
    """Cluster a corpus deterministically and return the cluster assignments and centroid model."""
    assignments = materialize(
        kmeans.fixed_init_kmeans(corpus, [k], max_iterations).drop("k"), "clusters"
    )
    return assignments, ClusterModel.from_clusters(corpus, assignments)


def train_clusters(
    spark: SparkSession,
    corpus: str,
    dictionary: str,
    model_path: str,
    k: int = kmeans.CLUSTERS,
    max_iterations: int = kmeans.MAX_ITERATIONS,
) -> DataFrame:
    """Cluster a corpus with fixed initialization and save its term weights and centroids."""
    weighted_corpus = build_weighted_corpus(spark, corpus, dictionary)
    vocabulary = write_and_read(
        weighted_corpus.vocabulary, posixpath.join(model_path, "vocabulary")
    )
    assignments, model = cluster_with_fixed_init(
        WeightedCorpus(weighted_corpus.counts, vocabulary), k, max_iterations
    )
    model.save(model_path)
    return assignments


def assign_to_clusters(
    spark: SparkSession, documents: str, dictionary: str, model_path: str
) -> DataFrame:
    """Assign new unsegmented documents to the clusters saved by :func:`train_clusters`."""
    occurrences = read_segmenter(spark, dictionary).term_occurrences(
        read_documents(spark, documents)
    )
    vocabulary = spark.read.parquet(posixpath.join(model_path, "vocabulary"))
    weighted_corpus = WeightedCorpus(term_weights.term_counts(occurrences), vocabulary)
    return ClusterModel.load(spark, model_path).assign(weighted_corpus.values())


def _cluster_and_report(
    texts: DataFrame,
    dictionary: str,
    k: int,
    max_iterations: int,
    seed: int,
    centres_path: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the saved assignments and centroids (``cluster_id, bucket_id, weight, doc_cnt``)."""
    spark = texts.sparkSession
    documents = extract_document_bodies(texts)
    hashed_terms = term_weights.hash_terms(
        read_segmenter(spark, dictionary).term_occurrences(documents)
    )
    hashed_corpus = WeightedCorpus.fit(hashed_terms, documents.count())
    assignments, centroids = kmeans.random_init_kmeans(
        hashed_corpus, k, max_iterations, seed
    )
    assignments = materialize(assignments, "clusters")
    centres_path = centres_path or scratch_path(spark, "centres")
    centroids = write_and_read(
        centroids.withColumnRenamed("term", "bucket_id").fillna(0, ["bucket_id"]),
        centres_path,
    )

    reporting.print_message(
        f"Within-cluster sum of squares: {assignments.agg(F.sum('sq_dist')).first()[0] or 0.0}"
    )
    reporting.show(
        f"Non-zero entries of the centres, all stored in {centres_path}", centroids
    )
    return assignments, centroids
