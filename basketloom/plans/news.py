"""Queries for news segmentation, term weighting, classification and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketloom.functions.text import extract_bigram_terms, tokens
from basketloom.jobs import classification, clustering, segmentation
from basketloom.operators import corpus, kmeans, metrics, new_words, term_weights
from basketloom.operators.partitioning import repartition_if_small
from basketloom.sources.scratch import scratch_path
from basketloom.sources.tables import load, table_path

COMPARED_KS = (1, 5, 10, 20)


def parse_labeled_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pre-segmented corpus into body, label and tokens."""
    documents = corpus.parse_labeled_text(
        repartition_if_small(load(spark, data_dir, "news_labeled"))
    )
    return documents.withColumn("tokens", tokens(col("body")))


def limit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 300 documents for a trial run."""
    return corpus.limit_corpus(load(spark, data_dir, "news_labeled"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based indices to the section labels by descending frequency."""
    return corpus.index_labels(
        corpus.parse_labeled_documents(load(spark, data_dir, "news_labeled"))
    )


def segment_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment raw news into index terms: all dictionary matches, including overlapping ones."""
    return segmentation.segment_text(
        spark, _raw_path(data_dir), _dictionary_path(data_dir)
    )


def segment_news_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment raw news into character bigrams, for use when no dictionary is available."""
    return repartition_if_small(load(spark, data_dir, "news_raw")).select(
        "doc_id", extract_bigram_terms(col("sentence")).alias("seg")
    )


def segment_news_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment raw news into the most probable sequence of non-overlapping words."""
    documents = segmentation.read_documents(spark, _raw_path(data_dir))
    return segmentation.read_segmenter(spark, _dictionary_path(data_dir)).best_path(
        documents
    )


def segment_news_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run best-path segmentation, also detecting names and other out-of-vocabulary words."""
    documents = segmentation.read_documents(spark, _raw_path(data_dir))
    return new_words.segment_with_new_words(
        documents, load(spark, data_dir, "seg_dictionary")
    )


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract out-of-vocabulary words from raw news as candidate dictionary entries."""
    documents = segmentation.read_documents(spark, _raw_path(data_dir))
    return new_words.discover_words(
        documents, segmentation.read_segmenter(spark, _dictionary_path(data_dir))
    )


def segment_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column of index terms to ``text_lines``, which has no ID column."""
    return segmentation.add_index_terms(
        spark,
        table_path(data_dir, "text_lines"),
        _dictionary_path(data_dir),
        "line_text",
    )


def segmentation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both word segmenters against the ground-truth words of each labelled document."""
    return segmentation.assess_segmenters(
        spark, _labeled_path(data_dir), _dictionary_path(data_dir)
    )


def hashed_term_counts(
    spark: SparkSession, data_dir: str, binary: bool = False
) -> DataFrame:
    """Count each document's tokens in 262,144 hash buckets, or flag presence only if ``binary`` is set."""
    documents = corpus.extract_document_bodies(load(spark, data_dir, "news_labeled"))
    hashed_terms = term_weights.hash_terms(term_weights.token_occurrences(documents))
    return term_weights.term_counts(hashed_terms, binary).withColumnRenamed(
        "term", "bucket_id"
    )


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each segmented term."""
    return _weighted_corpus(spark, data_dir).vocabulary


def news_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each document."""
    return _weighted_corpus(spark, data_dir).tf_idf().filter(col("term").isNotNull())


def classify_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sections for a random 20% test split using hashed token counts."""
    return classification.classify_hashed(spark, _labeled_path(data_dir))


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters of the multinomial naive Bayes section classifier as a table."""
    return classification.compute_token_statistics(
        spark, _labeled_path(data_dir)
    ).parameter_table()


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the multinomial naive Bayes model, then score the held-out documents."""
    model_path = scratch_path(spark, "news_classifier")
    classification.train_classifier(spark, _labeled_path(data_dir), model_path)
    return classification.predict_held_out(spark, _labeled_path(data_dir), model_path)


def classify_news_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out documents with Bernoulli naive Bayes, using only token presence and absence."""
    return classification.classify_with_bernoulli_nb(spark, _labeled_path(data_dir))


def classify_news_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out documents using TF-IDF weights instead of counts."""
    return classification.classify_with_tf_idf(spark, _labeled_path(data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision, weighted recall and F1 on the held-out documents."""
    return metrics.classification_metrics(naive_bayes_predictions(spark, data_dir))


def classification_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the section classifier."""
    return metrics.confusion_matrix(naive_bayes_predictions(spark, data_dir))


def cross_validate_news_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for all labelled documents, using five folds grouped by text."""
    return classification.cross_validate(spark, _labeled_path(data_dir))


def label_raw_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a section for each unsegmented, unlabelled document."""
    return classification.label_unsegmented(
        spark, _labeled_path(data_dir), _raw_path(data_dir), _dictionary_path(data_dir)
    )


def cluster_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents with k-means (k=10) on hashed TF-IDF vectors."""
    return clustering.cluster_hashed(
        spark, _labeled_path(data_dir), _dictionary_path(data_dir)
    )


def hashed_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero centroid entries of the hashed TF-IDF clusters, using only the sentences."""
    return clustering.hashed_centres(
        spark,
        _labeled_path(data_dir),
        _dictionary_path(data_dir),
        scratch_path(spark, "centres"),
    )


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents with k-means (k=10), using fixed initialization for deterministic results."""
    return kmeans.fixed_init_kmeans(_weighted_corpus(spark, data_dir)).drop("k")


def cluster_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The within-cluster sum of squares for 1, 5, 10 and 20 clusters, to help choose their number."""
    return kmeans.compute_cluster_costs(
        kmeans.fixed_init_kmeans(_weighted_corpus(spark, data_dir), COMPARED_KS),
        COMPARED_KS,
    )


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero centroid entries of each deterministic k-means cluster."""
    _, model = clustering.cluster_with_fixed_init(_weighted_corpus(spark, data_dir))
    return model.centres


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, top terms and most common section of each deterministic k-means cluster."""
    assignments, model = clustering.cluster_with_fixed_init(
        _weighted_corpus(spark, data_dir)
    )
    labels = corpus.parse_labeled_documents(
        load(spark, data_dir, "news_labeled")
    ).select("doc_id", "label")
    return kmeans.build_cluster_profiles(model, assignments.join(labels, "doc_id"))


def assign_news_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a k-means model on the labelled corpus, then assign raw news to its clusters."""
    model_path = scratch_path(spark, "news_clusters")
    clustering.train_clusters(
        spark, _labeled_path(data_dir), _dictionary_path(data_dir), model_path
    )
    return clustering.assign_to_clusters(
        spark, _raw_path(data_dir), _dictionary_path(data_dir), model_path
    )


def _labeled_path(data_dir: str) -> str:
    return table_path(data_dir, "news_labeled")


def _raw_path(data_dir: str) -> str:
    return table_path(data_dir, "news_raw")


def _dictionary_path(data_dir: str) -> str:
    return table_path(data_dir, "seg_dictionary")


def _weighted_corpus(spark: SparkSession, data_dir: str) -> term_weights.WeightedCorpus:
    return clustering.build_weighted_corpus(
        spark, _labeled_path(data_dir), _dictionary_path(data_dir)
    )
