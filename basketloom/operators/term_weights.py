"""Term counts and TF-IDF weights in long format, with one row per document and term.

A row with a null ``term`` is a placeholder for its document. Placeholders keep documents without
terms in classification and clustering inputs, avoiding a join back to the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, log, when

from basketloom.functions.text import HASH_BUCKETS, hash_bucket, tokens
from basketloom.operators.corpus import repartition_by_document
from basketloom.operators.joins import join_lookup
from basketloom.sources.scratch import materialize

MIN_DOC_FREQ = 2


def token_occurrences(documents: DataFrame) -> DataFrame:
    """Explode the pre-segmented ``body`` into one ``term`` row per token, including empty tokens."""
    return (
        repartition_by_document(documents)
        .withColumn("term", explode_outer(tokens(col("body"))))
        .drop("body")
    )


def hash_terms(occurrences: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace each ``term`` with its hash bucket index to bound the vocabulary size."""
    return occurrences.withColumn("term", hash_bucket(col("term"), num_buckets))


def term_counts(occurrences: DataFrame, binary: bool = False) -> DataFrame:
    """Compute the term frequency ``tf`` per document and term. If ``binary`` is set, every count is 1."""
    tf = lit(1).cast("long") if binary else count("*")
    return occurrences.groupBy(
        [name for name in occurrences.columns if name != "position"]
    ).agg(tf.alias("tf"))


def as_values(occurrences: DataFrame) -> DataFrame:
    """Add a ``value`` of 1 to each occurrence, for models that do their own aggregation."""
    return occurrences.withColumn("value", lit(1))


@dataclass(frozen=True)
class WeightedCorpus:
    """The :func:`term_counts` of a corpus and the vocabulary used to weight them.

    ``vocabulary`` has one row per ``term``, with its total count ``term_cnt``, ``doc_freq`` and ``idf``.
    """

    counts: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        occurrences: DataFrame,
        document_count: int,
        min_doc_freq: int = MIN_DOC_FREQ,
    ) -> WeightedCorpus:
        """Materialize the term counts and compute smoothed inverse document frequencies.

        Terms that appear in fewer than ``min_doc_freq`` documents get an IDF of 0.
        """
        counts = materialize(term_counts(occurrences), "term_counts")
        idf = log((document_count + 1) / (col("doc_freq") + 1))
        vocabulary = (
            counts.filter(col("term").isNotNull())
            .groupBy("term")
            .agg(F.sum("tf").alias("term_cnt"), count("*").alias("doc_freq"))
            .withColumn(
                "idf", when(col("doc_freq") >= min_doc_freq, idf).otherwise(0.0)
            )
        )
        return cls(counts, vocabulary)

    def tf_idf(self) -> DataFrame:
        """Return the term counts with a ``tf_idf`` column, which is null for out-of-vocabulary terms."""
        idf_lookup = self.vocabulary.select("term", "doc_freq", "idf")
        weighted = join_lookup(
            self.counts, idf_lookup, "term", "left", frequency="doc_freq"
        )
        return weighted.select(
            *self.counts.columns, (col("tf") * col("idf")).alias("tf_idf")
        )

    def values(self) -> DataFrame:
        """Return the TF-IDF weights in long format, in the ``value`` column that models expect."""
        return self.tf_idf().drop("tf").withColumnRenamed("tf_idf", "value")
