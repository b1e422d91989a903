"""Pipeline that turns raw documents into packed training sequences using :mod:`basketloom.llm` operators.

Every stage takes ``(spark, docs, sf_dir)``. All but the last are filters: they return a subset of
``docs`` with all values and columns preserved, regardless of column names. Empty input produces empty
output, and texts are never truncated. ``sf_dir`` contains the Parquet tables ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from basketloom.llm import decontamination, packing, quality, simhash, toxicity
from basketloom.llm.encoders import get_tokenizer_path
from basketloom.llm.queries import END_ID, PACKING_TOKENIZER, read_corpus_table
from basketloom.sources import files
from basketloom.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including null and empty texts.

    Null metadata is treated as a regular value. Rows with null or duplicate IDs are classified normally.
    """
    return quality.drop_low_quality(
        docs,
        quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents tagged as toxic. Null and empty texts are kept, and each row is classified independently."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate group.

    Null IDs sort last, identical rows are kept once, and null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Null and empty texts are kept, and each row is checked independently.
    """
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ``ids``, to a position in a training sequence.

    A null or empty text becomes a single end token. Rows with null or duplicate IDs are packed
    normally. :func:`basketloom.llm.packing.assemble_sequences` concatenates and pads the chunks.
    """
    packed_df = packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but write each stage's output to ``<folder>/<stage>`` and skip completed stages.

    Outputs are published atomically, so an interrupted run resumes at the stage that did not
    finish. Use a separate folder for each input dataset.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = posixpath.join(folder, name)
        if not files.exists(spark, output_path):
            files.publish_atomically(
                spark, output_path, stage(spark, docs, sf_dir).write.parquet
            )
        docs = spark.read.parquet(output_path)
    return docs
