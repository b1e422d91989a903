"""Euclidean k-means on the TF-IDF vectors of a corpus. A document without terms is the zero vector."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketloom.functions.numbers import rank_key
from basketloom.operators import sparse_blocks
from basketloom.operators.joins import join_lookup
from basketloom.operators.kmeans_joins import cluster_with_joins
from basketloom.operators.linear_scores import score_classes, group_weights_by_term
from basketloom.operators.partitioning import task_count
from basketloom.operators.ranking import (
    order_by_score_desc,
    materialize_with_ids,
    top_per_group,
)
from basketloom.operators.sparse_blocks import (
    Centres,
    cluster_distances,
    cluster_sums,
    unpack,
)
from basketloom.operators.term_weights import WeightedCorpus
from basketloom.sources.scratch import materialize

CLUSTERS = 10
MAX_ITERATIONS = 20
SEED = 2020
# Centres are broadcast as dense arrays up to this many values (128 MB). Larger models use joins.
MAX_DENSE_CELLS = 1 << 24
# Sums are collected on every iteration, so collect unmerged per-task sums only up to this many values (2 MB).
MAX_COLLECTED_CELLS = 1 << 18
# Squared distances below this threshold are floating-point error and are reported as 0.
ZERO_DISTANCE = 1e-6


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model stored as DataFrames.

    ``sizes`` contains ``cluster_id, doc_cnt`` for each non-empty cluster. ``centres`` contains the
    non-zero ``cluster_id, term, weight`` entries of the cluster means.
    """

    sizes: DataFrame
    centres: DataFrame

    @classmethod
    def from_clusters(
        cls, corpus: WeightedCorpus, assignments: DataFrame
    ) -> ClusterModel:
        """Compute cluster centres from a corpus and its materialized ``doc_id, cluster_id`` assignments."""
        sizes = assignments.groupBy("cluster_id").agg(count("*").alias("doc_cnt"))
        term_totals = (
            corpus.counts.join(assignments.select("doc_id", "cluster_id"), "doc_id")
            .groupBy("cluster_id", "term")
            .agg(F.sum("tf").alias("tf"))
            .join(corpus.vocabulary.filter(col("idf") > 0), "term")
        )
        mean = (col("tf") * col("idf") / col("doc_cnt")).alias("weight")
        return cls(
            sizes,
            join_lookup(term_totals, sizes, "cluster_id").select(
                "cluster_id", "term", mean
            ),
        )

    def distances(self, term_values: DataFrame) -> DataFrame:
        """Return ``doc_id, cluster_id, sq_dist`` for every document-centre pair, given long-format input."""
        class_no = col("cluster_id").alias("class_no")
        weight = col("weight")
        class_count = (self.sizes.agg(F.max("cluster_id")).first()[0] or 0) + 1
        sq_norms = self.centres.groupBy("cluster_id").agg(
            F.sum(weight * weight).alias("sq_length")
        )
        classes = (
            self.sizes.join(sq_norms, "cluster_id", "left")
            .select(class_no, "sq_length")
            .fillna(0.0)
        )
        terms = group_weights_by_term(
            self.centres.select(class_no, "term", weight, weight.alias("frequency")),
            class_count,
        )
        scores = score_classes(
            term_values,
            terms,
            classes,
            class_count,
            {"own": col("value") * col("value")},
        )
        sq_dist = col("own") - 2 * col("dot") + col("sq_length")
        return scores.select(
            "doc_id", col("class_no").alias("cluster_id"), sq_dist.alias("sq_dist")
        )

    def assign(self, term_values: DataFrame) -> DataFrame:
        """Return each document's nearest centre and squared distance, breaking ties by lowest cluster ID."""
        nearest = F.min(struct(rank_key(col("sq_dist")), "cluster_id", "sq_dist"))
        return (
            self.distances(term_values)
            .groupBy("doc_id")
            .agg(nearest.alias("nearest"))
            .select(
                "doc_id", "nearest.cluster_id", _snap_to_zero(col("nearest.sq_dist"))
            )
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.sizes.write.parquet(posixpath.join(path, "sizes"))
        self.centres.write.parquet(posixpath.join(path, "centres"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load a model written by :meth:`save`."""
        return cls(
            *[
                spark.read.parquet(posixpath.join(path, name))
                for name in ("sizes", "centres")
            ]
        )


def fixed_init_kmeans(
    corpus: WeightedCorpus,
    k_values: Sequence[int] = (CLUSTERS,),
    max_iterations: int = MAX_ITERATIONS,
    max_dense_cells: int = MAX_DENSE_CELLS,
) -> DataFrame:
    """Run Lloyd's algorithm with deterministic initial assignments of ``doc_id`` modulo ``k``.

    Returns ``k, doc_id, cluster_id, sq_dist`` for each ``k``, with the squared distance to the
    mean of the document's final cluster. Empty clusters are not reinitialized.

    All ``k`` values share one pass per iteration. If all centres fit in ``max_dense_cells``, they are
    broadcast and only per-task sums are shuffled. Larger vocabularies are clustered with joins.
    """
    term_index, width = _index_terms(corpus)
    if width * sum(k_values) <= max_dense_cells:
        assignments = _cluster_with_dense_centres(
            _build_sparse_vectors(corpus, term_index), width, k_values, max_iterations
        )
    else:
        assignments = cluster_with_joins(
            corpus, k_values, max_iterations, max_dense_cells // sum(k_values)
        )
    return assignments.select(
        "k", "doc_id", "cluster_id", _snap_to_zero(col("sq_dist"))
    )


def random_init_kmeans(
    corpus: WeightedCorpus,
    k: int = CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm with random partition initialization on a bounded (e.g. hashed) vocabulary.

    Initial assignments come from a hash of the seed and each document's vector, so they are
    independent of IDs and data layout. Unlike farthest-first initialization, this does not put each
    outlier in its own cluster. Empty clusters are reinitialized at the farthest document.

    Returns assignments to the nearest final centre (``doc_id, cluster_id, sq_dist``) and the non-zero
    centre entries (``cluster_id, term, weight, doc_cnt``). Each centre is the mean of ``doc_cnt``
    documents. An all-zero centre has one row with a null term and weight 0.
    """
    term_index, width = _index_terms(corpus)
    if width > MAX_DENSE_CELLS:
        raise ValueError(
            f"{width} terms are too many for dense centres; hash them first"
        )
    blocks = _materialize_blocks(_build_sparse_vectors(corpus, term_index, seed))
    sums = _sums(blocks, {k: None}, width)[k]
    for _ in range(max_iterations):
        centres = _reinitialize_empty_clusters(blocks, _compute_centres(sums), k)
        sums = _sums(blocks, {k: centres}, width)[k]
        if _centres_converged(centres, _compute_centres(sums)):
            break

    centres_bc = blocks.sparkSession.sparkContext.broadcast({k: _compute_centres(sums)})
    assignments = blocks.mapInArrow(
        lambda batches: cluster_distances(
            unpack(batches), centres_bc.value, centres_bc.value
        ),
        sparse_blocks.DISTANCES,
    ).select("doc_id", "cluster_id", _snap_to_zero(col("sq_dist")))

    sizes, vector_sums = sums[:, -1], sums[:, :-1]
    cluster_ids, dimensions = np.column_stack(
        [vector_sums, sizes * ~vector_sums.any(axis=1)]
    ).nonzero()
    entries = {
        "cluster_id": cluster_ids.astype(np.int32),
        "dimension": dimensions,
        "weight": sums[cluster_ids, dimensions]
        / sizes[cluster_ids]
        * (dimensions < width),
        "doc_cnt": sizes[cluster_ids].astype(np.int64),
    }
    centres = blocks.sparkSession.createDataFrame(pa.table(entries)).join(
        term_index, "dimension", "left"
    )
    return assignments, centres.select("cluster_id", "term", "weight", "doc_cnt")


def compute_cluster_costs(assignments: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """For each ``k``, the clusters in use and the within-cluster sum of squares."""
    costs = assignments.groupBy("k").agg(
        count_distinct("cluster_id").cast("int").alias("clusters_used"),
        F.sum("sq_dist").alias("wcss"),
    )
    k_values_df = assignments.sparkSession.range(1).select(
        explode(lit(list(k_values))).alias("k")
    )
    return k_values_df.join(costs, "k", "left").fillna(0)


def build_cluster_profiles(
    model: ClusterModel, labeled_clusters: DataFrame, num_terms: int = 10
) -> DataFrame:
    """Return each cluster's size, top terms, most common label and purity among labelled documents.

    ``labeled_clusters`` has one ``cluster_id, label`` row per labelled document.
    """
    top_terms = (
        top_per_group(
            model.centres,
            ["cluster_id"],
            order_by_score_desc("weight", "term"),
            num_terms,
        )
        .groupBy("cluster_id")
        .agg(
            sort_array(collect_list(struct("rank", "term")))["term"].alias("top_terms")
        )
    )
    top_labels = (
        labeled_clusters.groupBy("cluster_id", "label")
        .agg(count("*").alias("cnt"))
        .groupBy("cluster_id")
        .agg(
            F.min(struct(-col("cnt"), "label"))["label"].alias("top_label"),
            (F.max("cnt") / F.sum("cnt")).alias("purity"),
        )
    )
    return (
        model.sizes.join(top_terms, "cluster_id", "left")
        .join(top_labels, "cluster_id", "left")
        .withColumn("top_terms", coalesce("top_terms", array()))
    )


def _snap_to_zero(sq_dist: Column) -> Column:
    return when(sq_dist < ZERO_DISTANCE, 0.0).otherwise(sq_dist).alias("sq_dist")


def _index_terms(corpus: WeightedCorpus) -> tuple[DataFrame, int]:
    """Assign a ``dimension`` index to each term with positive IDF, and return the terms and their count."""
    return materialize_with_ids(
        corpus.vocabulary.filter(col("idf") > 0).select("term", "doc_freq", "idf"),
        "dimension",
    )


def _build_sparse_vectors(
    corpus: WeightedCorpus, term_index: DataFrame, seed: int | None = None
) -> DataFrame:
    """Return each document's sorted ``indices``, their ``values`` and a ``draw`` (a hash, or its ID if unseeded)."""
    entry = struct(
        col("dimension").cast("int").alias("indices"),
        (col("tf") * col("idf")).alias("values"),
    )
    has_weight = col("dimension").isNotNull()
    vector_hash = bit_xor(
        when(has_weight, xxhash64(lit(seed).cast("long"), "term", "tf")).otherwise(0)
    )
    init_key = col("doc_id") if seed is None else vector_hash
    return (
        join_lookup(corpus.counts, term_index, "term", "left", frequency="doc_freq")
        .repartition(task_count(corpus.counts), "doc_id")
        .groupBy("doc_id")
        .agg(
            init_key.alias("draw"),
            sort_array(collect_list(when(has_weight, entry))).alias("entries"),
        )
        .select("doc_id", "draw", "entries.indices", "entries.values")
    )


def _materialize_blocks(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.mapInArrow(sparse_blocks.pack, sparse_blocks.BLOCKS), "vector_blocks"
    )


def _reinitialize_empty_clusters(
    blocks: DataFrame, centres: Centres, k: int
) -> Centres:
    for cluster_id in sorted(set(range(k)) - centres.keys()) if centres else ():
        find_farthest = partial(sparse_blocks.farthest_document, k=k, centres=centres)
        candidates = blocks.mapInArrow(
            lambda batches, fn=find_farthest: fn(unpack(batches)),
            sparse_blocks.FARTHEST,
        )
        farthest = candidates.orderBy(desc("sq_dist"), desc("draw")).first()
        if farthest.sq_dist < ZERO_DISTANCE:
            break
        centre = np.zeros_like(next(iter(centres.values())))
        centre[farthest.indices] = farthest["values"]
        centres = dict(sorted({**centres, cluster_id: centre}.items()))
    return centres


def _cluster_with_dense_centres(
    vectors: DataFrame, width: int, k_values: Sequence[int], max_iterations: int
) -> DataFrame:
    blocks = _materialize_blocks(vectors)
    centres_by_k: dict[int, Centres | None] = dict.fromkeys(k_values)
    means = _means(blocks, centres_by_k, width)
    unconverged = list(k_values)
    for _ in range(max_iterations):
        centres_by_k.update({k: means[k] for k in unconverged})
        means.update(_means(blocks, {k: centres_by_k[k] for k in unconverged}, width))
        unconverged = [
            k for k in unconverged if not _centres_converged(means[k], centres_by_k[k])
        ]
        if not unconverged:
            break
    centres_bc = blocks.sparkSession.sparkContext.broadcast((centres_by_k, means))
    return blocks.mapInArrow(
        lambda batches: cluster_distances(unpack(batches), *centres_bc.value),
        sparse_blocks.DISTANCES,
    )


def _centres_converged(first: Centres, second: Centres) -> bool:
    return first.keys() == second.keys() and all(
        np.allclose(mean, second[cluster_id], rtol=1e-13, atol=0)
        for cluster_id, mean in first.items()
    )


def _means(
    blocks: DataFrame, centres_by_k: Mapping[int, Centres | None], width: int
) -> dict[int, Centres]:
    """Run one iteration: assign every document to a cluster and return the cluster means."""
    return {
        k: _compute_centres(sums)
        for k, sums in _sums(blocks, centres_by_k, width).items()
    }


def _compute_centres(sums: np.ndarray) -> Centres:
    return {
        cluster_id: row[:-1] / row[-1] for cluster_id, row in enumerate(sums) if row[-1]
    }


def _sums(
    blocks: DataFrame, centres_by_k: Mapping[int, Centres | None], width: int
) -> dict[int, np.ndarray]:
    """Return a matrix per ``k`` with one row per cluster: its vector sum followed by its document count."""
    sc = blocks.sparkSession.sparkContext
    num_tasks = sc.defaultParallelism
    num_cells = (width + 1) * sum(centres_by_k)
    centres_bc = sc.broadcast(dict(centres_by_k))
    partial_sums = blocks.coalesce(num_tasks).mapInArrow(
        lambda batches: cluster_sums(unpack(batches), centres_bc.value, width),
        sparse_blocks.SUMS,
    )
    # Collect small results directly. Merge larger ones by chunk on the executors first.
    if num_tasks * num_cells > MAX_COLLECTED_CELLS:
        partial_sums = partial_sums.repartition(num_tasks, "k", "start").mapInArrow(
            sparse_blocks.merge_pieces, sparse_blocks.SUMS
        )
    merged_sums = sparse_blocks.merge_partial_sums(partial_sums.toArrow().to_batches())
    centres_bc.destroy()

    sums_by_k = {k: np.zeros((k, width + 1)) for k in centres_by_k}
    for (k, start), chunk in merged_sums.items():
        target_slice = sums_by_k[k].reshape(-1)[start : start + len(chunk)]
        target_slice[:] = chunk[: len(target_slice)]
    return sums_by_k
