"""Join-based k-means for vocabularies whose centres are too large to broadcast in full.

Centres are stored in a wide table with one row per term and one *slot* column per ``(k, cluster)``
pair, so all ``k`` values share one pass. The most frequent terms, which account for nearly all of a
corpus, use a broadcast join. Only rare terms need a shuffle join. After the first iteration, centres
are updated incrementally from the documents that changed cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from basketloom.functions.numbers import rank_key
from basketloom.operators.joins import join_lookup
from basketloom.operators.term_weights import WeightedCorpus
from basketloom.sources.scratch import materialize


def cluster_with_joins(
    corpus: WeightedCorpus,
    k_values: Sequence[int],
    max_iterations: int,
    broadcast_term_limit: int,
) -> DataFrame:
    """Run k-means initialized from ``doc_id`` modulo ``k`` and return ``k, doc_id, cluster_id, sq_dist``.

    Fewer than ``broadcast_term_limit`` rows of the centres table are broadcast.
    """
    slots = {
        f"slot_{k}_{cluster}": (f"k_{k}", cluster)
        for k in k_values
        for cluster in range(k)
    }
    terms = corpus.vocabulary.filter(col("idf") > 0)
    num_postings = terms.agg(F.sum("doc_freq")).first()[0] or 1
    is_frequent = col("doc_freq") / num_postings * broadcast_term_limit > 1
    terms = terms.select("term", "doc_freq", "idf", is_frequent.alias("frequent"))
    counts = join_lookup(
        corpus.counts.select("doc_id", "term", "tf"),
        terms,
        "term",
        "left",
        frequency="doc_freq",
    )
    counts = materialize(
        counts.drop("doc_freq").fillna({"idf": 0.0, "frequent": True}),
        "weighted_counts",
    )

    init_cols = {f"k_{k}": pmod("doc_id", lit(k)).cast("int") for k in k_values}
    assignments = materialize(
        counts.select("doc_id").distinct().withColumns(init_cols), "clusters"
    )
    reassignments = assignments.withColumns(
        {f"was_{name}": lit(-1) for name in init_cols}
    )
    sums = None
    for iteration in range(max_iterations + 1):
        sums = materialize(
            _apply_reassignments(sums, counts, reassignments, slots), "cluster_sums"
        )
        sizes = assignments.agg(
            *[count_if(col(k_col) == cluster) for k_col, cluster in slots.values()]
        ).first()
        distances = _compute_distances(counts, sums, dict(zip(slots, sizes))).join(
            assignments, "doc_id"
        )
        if iteration == max_iterations:
            break
        nearest = [
            _argmin_distance([slot for slot in slots if slots[slot][0] == name]).alias(
                name
            )
            for name in init_cols
        ]
        previous = [col(name).alias(f"was_{name}") for name in init_cols]
        new_assignments = materialize(
            distances.select("doc_id", *nearest, *previous), "clusters"
        )
        reassignments = new_assignments.filter(
            " OR ".join(f"{name} != was_{name}" for name in init_cols)
        )
        reassignments = materialize(reassignments, "moves")
        if reassignments.isEmpty():
            break
        assignments = new_assignments.select(assignments.columns)

    def build_result_struct(k: int) -> Column:
        sq_dist = array(*[f"slot_{k}_{cluster}" for cluster in range(k)])[col(f"k_{k}")]
        return struct(
            lit(k).alias("k"),
            col(f"k_{k}").alias("cluster_id"),
            sq_dist.alias("sq_dist"),
        )

    return distances.select(
        "doc_id", inline(array(*map(build_result_struct, k_values)))
    )


def _apply_reassignments(
    sums: DataFrame | None,
    counts: DataFrame,
    reassignments: DataFrame,
    slots: dict[str, tuple[str, int]],
) -> DataFrame:
    """Incrementally update the term counts per slot. Counts are integers, so no rounding error accumulates."""
    deltas = [
        (
            col("tf")
            * (
                (col(k_col) == cluster).cast("int")
                - (col(f"was_{k_col}") == cluster).cast("int")
            )
        ).alias(slot)
        for slot, (k_col, cluster) in slots.items()
    ]
    group_cols = ["term", "idf", "frequent"]
    updates = join_lookup(
        counts.filter(col("idf") > 0), reassignments, "doc_id"
    ).select(*group_cols, *deltas)
    updates = updates if sums is None else updates.unionByName(sums)
    return updates.groupBy(group_cols).agg(*[F.sum(slot).alias(slot) for slot in slots])


def _compute_distances(
    counts: DataFrame, sums: DataFrame, sizes: dict[str, int]
) -> DataFrame:
    """Return each document's squared distance to each slot's centre, or null if the cluster is empty."""
    weights = [
        try_divide(col(slot) * col("idf"), lit(size)).alias(slot)
        for slot, size in sizes.items()
    ]
    centres = sums.select("term", "frequent", *weights)
    sq_norms = centres.agg(*[F.sum(col(slot) * col(slot)) for slot in sizes]).first()
    frequent_df = counts.filter("frequent").join(
        broadcast(centres.filter("frequent")), ["term", "frequent"], "left"
    )
    rare_df = counts.filter("NOT frequent").join(
        centres.filter("NOT frequent"), ["term", "frequent"]
    )

    def build_distance_expr(slot: str, sq_norm: float | None) -> Column:
        value = col("tf") * col("idf")
        weight = coalesce(slot, lit(0.0))
        return when(
            lit(sizes[slot] > 0), F.sum(value * (value - 2 * weight)) + (sq_norm or 0.0)
        ).alias(slot)

    return (
        frequent_df.unionByName(rare_df)
        .groupBy("doc_id")
        .agg(*map(build_distance_expr, sizes, sq_norms))
    )


def _argmin_distance(distance_cols: Sequence[str]) -> Column:
    """Return the index of the smallest distance, compared to nine decimal places. Ties use the lowest index."""
    keys = array(*[rank_key(col(name)) for name in distance_cols])
    return (array_position(keys, array_min(keys)) - 1).cast("int")
