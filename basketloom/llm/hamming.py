"""Exact Hamming distance search over 64-bit fingerprints, using pivot distance tables.

By the triangle inequality, the distances from two fingerprints to any reference fingerprint (a
pivot) differ by at most the distance between them. A pair is pruned if its distances to any pivot
differ by more than the threshold, and only the remaining candidates are verified.

Pivot filtering alone would still compare all pairs, so fingerprints are first bucketed such that
every matching pair shares a bucket: if the bits are partitioned into ``max_distance + k`` blocks, a
matching pair agrees on at least ``k`` of them (Manku et al. 2007). Heavily skewed buckets, such as
those from large near-duplicate clusters, are split recursively on their remaining bits. Buckets that
are still oversized are split into tiles of bounded size. No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from basketloom.llm.arrays import iter_balanced_slices, mix64
from basketloom.llm.components import union_sets
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import adjust_task_count
from basketloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
NUM_PIVOTS = 32
SLICE_ROWS = 256
MEAN_BUCKET_ROWS = 16
MAX_MASKS = 256
MAX_SPLIT_DEPTH = 6
ROWS_PER_STEP = 1 << 14
ROWS_PER_TASK = 1 << 20


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks to limit random bucket collisions.
    """
    masks: list[int] = []
    for blocks_per_mask in range(1, FINGERPRINT_BITS - max_distance + 1):
        num_blocks = max_distance + blocks_per_mask
        blocks = [
            sum(1 << bit for bit in range(first, FINGERPRINT_BITS, num_blocks))
            for first in range(num_blocks)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(blocks, blocks_per_mask)
        ]
        if len(candidate_masks) > MAX_MASKS:
            break
        masks = candidate_masks
        if blocks_per_mask > 1 and num_fingerprints <= MEAN_BUCKET_ROWS << min(
            mask.bit_count() for mask in masks
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = NUM_PIVOTS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return materialized ``node, root`` edges with the same connected components as all matching pairs.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task emits
    fewer edges than it has fingerprints, regardless of how many pairs are within ``max_distance``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    num_fingerprints = fingerprints.count()
    masks = build_block_masks(max_distance, num_fingerprints)
    num_tasks = adjust_task_count(
        fingerprints.sparkSession, num_fingerprints * len(masks) // ROWS_PER_TASK
    )
    pending = fingerprints.select(
        "fingerprint", lit(masks).cast("array<long>").alias("masks")
    )
    bucketed = reduce(
        DataFrame.union, _assign_buckets(pending, max_distance, slice_rows, num_tasks)
    )

    # Split oversized buckets into slices; each tile covers one pair of slices.
    num_slices = coalesce(ceil(col("count") / slice_rows), lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    other_id = col("other")
    paired = bucketed.withColumn("other", explode(sequence(lit(0), num_slices - 1)))
    paired = paired.filter((slice_id != other_id) | (num_slices == 1))
    tiles = paired.groupBy(
        xxhash64("bucket", least(slice_id, other_id), greatest(slice_id, other_id))
    ).agg(collect_list("fingerprint").alias("tile"))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["tile"].value_lengths().to_numpy()
            for chunk in iter_balanced_slices(sizes, ROWS_PER_STEP):
                nodes, roots = find_tile_edges(
                    batch["tile"][chunk].flatten().to_numpy(),
                    sizes[chunk],
                    max_distance,
                    num_pivots,
                )
                yield pa.record_batch({"node": nodes, "root": roots})

    edges = (
        tiles.filter(size("tile") > 1)
        .select("tile")
        .mapInArrow(search_tiles, "node long, root long")
    )
    return materialize(edges.distinct().coalesce(num_tasks), "links")


def find_tile_edges(
    values: np.ndarray, sizes: np.ndarray, max_distance: int, num_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (larger, smaller) fingerprint edges that span the matching pairs within tiles of the given sizes."""
    pivot_dists = np.bitwise_count(
        values.view(np.uint64)[:, None] ^ mix64(np.arange(num_pivots))
    ).astype(np.int8)
    # Sort by tile and distance to the first pivot, so each row's candidate matches directly follow it.
    sort_keys = (
        np.repeat(np.arange(len(sizes)), sizes) * (2 * FINGERPRINT_BITS + 1)
        + pivot_dists[:, 0]
    )
    order = np.argsort(sort_keys, kind="stable")
    values = values[order]
    pivot_dists = pivot_dists[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    rows = np.arange(len(values))
    roots = np.arange(len(values))
    offset = 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        unmerged = rows[roots[rows] != roots[rows + offset]]
        candidates = unmerged[
            np.abs(pivot_dists[unmerged] - pivot_dists[unmerged + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            (values[candidates] ^ values[candidates + offset]).view(np.uint64)
        )
        matches = candidates[distances <= max_distance]
        roots = union_sets(roots, matches, matches + offset)
        offset += 1
    linked = np.flatnonzero(values != values[roots])
    return np.maximum(values[linked], values[roots[linked]]), np.minimum(
        values[linked], values[roots[linked]]
    )


def _assign_buckets(
    pending: DataFrame, max_distance: int, slice_rows: int, num_tasks: int
) -> Iterator[DataFrame]:
    """Yield a ``fingerprint, bucket, count`` DataFrame per split depth; only oversized buckets have a count."""
    mask, num_parts = col("mask"), max_distance + 1
    for depth in range(MAX_SPLIT_DEPTH + 1):
        bucketed = pending.select("fingerprint", explode("masks").alias("mask"))
        bucketed = bucketed.withColumn(
            "bucket", xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        )
        # Splitting replicates each row once per part, whereas tiling replicates it once per slice.
        should_split = (col("count") > 2 * num_parts * slice_rows) & (
            bit_count(mask) <= FINGERPRINT_BITS - num_parts
        )
        skewed = (
            bucketed.groupBy("bucket", mask).count().filter(col("count") > slice_rows)
        )
        skewed = skewed.withColumn(
            "masks",
            when(
                should_split & lit(depth < MAX_SPLIT_DEPTH),
                _extend_mask(mask, num_parts),
            ),
        )
        skewed = materialize(skewed.coalesce(num_tasks), "crowded")
        bucketed = join_lookup(
            bucketed, skewed, ["bucket", "mask"], "left", frequency="count"
        )
        yield bucketed.filter("masks IS NULL").select("fingerprint", "bucket", "count")
        if skewed.filter("masks IS NOT NULL").isEmpty():
            return
        pending = materialize(
            bucketed.filter("masks IS NOT NULL").select("fingerprint", "masks"),
            "divided",
        )


def _extend_mask(mask: Column, num_parts: int) -> Column:
    """Return ``num_parts`` masks, each extending ``mask`` with a disjoint subset of its unset bits."""
    unset_bits = F.filter(
        sequence(lit(0), lit(FINGERPRINT_BITS - 1)), lambda bit: getbit(mask, bit) == 0
    )

    def set_bit(acc: Column, bit: Column) -> Column:
        return acc.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))

    def build_part_mask(part: Column) -> Column:
        return aggregate(
            F.filter(unset_bits, lambda _, index: index % num_parts == part),
            mask,
            set_bit,
        )

    return transform(sequence(lit(0), lit(num_parts - 1)), build_part_mask)
