"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from basketloom.llm.arrays import strings_to_buffer, expand_ranges
from basketloom.llm.batches import Fields, with_text_fields
from basketloom.llm.components import connected_components
from basketloom.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from basketloom.llm.words import Words
from basketloom.operators.joins import join_lookup
from basketloom.operators.partitioning import task_count
from basketloom.sources.scratch import materialize, unique_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, and every occurrence counts. A shorter text forms a single
    shingle, and null or empty text has fingerprint 0. Tied bits are set to 0.
    """
    return with_text_fields(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **search_options: int,
) -> DataFrame:
    """Group near-duplicates into connected components and return ``doc_id, fingerprint, component_id`` per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the component's smallest ``doc_id``. Fingerprints are deduplicated before the search, so exact duplicates
    cost only one row. ``search_options`` is passed to :func:`basketloom.llm.hamming.find_spanning_edges`.

    Null and empty texts are duplicates of each other. Duplicate rows are preserved. Rows with null ids
    still connect other rows; a component with only null ids has a null ``component_id``.
    Texts are never truncated, other columns are dropped, and empty input returns no rows.
    """
    fingerprints = add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    clustered = _with_representatives(
        materialize(fingerprints.withColumn("rank", col("doc_id")), "fingerprints"),
        max_distance,
        search_options,
    )
    return clustered.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **search_options: int,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text; if that also ties, an arbitrary one of the tied rows is kept.
    """
    rank = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("content"),
    )
    fingerprints = add_fingerprints(
        docs.select(rank.alias("rank"), "text"), shingle_words
    ).drop("text")
    clustered = _with_representatives(
        materialize(fingerprints, "fingerprints"), max_distance, search_options
    ).filter("shared")
    is_representative = F.max(col("rank") == col("leader"))
    rank_stats = clustered.groupBy("rank").agg(
        is_representative.alias("leads"), count("*").alias("rows")
    )

    # The anti join also removes representatives that occur more than once, so add one copy of each back.
    join_key = unique_name("key")
    drop_keys = rank_stats.filter("NOT leads OR rows > 1").select(
        col("rank").alias(join_key), "leads"
    )
    drop_keys = materialize(drop_keys.coalesce(task_count(docs)), "duplicates")
    keyed_docs = docs.withColumn(join_key, rank)
    deduplicated = join_lookup(
        keyed_docs, drop_keys.select(join_key), join_key, "left_anti"
    )
    restore_keys = drop_keys.filter("leads").select(join_key)
    if not restore_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(keyed_docs, restore_keys, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated.drop(join_key)


def _with_representatives(
    fingerprints: DataFrame, max_distance: int, search_options: dict[str, int]
) -> DataFrame:
    """Add ``leader`` (the component's minimum ``rank``) and ``shared`` (whether the component has multiple rows)."""
    num_partitions = task_count(fingerprints)
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("rank").alias("leader"), count("*").alias("rows")
    )
    nodes = materialize(nodes.coalesce(num_partitions), "copies")
    components = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance, **search_options)
    )

    node_roots = join_lookup(
        nodes,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    node_roots = materialize(
        node_roots.withColumn("root", coalesce("root", "fingerprint")).coalesce(
            num_partitions
        ),
        "rooted",
    )
    groups = node_roots.groupBy("root").agg(
        F.min("leader").alias("leader"),
        count("*").alias("members"),
        F.sum("rows").alias("total"),
    )
    groups = materialize(groups.filter("total > 1").coalesce(num_partitions), "groups")
    representatives = join_lookup(
        node_roots.drop("leader"), groups, "root", frequency="members"
    ).select("fingerprint", "leader", "rows")
    clustered = join_lookup(
        fingerprints,
        materialize(representatives.coalesce(num_partitions), "leaders"),
        "fingerprint",
        "left",
        frequency="rows",
    )
    return clustered.withColumns(
        {"leader": coalesce("leader", "rank"), "shared": col("rows").isNotNull()}
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> Fields:
    words = Words(texts, lower=True)
    buffer, word_starts = strings_to_buffer(
        pc.binary_join_element_wise(words.strings(), "", " ")
    )
    buffer = buffer.tobytes()
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = expand_ranges(words.first[:-1], shingle_counts)

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(shingle_starts), SHINGLES_PER_STEP):
        batch_starts = shingle_starts[offset : offset + SHINGLES_PER_STEP]
        text_indices = words.owner[batch_starts]
        spans = zip(
            word_starts[batch_starts].tolist(),
            (word_starts[batch_starts + widths[text_indices]] - 1).tolist(),
        )
        digests = map(
            xxhash.xxh64_intdigest,
            [buffer[start:end] for start, end in spans],
            repeat(HASH_SEED),
        )
        bits = np.unpackbits(
            np.fromiter(digests, "<u8", len(batch_starts)).view(np.uint8),
            bitorder="little",
        )
        # Sum eight one-byte counters per uint64. Runs are capped at 255 shingles to prevent overflow.
        run_starts = np.union1d(
            np.flatnonzero(np.diff(text_indices)) + 1,
            np.arange(0, len(batch_starts), 255),
        )
        np.add.at(
            bit_counts,
            text_indices[run_starts],
            np.add.reduceat(bits.view(np.uint64).reshape(-1, 8), run_starts).view(
                np.uint8
            ),
        )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": majority_bits.view("<i8").ravel()}
