import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from basketloom.llm.components import connected_components
from basketloom.llm.hamming import (
    build_block_masks,
    find_tile_edges,
    find_spanning_edges,
)
from basketloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    index_rows_by_key,
    documents,
    prose,
    tokenize,
)
from tests.support import make_dataframe, collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def fingerprint(text):
    words = tokenize(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_fingerprints(num_clusters, cluster_size):
    rng, fingerprints = random.Random(3), set()
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    near_duplicates = [
        prose(seed, length) for seed in (7, 8) for length in range(300, 330, 2)
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, "a b c d e", *[prose(9)] * 30]
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = find_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 4
        for node, root in expected.items()
    )
    rows = index_rows_by_key(find_near_duplicate_groups(documents(spark, texts)))
    assert [
        rows[doc_id]["fingerprint"] & UINT64_MASK for doc_id in range(len(texts))
    ] == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in rows.items()} == expected
    assert set(index_rows_by_key(drop_near_duplicates(documents(spark, texts)))) == set(
        expected.values()
    )


@pytest.mark.parametrize("fingerprints", [10, 10**9, 10**11])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(fingerprints):
    masks = build_block_masks(4, fingerprints)
    rng = random.Random(0)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert (
        fingerprints / 2 ** min((mask & UINT64_MASK).bit_count() for mask in masks)
        <= 16
    )


@pytest.mark.parametrize("pivots, distance", [(1, 4), (32, 4), (32, 0), (64, 7)])
def test_pivot_pruning_preserves_connectivity(pivots, distance):
    fingerprints = make_clustered_fingerprints(10, 30)
    edges = zip(
        *[
            endpoints.tolist()
            for endpoints in find_tile_edges(
                np.array(fingerprints), np.array([len(fingerprints)]), distance, pivots
            )
        ]
    )
    assert find_connected_components(
        fingerprints, list(edges)
    ) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_bucket_splitting_and_tiling_preserve_connectivity(unbroadcast):
    fingerprints = make_clustered_fingerprints(2, 500)
    max_bucket_size = max(
        Counter(
            (mask, value & mask)
            for value in fingerprints
            for mask in build_block_masks(4, len(fingerprints))
        ).values()
    )
    assert max_bucket_size > 2 * 5 * 8
    edges_df = find_spanning_edges(
        make_dataframe(
            unbroadcast, [(value,) for value in fingerprints], "fingerprint long"
        ),
        4,
        slice_rows=8,
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )


def test_connected_components_of_long_chain_and_star_graph(unbroadcast):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 600) if leaf != 500],
        (-1, -2),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_dataframe(
            unbroadcast,
            [(max(edge), min(edge)) for edge in edges],
            "node long, root long",
        )
    )
    assert dict(collect_sorted_rows(components_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_handles_edge_case_rows(unbroadcast):
    docs = make_edge_case_documents(
        unbroadcast, "fingerprint", "component_id", "rank", "leader"
    )
    groups_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert (
        collect_sorted_rows(groups_df)
        == [(None, None)] * 3 + [(1, 1)] * 2 + [(2, 2)] * 2
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(docs.distinct())
