"""Tests for SimHash fingerprints, tree search and grouping against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from formtally.llm.hamming_join import find_near_pairs
from formtally.llm.queries import simhash_groups
from formtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from formtally.llm.vantage_tree import VantageTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    read_document_texts,
    words,
)


def plain_fingerprint(text):
    tokens = text.encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints: random values, near-duplicate chains and a dense cluster."""
    rng = random.Random(seed)
    points = [rng.getrandbits(64) for _ in range(count // 3)]
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        points.append(rng.choice(points) ^ flip_mask)
    return np.unique(np.array([*points, *rng.sample(range(1 << 11), 300)], np.uint64))


def brute_force_pairs(points, radius):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    return sorted(zip(left.tolist(), right.tolist()))


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def to_index_pairs(points, pairs):
    return sorted(map(tuple, np.sort(np.searchsorted(points, pairs)).tolist()))


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d e", "x y " * 40_000], ids=len
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "field_bits"), [(0, 5), (4, 2), (4, 9), (4, 64), (7, 30)]
)
def test_vantage_tree_finds_each_pair_once(radius, field_bits):
    points = generate_clustered_fingerprints(radius, 1500)
    pairs = np.concatenate(
        list(VantageTree(points, 8, field_bits).pairs(points, radius)), axis=1
    )
    assert to_index_pairs(points, pairs[:, pairs[0] < pairs[1]].T) == brute_force_pairs(
        points, radius
    )


def test_distance_bounds_prune_most_comparisons_in_large_tree():
    points = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    visited_leaves = VantageTree(points, 16, 5).reach(points[:100], 4)
    assert (
        sum(len(leaf.points) * len(queries) for leaf, queries, _ in visited_leaves)
        < 0.05 * 100 * 100_000
    )


def test_sharding_preserves_pairs_and_spanning_pairs_preserve_components(spark):
    points = generate_clustered_fingerprints(1, 3000)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    ).repartition(3)
    all_pairs, spanning_pairs = (
        to_index_pairs(points, np.array(pairs.collect(), np.int64).view(np.uint64))
        for pairs in (
            find_near_pairs(fingerprints_df, 4, spanning=s, smallest_shard=100)
            for s in (False, True)
        )
    )
    assert all_pairs == brute_force_pairs(points, 4)
    assert reference_connected_components(
        len(points), spanning_pairs
    ) == reference_connected_components(len(points), all_pairs)
    assert len(spanning_pairs) < len(all_pairs) / 3


def test_groups_are_transitive_and_dedup_keeps_one_document_per_group(cluster_like):
    rng = random.Random(2)
    tokens, texts = words(rng, 800), []
    for _ in range(60):
        tokens[rng.randrange(800)] = "changed"
        texts.append(" ".join(tokens))
    texts += [
        *[texts[7]] * 40,
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, 50)) for _ in range(20)),
    ]
    rng.shuffle(texts)
    points = np.array([plain_fingerprint(text or "") for text in texts], np.uint64)
    expected = reference_connected_components(len(texts), brute_force_pairs(points, 4))
    assert np.bitwise_count(points ^ points[expected]).max() > 4

    docs = documents(cluster_like, texts)
    rows = index_by_doc_id(near_duplicate_groups(docs, smallest_shard=10))
    assert [rows[doc_id].component_id for doc_id in range(len(texts))] == expected
    assert set(index_by_doc_id(drop_near_duplicates(docs))) == set(expected)


def test_report_matches_brute_force_reference(spark, medium_tables):
    doc_ids, texts = zip(*sorted(read_document_texts(medium_tables).items()))
    points = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    labels = reference_connected_components(len(doc_ids), brute_force_pairs(points, 4))
    expected = [
        (doc_id, f"{point:016x}", doc_ids[label])
        for doc_id, point, label in zip(doc_ids, points, labels)
    ]
    assert sorted(simhash_groups(spark, medium_tables).collect()) == expected
