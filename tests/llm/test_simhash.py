"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.llm import hamming_links
from obslake.llm.bk_trees import BKForest
from obslake.llm.hamming_links import link_fingerprints
from obslake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprint,
)
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df


def generate_clustered_hashes(seed, n_clusters, cluster_size):
    """Return distinct signed 64-bit hashes, each within a small Hamming distance of a cluster centre."""
    rng, hashes = random.Random(seed), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_clusters - 2))]:
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 5)) for _ in range(cluster_size)
        )
        hashes |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return np.array(sorted(hashes), np.uint64).view(np.int64)


def find_expected_pairs(hashes, radius):
    left_idx, right_idx = np.nonzero(
        np.bitwise_count((hashes[:, None] ^ hashes).view(np.uint64)) <= radius
    )
    return list(zip(hashes[left_idx].tolist(), hashes[right_idx].tolist()))


def find_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \n", []),
        ("ONE", ["one"]),
        ("É x \x0b Two", ["É x two"]),
        ("a b\tc\r\nd", ["a b c", "b c d"]),
        ("a a a a b c", ["a a a", "a a a", "a a b", "a b c"]),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    hashes = [
        value
        for (value,) in make_df(spark, "s string", zip(shingles))
        .select(F.xxhash64("s"))
        .collect()
    ]
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert compute_fingerprint(text.encode()) % 2**64 == expected


def test_bit_counts_do_not_overflow_on_long_text():
    assert compute_fingerprint(b"a " * 200_000) == compute_fingerprint(b"a a a")


@pytest.mark.parametrize("radius", [0, 2, 7, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    hashes = (
        np.random.default_rng(7)
        .permutation(generate_clustered_hashes(7, 6, 60))
        .view(np.uint64)
    )
    tree_sizes = np.array([1, 40, len(hashes) - 41])
    matches = BKForest.build(hashes, tree_sizes).within(
        radius, hashes, np.repeat(range(3), tree_sizes)
    )
    expected = [
        pair
        for tree in np.split(hashes, np.cumsum(tree_sizes))
        for pair in find_expected_pairs(tree, radius)
    ]
    assert sorted(zip(matches[0].tolist(), matches[1].tolist())) == sorted(expected)


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast_nodes"),
    [(2, 1024, 10**6), (2, 40, 500), (3, 1024, 0)],
)
def test_connected_components_match_brute_force(
    spark, radius, tree_size, broadcast_nodes
):
    hashes = generate_clustered_hashes(8, 5, 400)
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(hashes.tolist()))
    edges = link_fingerprints(
        fingerprints_df, radius, tree_size, broadcast_nodes
    ).collect()
    assert find_expected_components(hashes.tolist(), edges) == find_expected_components(
        hashes.tolist(), find_expected_pairs(hashes, radius)
    )


def test_splits_large_near_duplicate_cluster_into_bounded_buckets(spark):
    fingerprints_df = make_df(
        spark, "fingerprint bigint", zip(generate_clustered_hashes(9, 2, 2000).tolist())
    )
    assert (
        hamming_links._assign_buckets(fingerprints_df, 2, 200)
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 200
    )


def test_deduplication_matches_brute_force_and_keeps_one_document_per_component(spark):
    words = generate_text(20, 3000).split()
    truncated_rows = [(100 + step, " ".join(words[step * 3 :])) for step in range(40)]
    rows = (
        EDGE_CASE_ROWS
        + truncated_rows
        + [(200, generate_text(10).upper()), (None, generate_text(10))]
    )
    hashes = [compute_fingerprint((text or "").encode()) for _, text in rows]
    components = find_expected_components(
        hashes, find_expected_pairs(np.array(hashes), 2)
    )
    assert len(set(components.values())) < len(components) - 5

    def get_min_doc_id(fingerprint):
        ids = {
            doc_id
            for (doc_id, _), other in zip(rows, hashes)
            if components[other] == components[fingerprint]
        }
        return min(ids - {None}, default=None)

    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, f"{value % 2**64:016x}", get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, hashes)
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert_tables_equal(find_near_duplicates(docs_df), make_df(spark, schema, expected))
    deduplicated_rows = {
        row for row, value in zip(rows, hashes) if row[0] == get_min_doc_id(value)
    }
    assert_tables_equal(
        drop_near_duplicates(docs_df),
        with_conflicting_columns(documents(spark, deduplicated_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        to_sorted_rows(find_near_duplicates(empty_df))
        == to_sorted_rows(drop_near_duplicates(empty_df))
        == []
    )
