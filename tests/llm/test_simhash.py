import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm import queries
from arrears.llm.bit_slices import find_hamming_pairs
from arrears.llm.components import connected_components
from arrears.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_hamming_edges,
    near_duplicate_groups,
)
from arrears.sources.tables import read_table, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    force_shuffle_joins,
    add_conflicting_columns,
)


def make_clustered_fingerprints(count, num_clusters, seed):
    """Generate distinct fingerprints, each within a few bits of a random cluster centre."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    noisy_bits = [63, *rng.sample(range(63), 23)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 6)))
        for _ in range(count)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    return np.array(list(fingerprints), np.uint64)


def brute_force_close_pairs(fingerprints, radius):
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.setdefault(a, {a})
        if b not in merged:
            merged |= component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 40])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    fingerprints = np.tile(make_clustered_fingerprints(200, 3, radius), 2)
    ends = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    actual = [
        pair
        for left, right in find_hamming_pairs(fingerprints, ends, radius)
        for pair in zip(left, right)
    ]
    assert sorted(actual) == [
        (i, j) for i, j in brute_force_close_pairs(fingerprints, radius) if j < ends[i]
    ]


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = make_clustered_fingerprints(500, 2, 0)
    signed = fingerprints.view(np.int64)
    edges = build_hamming_edges(
        create_small_df(spark, signed[:, None].tolist(), "fingerprint bigint"),
        bucket_rows=16,
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        signed[brute_force_close_pairs(fingerprints, 3)].tolist()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    paths = [(node, node + 1) for node in range(60) if node != 45]
    star = [(-1, node) for node in range(100, 300)]
    edges = [*paths, *star, (500, 501), (501, 500)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in members} == find_connected_components(
        edges
    )


def test_hub_node_does_not_cause_partition_skew(spark):
    hub = spark.range(4_000).selectExpr("min_by(id, xxhash64(id))").first()[0]
    with force_shuffle_joins(spark):
        components_df = connected_components(
            spark.range(4_000).selectExpr(f"{hub}L AS a", "id AS b")
        )
        partition_counts = (
            components_df.withColumn("task", F.spark_partition_id())
            .groupBy("component", "task")
            .count()
            .collect()
        )
    assert len({component for component, _, _ in partition_counts}) == 1
    assert (
        sum(count for _, _, count in partition_counts) == 4_000
        and max(count for _, _, count in partition_counts) < 2_000
    )


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    hash_exprs = (
        f"xxhash64('{shingle}')" for shingle in ("a b É", "b É d", "É d e", "a b")
    )
    a, b, c, short_hash = spark.range(1).selectExpr(*hash_exprs).first()
    texts = [" ", "A\tb", "a b É", "a B É\nd", "a b É d e"]
    assert [fingerprint(text.encode()) for text in texts] == [
        0,
        short_hash,
        a,
        a & b,
        a & b | a & c | b & c,
    ]


def test_groups_and_deduplicates_edge_case_rows(awkward_docs):
    docs_df = add_conflicting_columns(awkward_docs)
    expected_component_ids = [1, 1, 1, 4, 5, 6, 6, 6, None, None, 1, -7, 8, 9, 10]
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert to_multiset(groups_df) == to_multiset(
        [
            (doc_id, component_id)
            for (doc_id, _), component_id in zip(
                EDGE_CASE_ROWS, expected_component_ids, strict=True
            )
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in (-7, 1, 4, 5, 6, 6, 8, 9, 10, None, None)]
    )
    assert near_duplicate_groups(docs_df.limit(0)).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, medium_dir):
    rows = sorted(read_table(spark, medium_dir, "documents").collect())
    doc_ids = np.array([row.doc_id for row in rows])
    fingerprints = np.array([fingerprint(row.text.encode()) for row in rows]).view(
        np.uint64
    )
    component_ids = {
        doc_id: min(group)
        for group in find_connected_components(
            doc_ids[brute_force_close_pairs(fingerprints, 3)].tolist()
        )
        for doc_id in group
    }
    expected = [
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in zip(doc_ids, fingerprints)
    ]
    assert component_ids and to_multiset(
        queries.simhash_groups(spark, medium_dir)
    ) == to_multiset(expected)
