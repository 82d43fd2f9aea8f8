"""Tests for SimHash fingerprints, pigeonring filtering and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import pigeonring, queries
from tallyworks.llm.pigeonring import Ring, find_spanning_edges
from tallyworks.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tallyworks.operators.graph import connected_components
from tallyworks.plans.lineage import materialize
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    read_corpus_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, create_df, collect_tuples


def reference_fingerprint(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aBÉ \n\u00a0", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash(b"same " * 200_000) == simhash(b"same " * 4)


@given(
    st.integers(0, 7),
    st.integers(1, 4),
    st.lists(st.integers(0, 63), max_size=7, unique=True),
)
def test_every_near_pair_shares_key_that_passes_chain_filter(
    max_distance, key_length, bits
):
    ring = Ring(max_distance)
    diff_bits = sum(1 << bit for bit in bits[:max_distance])
    starts = [
        start
        for start, mask in ring.keys(min(key_length, ring.segments))
        if not diff_bits & mask
    ]
    assert len(
        ring.near(np.full(len(starts), diff_bits, dtype=np.uint64), np.array(starts))
    )


def test_chain_exceeding_threshold_is_pruned_even_for_near_pair():
    two_bits_in_second_segment = np.full(2, 0b11 << 14, dtype=np.uint64)
    assert Ring(4).near(two_bits_in_second_segment, np.array([0, 2])).tolist() == [1]


def test_key_length_grows_with_corpus_size():
    ring = Ring(4)
    assert [
        len(ring.keys(ring.key_length_for(10**power))) for power in (3, 8, 10, 12)
    ] == [10, 25, 70, 210]


@pytest.mark.parametrize("key_length, tile_rows", [(None, 512), (1, 8), (3, 20)])
def test_dense_cluster_components_match_brute_force(spark, key_length, tile_rows):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(400)
    )
    values = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    near_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    ]
    edges = collect_tuples(
        find_spanning_edges(fingerprints_df, 4, key_length, tile_rows)
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, near_pairs)


def test_outlier_connects_to_its_only_neighbour_in_skewed_bucket(spark, either_scale):
    cluster = list(range(128))
    outlier = 0b1111 << 20 | 77
    isolated = 0b11111 << 14
    fingerprints_df = create_df(
        spark,
        [(value,) for value in [*cluster, outlier, isolated]],
        "fingerprint bigint",
    )
    components = reference_connected_components(
        [*cluster, outlier, isolated],
        collect_tuples(find_spanning_edges(fingerprints_df, 4, tile_rows=8)),
    )
    assert components == dict.fromkeys([*cluster, outlier], 0) | {isolated: isolated}


def test_bucket_of_unrelated_fingerprints_is_split_by_longer_keys_and_preserves_components(
    spark, monkeypatch
):
    rng = random.Random(0)
    cell_dfs = []
    original_fn = pigeonring._cells_for_strays
    monkeypatch.setattr(
        pigeonring,
        "_cells_for_strays",
        lambda *args: cell_dfs.append(original_fn(*args)) or cell_dfs[-1],
    )
    same_key_values = [rng.getrandbits(44) << 19 for _ in range(2000)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(63), 4))
        for value in same_key_values[:200]
    ]
    values = {*same_key_values, *near_duplicates}
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_tuples(find_spanning_edges(fingerprints_df, 4, tile_rows=64))
    near_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, near_pairs)
    assert [df.count() for df in cell_dfs] == [0], "no tile is compared with another"


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark):
    """Comparing the cluster's 256 tiles pairwise would produce over 10^8 edges."""
    cluster_size = 1 << 17
    edges_df = materialize(
        find_spanning_edges(spark.range(cluster_size).toDF("fingerprint"), 4)
    )
    assert edges_df.count() < 2 * cluster_size
    assert [
        row["count"]
        for row in connected_components(edges_df).groupBy("component").count().collect()
    ] == [cluster_size]


def test_simhash_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_corpus_records(sample_dir, "documents")
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, near_pairs
        ).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_keeps_one_row_per_group_with_edge_case_rows(spark, either_scale):
    long_text = generate_prose(0, 100_000)
    frequent_text = generate_prose(1, 30)
    expected = [
        (1, f"{long_text} more"),
        (3, None),
        (6, "twice"),
        (6, "same id"),
        (None, "no id"),
        (10, frequent_text),
    ]
    duplicates = [
        (2, long_text.replace("b", "B")),
        (4, ""),
        (5, " \n"),
        (6, "twice"),
        (None, "no id"),
        (None, frequent_text),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            duplicates
            + expected
            + [(doc_id, frequent_text) for doc_id in range(11, 60)],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(create_documents_df(spark, expected))
    )


def test_texts_are_shuffled_only_once(spark, at_scale):
    plan = get_physical_plan(
        drop_near_duplicates(create_documents_df(spark, [(1, "a"), (2, "b")]))
    )
    assert (
        plan.count("hashpartitioning(key#") == 2
    ), "once for the texts and once for the keys that stay"


def test_row_with_null_id_gets_component_id_of_its_group(spark):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, [(None, "a"), (7, "A"), (None, "b")])
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(None, 7), (7, 7), (None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
