"""Tests for SimHash clustering and BK-trees, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from speciesmill.llm.bk_forest import BKForest, hamming
from speciesmill.llm.queries import simhash_duplicates
from speciesmill.llm.simhash import (
    _build_and_probe_forests,
    build_bucket_masks,
    drop_near_duplicates,
    refine_mask,
    find_hamming_edges,
    simhash,
    cluster_by_simhash,
)
from speciesmill.sources.catalog import create_small_df
from tests.helpers import (
    index_by,
    read_input_rows,
    rows,
    count_shuffled_rows,
    using_settings,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_connected_components,
    random_prose,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def make_clustered_fingerprints(count):
    """Generate clusters of fingerprints that differ by a few bits, which may include the sign bit."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flips = (
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 5)))
        for _ in range(count)
    )
    return np.array(
        sorted({rng.choice(centres) ^ flip for flip in flips}), np.uint64
    ).view(np.int64)


def make_uniform_fingerprints(spark, count):
    return spark.range(count).select(F.xxhash64("id").alias("node"))


def make_boundary_pairs(radius, count):
    """Generate isolated fingerprint pairs whose Hamming distance alternates between `radius` and `radius + 1`."""
    rng, fingerprints = random.Random(4), set()
    for i in range(count):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), radius + i % 2)),
        }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.fixture
def nothing_broadcast(like_a_cluster, monkeypatch):
    monkeypatch.setattr("speciesmill.llm.simhash.BROADCAST_BYTES", -1)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", "x " * 70_000],
    ids=lambda text: repr(text)[:20],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash((text or "").encode()) & UINT64_MASK == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(700)
    tree_ids = np.arange(len(fingerprints)) % 2
    forest = BKForest.grow(fingerprints, tree_ids)
    values = fingerprints.tolist()
    matches = [
        pair
        for batch in forest.search(fingerprints, tree_ids, radius)
        for pair in zip(*batch)
    ]
    same_tree_pairs = (
        (i, j)
        for i in range(len(fingerprints))
        for j in range(i % 2, len(fingerprints), 2)
    )
    assert sorted(matches) == [
        pair
        for pair in same_tree_pairs
        if hamming_distance(values[pair[0]], values[pair[1]]) <= radius
    ]
    for edge, child in zip(forest.edges, forest.children):
        assert hamming_distance(values[edge // 65], values[child]) == edge % 65


@pytest.mark.parametrize("prints", [10, 10**8, 10**11])
def test_fingerprints_three_bits_apart_share_a_bucket(prints):
    masks = build_bucket_masks(3, prints)
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(not flip & mask for mask in masks) for flip in flips)
    assert prints / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 256


@pytest.mark.parametrize("prints", [10, 10**8, 10**11])
def test_fingerprints_three_bits_apart_share_a_refined_bucket(prints):
    masks = [
        refined_mask
        for mask in build_bucket_masks(3, prints)
        for refined_mask in refine_mask(mask, 3)
    ]
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(not flip & mask for mask in masks) for flip in flips)


@pytest.mark.parametrize("per_bucket", [4, 64])
def test_comparisons_stay_below_one_per_fingerprint_as_buckets_grow(per_bucket):
    rng = np.random.default_rng(5)
    mask = build_bucket_masks(3, 10**6)[0]
    fingerprints = rng.integers(-(2**63), 2**63, 6400)
    fingerprints = (
        fingerprints & ~mask | np.repeat(fingerprints[::per_bucket], per_bucket) & mask
    )
    batch = pa.record_batch(
        {"mask": np.full(len(fingerprints), mask), "node": fingerprints}
    )
    with patch("speciesmill.llm.bk_forest.hamming", side_effect=hamming) as hamming_spy:
        list(_build_and_probe_forests(iter([batch]), 3))
    assert sum(len(call.args[0]) for call in hamming_spy.call_args_list) < len(
        fingerprints
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_splitting_skewed_buckets_preserves_components(
    spark, like_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("speciesmill.llm.simhash.BROADCAST_BYTES", broadcast_bytes)
    fingerprints = make_clustered_fingerprints(500).tolist()
    nodes_df = create_small_df(
        spark, [{"node": node} for node in fingerprints], "node bigint"
    )
    edges = [
        (row["node"], row["parent"])
        for row in rows(find_hamming_edges(nodes_df, 3, tree_size=8, shard_size=100))
    ]
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


@pytest.mark.parametrize(
    ("radius", "tree_size"),
    [(0, 2048), (1, 2048), (3, 2048), (3, 40), (6, 2048), (16, 2048)],
)
def test_partition_local_probing_preserves_components(
    spark, nothing_broadcast, radius, tree_size
):
    fingerprints = [
        *make_clustered_fingerprints(400).tolist(),
        *make_boundary_pairs(radius, 300).tolist(),
    ]
    nodes_df = create_small_df(
        spark, [{"node": node} for node in [*fingerprints, None]], "node bigint"
    )
    edges = [
        (row["node"], row["parent"])
        for row in rows(find_hamming_edges(nodes_df, radius, tree_size, shard_size=100))
    ]
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_large_corpus_shuffles_each_fingerprint_once_per_mask(spark):
    expected_row_count = 150_000 * len(build_bucket_masks(3, 150_000))
    assert (
        count_shuffled_rows(
            spark,
            lambda: find_hamming_edges(make_uniform_fingerprints(spark, 150_000), 3),
        )
        < 1.05 * expected_row_count
    )


def test_partition_size_stays_bounded_as_input_grows(spark, nothing_broadcast):
    fingerprints_df = make_uniform_fingerprints(spark, 2000)
    near_duplicates_df = fingerprints_df.union(
        fingerprints_df.select(F.col("node").bitwiseXOR(1))
    )
    partition_counts_df = (
        find_hamming_edges(near_duplicates_df, 3, shard_size=100)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(edge_count for _, edge_count in partition_counts_df.collect()) < 250


def test_skewed_bucket_is_probed_in_parallel_despite_small_byte_size(spark):
    fingerprints_df = make_uniform_fingerprints(spark, 1500).select(
        F.col("node").bitwiseOR(build_bucket_masks(3, 3000)[0]).alias("node")
    )
    near_duplicates_df = fingerprints_df.union(
        fingerprints_df.select(F.col("node").bitwiseXOR(2))
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        partition_ids_df = (
            find_hamming_edges(near_duplicates_df, 3, tree_size=40)
            .select(F.spark_partition_id())
            .distinct()
        )
        assert partition_ids_df.count() >= 3


def test_sample_corpus_clusters_match_reference(spark, tiny_tables):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_input_rows(tiny_tables, "documents")
    }
    expected_edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    assert expected_edges
    assert index_by("doc_id", simhash_duplicates(spark, tiny_tables)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in reference_connected_components(
            fingerprints, expected_edges
        ).items()
    }


def test_odd_rows_leave_exactly_one_row_per_group(spark):
    base_text, other_text, null_id_text = (
        random_prose(random.Random(seed), 3000) for seed in range(3)
    )
    texts = [
        base_text + " tail",
        base_text,
        None,
        "",
        " ",
        other_text,
        other_text,
        base_text,
        null_id_text,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [5, 9, 4, 3, 8, 7, 7, None, None])
    )
    assignments = [
        (row["doc_id"], row["component_id"])
        for row in rows(cluster_by_simhash(docs_df))
    ]
    assert sorted(assignments, key=str) == [
        (3, 3),
        (4, 3),
        (5, 5),
        (7, 7),
        (7, 7),
        (8, 3),
        (9, 5),
        (None, 5),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: row["text"]
        for doc_id, row in index_by("doc_id", deduplicated_df).items()
    } == {
        3: "",
        5: base_text + " tail",
        7: other_text,
        None: null_id_text,
    }


def test_no_documents(spark):
    assert rows(drop_near_duplicates(make_documents(spark, []))) == []


def test_edge_cases_and_empty_input_with_broadcast_disabled(spark, nothing_broadcast):
    test_odd_rows_leave_exactly_one_row_per_group(spark)
    test_no_documents(spark)
