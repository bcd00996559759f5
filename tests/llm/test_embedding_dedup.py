"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from speciesmill.llm.embedding_dedup import (
    TileComparator,
    PrincipalAxes,
    cluster_by_embedding,
)
from speciesmill.sources.catalog import create_small_df
from tests.helpers import index_by, rows
from tests.llm.samples import reference_connected_components, with_conflicting_columns


def vectors(spark, records, element_type="float"):
    data = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in records]
    return create_small_df(
        spark, data, f"vec_id bigint, embedding array<{element_type}>"
    )


def make_clustered_embeddings(width, decay):
    """Generate near-duplicates around the similarity threshold, a third from one centroid, plus exact duplicates."""
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(60, width))[np.maximum(rng.integers(-30, 60, 600), 0)]
    matrix = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0, 0.6, (600, 1))
    ) * decay ** np.arange(width)
    return np.vstack([matrix, matrix[:40], matrix[:5]]).astype(np.float32)


def brute_force_duplicate_groups(matrix):
    unit_vectors = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    return {
        vec_id: {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum(),
            "component_id": root,
            "kept": root == vec_id,
        }
        for vec_id, root in roots.items()
    }


@pytest.mark.parametrize(
    "width, decay, tile_rows", [(48, 1.0, 100), (6, 0.5, 37), (64, 0.95, 8192)]
)
def test_edge_counts_and_clusters_match_brute_force(
    spark, like_a_cluster, width, decay, tile_rows
):
    matrix = make_clustered_embeddings(width, decay)
    actual = index_by(
        "vec_id",
        cluster_by_embedding(
            vectors(spark, enumerate(matrix.tolist())), tile_rows=tile_rows
        ),
    )
    assert actual == brute_force_duplicate_groups(matrix)


def test_tile_memory_limit_and_block_pruning_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr("speciesmill.llm.embedding_dedup.TILE_VALUES", 3 * 1100)
    matrix = (np.random.default_rng(1).normal(size=(5000, 3)) * [1, 0.8, 0.6]).astype(
        np.float32
    )
    actual = index_by(
        "vec_id", cluster_by_embedding(vectors(spark, enumerate(matrix.tolist())))
    )
    assert actual == brute_force_duplicate_groups(matrix)


def test_each_stage_tightens_cosine_bound_and_first_stage_prunes_most_pairs():
    matrix = np.random.default_rng(0).normal(size=(300, 64))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    stages = TileComparator(
        matrix, PrincipalAxes(64, np.eye(64), (24, 48, 64)), 0.9
    ).stages
    first_bound, second_bound, final_bound = np.cumsum(
        [left @ right.T for left, right in stages], axis=0
    )
    assert (first_bound >= second_bound - 1e-5).all() and (
        second_bound >= final_bound - 1e-5
    ).all()
    assert final_bound == pytest.approx(unit_vectors @ unit_vectors.T, abs=1e-5)
    assert (first_bound >= 0.9).mean() < 0.01


def test_handles_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [
        *enumerate(invalid_embeddings * 2, start=100),
        (7, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (5, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
        (8, [-3.0, -4.0]),
        (2, [3.0, 4.0, 0.0]),
        (1, [3.0, 4.0, 0.1]),
    ]
    actual = rows(
        cluster_by_embedding(
            with_conflicting_columns(vectors(spark, records, "double"))
        )
    )
    expected = [
        (7, 3, 5, False),
        (7, 3, 5, False),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (8, 0, 8, True),
    ]
    expected += [
        (2, 1, 1, False),
        (1, 1, 1, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
    ]
    assert sorted((tuple(row.values()) for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_similarity_threshold_is_inclusive(spark):
    records = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.0001])]
    actual = index_by(
        "vec_id", cluster_by_embedding(vectors(spark, records), threshold=0.8)
    )
    assert {vec_id: row["n_links"] for vec_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_by_embedding(vectors(spark, []))) == []
