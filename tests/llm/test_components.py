"""Tests for connected components against a naive set-union reference implementation."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from speciesmill.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    min_per_component,
    union_sets,
)
from speciesmill.sources.catalog import create_small_df
from tests.helpers import index_by, count_shuffled_rows
from tests.llm.samples import reference_connected_components


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_sets_uses_min_index_as_root(edges):
    roots = np.arange(30)
    union_sets(roots, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots.tolist())) == reference_connected_components(
        range(30), edges
    )


def test_finds_roots_of_chain_and_star_graphs_split_across_tasks(spark, like_a_cluster):
    chain = random.Random(1).sample(range(-200, 200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1300, node) for node in range(1000, 1200)),
        (7000, 7000),
        (1300, 1000),
    ]
    edges_df = create_small_df(
        spark, [{"node": src, "parent": dst} for src, dst in edges], EDGE_SCHEMA
    )
    actual = {
        node: row["parent"]
        for node, row in index_by(
            "node", find_component_roots(edges_df, links_per_task=40)
        ).items()
    }
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_min_per_component_handles_isolated_nodes_nulls_and_duplicate_edges(
    spark, like_a_cluster
):
    values = {
        1: 30,
        2: 10,
        3: None,
        4: 40,
        5: None,
        6: None,
        7: None,
        8: 80,
        11: 5,
        12: 6,
        None: 0,
    }
    nodes_df = spark.createDataFrame(list(values.items()), "node bigint, value bigint")
    edges_df = spark.createDataFrame(
        [(2, 1), (1, 2), (3, 2), (6, 7), (8, 8), (4, None), (11, 10), (12, 10)],
        EDGE_SCHEMA,
    )
    actual = sorted(
        map(tuple, min_per_component(nodes_df, edges_df, "value").collect())
    )
    assert actual == [
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 40),
        (5, None),
        (6, None),
        (7, None),
        (8, 80),
        (11, 5),
        (12, 5),
    ]


def test_isolated_nodes_are_shuffled_once(spark, like_a_cluster):
    nodes_df = spark.range(5000).selectExpr("id AS node", "-id AS value")
    edges_df = create_small_df(spark, [{"node": 2, "parent": 1}], EDGE_SCHEMA)
    assert (
        count_shuffled_rows(
            spark, lambda: min_per_component(nodes_df, edges_df, "value")
        )
        < 5100
    )
