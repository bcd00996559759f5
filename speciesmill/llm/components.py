"""Scalable connected components, used to cluster near-duplicate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.operators.joins import skew_aware_join
from speciesmill.session import checkpoint, map_batches

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place. Invariant: roots[i] is the minimum index in i's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, parent) for every non-root node, where `parent` is the minimum node in its component.

    Each iteration contracts edges locally within each task, then runs one small-star and one large-star step
    (Kiveris et al., 2014). Each step is an aggregation and a join, so high-degree nodes are split across tasks,
    the edge count never grows, and a chain converges in a logarithmic number of iterations.
    """
    oriented = input_edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges = oriented.filter(F.col("node") != F.col("parent"))
    while True:
        edges = checkpoint(edges.distinct())
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        edges = checkpoint(
            map_batches(
                edges.coalesce(num_tasks),
                partial(_contract_edges, limit=links_per_task),
                EDGE_SCHEMA,
            )
        )
        if num_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _large_star(_small_star(edges))


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Return (node, least) with the minimum `value_col` in each node's component. `nodes` must have one row per node.

    Isolated nodes, which are the majority, keep their own value and skip the aggregation shuffle.
    """
    roots = find_component_roots(edges)
    membership = roots.union(
        roots.select(F.col("parent").alias("node"), "parent").distinct()
    )
    with_roots = checkpoint(
        nodes.join(membership, "node", "left").select(
            "node", value_col, F.col("parent").alias("root")
        )
    )
    connected = with_roots.filter(F.col("root").isNotNull())
    isolated = with_roots.filter(
        F.col("root").isNull() & F.col("node").isNotNull()
    ).select("node", F.col(value_col).alias("least"))
    min_values = connected.groupBy("root").agg(F.min(value_col).alias("least"))
    return (
        skew_aware_join(connected.drop(value_col), min_values, ["root"], "inner")
        .drop("root")
        .unionByName(isolated)
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += len(batch)
        if num_edges > limit:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, indices = np.unique(endpoints.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *indices.reshape(2, -1))
    return build_root_edges(nodes, roots)


def build_root_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, preserving the connectivity of the original edges."""
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    joined = skew_aware_join(edges, _get_min_parents(edges), ["node"], "inner")
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("least").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each parent with its own minimum parent, if it has one."""
    joined = skew_aware_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()
