"""Near-duplicate vector detection by exact cosine similarity, using tiled comparisons along the principal axes.

In any orthonormal basis, the cosine similarity of two unit vectors is at most their dot product over the leading axes
plus the product of their residual norms. The principal axes shrink the residuals fastest, so nearly all pairs are
pruned after a fraction of the dimensions. Tiles are contiguous ranges along the first axis, and pairs of tiles or
blocks too far apart on it are skipped. All others are compared, so no match is missed and the cost is quadratic in the
number of distinct vectors. Each vector is shuffled once per tile it is compared with, so tiles are as large as task
memory allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speciesmill.arrow import list_array_to_matrix
from speciesmill.errors import JobError, require_positive
from speciesmill.llm.batches import make_chunk_udf
from speciesmill.llm.components import min_per_component, union_sets
from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.ordered import row_position, with_running
from speciesmill.session import checkpoint, map_batches

MAX_PCA_DIMENSIONS = 2048
"""Limits the size of the collected and broadcast matrix. Additional dimensions count towards the residual norm."""

TILE_VALUES = 4 * 1024 * 1024
"""Limits the number of values per tile, which bounds task memory regardless of vector dimension."""

_BLOCK_ROWS = 512
_ROUNDING_TOLERANCE = 1e-3
_GRID_RESOLUTION = 1_000_000


def cluster_by_embedding(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 65_536
) -> DataFrame:
    """Cluster near-duplicate embeddings and return (vec_id, n_links, component_id, kept) for each input row.

    Two rows are linked if the double-precision cosine similarity of their `embedding` is at least `threshold`. n_links
    counts a row's direct links, component_id is the minimum vec_id in its connected component, and kept is true if
    that is the row's own vec_id. Null, empty and zero vectors, and those with a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Duplicate rows are linked to each other. A null vec_id is the
    minimum only if the component has no other ID. Other columns are ignored, and empty input produces empty output.

    `tile_rows` is the maximum number of vectors per tile; it does not affect the result.
    """
    require_positive(tile_rows=tile_rows)
    if not -1 <= threshold <= 1:
        raise JobError(f"threshold must be from -1 to 1, not {threshold}.")
    spark = vectors.sparkSession
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"),
        F.xxhash64(F.size(vector), vector).alias("low"),
    )
    hashed = vectors.select(
        "vec_id", "embedding", F.when(is_valid, digest).alias("digest")
    )

    by_digest = hashed.dropna(subset="digest").groupBy("digest")
    deduplicated = by_digest.agg(
        F.first(vector).alias("embedding"),
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
    )
    unique_vectors = checkpoint(deduplicated.withColumn("width", F.size(vector)))
    axes = spark.sparkContext.broadcast(PrincipalAxes.fit(unique_vectors, threshold))
    projected = unique_vectors.withColumn(
        "lead", make_chunk_udf(spark, lambda: axes.value.lead, "double")(vector)
    )
    numbered = with_running(
        projected, [], ["width", "lead", "digest"], node=row_position()
    )
    nodes = checkpoint(
        numbered.withColumn(
            "tile", F.floor((F.col("node") - 1) / _tile_size(unique_vectors, tile_rows))
        )
    )

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, axes.value, threshold)

    replicated = nodes.select("width", "tile", "node", "copies", "embedding").join(
        _find_candidate_tile_pairs(nodes, threshold), ["width", "tile"]
    )
    by_tile_pair = replicated.groupBy("width", "low", "high")
    edges = checkpoint(
        by_tile_pair.applyInArrow(
            compare_tile_pair, "node bigint, parent bigint, links bigint"
        )
    )
    clusters = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            min_per_component(nodes.select("node", "vec_id"), edges, "vec_id"), "node"
        )
        .select(
            "digest",
            "least",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return skew_aware_join(hashed.drop("embedding"), clusters, ["digest"]).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("least", "vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes for the most common vector dimension (columns by descending eigenvalue) and stage boundaries."""

    width: int
    basis: np.ndarray
    stops: tuple[int, ...]

    @classmethod
    def fit(cls, vectors: DataFrame, threshold: float) -> PrincipalAxes:
        """Fit the axes to the unit vectors' second moments, without centring, which would change the similarities."""
        width = vectors.agg(F.mode("width", deterministic=True)).first()[0] or 1
        pca_dims = min(width, MAX_PCA_DIMENSIONS)
        embeddings = vectors.filter(F.col("width") == width).select("embedding")
        embeddings = embeddings.coalesce(
            vectors.sparkSession.sparkContext.defaultParallelism
        )
        partial_moments = map_batches(
            embeddings,
            partial(_compute_second_moments, width=width, rotated=pca_dims),
            "cell bigint, moment double",
        )
        totals = (
            partial_moments.groupBy("cell")
            .agg(F.sum("moment").alias("moment"))
            .toArrow()
        )
        moments = np.zeros(pca_dims * pca_dims)
        moments[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
        eigenvalues, basis = np.linalg.eigh(moments.reshape(pca_dims, pca_dims))
        # Unrelated pairs can be pruned once the leading axes capture a few times (1 - threshold) of the total energy.
        first_stop = (
            int(
                np.searchsorted(
                    np.cumsum(eigenvalues[::-1]),
                    4 * (1 - threshold) * eigenvalues.sum(),
                )
            )
            + 1
        )
        stops = sorted({min(first_stop << stage, pca_dims) for stage in range(3)})
        return cls(width, basis[:, ::-1][:, : stops[-1]].copy(), tuple(stops))

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project onto the axes. Vectors of other dimensions are truncated or zero-padded, preserving the bound."""
        shared_dims = min(unit_vectors.shape[1], len(self.basis))
        return unit_vectors[:, :shared_dims] @ self.basis[:shared_dims]

    def lead(self, vectors: pa.Array) -> pa.Array:
        """Return each normalized vector's projection onto the first axis."""
        widths = pc.list_value_length(vectors).to_numpy()
        projections = np.zeros(len(vectors))
        for width in np.unique(widths):
            unit_vectors = _l2_normalize(
                _rescale_vectors(vectors.filter(widths == width), width)
            )
            projections[widths == width] = self.coordinates(unit_vectors)[:, 0]
        return pa.array(projections)


def _rescale_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert to float64 and scale each vector by a power of two to avoid overflow or underflow when squaring."""
    matrix = list_array_to_matrix(vectors, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_second_moments(
    batches: Iterator[pa.RecordBatch], width: int, rotated: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((rotated, rotated))
    for batch in batches:
        unit_vectors = _l2_normalize(_rescale_vectors(batch["embedding"], width))[
            :, :rotated
        ]
        moments += unit_vectors.T @ unit_vectors
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _tile_size(vectors: DataFrame, max_rows: int) -> Column:
    """Return the number of vectors per tile: as many as fit in memory while leaving a tile pair for every core."""
    num_tiles = math.ceil(
        math.sqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism)
    )
    target_rows = max(math.ceil(vectors.count() / num_tiles), _BLOCK_ROWS)
    return F.least(
        F.lit(min(target_rows, max_rows)), F.ceil(TILE_VALUES / F.col("width"))
    )


def _reach(threshold: float) -> float:
    """Return the maximum distance along any axis between two unit vectors that meet the threshold."""
    return math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE


def _find_candidate_tile_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the tile pairs (low, high) close enough on the first axis to match, with one row per tile in the pair."""
    max_distance = math.ceil(_reach(threshold) * _GRID_RESOLUTION)
    extents = nodes.groupBy("width", "tile").agg(
        F.array(F.min("lead"), F.max("lead")).alias("ends")
    )
    endpoints = extents.select("width", "tile", F.explode("ends").alias("end"))
    axis_window = Window.partitionBy("width").orderBy(
        F.floor(F.col("end") * _GRID_RESOLUTION)
    )
    with_last_tile = endpoints.withColumn(
        "last",
        F.max("tile").over(
            axis_window.rangeBetween(Window.unboundedPreceding, max_distance)
        ),
    )
    tile_ranges = with_last_tile.groupBy("width", F.col("tile").alias("low")).agg(
        F.max("last").alias("last")
    )
    pairs = tile_ranges.select(
        "width", "low", F.explode(F.sequence("low", "last")).alias("high")
    )
    return pairs.withColumn("tile", F.explode(F.array_distinct(F.array("low", "high"))))


class TileComparator:
    """Compares the vectors of one or two tiles, pruning pairs with per-stage coordinates and residual norms."""

    def __init__(self, vectors: np.ndarray, axes: PrincipalAxes, threshold: float):
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.threshold = threshold
        coordinates = axes.coordinates(_l2_normalize(vectors))
        self.leads = coordinates[:, 0].copy()
        self.stages = []
        # Two extra columns let one matrix product also add this stage's residual term and subtract the previous one.
        prev_residual_norms, residual_energy = np.zeros(len(vectors)), np.ones(
            len(vectors)
        )
        for start, stop in zip((0, *axes.stops), axes.stops):
            stage_coords = coordinates[:, start:stop]
            residual_energy -= np.einsum("ij,ij->i", stage_coords, stage_coords)
            residual_norms = np.sqrt(np.maximum(residual_energy, 0))
            self.stages.append(
                [
                    np.column_stack(
                        [stage_coords, residual_norms, sign * prev_residual_norms]
                    ).astype(np.float32)
                    for sign in (1, -1)
                ]
            )
            prev_residual_norms = residual_norms

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs with row < column that meet the threshold. Both inputs must be sorted ascending."""
        bound = (
            np.where(rows[:, None] < columns, 0, -4).astype(np.float32)
            if rows[-1] >= columns[0]
            else None
        )
        for left, right in self.stages:
            product = left[rows] @ right[columns].T
            bound = product if bound is None else bound + product
            is_candidate = bound >= self.threshold - _ROUNDING_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate[row_mask].any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            bound = bound[row_mask][:, column_mask]
            if not len(rows):
                return rows, columns
        norm_products = np.sqrt(np.outer(self.squares[rows], self.squares[columns]))
        similarities = self.vectors[rows] @ self.vectors[columns].T / norm_products
        row, column = np.nonzero(
            (similarities >= self.threshold) & (rows[:, None] < columns)
        )
        return rows[row], columns[column]


def _compare_tiles(table: pa.Table, axes: PrincipalAxes, threshold: float) -> pa.Table:
    """Return each linked vector's link count and component root within this tile pair, without emitting the pairs."""
    table = table.sort_by("node")
    nodes, tiles, copy_counts = (
        table[name].to_numpy() for name in ("node", "tile", "copies")
    )
    comparator = TileComparator(
        _rescale_vectors(
            table["embedding"].combine_chunks(), table["width"][0].as_py()
        ),
        axes,
        threshold,
    )
    low_tile, high_tile = (
        np.flatnonzero(tiles == tile) for tile in (tiles[0], tiles[-1])
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    row_blocks, column_blocks = (
        np.array_split(tile, math.ceil(len(tile) / _BLOCK_ROWS))
        for tile in (low_tile, high_tile)
    )
    for block_rows in row_blocks:
        for block_columns in column_blocks:
            if comparator.leads[block_columns[0]] - comparator.leads[
                block_rows[-1]
            ] > _reach(threshold):
                break
            if block_rows[0] < block_columns[-1]:
                left, right = comparator.links(block_rows, block_columns)
                np.add.at(link_counts, left, copy_counts[right])
                np.add.at(link_counts, right, copy_counts[left])
                union_sets(roots, left, right)
    return pa.table(
        {"node": nodes, "parent": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
