"""Near-duplicate document detection using SimHash and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. With a single global tree, every probe
would traverse much of it, so the trees are sharded using the pigeonhole principle: two fingerprints within the
Hamming radius match on some blocks of bits, and each value of those blocks defines a bucket with its own tree. A
large bucket is split into several trees, and its fingerprints probe across them. No edges are lost in either case.

The trees are built on the executors as a table with one row per shard. That table is broadcast if it is guaranteed to
fit in BROADCAST_BYTES. Otherwise, each small bucket is probed in the task that builds it, since its probes are its
own fingerprints. Only the trees of large buckets are then joined to their probes: by broadcast if they fit, or else
by a shuffle to just the tasks that probe them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from speciesmill.errors import JobError, require_positive
from speciesmill.llm.batches import make_scalar_udf
from speciesmill.llm.bk_forest import BKForest
from speciesmill.llm.components import (
    EDGE_SCHEMA,
    min_per_component,
    build_root_edges,
    union_sets,
)
from speciesmill.llm.corpus import (
    join_document_results,
    document_key,
    unique_column_name,
    utf8,
)
from speciesmill.operators.joins import broadcast_if_small, skew_aware_join
from speciesmill.session import checkpoint, map_batches, ship_package

SEED = 42
BROADCAST_BYTES = 10 * 1024 * 1024
_BYTES_PER_NODE = 24
_SHINGLES_PER_STEP = 1 << 15
_FINGERPRINTS_PER_BUCKET = 64
_MAX_MASKS = 64
_SAMPLES_PER_TREE = 32
_PROBES_PER_TASK = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than `shingle_words` words
    forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, fingerprint (bigint) and component_id for each input row.

    Documents are connected if their fingerprints differ in at most `radius` bits, and component_id is the minimum
    doc_id in the connected component. Null, empty and blank texts have fingerprint zero and are clustered normally;
    long texts are not truncated. Duplicate rows are preserved. component_id is null only if every doc_id in the
    cluster is null. Columns other than doc_id and text are ignored, and empty input produces empty output.
    """
    clustered = _with_cluster_representative(docs, shingle_words, radius)
    return clustered.select(
        "document.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the minimum doc_id in each `cluster_by_simhash` cluster, preserving all columns.

    Ties are broken by a digest of the text. Among rows with equal doc_id and text, the other columns break the tie.
    """
    clustered = _with_cluster_representative(docs, shingle_words, radius)
    keep_flags = clustered.groupBy("document").agg(
        F.bool_or(F.col("document") == F.col("least")).alias("stays"),
        F.count("*").alias("rows"),
    )
    keep_col = unique_column_name(docs, "_stays")
    flagged = join_document_results(
        docs,
        keep_flags.filter(~F.col("stays") | (F.col("rows") > 1)),
        "stays",
        keep_col,
    )
    duplicates = (
        flagged.filter(F.col(keep_col))
        .drop(keep_col)
        .select(document_key().alias("key"), F.struct("*").alias("row"))
    )
    deduplicated = (
        duplicates.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return flagged.filter(F.col(keep_col).isNull()).drop(keep_col).union(deduplicated)


def _with_cluster_representative(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    require_positive(shingle_words=shingle_words)
    simhash_udf = make_scalar_udf(
        docs.sparkSession,
        lambda: partial(simhash, shingle_words=shingle_words),
        "bigint",
    )
    members = checkpoint(
        docs.select(document_key().alias("document"), simhash_udf(utf8()).alias("node"))
    )
    fingerprints = checkpoint(
        members.groupBy("node").agg(F.min("document").alias("document"))
    )
    edges = find_hamming_edges(fingerprints.select("node"), radius)
    return skew_aware_join(
        members, min_per_component(fingerprints, edges, "document"), ["node"], "inner"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = 2048,
    shard_size: int = 32_768,
) -> DataFrame:
    """Return (node, parent) edges between the distinct fingerprints in `node`.

    The edges yield the same connected components as linking every pair within the Hamming radius.
    A tree holds at most about `tree_size` fingerprints, and a shard holds about `shard_size` across its trees.
    """
    if not 0 <= radius < 64:
        raise JobError(f"radius must be from 0 to 63, not {radius}.")
    ship_package(fingerprints.sparkSession)
    num_fingerprints = fingerprints.count()
    masks = build_bucket_masks(radius, num_fingerprints)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(num_fingerprints * len(masks) / shard_size))

    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    entries = fingerprints.select(
        "node", F.explode(F.lit(masks)).alias("mask")
    ).withColumn("bucket", bucket)
    if num_fingerprints * len(masks) * _BYTES_PER_NODE <= BROADCAST_BYTES:
        candidate_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
        return _find_edges_in_large_buckets(
            entries, candidate_buckets, radius, tree_size, num_shards
        )

    # Sampling only determines the number of trees per bucket; it does not affect the resulting clusters.
    fraction = min(1.0, _SAMPLES_PER_TREE / tree_size)
    bucket_sizes = (
        entries.sample(fraction, seed=SEED)
        .groupBy("bucket")
        .agg((F.count("*") / fraction).alias("count"))
    )
    large_buckets = broadcast_if_small(bucket_sizes.filter(F.col("count") > tree_size))
    # Shuffle the masks rather than the bucket hashes: the low-cardinality masks compress well and the hashes do not.
    small_bucket_entries = (
        skew_aware_join(entries, large_buckets, ["bucket"], "left_anti")
        .select("mask", "node")
        .dropna()
    )
    num_partitions = max(parallelism, math.ceil(num_fingerprints / shard_size))
    local_edges = map_batches(
        small_bucket_entries.repartition(num_partitions, bucket),
        partial(_build_and_probe_forests, radius=radius),
        EDGE_SCHEMA,
    )
    return local_edges.union(
        _find_edges_in_large_buckets(
            entries, large_buckets, radius, tree_size, num_shards
        )
    )


def _find_edges_in_large_buckets(
    entries: DataFrame,
    bucket_sizes: DataFrame,
    radius: int,
    tree_size: int,
    num_shards: int,
) -> DataFrame:
    """Find edges within the buckets that have a `count` in `bucket_sizes` by joining their trees to the probes."""
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / tree_size))
    salted = checkpoint(
        skew_aware_join(entries, bucket_sizes, ["bucket"], "inner").select(
            "node", "bucket", salt.alias("part")
        )
    )

    def with_tree_and_shard(df: DataFrame, salt_col: str) -> DataFrame:
        return df.withColumn("tree", F.xxhash64("bucket", salt_col)).withColumn(
            "shard", F.pmod("tree", F.lit(num_shards))
        )

    forest_ddl = ", ".join(f"{name} array<bigint>" for name in BKForest._fields)
    members = with_tree_and_shard(salted, "part").select("shard", "tree", "node")
    forests = members.groupBy("shard").applyInArrow(
        _build_forest, f"shard bigint, {forest_ddl}"
    )
    probes = with_tree_and_shard(
        salted.withColumn(
            "target", F.explode(F.sequence(F.lit(0).cast("bigint"), "part"))
        ),
        "target",
    )
    if salted.count() * _BYTES_PER_NODE <= BROADCAST_BYTES:
        forests = F.broadcast(forests)
        # Probes are small but CPU-intensive, so Spark's size-based coalescing would leave a few long-running tasks.
        probes = probes.repartition(
            1 + probes.count() // _PROBES_PER_TASK, "shard", "part"
        )
    probe_groups = probes.groupBy("shard", "part").agg(
        F.collect_list(F.struct("node", "tree")).alias("probes")
    )
    return map_batches(
        skew_aware_join(probe_groups, forests, ["shard"], "inner"),
        partial(_probe_forests, radius=radius),
        EDGE_SCHEMA,
    )


def build_bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one mask.

    Bits are assigned round-robin to blocks, of which at most `radius` can differ; each combination of the remaining
    blocks is a mask. More blocks give more masks with more bits each, so this uses just enough blocks to keep the
    average bucket small.
    """
    for num_blocks in count(radius + 1):
        buckets_are_small = num_fingerprints <= _FINGERPRINTS_PER_BUCKET * 2 ** (
            64 * (num_blocks - radius) // num_blocks
        )
        if buckets_are_small or math.comb(num_blocks + 1, radius) > _MAX_MASKS:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def refine_mask(mask: int, radius: int) -> list[int]:
    """Return finer masks such that two fingerprints within the radius that match under `mask` also match under one.

    Each extends `mask` with one of radius + 1 blocks of the remaining bits. If those blocks are too short to save
    comparisons, only `mask` itself is returned.
    """
    remaining_bits = [bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = radius + 1
    if 2 ** (len(remaining_bits) // num_blocks) <= num_blocks:
        return [mask]
    block_masks = [
        sum(1 << bit for bit in remaining_bits[block::num_blocks])
        for block in range(num_blocks)
    ]
    return (np.array(block_masks, np.uint64).view(np.int64) | mask).tolist()


def _build_forest(members: pa.Table) -> pa.Table:
    members = members.sort_by([("node", "ascending"), ("tree", "ascending")])
    forest = BKForest.grow(members["node"].to_numpy(), members["tree"].to_numpy())
    return pa.table(
        {
            "shard": members["shard"][:1],
            **{name: [values] for name, values in forest._asdict().items()},
        }
    )


def _probe_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            forest = BKForest(
                *(batch[name][row].values.to_numpy() for name in BKForest._fields)
            )
            probes, tree_ids = (
                field.to_numpy() for field in batch["probes"][row].values.flatten()
            )
            nodes, indices = np.unique(
                np.concatenate([probes, forest.prints]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for query_indices, match_indices in forest.search(probes, tree_ids, radius):
                union_sets(
                    roots, indices[query_indices], indices[len(probes) + match_indices]
                )
            yield build_root_edges(nodes, roots)


def _build_and_probe_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within a partition of complete buckets, treating each mask's buckets as one shard.

    Buckets grow with the corpus, and a probe traverses much of its tree. Subdividing the buckets here keeps the trees
    small without shuffling more data.
    """
    if not (buffered_batches := list(batches)):
        return
    members = pa.Table.from_batches(buffered_batches)
    masks = members["mask"].to_numpy()
    nodes = members["node"].to_numpy()
    for mask in np.unique(masks).tolist():
        fingerprints = np.sort(nodes[masks == mask])
        roots = np.arange(len(fingerprints))
        for refined_mask in refine_mask(mask, radius):
            _, first_indices, tree_ids = np.unique(
                fingerprints & refined_mask, return_index=True, return_inverse=True
            )
            # Skip probes already connected to their tree's first fingerprint; the remaining probes still find them.
            probe_indices = np.flatnonzero(roots != roots[first_indices[tree_ids]])
            candidate_indices = np.flatnonzero(
                np.isin(tree_ids, tree_ids[probe_indices])
            )
            forest = BKForest.grow(
                fingerprints[candidate_indices], tree_ids[candidate_indices]
            )
            for query_indices, match_indices in forest.search(
                fingerprints[probe_indices], tree_ids[probe_indices], radius
            ):
                union_sets(
                    roots,
                    probe_indices[query_indices],
                    candidate_indices[match_indices],
                )
        yield build_root_edges(fingerprints, roots)
