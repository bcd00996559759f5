"""Document fingerprints built from the phrase hashes of a locally consistent parse.

A fingerprint is a binary value: the 8-byte hash of the full text, followed by a bottom-k sketch of distinct phrase
hashes, truncated to 4 bytes each and sorted ascending. The text hash identifies exact duplicates, and the sketch
estimates how many passages two texts share, regardless of their position.

Texts are parsed in full, using about twelve times as much memory as the longest text. Null is treated as empty text,
whose fingerprint is eight zero bytes. All rows are preserved, including duplicates, and empty input produces empty
output. An existing column with the same name as an output column is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.llm.batches import make_chunk_udf, iter_chunks
from speciesmill.llm.corpus import unique_column_name, utf8
from speciesmill.llm.parsing import parse

SKETCH_SIZE = 128
MIN_PHRASE_BYTES = 12
"""Minimum phrase length in bytes. Shorter phrases are common across unrelated texts in the same language."""

_ROOT_BYTES = 8
_PHRASES_SCHEMA = "array<struct<level: int, start: bigint, length: int, name: bigint>>"


def with_fingerprints(
    docs: DataFrame,
    output_cols: Mapping[str, str] | None = None,
    sketch_size: int = SKETCH_SIZE,
    shortest: int = MIN_PHRASE_BYTES,
) -> DataFrame:
    """Add a fingerprint column for each entry in `output_cols`, which maps output columns to text columns.

    Defaults to computing `fingerprint` from `text`. Identical texts in nearby rows or columns are parsed only once.
    """
    require_positive(sketch_size=sketch_size)
    output_cols = output_cols or {"fingerprint": "text"}
    fingerprint_batch = partial(
        _compute_fingerprint_lists, sketch_size=sketch_size, shortest=shortest
    )
    fingerprint_udf = make_chunk_udf(
        docs.sparkSession, lambda: fingerprint_batch, "array<binary>"
    )
    temp_col = unique_column_name(docs, "_fingerprints")
    fingerprinted = docs.withColumn(
        temp_col, fingerprint_udf(F.array(*map(utf8, output_cols.values())))
    )
    return fingerprinted.withColumns(
        {name: F.col(temp_col)[index] for index, name in enumerate(output_cols)}
    ).drop(temp_col)


def fingerprint_similarity(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints."""
    left_hashes, right_hashes = (
        F.regexp_extract_all(
            F.hex(F.substring(fingerprint, _ROOT_BYTES + 1, 4 * sketch_size)),
            F.lit(".{8}"),
            0,
        )
        for fingerprint in (left, right)
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union(left_hashes, right_hashes)), 1, sketch_size
    )
    shared_hashes = F.array_intersect(
        union_sketch, F.array_intersect(left_hashes, right_hashes)
    )
    return F.when(left == right, 1.0).otherwise(
        F.size(shared_hashes) / F.greatest(F.size(union_sketch), F.lit(1))
    )


def extract_phrase_signatures(
    docs: DataFrame, shortest: int = MIN_PHRASE_BYTES
) -> DataFrame:
    """Return (doc_id, level, start, length, name) for each phrase of at least `shortest` bytes.

    `level` starts at 1, and `start` and `length` are in bytes. Group by `name`, the phrase hash, to find passages
    shared between documents.
    """
    phrases_udf = make_chunk_udf(
        docs.sparkSession,
        lambda: partial(_extract_phrase_lists, shortest=shortest),
        _PHRASES_SCHEMA,
    )
    return docs.select("doc_id", phrases_udf(utf8()).alias("phrases")).select(
        "doc_id", F.inline("phrases")
    )


def compute_fingerprints(
    texts: list[bytes], sketch_size: int = SKETCH_SIZE, shortest: int = MIN_PHRASE_BYTES
) -> list[bytes]:
    root_hashes = np.zeros(len(texts), ">u8")
    level_keys = [np.empty(0, np.int64)]
    for level in parse(texts):
        is_root = level.is_root()
        selected = np.flatnonzero(is_root | (level.lengths >= shortest))
        text_indices, hashes = level.text_of_each(selected), level.names[selected]
        root_hashes[text_indices[is_root[selected]]] = hashes[is_root[selected]]
        level_keys.append(text_indices << 32 | (hashes >> np.uint64(32)).view(np.int64))
    keys = np.sort(np.concatenate(level_keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets, hashes = np.searchsorted(
        keys, np.arange(len(texts) + 1) << 32
    ).tolist(), keys.astype(">u4")
    return [
        root_hashes[text_index : text_index + 1].tobytes()
        + hashes[start:end][:sketch_size].tobytes()
        for text_index, (start, end) in enumerate(zip(offsets, offsets[1:]))
    ]


def _compute_fingerprint_lists(
    lists: pa.ListArray, sketch_size: int, shortest: int
) -> pa.Array:
    texts = lists.flatten().dictionary_encode()
    chunk_results = (
        compute_fingerprints(chunk.to_pylist(), sketch_size, shortest)
        for chunk in iter_chunks([texts.dictionary])
    )
    fingerprints = pa.array(chain.from_iterable(chunk_results), pa.binary())
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], fingerprints.take(texts.indices)
    )


def _extract_phrase_lists(texts: pa.Array, shortest: int) -> pa.Array:
    level_arrays = [
        [
            np.empty(0, dtype)
            for dtype in (np.int64, np.int32, np.int64, np.int32, np.int64)
        ]
    ]
    for height, level in enumerate(parse(texts.to_pylist()), start=1):
        batch_offsets = np.cumsum(level.lengths, dtype=np.int64) - level.lengths
        starts = batch_offsets - np.maximum.accumulate(
            np.where(level.opens_text, batch_offsets, 0)
        )
        selected = np.flatnonzero(level.lengths >= shortest)
        heights = np.full(len(selected), height, np.int32)
        hashes = level.names[selected].view(np.int64)
        level_arrays.append(
            [
                level.text_of_each(selected),
                heights,
                starts[selected],
                level.lengths[selected],
                hashes,
            ]
        )
    text_indices, *fields = map(np.concatenate, zip(*level_arrays))
    order = np.argsort(text_indices, kind="stable")
    phrases = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["level", "start", "length", "name"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[order], np.arange(len(texts) + 1)), phrases
    )
