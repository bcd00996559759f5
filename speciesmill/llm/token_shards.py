"""Write a corpus as best-fit packed token id matrices that a trainer can memory-map.

Documents are hash-partitioned into shards, which also mixes the sources, and each task packs and writes one shard. A
shard NAME consists of three NumPy files:

- `NAME.input_ids.npy`: one row per sequence, stored as 16-bit integers if all ids fit and as 32-bit otherwise.
- `NAME.cu_seqlens.npy`: cumulative segment lengths over the flattened matrix, starting at 0, as expected by
  variable-length attention kernels. A row's padding counts as a separate segment.
- `NAME.position_resets.npy`: one bit per token, set where position ids reset to 0.

The Parquet `index` table in the same folder is committed last, so its commit marks the output as complete.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from speciesmill.errors import JobError, require_positive
from speciesmill.llm.batches import iter_chunks
from speciesmill.llm.best_fit import best_fit_decreasing
from speciesmill.llm.corpus import utf8
from speciesmill.llm.pre_tokens import Splitter
from speciesmill.llm.vocabularies import TOKEN_ID_DTYPE, SPLIT_PATTERN, parse_ranks
from speciesmill.session import map_batches
from speciesmill.sources import files

INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "row": pa.int32(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
        "cu_seqlens": pa.list_(pa.int32()),
        "ids_crc32": pa.int64(),
    }
)
SHARD_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class SequenceLayout:
    """The sequence length, end-of-document token id and padding token id."""

    length: int
    end_id: int
    pad_id: int


class Segment(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


class Shard(NamedTuple):
    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    @classmethod
    def load(cls, folder: str, name: str) -> Shard:
        """Memory-map a shard from a local folder."""
        return cls(
            *(
                np.load(f"{folder}/{name}.{field}.npy", mmap_mode="r")
                for field in cls._fields
            )
        )

    def position_ids(self, row: int) -> np.ndarray:
        """Return each token's position within its segment for the given row."""
        columns = np.arange(self.input_ids.shape[1])
        return columns - np.maximum.accumulate(
            columns * np.unpackbits(self.position_resets[row], count=len(columns))
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    rank_file: bytes,
    layout: SequenceLayout,
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one shard per `shard_bytes` of text to a new folder, and return an index with one row per sequence.

    Each index row has the shard name and row number, n_tokens and ids_crc32 (over little-endian 32-bit ids) excluding
    padding, and its segments' doc_ids, start offsets within their documents and cumulative lengths.

    Each document is tokenized in full and followed by the end token. It is split only if it exceeds the sequence
    length, into full sequences plus a remainder, and no tokens are dropped. Null or empty text yields only the end
    token. Duplicate rows and null doc_ids are preserved. Equal-length segments are ordered by doc_id and then by a
    hash of the text, so the output is independent of input partitioning and task retries are idempotent. Other columns
    are ignored. Empty input produces an empty index and no shards.
    """
    require_positive(length=layout.length, shard_bytes=shard_bytes)
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise JobError(
            f"{folder} exists already; token shards need a folder of their own."
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    doc_hash = F.xxhash64("doc_id", "text")
    partitioned = texts.repartitionById(
        num_shards, F.pmod(doc_hash, F.lit(num_shards)).cast("int")
    ).sortWithinPartitions("doc_id", doc_hash)

    files.make_folder(spark, folder)
    write_partition = partial(
        _write_shards,
        folder=files.qualify_path(spark, folder),
        ranks=spark.sparkContext.broadcast(parse_ranks(rank_file)),
        pattern=pattern,
        layout=layout,
        most_bytes=2 * shard_bytes,
    )
    index_path = f"{folder}/index.parquet"
    schema = from_arrow_schema(INDEX_SCHEMA)
    map_batches(partitioned, write_partition, schema).write.parquet(index_path)
    return spark.read.schema(schema).parquet(index_path)


def pack_segments(
    segments: list[Segment], layout: SequenceLayout
) -> tuple[Shard, list[list[Segment]]]:
    """Pack segments using best-fit decreasing, and return the shard and the segments in each of its rows."""
    bins = best_fit_decreasing(
        [len(segment.ids) for segment in segments], layout.length
    )
    rows = [[segments[index] for index in indices] for indices in bins]
    input_ids = np.full(
        (len(rows), layout.length), layout.pad_id, segments[0].ids.dtype
    )
    resets = np.zeros(input_ids.shape, bool)
    for row_index, row in enumerate(rows):
        offsets = _segment_offsets(row)
        input_ids[row_index, : offsets[-1]] = np.concatenate(
            [segment.ids for segment in row]
        )
        resets[row_index, [offset for offset in offsets if offset < layout.length]] = (
            True
        )
    return (
        Shard(
            input_ids,
            np.append(np.flatnonzero(resets), resets.size),
            np.packbits(resets, axis=1),
        ),
        rows,
    )


def _segment_offsets(row: list[Segment]) -> list[int]:
    return list(accumulate((len(segment.ids) for segment in row), initial=0))


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    ranks: Broadcast,
    pattern: str,
    layout: SequenceLayout,
    most_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for part, segments in enumerate(
        _iter_segment_batches(batches, ranks.value, pattern, layout, most_bytes)
    ):
        shard_name = f"shard-{TaskContext.get().partitionId():06d}-{part}"
        shard, rows = pack_segments(segments, layout)
        for field, values in shard._asdict().items():
            _save_atomically(f"{folder}/{shard_name}.{field}.npy", values)
        index_records = [
            {
                "shard": shard_name,
                "row": row_index,
                "n_tokens": offsets[-1],
                "doc_ids": [segment.doc_id for segment in row],
                "starts": [segment.start for segment in row],
                "cu_seqlens": offsets,
                "ids_crc32": zlib.crc32(
                    shard.input_ids[row_index, : offsets[-1]].astype(TOKEN_ID_DTYPE)
                ),
            }
            for row_index, (row, offsets) in enumerate(
                zip(rows, map(_segment_offsets, rows))
            )
        ]
        yield pa.RecordBatch.from_pylist(index_records, INDEX_SCHEMA)


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch],
    ranks: dict[bytes, int],
    pattern: str,
    layout: SequenceLayout,
    most_bytes: int,
) -> Iterator[list[Segment]]:
    """Yield a partition's segments as one list, or as several if duplicate rows make it too large to buffer."""
    encode = _make_text_encoder(ranks, pattern)
    id_dtype = (
        "<u2"
        if max(*ranks.values(), layout.end_id, layout.pad_id) < 2**16
        else TOKEN_ID_DTYPE
    )
    segments, buffered_bytes = [], 0
    for chunk in iter_chunks(batches):
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
            ids = np.append(
                encode(text.decode(errors="replace")), layout.end_id
            ).astype(id_dtype)
            segments += (
                Segment(doc_id, start, ids[start : start + layout.length])
                for start in range(0, len(ids), layout.length)
            )
            buffered_bytes += len(text) + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= most_bytes:
                yield segments
                segments, buffered_bytes = [], 0
    if segments:
        yield segments


def _make_text_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[str], np.ndarray]:
    @cache
    def get_encoding(split_pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "shards", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> np.ndarray:
        try:
            return get_encoding(pattern).encode_to_numpy(text)
        except ValueError:
            # A million consecutive spaces overflow tiktoken's regex stack. Pre-tokenize here and use it only to merge.
            encoded_pieces = map(
                get_encoding("(?s).+").encode_ordinary, Splitter(pattern).split(text)
            )
            return np.fromiter(chain.from_iterable(encoded_pieces), TOKEN_ID_DTYPE)

    return encode


def _save_atomically(uri: str, values: np.ndarray) -> None:
    """Write to a temporary file unique to this attempt, then rename it so readers never see a partial file."""
    filesystem, path = files.get_executor_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        np.save(stream, values)
    filesystem.move(temp_path, path)
