"""Pack documents into training sequences in order, choosing split points by dynamic programming.

Token ids are concatenated in doc_id order. A sequence may end after a document at no cost, after a sentence with a
penalty, or inside a very long sentence with a higher one. The splits minimise padding plus penalties, in tokens.

The corpus is partitioned into runs of consecutive documents, and each run is solved exactly in one task. A run always
starts a new sequence, which costs less than one sequence of padding per run. The texts are shuffled once.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.llm.batches import iter_chunks
from speciesmill.llm.corpus import utf8
from speciesmill.llm.runs import RunBoundaries
from speciesmill.llm.vocabularies import TOKEN_ID_DTYPE
from speciesmill.llm.word_tokens import SENTENCE_END_FLAG, SentenceTokenizer
from speciesmill.session import map_batches

SEGMENT_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
RUN_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 48 * 1024 * 1024
_MAX_BUFFERED_TOKENS = 8_000_000
_SEQUENCES_PER_RUN = 1 << 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties. A sentence longer than `stride` may be split every `stride` tokens."""

    length: int = 4096
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    stride: int = 64


def pack_in_order(
    docs: DataFrame,
    tokenizer_file: bytes,
    end_id: int,
    windows: PackingConfig = PackingConfig(),
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one SEGMENT_SCHEMA row per document segment.

    Each document is tokenized in full and terminated with `end_id`, which doc_tokens includes. Every token belongs to
    exactly one segment. `start` is the segment's token offset in the document, and `offset` is its offset in the
    sequence. token_ids are encoded as little-endian 32-bit integers. Sequence ids increase with doc_id, but are not
    consecutive across runs.

    A null or empty text produces only `end_id`. Duplicate rows are not removed. Rows that share a doc_id stream
    through one task, ordered by a hash of the text, which is also the sort key for a null doc_id. Ties favour later
    split points, so the result is independent of partitioning. Other columns are ignored, and empty input produces
    empty output.
    """
    require_positive(length=windows.length, stride=windows.stride)
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text")
    )
    sort_key = F.coalesce("doc_id", F.xxhash64("text"))
    runs = RunBoundaries.of(texts_df, sort_key, F.length("text") + 1, run_bytes)
    # Assign several runs to each task, since the tokenizer's word cache is more effective on more text.
    num_tasks = max(
        1,
        min(
            len(runs.starts),
            max(sc.defaultParallelism, math.ceil(runs.weight / _TASK_BYTES)),
        ),
    )
    runs_df = texts_df.withColumn("run", runs.number_at(sort_key)).repartitionById(
        num_tasks, F.col("run") % num_tasks
    )
    sorted_df = runs_df.sortWithinPartitions(sort_key, F.xxhash64("text"), "doc_id")
    pack = partial(
        _pack_runs,
        tokenizer_file=sc.broadcast(tokenizer_file),
        end_id=end_id,
        windows=windows,
    )
    return map_batches(sorted_df, pack, SEGMENT_SCHEMA)


def choose_split_points(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost split points, including both endpoints, for sequences of at most `max_length` tokens.

    A sequence from candidate i to candidate j costs max_length - (positions[j] - positions[i]) + penalties[j]. The best
    predecessor of j is therefore the i in range that minimises cost[i] + positions[i], a sliding-window minimum kept
    in a monotonic queue. `positions` must be increasing, with gaps of at most `max_length`.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        min_cost, _, predecessor = queue[0]
        predecessors.append(predecessor)
        cost = min_cost + max_length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def find_candidate_splits(
    doc_ends: np.ndarray, sentence_ends: np.ndarray, windows: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, starting at 0, and the minimum penalty for each."""
    boundaries = np.sort(np.concatenate([[0], doc_ends, sentence_ends]))
    stride = min(windows.stride, windows.length)
    num_splits = np.maximum(np.diff(boundaries) - 1, 0) // stride
    steps = np.arange(1, num_splits.sum() + 1) - np.repeat(
        np.cumsum(num_splits) - num_splits, num_splits
    )
    stride_splits = np.repeat(boundaries[:-1], num_splits) + steps * stride
    positions, first_idx = np.unique(
        np.concatenate([[0], doc_ends, sentence_ends, stride_splits]), return_index=True
    )
    penalties = [0, windows.sentence_penalty, windows.mid_sentence_penalty]
    return (
        positions,
        np.repeat(
            penalties, [1 + len(doc_ends), len(sentence_ends), len(stride_splits)]
        )[first_idx],
    )


def _pack_runs(
    batches: Iterator[pa.RecordBatch],
    tokenizer_file: Broadcast,
    end_id: int,
    windows: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    next_seq_id = 0
    for run, doc_ids, tokens in _iter_tokenized_runs(batches, tokenizer_file.value):
        segments = _pack_run(
            doc_ids, tokens, end_id, windows, max(next_seq_id, run * _SEQUENCES_PER_RUN)
        )
        next_seq_id = segments["sequence_id"][-1].as_py() + 1
        yield segments


def _iter_tokenized_runs(
    batches: Iterator[pa.RecordBatch], tokenizer_file: bytes
) -> Iterator[tuple[int, list, list]]:
    """Yield each run's number, doc ids and tokens. Runs too large to buffer are split and packed independently."""
    tokenizer = SentenceTokenizer(tokenizer_file)
    current_run = None
    doc_ids = []
    tokens = []
    buffered_tokens = 0
    for chunk in iter_chunks(batches):
        for run, doc_id, text in zip(
            *(chunk[name].to_pylist() for name in ("run", "doc_id", "text"))
        ):
            if doc_ids and (
                run != current_run or buffered_tokens > _MAX_BUFFERED_TOKENS
            ):
                yield current_run, doc_ids, tokens
                doc_ids, tokens, buffered_tokens = [], [], 0
            current_run = run
            doc_ids.append(doc_id)
            tokens.append(tokenizer.encode(text))
            buffered_tokens += max(len(tokens[-1]), 32)
    tokenizer.memory.clear()
    if doc_ids:
        yield current_run, doc_ids, tokens


def _pack_run(
    doc_ids: list, tokens: list, end_id: int, windows: PackingConfig, first_seq_id: int
) -> pa.RecordBatch:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    token_ids = np.concatenate(
        [part for doc_tokens in tokens for part in (doc_tokens, end_token)]
    )
    doc_lengths = np.array([len(doc_tokens) + 1 for doc_tokens in tokens])
    doc_ends = np.cumsum(doc_lengths)
    sentence_end_idx = np.flatnonzero(token_ids >= SENTENCE_END_FLAG)
    token_ids[sentence_end_idx] -= SENTENCE_END_FLAG

    positions, penalties = find_candidate_splits(
        doc_ends, sentence_end_idx + 1, windows
    )
    splits = np.array(
        choose_split_points(positions.tolist(), penalties.tolist(), windows.length)
    )
    bounds = np.union1d(splits, doc_ends)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_ends, starts, side="right")
    seq_idx = np.searchsorted(splits, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
            "start": starts - (doc_ends - doc_lengths)[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": first_seq_id + seq_idx,
            "offset": starts - splits[seq_idx],
            "token_ids": pa.array(
                [segment.tobytes() for segment in np.split(token_ids, bounds[1:-1])],
                pa.binary(),
            ),
        }
    )
