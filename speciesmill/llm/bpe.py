"""Byte-level BPE encoding and decoding.

Pre-tokens already in the vocabulary are looked up with a minimal perfect hash. All others are merged from their bytes
using a linked list and a heap of candidate pairs, so even a very long pre-token takes only O(n log n) time.
Token ids match tiktoken's, and decoding restores the original text.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.llm.batches import make_chunk_udf, make_scalar_udf
from speciesmill.llm.corpus import utf8
from speciesmill.llm.perfect_hash import PerfectHash
from speciesmill.llm.pre_tokens import Splitter
from speciesmill.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    WordCache,
    pack_ids,
    parse_ranks,
)

_NO_TOKEN = -1


class BpeEncoder:
    """Encodes a single pre-token as token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = PerfectHash(ranks)
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self.merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    def encode(self, pre_token: str) -> bytes:
        raw = pre_token.encode()
        token_id = self.whole.get(raw)
        return pack_ids(self.merge(raw) if token_id is None else [token_id])

    def merge(self, raw: bytes) -> list[int]:
        """Repeatedly merge the adjacent pair with the lowest rank, breaking ties by leftmost position."""
        get_rank = self.merges.get
        # The sentinel terminates the linked list on the right and, as index -1, on the left.
        ids = [*map(self.byte_ids.__getitem__, raw), _NO_TOKEN]
        prev_pos = list(range(-1, len(raw)))
        next_pos = list(range(1, len(ids)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((ids[pos], ids[second_pos])) != rank:
                continue
            ids[pos], ids[second_pos] = rank, _NO_TOKEN
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (new_rank := get_rank((ids[left], rank))) is not None:
                heappush(heap, (new_rank, left))
            if (new_rank := get_rank((rank, ids[right]))) is not None:
                heappush(heap, (new_rank, pos))
        return [token_id for token_id in ids if token_id != _NO_TOKEN]


def encode_texts(
    df: DataFrame,
    rank_file: bytes,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each row's full text, packed as little-endian 32-bit integers. Duplicate rows are kept.

    No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. An
    existing `output_col` is overwritten. Empty input returns an empty DataFrame.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        (Splitter(pattern), BpeEncoder(parse_ranks(rank_file)))
    )

    def init_tokenizer() -> Callable[[bytes], bytes]:
        splitter, encoder = tokenizer_bc.value
        cache = WordCache(encoder.encode)
        return lambda raw: cache.join(splitter.split(raw.decode(errors="replace")))

    return df.withColumn(
        output_col,
        make_scalar_udf(df.sparkSession, init_tokenizer, "binary")(utf8(text_col)),
    )


def decode_ids(
    df: DataFrame,
    rank_file: bytes,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's packed token ids. The output column is binary, since the ids may end mid-character.

    Null input decodes to empty bytes. The result is null if an id is out of vocabulary or the byte length is not a
    multiple of four. An existing `output_col` is overwritten.
    """
    id_to_token = {rank: token for token, rank in parse_ranks(rank_file).items()}
    vocab = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocab)

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        unk_id = len(vocab_bc.value) - 1
        packed = [
            row if len(row) % TOKEN_ID_DTYPE.itemsize == 0 else pack_ids([unk_id])
            for row in chunk.to_pylist()
        ]
        flat_ids = np.minimum(np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE), unk_id)
        offsets = np.cumsum([0, *map(len, packed)]) // TOKEN_ID_DTYPE.itemsize
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocab_bc.value.take(flat_ids)), b""
        )

    decode_udf = make_chunk_udf(df.sparkSession, lambda: decode_chunk, "binary")
    return df.withColumn(output_col, decode_udf(F.coalesce(F.col(ids_col), F.lit(b""))))
