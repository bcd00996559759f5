"""Tokenizer file loading and binary serialization of token ids as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import AnyStr

import numpy as np

from speciesmill.errors import JobError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization pattern used by GPT-2 and derived tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FILE_BYTES = 64 * 1024 * 1024
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from a local folder, which defaults to the TOKENIZER_DIR environment variable.

    Operators broadcast the contents, so the file does not need to exist on the executors.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise JobError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    path = Path(folder, name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise JobError(f"{path} is too large to send to every executor.")
    return path.read_bytes()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line has a base64 token and its rank, also used as its id."""
    lines = filter(None, map(bytes.split, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise JobError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """Cache of packed token ids by word. Evicts the newest half when full, since frequent words appear early."""

    def __init__(self, encode: Callable[[AnyStr], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: AnyStr) -> bytes:
        ids = self.encode(word)
        if len(self) >= _REMEMBERED_WORDS:
            while len(self) > _REMEMBERED_WORDS // 2:
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def join(self, words: Sequence[AnyStr]) -> bytes:
        return b"".join(map(self.__getitem__, words))
