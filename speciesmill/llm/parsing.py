"""Locally consistent parsing by deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn et al., 1997).

Parsing starts from the bytes of a text. Each level run-length encodes repeated symbols, splits the result into short
blocks and replaces each block with a hash of its symbols, until one hash remains. Block boundaries depend only on a few
neighbouring symbols, so a substring is parsed identically wherever it occurs, except near its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Four rounds reduce 64-bit hashes to at most 128, 14, 8 and finally 6 colours.
_COIN_TOSS_ROUNDS = 4
WINDOW = 1 << 17
# Blocks at least this far from the edges of a window have the same boundaries as in the full text.
_WINDOW_MARGIN = 8
# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


_BYTE_HASHES = _mix_hash(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_POSITION_WEIGHTS = _mix_hash(_BYTE_HASHES) | np.uint64(1)


class ParseLevel(NamedTuple):
    """The phrases at one parse tree level, concatenated across all texts that reach that level."""

    names: np.ndarray
    lengths: np.ndarray
    opens_text: np.ndarray
    texts: np.ndarray

    def text_of_each(self, phrase_indices: np.ndarray) -> np.ndarray:
        return self.texts[
            np.searchsorted(
                np.flatnonzero(self.opens_text), phrase_indices, side="right"
            )
            - 1
        ]

    def is_root(self) -> np.ndarray:
        return self.opens_text & np.append(self.opens_text[1:], True)


def parse(texts: Sequence[bytes]) -> Iterator[ParseLevel]:
    """Yield the levels above the bytes, bottom-up. A text's last level is just its root; empty texts have no levels."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    is_text_start = np.zeros(len(symbols), bool)
    is_text_start[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    level = ParseLevel(
        symbols, np.broadcast_to(1, len(symbols)), is_text_start, np.flatnonzero(sizes)
    )
    while len(level.names):
        level = _build_next_level(level)
        yield level
        if (is_root := level.is_root()).any():
            active_texts = level.texts[~is_root[level.opens_text]]
            level = ParseLevel(
                level.names[~is_root],
                level.lengths[~is_root],
                level.opens_text[~is_root],
                active_texts,
            )


def _build_next_level(level: ParseLevel) -> ParseLevel:
    """Merge phrases in overlapping windows to bound memory use. Boundaries are local, so the result is unaffected."""
    parts, start, window_size, emitted_bytes = [], 0, WINDOW, 0
    while True:
        symbols, lengths, is_text_start = (
            values[start : start + window_size] for values in level[:3]
        )
        symbols = _BYTE_HASHES.take(symbols) if symbols.dtype == np.uint8 else symbols
        window = ParseLevel(
            symbols,
            lengths.astype(np.int32),
            np.append(True, is_text_start[1:]),
            level.texts,
        )
        merged = _merge_blocks(_merge_runs(window))
        ends = np.cumsum(merged.lengths)
        first_new = np.searchsorted(ends, emitted_bytes, side="right")
        if start + window_size >= len(level.names):
            parts.append([values[first_new:] for values in merged[:3]])
            return ParseLevel(*map(np.concatenate, zip(*parts)), level.texts)
        if len(ends) <= first_new + 2 * _WINDOW_MARGIN:
            window_size *= 2
            continue
        parts.append([values[first_new:-_WINDOW_MARGIN] for values in merged[:3]])
        resume_offset = ends[-2 * _WINDOW_MARGIN - 1]
        start += np.searchsorted(np.cumsum(window.lengths), resume_offset, side="right")
        window_size, emitted_bytes = WINDOW, ends[-_WINDOW_MARGIN - 1] - resume_offset


def _merge_runs(level: ParseLevel) -> ParseLevel:
    """Replace each run of a repeated symbol with a hash of the symbol and its count, so adjacent symbols differ."""
    starts = np.flatnonzero(
        level.opens_text | np.append(True, level.names[1:] != level.names[:-1])
    )
    if len(starts) == len(level.names):
        return level
    counts = np.diff(starts, append=len(level.names))
    hashes = level.names.take(starts)
    lengths = level.lengths.take(starts)
    runs = np.flatnonzero(counts > 1)
    hashes[runs] = _mix_hash(hashes[runs] + counts[runs].astype(np.uint64) * _GOLDEN)
    lengths[runs] *= counts[runs]
    return ParseLevel(hashes, lengths, level.opens_text.take(starts), level.texts)


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit that differs from its left neighbour."""
    diff_bits = np.empty_like(labels)
    np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return np.bitwise_count(lowest_bit - labels.dtype.type(1)) * np.uint8(2) + (
        (labels & lowest_bit) != 0
    )


def _merge_blocks(level: ParseLevel) -> ParseLevel:
    """Start a block at each local colour maximum, unless that would isolate a text's first or last symbol."""
    colours = level.names
    text_starts = np.flatnonzero(level.opens_text)
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _deterministic_coin_toss(colours, text_starts)
    is_local_max = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_block_start = level.opens_text.copy()
    is_block_start[1:-1] |= (
        is_local_max & ~level.opens_text[:-2] & ~level.opens_text[2:]
    )

    starts = np.flatnonzero(is_block_start)
    offsets = np.arange(len(is_block_start)) - np.repeat(
        starts, np.diff(starts, append=len(is_block_start))
    )
    hashes = _mix_hash(
        np.add.reduceat(
            level.names * _POSITION_WEIGHTS.take(offsets, mode="wrap"), starts
        )
    )
    lengths = np.add.reduceat(level.lengths, starts, dtype=np.int32)
    return ParseLevel(hashes, lengths, level.opens_text.take(starts), level.texts)
