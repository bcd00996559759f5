"""Vectorized Huffman decoding for batches of baseline JPEG scans.

Decoding a scan is sequential, since each code's offset depends on the previous code. Files are independent, so each
array operation advances every scan in the batch by one symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

TableLayout = tuple[tuple[bytes, bytes], ...]
"""The DC and AC Huffman table definitions for each block of a scan's minimum coded unit (MCU)."""

# Below this many scans, array operations are slower than a plain loop.
MIN_BATCH_SCANS = 16
_STEPS_PER_CHUNK = 256

# A symbol packs into 16 bits, high to low: move (state transition), value size (4 bits), code + value length (5 bits).
# Moves 1 to 16 advance by that many coefficients.
_INVALID = 0
_END_OF_BLOCK = 17
_NEW_BLOCK = 18
_MOVES = 19


def read_symbols(scans: Sequence[tuple[bytes, TableLayout]]) -> list[np.ndarray | None]:
    """Decode each scan's symbols, which may be followed by trailing garbage.

    Return None for any scan that is still unfinished when fewer than `MIN_BATCH_SCANS` remain.
    """
    if len(scans) < MIN_BATCH_SCANS:
        return [None] * len(scans)
    bitstreams, layouts = zip(*scans)
    symbol_tables, table_offsets, transitions, state = _build_automaton(layouts)
    windows = bit_windows(b"".join(bitstreams) + bytes(4 * _STEPS_PER_CHUNK))
    end_offsets = 8 * np.cumsum([len(data) for data in bitstreams])
    bit_offsets = np.append(0, end_offsets[:-1])
    active_scans = np.arange(len(scans))
    chunks = [[] for _ in scans]
    while len(active_scans) >= MIN_BATCH_SCANS:
        decoded = np.empty((_STEPS_PER_CHUNK, len(active_scans)), np.uint16)
        for row in decoded:
            symbol_tables.take(
                table_offsets[state] + windows.take(bit_offsets), out=row, mode="clip"
            )
            bit_offsets += row & 31
            state = transitions[state + (row >> 9)]
        for scan, symbols in zip(active_scans.tolist(), decoded.T.copy()):
            chunks[scan].append(symbols)
        is_active = bit_offsets < end_offsets[active_scans]
        bit_offsets = bit_offsets[is_active]
        state = state[is_active]
        active_scans = active_scans[is_active]
    unfinished = set(active_scans.tolist())
    return [
        None if scan in unfinished else np.concatenate(scan_chunks)
        for scan, scan_chunks in enumerate(chunks)
    ]


def decode_coefficients(
    symbols: np.ndarray,
    data: bytes,
    block_order: np.ndarray,
    channels: list[int],
    num_blocks: int,
) -> np.ndarray | None:
    """Return a scan's DCT coefficients, one row per block, or None if it is corrupt. Trailing zero columns are omitted.

    `block_order` holds the output row of each block in scan order, and `channels` the channel of each block in an MCU.
    """
    moves = symbols >> 9
    block_starts = np.append(np.flatnonzero(moves == _NEW_BLOCK), len(symbols))[
        : len(block_order) + 1
    ]
    if len(block_starts) <= len(block_order):
        return None
    positions = np.cumsum(moves, dtype=np.intp)
    last_block = slice(*block_starts[-2:])
    end_indices = np.flatnonzero(
        (moves[last_block] == _END_OF_BLOCK)
        | (positions[last_block] - positions[last_block.start] >= 63)
    )
    if not len(end_indices):
        return None
    num_symbols = block_starts[-1] = last_block.start + end_indices[0] + 1
    symbols = symbols[:num_symbols]
    bit_ends = np.cumsum(symbols & 31, dtype=np.intp)
    value_indices = np.flatnonzero(symbols & 15 << 5 != 0)
    block_indices = np.cumsum(moves[:num_symbols] == _NEW_BLOCK)[value_indices] - 1
    zigzag_indices = positions[value_indices] - positions[block_starts[block_indices]]
    if (
        bit_ends[-1] > 8 * len(data)
        or (moves[:num_symbols] == _INVALID).any()
        or (zigzag_indices > 63).any()
    ):
        return None

    value_sizes = (symbols[value_indices] >> 5 & 15).astype(np.intp)
    bit_starts = bit_ends[value_indices] - value_sizes
    masks = (1 << value_sizes) - 1
    raw_values = (
        _byte_windows(data)[bit_starts >> 3] >> 32 - value_sizes - (bit_starts & 7)
        & masks
    )
    signed_values = np.zeros(num_symbols, np.intp)
    signed_values[value_indices] = raw_values - masks * (2 * raw_values <= masks)
    # Each DC coefficient is delta-encoded against the previous block of the same channel.
    dc_values = signed_values[block_starts[:-1]].reshape(-1, len(channels))
    for channel in set(channels):
        channel_dc = dc_values[:, channels.index(channel) :][
            :, : channels.count(channel)
        ]
        channel_dc[:] = channel_dc.cumsum().reshape(channel_dc.shape)
    if np.abs(dc_values).max() > np.iinfo(np.int16).max:
        return None
    coefficients = np.zeros(
        (num_blocks, zigzag_indices.max(initial=0) // 8 * 8 + 8), np.int16
    )
    coefficients[block_order[block_indices], zigzag_indices] = signed_values[
        value_indices
    ]
    coefficients[block_order, 0] = dc_values.ravel()
    return coefficients


def bit_windows(data: bytes) -> np.ndarray:
    """Return the 16-bit window starting at each bit offset."""
    words = _byte_windows(data)
    windows = np.empty((len(data), 8), np.uint16)
    for bit in range(8):
        windows[:, bit] = words >> 16 - bit
    return windows.ravel()


def _byte_windows(data: bytes) -> np.ndarray:
    """Return the 32-bit window starting at each byte offset."""
    return np.ndarray(len(data), ">u4", data + bytes(4), strides=(1,)).astype(np.uint32)


def _build_automaton(layouts: Sequence[TableLayout]) -> tuple[np.ndarray, ...]:
    """Return the concatenated symbol tables, per-state table offsets, transition table and initial states.

    A state identifies a block within an MCU and a coefficient index within that block. State IDs have stride `_MOVES`.
    """
    table_ids = {}
    table_offsets = []
    transitions = []
    initial_states = {}
    next_positions = np.arange(64)[:, None] + [64, *range(1, 17), 64, 1]
    for layout in dict.fromkeys(layouts):
        initial_states[layout] = len(table_offsets)
        for block, definitions in enumerate(layout):
            dc, ac = (
                table_ids.setdefault(key, len(table_ids)) << 16
                for key in zip(definitions, (True, False))
            )
            table_offsets += [dc, *[ac] * 63]
            transitions.append(
                initial_states[layout]
                + (64 * block + next_positions.clip(max=64)) % (64 * len(layout))
            )
    return (
        np.concatenate([_build_symbol_table(*key) for key in table_ids]),
        np.repeat(table_offsets, _MOVES),
        _MOVES * np.concatenate(transitions).ravel(),
        _MOVES * np.array([initial_states[layout] for layout in layouts]),
    )


@lru_cache(maxsize=32)
def _build_symbol_table(definition: bytes, is_dc: bool) -> np.ndarray:
    """Map every 16-bit window to its leading symbol. Invalid codes consume one bit so that decoding always advances."""
    table_bytes = np.frombuffer(definition, np.uint8).astype(np.intp)
    zero_runs, value_sizes = np.divmod(table_bytes[16:], 16)
    code_lengths = np.arange(1, len(table_bytes[:16]) + 1).repeat(table_bytes[:16])[
        : len(value_sizes)
    ]
    ac_moves = np.where(
        (value_sizes > 0) | (zero_runs == 15),
        zero_runs + 1,
        np.where(zero_runs, _INVALID, _END_OF_BLOCK),
    )
    symbols = (
        (_NEW_BLOCK if is_dc else ac_moves) << 9
        | value_sizes << 5
        | code_lengths + value_sizes
    )
    entries = symbols.astype(np.uint16).repeat(1 << 16 - code_lengths)
    return np.append(
        entries, np.full((1 << 16) - len(entries), _INVALID << 9 | 1, np.uint16)
    )
