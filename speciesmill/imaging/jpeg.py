"""Baseline and progressive JPEG decoder (ITU-T T.81), used when Pillow is not installed.

Huffman decoding is sequential within a file; all later stages are vectorized over whole strips.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import cycle, islice
from math import ceil
from typing import NamedTuple

import numpy as np

from speciesmill.imaging.huffman import (
    MIN_BATCH_SCANS,
    decode_coefficients,
    read_symbols,
    bit_windows,
)
from speciesmill.imaging.picture import STRIP_PIXELS, LazyImage, UnreadableImageError

SIGNATURE = b"\xff\xd8\xff"

# Marker codes from T.81, table B.1.
_SOF_MARKERS = (0xC0, 0xC1, 0xC2)
_UNSUPPORTED_SOF_MARKERS = (0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF)
_HUFFMAN = 0xC4
_END = 0xD9
_SCAN = 0xDA
_QUANTIZATION = 0xDB
_RESTART_INTERVAL = 0xDD
_ADOBE = 0xEE
_MARKER_PATTERN = re.compile(rb"\xff([^\x00\x01\xd0-\xd8\xff])")
_RESTART_PATTERN = re.compile(rb"\xff[\xd0-\xd7]")

# YCbCr to RGB conversion matrix, as defined by JFIF.
YCC_TO_RGB = np.array(
    [[1, 1, 1], [0, -0.344136, 1.772], [1.402, -0.714136, 0]], np.float32
)

_WINDOW_BYTES = 1 << 16
_MAX_BLOCK_BYTES = 512
_MAX_BLOCKS_PER_MCU = 10

# Exceptions caused by an invalid Huffman code, a missing table or an out-of-range value.
_DECODE_ERRORS = (LookupError, TypeError, ValueError, ZeroDivisionError, struct.error)


def _build_dct_basis() -> np.ndarray:
    """Return the 64 DCT basis functions in zigzag order, each flattened to a row of 8 x 8 samples."""
    cosines = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    cosines[0] /= np.sqrt(2)
    zigzag = sorted(
        np.ndindex(8, 8),
        key=lambda cell: (sum(cell), cell[0] if sum(cell) % 2 else cell[1]),
    )
    return np.array(
        [np.outer(cosines[row], cosines[column]).ravel() for row, column in zigzag],
        np.float32,
    )


DCT_BASIS = _build_dct_basis()


def open_jpeg(content: bytes) -> LazyImage:
    reader = _JpegReader(content)
    try:
        reader.read_segments()
    except UnreadableImageError:
        raise
    except _DECODE_ERRORS as error:
        raise UnreadableImageError("corrupt") from error
    return LazyImage(reader.width, reader.height, reader.strips())


def open_jpeg_batch(contents: Sequence[bytes | None]) -> dict[int, LazyImage]:
    """Open the JPEG files that can be Huffman-decoded as a batch, keyed by their index in `contents`.

    Only baseline files with a single scan and no restarts qualify. Each gives the same pixels or error as `open_jpeg`.
    """
    jpegs = {
        index: content
        for index, content in enumerate(contents)
        if content and content.startswith(SIGNATURE)
    }
    if len(jpegs) < MIN_BATCH_SCANS:
        return {}
    readers = {
        index: reader
        for index in jpegs
        if (reader := _DeferredScanReader(jpegs[index])).find_plain_scan()
    }
    scan_symbols = read_symbols(
        [(reader.data, reader.layout) for reader in readers.values()]
    )
    return {
        index: LazyImage(reader.width, reader.height, reader.strips_of(symbols))
        for (index, reader), symbols in zip(readers.items(), scan_symbols)
        if symbols is not None
    }


@dataclass
class _Channel:
    """A colour component: its sampling factors (blocks per MCU) and its block indices in the coefficient array."""

    across: int
    down: int
    table: int
    blocks: np.ndarray | None = None
    steps: np.ndarray | None = None


class _Scan(NamedTuple):
    data: bytes
    order: np.ndarray
    """The offset of each block in the flattened coefficient array, in scan order."""

    codes: list[tuple[int, bytes, bytes]]
    """The channel and the DC and AC Huffman table definitions for each block of an MCU."""

    selection: bytes
    """Spectral selection (first and last coefficient) and successive approximation bit positions."""


class _JpegReader:
    def __init__(self, content: bytes):
        self.content = content
        self.channels = {}
        self.codes = {}
        self.steps = {}
        self.width = self.height = self.across = self.down = self.restart_interval = (
            self.all_blocks
        ) = 0
        self.is_ycc: bool | None = None

    @cached_property
    def coefficients(self) -> np.ndarray:
        return np.zeros((self.all_blocks, 64), np.int16)

    def read_segments(self) -> None:
        pos = 2
        while (match := _MARKER_PATTERN.search(self.content, pos)) and (
            marker := match[1][0]
        ) != _END:
            pos = match.end() + int.from_bytes(
                self.content[match.end() : match.end() + 2], "big"
            )
            body = self.content[match.end() + 2 : pos]
            next_match = _MARKER_PATTERN.search(self.content, pos)
            if not next_match:
                raise UnreadableImageError("truncated")
            if marker in _UNSUPPORTED_SOF_MARKERS or (
                marker in _SOF_MARKERS and body[0] != 8
            ):
                raise UnreadableImageError("no_decoder")
            if marker in _SOF_MARKERS:
                self._read_frame(body)
            elif marker == _SCAN:
                self._read_scan(body, self.content[pos : next_match.start()])
            elif marker in (_HUFFMAN, _QUANTIZATION):
                self._read_tables(marker, body)
            elif marker == _RESTART_INTERVAL:
                self.restart_interval = int.from_bytes(body[:2], "big")
            elif marker == _ADOBE and body.startswith(b"Adobe"):
                self.is_ycc = body[11] != 0
        if (
            not match
            or not self.channels
            or any(channel.steps is None for channel in self.channels.values())
        ):
            raise UnreadableImageError("truncated")

    def _read_tables(self, marker: int, body: bytes) -> None:
        while body:
            if marker == _HUFFMAN:
                end = 17 + sum(body[1:17])
                self.codes[body[0]] = _validate_huffman_table(body[1:end])
            else:
                quant_table = self.steps[body[0] & 15] = np.frombuffer(
                    body, ">u2" if body[0] >> 4 else "u1", 64, 1
                )
                end = 1 + quant_table.nbytes
            body = body[end:]

    def _read_frame(self, body: bytes) -> None:
        _, self.height, self.width, num_channels = struct.unpack_from(">BHHB", body)
        specs = struct.iter_unpack("BBB", body[6:])
        self.channels = {
            comp_id: _Channel(sampling >> 4, sampling & 15, table)
            for comp_id, sampling, table in specs
        }
        channels = self.channels.values()
        self.across, self.down = max(c.across for c in channels), max(
            c.down for c in channels
        )
        mcu_rows = ceil(self.height / (8 * self.down))
        mcu_columns = ceil(self.width / (8 * self.across))
        block_counts = [mcu_rows * c.down * mcu_columns * c.across for c in channels]
        if (
            len(block_counts) != num_channels
            or num_channels not in (1, 3, 4)
            or not all(block_counts)
        ):
            raise UnreadableImageError("corrupt")
        if sum(block_counts) > 8 * len(self.content):
            raise UnreadableImageError("truncated")
        vars(self).pop("coefficients", None)
        self.all_blocks = 0
        for channel, count in zip(channels, block_counts):
            channel.blocks = np.arange(
                self.all_blocks, self.all_blocks + count
            ).reshape(mcu_rows * channel.down, -1)
            self.all_blocks += count

    def _read_scan(self, body: bytes, data: bytes) -> None:
        components = [
            (self.channels[comp_id], tables)
            for comp_id, tables in struct.iter_unpack("BB", body[1:-3])
        ]
        block_offsets, definitions = [], []
        for channel, tables in components:
            channel.steps = self.steps[channel.table]
            if len(components) == 1:
                rows = ceil(self.height * channel.down / (8 * self.down))
                blocks = channel.blocks[
                    :rows, : ceil(self.width * channel.across / (8 * self.across))
                ].reshape(-1, 1)
            else:
                grid = channel.blocks.reshape(
                    len(channel.blocks) // channel.down,
                    channel.down,
                    -1,
                    channel.across,
                )
                blocks = grid.swapaxes(1, 2).reshape(-1, channel.down * channel.across)
            block_offsets.append(64 * blocks)
            dc = self.codes.get(tables >> 4, b"")
            ac = self.codes.get(16 + tables % 16, b"")
            definitions += [(len(block_offsets), dc, ac)] * blocks.shape[1]
        self._read_codes(
            _Scan(data, np.hstack(block_offsets).ravel(), definitions, body[-3:])
        )

    def _read_codes(self, scan: _Scan) -> None:
        data, order, definitions, selection = scan
        tables = [
            (channel, _build_huffman_lookup(dc), _build_huffman_lookup(ac))
            for channel, dc, ac in definitions
        ]
        interval_size = self.restart_interval * len(tables) or len(order)
        intervals = _RESTART_PATTERN.split(data)
        if len(intervals) * interval_size < len(order):
            raise UnreadableImageError("truncated")
        blocks, (first, last, approximation) = (
            zip(memoryview(order), cycle(tables)),
            selection,
        )
        decode = _refine_blocks if approximation >> 4 else _read_blocks
        for interval in intervals:
            bits = _BitReader(interval.replace(b"\xff\x00", b"\xff"))
            coefficients = memoryview(self.coefficients.ravel())
            bits.finish(
                decode(
                    bits,
                    islice(blocks, interval_size),
                    coefficients,
                    first,
                    last,
                    approximation & 15,
                )
            )

    def strips(self) -> Iterator[np.ndarray]:
        # Decoding makes many passes over a strip's samples, so size strips to fit in the CPU cache.
        step = max(1, STRIP_PIXELS // (20 * self.width * 8 * self.down))
        for top in range(0, ceil(self.height / (8 * self.down)), step):
            rows = min(step * 8 * self.down, self.height - top * 8 * self.down)
            planes = np.empty((len(self.channels), rows, self.width), np.float32)
            for plane, channel in zip(planes, self.channels.values()):
                plane[:] = self._plane(channel, top, step)[:rows, : self.width]
            yield self._as_rgb(planes.reshape(len(planes), -1)).T.reshape(
                rows, self.width, 3
            )

    def _plane(self, channel: _Channel, top: int, mcu_rows: int) -> np.ndarray:
        """Return a channel's samples for a range of MCU rows, level-shifted by -128 and upsampled to full size."""
        blocks = channel.blocks[top * channel.down : (top + mcu_rows) * channel.down]
        coeffs = self.coefficients[blocks[0, 0] : blocks[-1, -1] + 1]
        num_coeffs = coeffs.shape[1]
        samples = coeffs[:, :num_coeffs].astype(np.float32) @ (
            channel.steps[:num_coeffs, None] * DCT_BASIS[:num_coeffs]
        )
        samples = (
            np.rint(samples, out=samples).clip(-128, 127, out=samples).astype(np.int8)
        )
        # View each block row as one int64 to copy its eight samples at once.
        plane = samples.view(np.int64).reshape(*blocks.shape, 8).swapaxes(1, 2).ravel()
        plane = plane.view(np.int8).reshape(8 * len(blocks), -1)
        for axis, factor, max_factor in [
            (1, channel.across, self.across),
            (0, channel.down, self.down),
        ]:
            if factor != max_factor:
                plane = plane.take(
                    np.arange(plane.shape[axis] * max_factor // factor)
                    * factor
                    // max_factor,
                    axis=axis,
                )
        return plane

    def _as_rgb(self, samples: np.ndarray) -> np.ndarray:
        """Convert planar samples of shape (channels, n) to planar RGB of shape (3, n)."""
        is_ycc = (
            len(self.channels) == 3 and bytes(self.channels) != b"RGB"
            if self.is_ycc is None
            else self.is_ycc
        )
        if len(self.channels) == 1:
            rgb = samples.repeat(3, axis=0)
        else:
            rgb = YCC_TO_RGB.T @ samples[:3] if is_ycc else samples[:3]
        rgb.clip(-128, 127, out=rgb)
        rgb += 128
        if len(self.channels) == 4:
            # CMYK is stored inverted, so the fourth channel (K) acts as a brightness multiplier.
            rgb = (255 - rgb if is_ycc else rgb) * (samples[3:] + 128) / 255
        return np.rint(rgb, out=rgb).astype(np.uint8)


class _DeferredScanReader(_JpegReader):
    """Parses all segments but defers Huffman decoding of the scans to `open_jpeg_batch`."""

    def __init__(self, content: bytes):
        super().__init__(content)
        self.scan = None
        self.is_plain = False
        self.data = b""
        self.layout = ()

    def _read_frame(self, body: bytes) -> None:
        super()._read_frame(body)
        self.is_plain = False

    def _read_codes(self, scan: _Scan) -> None:
        self.scan, self.is_plain = scan, self.scan is None and not self.restart_interval

    def find_plain_scan(self) -> bool:
        """Parse the file and return whether one scan without restarts holds all coefficients at full precision."""
        try:
            self.read_segments()
        except _DECODE_ERRORS:
            return False
        if (
            not self.is_plain
            or self.scan.selection != bytes([0, 63, 0])
            or _RESTART_PATTERN.search(self.scan.data)
        ):
            return False
        self.data = self.scan.data.replace(b"\xff\x00", b"\xff")
        self.layout = tuple((dc, ac) for _, dc, ac in self.scan.codes)
        return len(self.layout) <= _MAX_BLOCKS_PER_MCU

    def strips_of(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        channels = [channel for channel, _, _ in self.scan.codes]
        self.coefficients = decode_coefficients(
            symbols, self.data, self.scan.order >> 6, channels, self.all_blocks
        )
        yield from (
            open_jpeg(self.content).strips
            if self.coefficients is None
            else self.strips()
        )


@lru_cache(maxsize=32)
def _validate_huffman_table(definition: bytes) -> bytes:
    """Return the Huffman table definition, or raise if it has more codes than their lengths allow."""
    lengths = (
        length
        for length, count in enumerate(definition[:16], start=1)
        for _ in range(count)
    )
    if (
        sum(1 << 16 - length for length in islice(lengths, len(definition[16:])))
        > 1 << 16
    ):
        raise UnreadableImageError("corrupt")
    return definition


@lru_cache(maxsize=32)
def _build_huffman_lookup(definition: bytes) -> list:
    """Build a lookup table from a 16-bit lookahead to (code length, symbol high nibble, symbol low nibble)."""
    table, symbols = [], iter(definition[16:])
    for length, count in enumerate(definition[:16], start=1):
        for symbol in islice(symbols, count):
            table += [(length, symbol >> 4, symbol & 15)] * (1 << 16 - length)
    return table


class _BitReader:
    """Reads a bitstream through a sliding window that holds the 16-bit lookahead at each bit position."""

    def __init__(self, data: bytes):
        self.data, self.start = data, 0

    def window_from(self, pos: int) -> tuple[memoryview, int]:
        self.finish(pos)
        self.start += pos // 8
        chunk = self.data[
            self.start : self.start + _WINDOW_BYTES + _MAX_BLOCK_BYTES
        ] + bytes(2)
        return memoryview(bit_windows(chunk)), pos % 8

    def finish(self, pos: int) -> None:
        if 8 * self.start + pos > 8 * len(self.data):
            raise UnreadableImageError("truncated")


def _read_blocks(
    bits: _BitReader,
    blocks: Iterable,
    into: memoryview,
    first: int,
    last: int,
    shift: int,
) -> int:
    """Decode coefficients `first` to `last` of each block, down to bit `shift`. Return the final bit position."""
    (peek, pos), dc_predictors, eob_run = bits.window_from(0), [0] * 5, 0
    for offset, (channel, dc_table, ac_table) in blocks:
        if pos >= 8 * _WINDOW_BYTES:
            peek, pos = bits.window_from(pos)
        if first == 0:
            length, _, size = dc_table[peek[pos]]
            pos += length + size
            if size:
                value = peek[pos - size] >> 16 - size
                dc_predictors[channel] += (
                    value if value >> size - 1 else value + 1 - (1 << size)
                )
            into[offset] = dc_predictors[channel] << shift
        if eob_run:
            eob_run -= 1
            continue
        index = first or 1
        while index <= last:
            length, zero_run, size = ac_table[peek[pos]]
            pos += length + size
            if size:
                value = peek[pos - size] >> 16 - size
                into[offset + index + zero_run] = (
                    value if value >> size - 1 else value + 1 - (1 << size)
                ) << shift
            elif zero_run < 15:
                eob_run = zero_run and (1 << zero_run) - 1 + (
                    peek[pos] >> 16 - zero_run
                )
                pos += zero_run
                break
            index += zero_run + 1
    return pos


def _refine_blocks(
    bits: _BitReader,
    blocks: Iterable,
    into: memoryview,
    first: int,
    last: int,
    shift: int,
) -> int:
    """Add refinement bit `shift` to coefficients decoded by an earlier scan. Return the final bit position."""
    (peek, pos), bit, eob_run = bits.window_from(0), 1 << shift, 0
    for offset, (_, _, ac_table) in blocks:
        if pos >= 8 * _WINDOW_BYTES:
            peek, pos = bits.window_from(pos)
        if first == 0:
            into[offset] |= peek[pos] >> 15 << shift
            pos += 1
            continue
        zero_run, new_coeff = None, 0
        for index in range(offset + first, offset + last + 1):
            if zero_run is None and not eob_run:
                length, zero_run, size = ac_table[peek[pos]]
                new_coeff = size and (bit if peek[pos + length] >> 15 else -bit)
                pos += length + size
                if not size and zero_run < 15:
                    eob_run = (1 << zero_run) + (peek[pos] >> 16 - zero_run)
                    pos, zero_run = pos + zero_run, None
            if coeff := into[index]:
                into[index] += (peek[pos] >> 15) * (bit if coeff > 0 else -bit)
                pos += 1
            elif zero_run == 0:
                into[index], zero_run = new_coeff, None
            elif zero_run:
                zero_run -= 1
        eob_run = max(0, eob_run - 1)
    return pos
