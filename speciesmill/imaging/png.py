"""PNG decoder for all colour types, bit depths and interlace methods, and a plain RGB encoder."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np

from speciesmill.imaging.picture import STRIP_PIXELS, LazyImage, UnreadableImageError

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel and allowed bit depths of the colour types: grey, RGB, palette, grey with alpha, RGB with alpha.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_BIT_DEPTHS_BY_COLOUR_TYPE = {
    0: (1, 2, 4, 8, 16),
    2: (8, 16),
    3: (1, 2, 4, 8),
    4: (8, 16),
    6: (8, 16),
}
_RGB, _PALETTE = 2, 3
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
# (first row, first column, row step, column step) for each of the seven Adam7 interlace passes.
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_MAX_DEFLATE_RATIO = 1032
_STRIP_ROWS = 1024


def open_png(content: bytes) -> LazyImage:
    reader = _PngReader(content)
    strips = (
        reader.interlaced_strips()
        if reader.interlaced
        else reader.strips(reader.width, reader.height)
    )
    return LazyImage(reader.width, reader.height, strips)


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode a (height, width, 3) uint8 array as a PNG file."""
    height, width, _ = rgb.shape
    scanlines = np.full((height, 1 + 3 * width), _NONE, np.uint8)
    scanlines[:, 1:] = rgb.reshape(height, -1)
    header = struct.pack(">IIBBBBB", width, height, 8, _RGB, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND")
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return SIGNATURE + b"".join(framed)


class _PngReader:
    def __init__(self, content: bytes):
        chunks = _read_chunks(content)
        if len(header := chunks.get(b"IHDR", b"")) != 13:
            raise UnreadableImageError("corrupt")
        self.width, self.height, self.depth, self.colour, *methods, self.interlaced = (
            struct.unpack(">IIBBBBB", header)
        )
        num_pixels = self.width * self.height
        if (
            not num_pixels
            or self.depth not in _BIT_DEPTHS_BY_COLOUR_TYPE.get(self.colour, ())
            or any(methods)
            or self.interlaced > 1
        ):
            raise UnreadableImageError("corrupt")
        self.pixel_bits = self.depth * _CHANNELS_BY_COLOUR_TYPE[self.colour]
        self.palette = chunks.get(b"PLTE", b"")
        self.compressed = chunks.get(b"IDAT", b"")
        self.inflater = zlib.decompressobj()
        if num_pixels * self.pixel_bits > 8 * _MAX_DEFLATE_RATIO * len(self.compressed):
            raise UnreadableImageError("truncated")

    def strips(self, width: int, height: int) -> Iterator[np.ndarray]:
        prev_row = np.zeros((width * self.pixel_bits + 7) // 8, np.uint8)
        step = min(max(1, STRIP_PIXELS // width), _STRIP_ROWS)
        for top in range(0, height, step):
            scanlines = self._inflate(
                min(step, height - top) * (1 + len(prev_row))
            ).reshape(-1, 1 + len(prev_row))
            rows = _unfilter_scanlines(
                scanlines, prev_row, max(1, self.pixel_bits // 8)
            )
            prev_row = rows[-1]
            yield self._as_rgb(rows, width)

    def interlaced_strips(self) -> Iterator[np.ndarray]:
        """Buffer the whole image and yield it as one strip, since no row is complete until the final passes."""
        image = np.empty((self.height, self.width, 3), np.uint8)
        for top, left, row_step, column_step in _ADAM7_PASSES:
            unfilled = image[top::row_step, left::column_step]
            for strip in (
                self.strips(unfilled.shape[1], len(unfilled)) if unfilled.size else ()
            ):
                unfilled[: len(strip)] = strip
                unfilled = unfilled[len(strip) :]
        yield image

    def _inflate(self, count: int) -> np.ndarray:
        try:
            raw = self.inflater.decompress(self.compressed, count)
        except zlib.error as error:
            raise UnreadableImageError("corrupt") from error
        if len(raw) < count:
            raise UnreadableImageError("truncated")
        self.compressed = self.inflater.unconsumed_tail
        return np.frombuffer(raw, np.uint8)

    def _as_rgb(self, rows: np.ndarray, width: int) -> np.ndarray:
        if self.depth == 16:
            rows = rows[:, ::2]
        elif self.depth < 8:
            shifts = np.arange(8 - self.depth, -1, -self.depth).astype(np.uint8)
            max_value = 2**self.depth - 1
            rows = (rows[:, :, None] >> shifts & max_value).reshape(len(rows), -1)[
                :, :width
            ]
            rows = rows if self.colour == _PALETTE else rows * (255 // max_value)
        if self.colour == _PALETTE:
            if len(self.palette) % 3 or int(rows.max()) >= len(self.palette) // 3:
                raise UnreadableImageError("corrupt")
            return (
                np.frombuffer(self.palette, np.uint8).reshape(-1, 3).take(rows, axis=0)
            )
        pixels = rows.reshape(len(rows), width, -1)
        return (
            pixels[:, :, :3]
            if pixels.shape[2] >= 3
            else pixels[:, :, :1].repeat(3, axis=2)
        )


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Read chunks up to IEND, verify their CRCs and return the concatenated payloads by chunk type."""
    payloads: dict[bytes, list[bytes]] = {}
    start = len(SIGNATURE)
    while b"IEND" not in payloads:
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        if end + 4 > len(content):
            raise UnreadableImageError("truncated")
        chunk = content[start + 4 : end]
        if zlib.crc32(chunk) != int.from_bytes(content[end : end + 4], "big"):
            raise UnreadableImageError("corrupt")
        payloads.setdefault(chunk[:4], []).append(chunk[4:])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in payloads.items()}


def _unfilter_scanlines(
    scanlines: np.ndarray, prev_row: np.ndarray, bytes_per_pixel: int
) -> np.ndarray:
    filter_types = scanlines[:, 0].tolist()
    rows = scanlines[:, 1:].copy()
    if max(filter_types) > _PAETH:
        raise UnreadableImageError("corrupt")
    if max(filter_types) >= _AVERAGE:
        return _unfilter_by_diagonals(
            scanlines[:, 0], rows.reshape(len(rows), -1, bytes_per_pixel), prev_row
        )
    for filter_type, row in zip(filter_types, rows):
        if filter_type == _SUB:
            pixels = row.reshape(-1, bytes_per_pixel)
            np.add.accumulate(pixels, dtype=np.uint8, out=pixels)
        elif filter_type == _UP:
            row += prev_row
        prev_row = row
    return rows


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a flat lookup table of predictions by (filter type, left, up), with values relative to the upper left."""
    left, up = np.meshgrid(*[np.arange(-255, 257, dtype=np.int16)] * 2, indexing="ij")
    dist_left = np.abs(up)
    dist_up = np.abs(left)
    dist_corner = np.abs(left + up)
    paeth = np.where(
        (dist_left <= dist_up) & (dist_left <= dist_corner),
        left,
        np.where(dist_up <= dist_corner, up, 0),
    )
    return np.stack([left, left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()


def _unfilter_by_diagonals(
    filter_types: np.ndarray, pixels: np.ndarray, prev_row: np.ndarray
) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, since a pixel depends only on its left, upper and upper-left neighbours."""
    height, width, depth = pixels.shape
    unfiltered = filter_types == _NONE
    pixels[unfiltered, 1:] -= pixels[unfiltered, :-1]
    # `padded` is the strip plus the previous row and a zero column, as a view of an array with one diagonal per row.
    diagonals = np.zeros((height + width + 1, (height + 1) * depth), np.uint8)
    stride = diagonals.strides[0]
    padded = np.ndarray(
        (height + 1, width + 1, depth),
        np.uint8,
        diagonals,
        strides=(stride + depth, stride, 1),
    )
    padded[0, 1:], padded[1:, 1:] = prev_row.reshape(width, depth), pixels

    predictor_table = _build_predictor_table()
    table_dim = np.intp(512)
    base_offsets = (
        (filter_types.astype(np.intp) * table_dim + 255) * table_dim + 255
    ).repeat(depth)
    for index, (prev2, prev, current) in enumerate(
        zip(diagonals, diagonals[1:], diagonals[2:])
    ):
        upper = slice(max(0, index - width + 1) * depth, min(index + 1, height) * depth)
        target = slice(upper.start + depth, upper.stop + depth)
        upper_left = prev2[upper]
        table_indices = (
            base_offsets[upper]
            + prev[target] * table_dim
            + prev[upper]
            - upper_left * (table_dim + 1)
        )
        current[target] += upper_left + predictor_table.take(table_indices)
    return padded[1:, 1:].reshape(height, width * depth)
