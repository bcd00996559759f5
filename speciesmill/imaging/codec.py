"""Decode image bytes to RGB. The decoder is selected by format, never by file name or size.

PNG and JPEG require only NumPy. If installed on the executors, Pillow decodes JPEG much faster and adds other formats.
"""

from __future__ import annotations

import io
import time
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from speciesmill.imaging import jpeg, png
from speciesmill.imaging.picture import LazyImage, UnreadableImageError
from speciesmill.imaging.pixels import centres

try:
    from PIL import Image
except ImportError:
    Image = None

# Files opened as a batch use about 30 times their size in memory, and each may have its own Huffman tables.
MAX_BATCH_BYTES = 4 * 1024 * 1024
MAX_BATCH_FILES = 480


class ImageSummary(NamedTuple):
    """Dimensions, per-channel sums and resized copies of a decoded image."""

    width: int
    height: int
    channel_sums: np.ndarray
    resized: dict[int, np.ndarray]


def open_image(content: bytes | None) -> LazyImage:
    """Open an image as RGB, expanding greyscale and palette colours and dropping alpha."""
    if not content:
        raise UnreadableImageError("empty")
    if content.startswith(png.SIGNATURE):
        return png.open_png(content)
    if Image is not None:
        return _open_with_pillow(content)
    if content.startswith(jpeg.SIGNATURE):
        return jpeg.open_jpeg(content)
    raise UnreadableImageError("unknown_format")


def decode_rgb(content: bytes | None) -> np.ndarray:
    """Decode the full image to a (height, width, 3) uint8 array."""
    return np.ascontiguousarray(np.concatenate(list(open_image(content).strips)))


def decode_summary(content: bytes | None, sizes: Iterable[int] = ()) -> ImageSummary:
    """Decode every strip, retaining only the channel sums and the pixels needed to resize to each size."""
    return _summarize_image(open_image(content), sizes)


def decode_batch(
    contents: Iterable[bytes | None], sizes: Iterable[int] = ()
) -> Iterator[tuple[ImageSummary | str, float]]:
    """Yield each file's `decode_summary` result or failure reason, along with its decode time in seconds.

    Without Pillow, this is several times faster than decoding JPEG files individually.
    """
    for batch in _iter_batches(contents):
        start_time = time.perf_counter()
        jpeg_images = jpeg.open_jpeg_batch(batch) if Image is None else {}
        amortized_seconds = dict.fromkeys(
            jpeg_images, (time.perf_counter() - start_time) / max(1, len(jpeg_images))
        )
        for index, content in enumerate(batch):
            start_time = time.perf_counter()
            try:
                result = _summarize_image(
                    jpeg_images.pop(index, None) or open_image(content), sizes
                )
            except UnreadableImageError as error:
                result = str(error)
            yield result, time.perf_counter() - start_time + amortized_seconds.get(
                index, 0.0
            )


def _iter_batches(contents: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for content in contents:
        if batch and (
            batch_bytes + len(content or b"") > MAX_BATCH_BYTES
            or len(batch) == MAX_BATCH_FILES
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(content)
        batch_bytes += len(content or b"")
    yield batch


def _summarize_image(image: LazyImage, sizes: Iterable[int]) -> ImageSummary:
    width, height, strips = image
    channel_sums = np.zeros(3, np.int64)
    resized_strips = {size: [] for size in sizes}
    row_offset = 0
    for strip in strips:
        channel_sums += strip.sum(
            axis=0, dtype=np.min_scalar_type(255 * len(strip))
        ).sum(axis=0, dtype=np.int64)
        for size, parts in resized_strips.items():
            rows = centres(height, size) - row_offset
            parts.append(
                strip[
                    rows[(rows >= 0) & (rows < len(strip))][:, None],
                    centres(width, size),
                ]
            )
        row_offset += len(strip)
    return ImageSummary(
        width,
        height,
        channel_sums,
        {size: np.concatenate(parts) for size, parts in resized_strips.items()},
    )


def _open_with_pillow(content: bytes) -> LazyImage:
    Image.MAX_IMAGE_PIXELS = None
    try:
        with Image.open(io.BytesIO(content)) as image:
            rgb = np.asarray(image.convert("RGB"))
    except (OSError, SyntaxError, ValueError) as error:
        raise UnreadableImageError(
            "corrupt" if content.startswith(jpeg.SIGNATURE) else "unknown_format"
        ) from error
    return LazyImage(rgb.shape[1], len(rgb), iter([rgb]))
