"""Resizing, normalization and augmentation for batches of equally sized RGB images."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np

# Per-channel RGB mean and standard deviation used by "standard" scaling.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# RGB luma coefficients (ITU-R BT.601).
_LUMA_WEIGHTS = (0.299, 0.587, 0.114)


@lru_cache(maxsize=1024)
def centres(length: int, size: int) -> np.ndarray:
    """Return the source index at each output pixel's centre for a nearest-neighbour resize from `length` to `size`."""
    return (2 * np.arange(size) + 1) * length // (2 * size)


def apply_in_padded_blocks(
    func: Callable[[np.ndarray], np.ndarray], rows: np.ndarray, size: int
) -> np.ndarray:
    """Apply `func` to blocks of exactly `size` rows, zero-padding the last block.

    Rounding in matrix multiplication depends on the shape, and identical images must produce identical outputs.
    """
    padded = np.zeros(
        (max(1, math.ceil(len(rows) / size)) * size, *rows.shape[1:]), rows.dtype
    )
    padded[: len(rows)] = rows
    return np.concatenate(
        [func(block) for block in np.split(padded, len(padded) // size)]
    )[: len(rows)]


def normalize_images(images: np.ndarray, scaling: str) -> np.ndarray:
    """Normalize (n, height, width, 3) uint8 images and flatten them to n rows of network input in HWC order."""
    if scaling == "unit":
        normalized = images / 255.0
    elif scaling == "signed":
        normalized = images / 127.5 - 1.0
    elif scaling == "standard":
        normalized = (images / 255.0 - CHANNEL_MEANS) / CHANNEL_STDS
    else:
        raise ValueError(
            f"Unknown scaling {scaling!r}; expected 'unit', 'signed' or 'standard'."
        )
    count, height, width, channels = images.shape
    return normalized.reshape(count, height * width * channels)


def get_image_batch_size(height: int, width: int) -> int:
    """Return the number of images per batch, targeting about a million pixels to bound memory use."""
    return max(1, 1_000_000 // (height * width))


def augment(images: np.ndarray, sampled_params: Mapping[str, np.ndarray]) -> np.ndarray:
    """Apply per-image affine transforms, then brightness and contrast jitter, to an (n, height, width, 3) batch."""
    params = {
        name: np.asarray(values, np.float64)[:, None, None]
        for name, values in sampled_params.items()
    }
    count, height, width, _ = images.shape
    step = get_image_batch_size(count, width) if count else height
    strips = [
        _warp(images, np.arange(height)[top : top + step], params)
        for top in range(0, height, step)
    ]
    return np.concatenate(
        _apply_colour_jitter(strips, params["brightness"], params["contrast"]), axis=1
    )


def _warp(
    images: np.ndarray, output_rows: np.ndarray, params: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Compute the given output rows by inverse affine mapping, clamping out-of-bounds coordinates to the edge."""
    count, height, width, _ = images.shape
    centre_y = (height - 1) / 2
    centre_x = (width - 1) / 2
    y = (output_rows[:, None] - centre_y - params["shift_y"] * height) / params["zoom"]
    x = (np.arange(width)[None, :] - centre_x - params["shift_x"] * width) / params[
        "zoom"
    ]
    angle = np.radians(params["rotation_degrees"])
    x, y = x * np.cos(angle) - y * np.sin(angle), x * np.sin(angle) + y * np.cos(angle)
    x = (x - params["shear"] * y) * (1 - 2 * params["flip"])
    rows = np.rint(y + centre_y).clip(0, height - 1).astype(np.intp)
    columns = np.rint(x + centre_x).clip(0, width - 1).astype(np.intp)
    return images.reshape(-1, 3).take(
        (np.arange(count)[:, None, None] * height + rows) * width + columns, axis=0
    )


def _apply_colour_jitter(
    strips: list[np.ndarray], brightness: np.ndarray, contrast: np.ndarray
) -> list[np.ndarray]:
    if (brightness == 1).all() and (contrast == 1).all():
        return strips

    def adjust_brightness(strip: np.ndarray) -> np.ndarray:
        return (strip * brightness[..., None]).clip(0, 255)

    pixels = sum(s.shape[1] * s.shape[2] for s in strips)
    mean = (
        sum((adjust_brightness(s) @ _LUMA_WEIGHTS).sum(axis=(1, 2)) for s in strips)
        / pixels
    )[:, None, None, None]
    return [
        np.rint(mean + (adjust_brightness(s) - mean) * contrast[..., None])
        .clip(0, 255)
        .astype(np.uint8)
        for s in strips
    ]
