"""Result and error types shared by all image decoders."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

STRIP_PIXELS = 1 << 20


class UnreadableImageError(ValueError):
    """Raised when content cannot be decoded as a complete image. The message is a short reason code."""


class LazyImage(NamedTuple):
    """A lazily decoded image. Corrupt data may raise an error while reading any strip."""

    width: int
    height: int
    strips: Iterator[np.ndarray]
    """(rows, width, 3) uint8 arrays in top-to-bottom order, each up to roughly STRIP_PIXELS pixels."""
