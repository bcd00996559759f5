"""Conversions between Arrow columns and what the code inside a task works on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """A column with one list per row of the matrix."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(rows + 1) * width, pa.int32()), matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The inverse of `to_lists`, for a column without nulls."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def binary_array_to_images(pixels: pa.Array, size: int) -> np.ndarray:
    """A binary column of raw size x size RGB pictures as one (n, size, size, 3) array."""
    return np.frombuffer(b"".join(pixels.to_pylist()), np.uint8).reshape(
        len(pixels), size, size, 3
    )


def struct_array_to_vectors(structs: pa.StructArray) -> dict[str, np.ndarray]:
    """A struct column as one vector per member."""
    members = zip(structs.type, structs.flatten())
    return {
        field.name: values.to_numpy(zero_copy_only=False) for field, values in members
    }


def get_change_mask(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    return np.concatenate(
        [[True], pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)]
    )
