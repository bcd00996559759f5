"""Unit tests for the NumPy imaging helpers. These do not need Spark."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speciesmill.imaging.codec import decode_summary, decode_rgb
from speciesmill.imaging.network import Layer, forward
from speciesmill.imaging.picture import UnreadableImageError
from speciesmill.imaging.pixels import augment, normalize_images
from speciesmill.imaging.png import encode_png
from tests import brute_force
from tests.brute_force import PNG_SIGNATURE, encode_png_chunk, random_picture

IDENTITY_AUGMENTATION = dict(
    rotation_degrees=0,
    shift_x=0,
    shift_y=0,
    shear=0,
    zoom=1,
    flip=False,
    brightness=1,
    contrast=1,
)
SQUARE = np.random.default_rng(0).integers(0, 200, (5, 5, 3), np.uint8)

deterministic_settings = settings(database=None, derandomize=True, deadline=None)


def augment_picture(image, **overrides):
    return augment(
        image[None],
        {
            name: np.array([value])
            for name, value in (IDENTITY_AUGMENTATION | overrides).items()
        },
    )[0]


def make_raw_png(width, height, colour_type, scanlines, *extra_chunks):
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    )
    return (
        PNG_SIGNATURE
        + header
        + b"".join(extra_chunks)
        + encode_png_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_png_chunk(b"IEND")
    )


@deterministic_settings
@given(st.integers(0, 10**6))
def test_all_colour_types_and_filters_decode_and_round_trip(seed):
    content, pixels = random_picture(seed, largest=40)
    assert np.array_equal(decode_rgb(content), pixels)
    assert np.array_equal(decode_rgb(encode_png(pixels)), pixels)


@pytest.mark.parametrize("seed", range(10))
def test_decodes_large_images(seed):
    content, pixels = random_picture(seed, largest=300)
    assert np.array_equal(decode_rgb(content), pixels)


def test_rejects_truncated_and_corrupt_files():
    # Inject synthetic truncation and corruption at every byte offset.
    content, _ = random_picture(5, largest=4)
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 16]) + content[offset + 1 :],
        ):
            with pytest.raises(UnreadableImageError):
                decode_rgb(corrupted)


# Synthetic files. The PNGs have valid checksums but invalid contents.
@pytest.mark.parametrize(
    ("reason", "content"),
    [
        ("empty", None),
        ("unknown_format", b"plain text"),
        ("truncated", make_raw_png(2, 2, 0, b"\0ab")),
        ("corrupt", make_raw_png(2, 1, 0, b"\5ab")),
        ("corrupt", make_raw_png(0, 1, 0, b"\0")),
        ("corrupt", make_raw_png(1, 1, 5, b"\0a")),
        ("corrupt", make_raw_png(1, 1, 3, b"\0\1", encode_png_chunk(b"PLTE", b"rgb"))),
        ("corrupt", PNG_SIGNATURE + encode_png_chunk(b"IEND")),
        ("truncated", make_raw_png(60_000, 60_000, 2, b"\0")),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_content_raises_with_reason(reason, content):
    with pytest.raises(UnreadableImageError, match=reason):
        decode_rgb(content)


@deterministic_settings
@given(
    st.integers(0, 10**6),
    st.integers(1, 13),
    st.sampled_from(["unit", "signed", "standard"]),
)
def test_resizing_and_scaling(seed, size, scaling):
    content, pixels = random_picture(seed)
    expected = brute_force.network_input(
        pixels, {"image_size": size, "scaling": scaling}
    )
    assert (
        normalize_images(decode_summary(content, [size]).resized[size][None], scaling)[
            0
        ].tolist()
        == expected
    )


def test_rejects_unknown_scaling():
    with pytest.raises(ValueError, match="sepia"):
        normalize_images(SQUARE[None], "sepia")


def test_forward_pass_is_independent_of_batch_size():
    rng = np.random.default_rng(1)
    layers = [Layer(rng.normal(size=(41, 433)), rng.normal(size=41), "relu")]
    layers.append(Layer(rng.normal(size=(17, 41)) / 50, rng.normal(size=17), "softmax"))
    inputs = rng.normal(size=(201, 433))
    assert np.array_equal(
        forward(layers, inputs),
        np.concatenate([forward(layers, row[None].copy()) for row in inputs]),
    )


def test_individual_geometric_transforms():
    assert np.array_equal(augment_picture(SQUARE), SQUARE)
    assert np.array_equal(augment_picture(SQUARE, flip=True), SQUARE[:, ::-1])
    assert np.array_equal(
        augment_picture(SQUARE, rotation_degrees=90), np.rot90(SQUARE)
    )
    assert np.array_equal(
        augment_picture(SQUARE, shift_x=0.2), SQUARE[:, [0, 0, 1, 2, 3]]
    )
    assert np.array_equal(
        augment_picture(SQUARE, shift_y=-0.4), SQUARE[[2, 3, 4, 4, 4]]
    )
    assert np.array_equal(
        augment_picture(SQUARE, zoom=0.5), SQUARE[[0, 0, 2, 4, 4]][:, [0, 0, 2, 4, 4]]
    )
    assert np.array_equal(
        augment_picture(SQUARE, shear=1)[1:3], [SQUARE[1, [1, 2, 3, 4, 4]], SQUARE[2]]
    )


def test_colour_jitter():
    assert np.array_equal(
        augment_picture(SQUARE, brightness=2), np.minimum(2 * SQUARE.astype(int), 255)
    )
    assert np.ptp(augment_picture(SQUARE, contrast=0)) == 0
