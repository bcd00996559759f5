"""Test real-world photo formats and sizes, using Java ImageIO as the reference encoder and decoder."""

import struct
import time
import tracemalloc
import zlib
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from speciesmill.imaging import codec, jpeg, png
from speciesmill.imaging.codec import decode_summary, decode_rgb
from speciesmill.imaging.picture import UnreadableImageError
from speciesmill.operators.pictures import computed_columns, iter_full_size_images
from speciesmill.plans import scoring
from tests import brute_force
from tests.brute_force import PNG_SIGNATURE, encode_png_chunk, predict_species
from tests.helpers import index_by, read_output_rows
from tests.scenes import Scenario

# java.awt.image.BufferedImage type constants.
COLOUR, GREY, DEEP_GREY, ONE_BIT = 5, 10, 11, 12


def make_photo(width, height):
    """Generate an RGB image of smooth colour gradients with luminance noise."""
    y, x = np.mgrid[:height, :width]
    waves = np.stack([np.sin(x / 40), np.cos(y / 50), np.sin((x + y) / 70)], axis=2)
    return (
        128 + 90 * waves + np.random.default_rng(0).uniform(-25, 25, (height, width, 1))
    ).astype(np.uint8)


def decode_with_imageio(spark, content):
    return spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(content)
    )


def encode_with_imageio(spark, image, image_format, progressive=False):
    imageio = spark._jvm.javax.imageio
    sink = spark._jvm.java.io.ByteArrayOutputStream()
    writers = spark._jvm.org.apache.commons.collections4.IteratorUtils.toList(
        imageio.ImageIO.getImageWritersByFormatName(image_format)
    )
    writer = writers.get(0)
    stream = imageio.stream.MemoryCacheImageOutputStream(sink)

    def invoke_method(target, class_name, method_name, *args):
        """Invoke a method by reflection on its public class, since the JDK's implementation classes are inaccessible."""
        methods = spark._jvm.java.lang.Class.forName(
            f"javax.imageio.{class_name}"
        ).getMethods()
        [method] = [
            m
            for m in methods
            if m.getName() == method_name and m.getParameterCount() == len(args)
        ]
        java_args = spark.sparkContext._gateway.new_array(
            spark._jvm.java.lang.Object, len(args)
        )
        for i, arg in enumerate(args):
            java_args[i] = arg
        return method.invoke(target, java_args)

    write_param = invoke_method(writer, "ImageWriter", "getDefaultWriteParam")
    invoke_method(
        write_param, "ImageWriteParam", "setProgressiveMode", int(progressive)
    )
    invoke_method(writer, "ImageWriter", "setOutput", stream)
    invoke_method(
        writer,
        "ImageWriter",
        "write",
        None,
        imageio.IIOImage(image, None, None),
        write_param,
    )
    stream.close()
    return bytes(sink.toByteArray())


def encode_rgb(spark, rgb, image_format, image_type=COLOUR, progressive=False):
    image = spark._jvm.java.awt.image.BufferedImage(rgb.shape[1], len(rgb), image_type)
    image.setRGB(
        0,
        0,
        rgb.shape[1],
        len(rgb),
        get_packed_pixels(decode_with_imageio(spark, png.encode_png(rgb))),
        0,
        rgb.shape[1],
    )
    return encode_with_imageio(spark, image, image_format, progressive)


def get_packed_pixels(image):
    return image.getRGB(
        0, 0, image.getWidth(), image.getHeight(), None, 0, image.getWidth()
    )


@pytest.mark.parametrize("size", [(1, 1), (37, 21), (700, 530)])
@pytest.mark.parametrize("kind", [COLOUR, GREY])
def test_decodes_baseline_and_progressive_jpeg(spark, size, kind):
    baseline, progressive = (
        encode_rgb(spark, make_photo(*size), "jpeg", kind, mode)
        for mode in (False, True)
    )
    expected = decode_rgb(
        encode_with_imageio(spark, decode_with_imageio(spark, baseline), "png")
    ).astype(int)
    assert b"\xff\xc2" in progressive and np.array_equal(
        decode_rgb(progressive), decode_rgb(baseline)
    )
    assert (
        np.abs(decode_rgb(baseline) - expected).max() <= 6
        and np.abs(decode_rgb(baseline) - expected).mean() < 1
    )


def make_flat_jpeg(width, channels, extra_segment, scan_data):
    """Build a synthetic JPEG with one row of blocks. The bits 011110 encode a flat block with a DC difference of +15."""
    component_ids = range(1, channels + 1)
    segments = [
        (0xDB, bytes([0, *[8] * 64])),
        (
            0xC0,
            bytes(
                [
                    8,
                    0,
                    8,
                    0,
                    width,
                    channels,
                    *(
                        value
                        for component_id in component_ids
                        for value in (component_id, 0x11, 0)
                    ),
                ]
            ),
        ),
        (0xC4, bytes([0x00, 1, *[0] * 15, 4, 0x10, 1, *[0] * 15, 0])),
        extra_segment,
        (
            0xDA,
            bytes(
                [
                    channels,
                    *(
                        value
                        for component_id in component_ids
                        for value in (component_id, 0)
                    ),
                    0,
                    63,
                    0,
                ]
            ),
        ),
    ]
    header = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body
        for marker, body in segments
    )
    return b"\xff\xd8" + header + scan_data + b"\xff\xd9"


def test_decodes_jpeg_with_restart_markers():
    content = make_flat_jpeg(16, 1, (0xDD, bytes([0, 1])), b"\x7b\xff\xd0\x7b")
    assert np.array_equal(decode_rgb(content), np.full((8, 16, 3), 143))


@pytest.mark.parametrize("transform, colour", [(0, [80, 80, 80]), (2, [51, 72, 48])])
def test_decodes_cmyk_and_ycck_jpeg(transform, colour):
    content = make_flat_jpeg(
        8, 4, (0xEE, b"Adobe" + bytes([0, 100, 0, 0, 0, 0, transform])), b"\x79\xe7\x9e"
    )
    assert np.array_equal(decode_rgb(content), np.full((8, 8, 3), colour))


@pytest.mark.parametrize("progressive", [False, True])
def test_truncated_or_corrupt_jpeg_raises_only_unreadable_image_error(
    spark, progressive
):
    # Inject synthetic truncation and corruption. Truncated files must fail, but corrupted ones may still decode.
    content = encode_rgb(spark, make_photo(20, 17), "jpeg", progressive=progressive)
    for offset in range(len(content)):
        with pytest.raises(UnreadableImageError):
            decode_rgb(content[:offset])
        for byte in (0, 0x41, 0xFF):
            try:
                decode_summary(
                    content[:offset] + bytes([byte]) + content[offset + 1 :], [3]
                )
            except UnreadableImageError:
                continue
    with pytest.raises(UnreadableImageError):
        decode_rgb(content[:-12] + content[-2:])


def plainly(outcome):
    """Convert an image summary to a comparable tuple. Failure reasons are returned unchanged."""
    if isinstance(outcome, str):
        return outcome
    return (
        outcome.width,
        outcome.height,
        outcome.channel_sums.tolist(),
        outcome.resized[16].tobytes(),
    )


def decoded_alone(content):
    try:
        return plainly(decode_summary(content, [16]))
    except UnreadableImageError as error:
        return str(error)


def test_jpeg_batch_avoids_per_file_decoding(spark, monkeypatch):
    monkeypatch.setattr(codec, "Image", None)
    files = [
        encode_rgb(spark, make_photo(*size), "jpeg", image_type)
        for size in ((1, 1), (90, 61))
        for image_type in (COLOUR, GREY)
    ]
    contents = [content + bytes(padding) for content in files for padding in range(20)]
    expected = list(map(decoded_alone, contents))
    actual = []
    monkeypatch.setattr(
        jpeg, "_read_blocks", lambda *args: pytest.fail("A file was read by itself.")
    )
    computed_columns(
        pa.array(contents), lambda decoded: actual.extend(decoded.pictures) or [], [16]
    )
    assert list(map(plainly, actual)) == expected


def test_batch_decoding_matches_per_file_decoding(spark):
    valid_jpeg = encode_rgb(spark, make_photo(20, 17), "jpeg")
    contents = [
        None,
        b"",
        valid_jpeg,
        png.encode_png(make_photo(5, 4)),
        encode_rgb(spark, make_photo(20, 17), "jpeg", progressive=True),
    ]
    contents += [
        make_flat_jpeg(16, 1, (0xDD, bytes([0, 1])), scan_data)
        for scan_data in (b"\x7b\xff\xd0\x7b", b"\x79\xef")
    ]
    # Inject synthetic corruption and truncation at every byte offset.
    for offset in range(len(valid_jpeg)):
        contents += [
            valid_jpeg[:offset] + bytes([byte]) + valid_jpeg[offset + 1 :]
            for byte in (0, 0x41, 0xFF)
        ]
        contents.append(valid_jpeg[:offset] + valid_jpeg[-2:])
    assert [
        plainly(outcome) for outcome, _ in codec.decode_batch(contents, [16])
    ] == list(map(decoded_alone, contents))


@pytest.mark.parametrize("kind", [COLOUR, GREY, DEEP_GREY, ONE_BIT])
@pytest.mark.parametrize("interlaced", [False, True])
def test_decodes_png_bit_depths_with_and_without_interlacing(spark, kind, interlaced):
    for size in ((1, 1), (3, 2), (29, 19)):
        rgb = (
            make_photo(*size)
            if kind == COLOUR
            else (make_photo(*size)[:, :, :1].repeat(3, axis=2) % 2 * 255)
        )
        assert np.array_equal(
            decode_rgb(encode_rgb(spark, rgb, "png", kind, interlaced)), rgb
        )


def test_png_filters_apply_across_strip_boundaries(monkeypatch):
    monkeypatch.setattr(png, "STRIP_PIXELS", 90)
    for content, pixels in (
        brute_force.random_picture(seed, largest=40) for seed in range(20)
    ):
        assert np.array_equal(decode_rgb(content), pixels)


def test_large_filtered_png_decodes_faster_than_per_byte_loop():
    pixels = make_photo(1024, 768)
    content = brute_force.png(pixels, [4] * 768)
    start_time = time.thread_time()
    decoded = decode_rgb(content)
    decode_seconds = time.thread_time() - start_time
    start_time = time.thread_time()
    [abs(value - 1) & 255 for value in pixels.ravel().tolist()]
    assert (
        np.array_equal(decoded, pixels)
        and decode_seconds < time.thread_time() - start_time
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_decodes_100_megapixel_image_in_bounded_memory():
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 10001, 10000, 8, 0, 0, 0, 0)
    )
    content = (
        PNG_SIGNATURE
        + header
        + encode_png_chunk(b"IDAT", zlib.compress((b"\0" + b"\7" * 10001) * 10000, 1))
        + encode_png_chunk(b"IEND")
    )
    summary, peak_bytes = measure_peak_memory(lambda: decode_summary(content, [4]))
    assert (
        list(summary.channel_sums) == [7 * 10001 * 10000] * 3
        and (summary.resized[4] == 7).all()
        and peak_bytes < 20e6
    )


def test_task_limits_full_size_images_in_memory():
    contents = pa.array(
        [
            png.encode_png(np.full((768, 1024, 3), shade, np.uint8))
            for shade in range(40)
        ]
    )
    (errors, _), peak_bytes = measure_peak_memory(
        lambda: computed_columns(contents, lambda decoded: [], [8])
    )
    assert errors.null_count == 40 and peak_bytes < 15e6
    assert [
        len(images)
        for _, images in iter_full_size_images([pa.record_batch({"content": contents})])
    ] == [2] * 20


def test_pillow_is_used_for_jpeg_of_any_size_but_not_png(monkeypatch):
    """Pillow is stubbed to decode every file as a single white pixel."""
    stub_image = SimpleNamespace(convert=lambda mode: np.full((1, 1, 3), 255, np.uint8))
    monkeypatch.setattr(
        codec, "Image", SimpleNamespace(open=lambda stream: nullcontext(stub_image))
    )
    assert decode_rgb(jpeg.SIGNATURE).tolist() == [[[255, 255, 255]]]
    assert np.array_equal(
        decode_rgb(png.encode_png(make_photo(300, 200))), make_photo(300, 200)
    )


def test_scores_photo_folder(spark, awkward_tables, tmp_path, output):
    valid_files = {
        "a/1.jpg": encode_rgb(spark, make_photo(320, 200), "jpeg"),
        "_b/.2.txt": png.encode_png(make_photo(9, 7)),
    }
    # Synthetic unreadable files.
    invalid_files = {
        "a/cut.jpg": valid_files["a/1.jpg"][:900],
        "empty.jpg": b"",
        "junk.jpg": jpeg.SIGNATURE + b"\xe0" + bytes(40),
    }
    for name, content in (valid_files | invalid_files).items():
        (tmp_path / "photos" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "photos" / name).write_bytes(content)
    rows_by_path = index_by(
        "relative_path",
        scoring.score_photo_folder(
            spark, awkward_tables, output, folder=str(tmp_path / "photos")
        ),
    )
    for name in invalid_files:
        assert list(rows_by_path.pop(name).values()) == [name, False, *[None] * 8]
    for name, rgb in (
        (name, decode_rgb(content)) for name, content in valid_files.items()
    ):
        _, species, confidence = predict_species(
            rgb, Scenario(awkward_tables).served
        ).values()
        expected = [
            name,
            True,
            rgb.shape[1],
            len(rgb),
            *rgb.mean(axis=(0, 1)),
            2,
            species,
            confidence,
        ]
        assert list(rows_by_path.pop(name).values()) == pytest.approx(expected)
    assert not rows_by_path and {
        row["relative_path"]
        for row in read_output_rows(spark, output, "unreadable_files")
    } == set(invalid_files)
