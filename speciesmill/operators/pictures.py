"""Operators that decode the `content` column and derive values from its pixels.

Each operator decodes an image once, in the task that read it, and drops the bytes there, so images are never shuffled.
Images are downsampled during decoding, so task memory is independent of image count and size.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speciesmill.arrow import matrix_to_list_array, struct_array_to_vectors
from speciesmill.errors import require_positive
from speciesmill.functions.draws import SEED, Augmentation
from speciesmill.imaging.codec import ImageSummary, decode_batch, decode_rgb
from speciesmill.imaging.network import Network
from speciesmill.imaging.picture import STRIP_PIXELS, UnreadableImageError
from speciesmill.imaging.pixels import augment, normalize_images, get_image_batch_size
from speciesmill.imaging.png import encode_png
from speciesmill.session import map_batches

# Maximum number of rows decoded per output batch.
DECODE_BATCH_SIZE = 480


class DecodedBatch(NamedTuple):
    """A batch of decoded images and their shared routing key, if any."""

    pictures: list[ImageSummary]
    route: Any = None

    def at_size(self, size: int) -> np.ndarray:
        return np.array(
            [image.resized[size] for image in self.pictures], np.uint8
        ).reshape(-1, size, size, 3)


ComputeFn = Callable[[DecodedBatch], Sequence[pa.Array]]


def map_images(
    df: DataFrame,
    compute_fn: ComputeFn,
    output_cols: Mapping[str, str],
    networks: Iterable[Network] = (),
    route_col: str | None = None,
    timed: bool = False,
) -> DataFrame:
    """Decode `content` and replace it with `problem` (null on success) and `output_cols` (name to DDL type).

    `compute_fn` maps images, resized for `networks`, to one Arrow array per output column; unreadable rows get nulls.
    Duplicates within a decode batch are computed once. Batches are split by `route_col`, which must not contain nulls.
    `timed` adds `work_ms`: the image's decode time plus its share of the time spent in `compute_fn`.
    """
    sizes = {network.image_size for network in networks}
    batch_size = min(
        [DECODE_BATCH_SIZE, *(get_image_batch_size(size, size) for size in sizes)]
    )
    added_ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {
            "problem": "string",
            **output_cols,
            "work_ms": "double",
        }.items()
    )
    schema = StructType(
        [
            *(field for field in df.schema if field.name != "content"),
            *StructType.fromDDL(added_ddl),
        ]
    )

    def decode_and_compute(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for route_key in (
                batch[route_col].unique().to_pylist() if route_col else [None]
            ):
                routed_batch = (
                    batch.filter(pc.equal(batch[route_col], route_key))
                    if route_col
                    else batch
                )
                for start in range(0, len(routed_batch), batch_size):
                    chunk = routed_batch.slice(start, batch_size)
                    computed = computed_columns(
                        chunk["content"], compute_fn, sizes, route_key
                    )
                    yield pa.record_batch(
                        [*chunk.drop_columns("content").columns, *computed],
                        names=schema.names,
                    )

    decoded_df = map_batches(df, decode_and_compute, schema)
    return decoded_df if timed else decoded_df.drop("work_ms")


def computed_columns(
    contents: pa.Array,
    compute_fn: ComputeFn,
    sizes: Iterable[int],
    route_key: Any = None,
) -> list[pa.Array]:
    """Process each distinct image once and return per-row decode errors, computed columns and elapsed milliseconds."""
    dict_array = contents.dictionary_encode(null_encoding="encode")
    results = list(
        decode_batch((content.as_py() for content in dict_array.dictionary), sizes)
    )
    images = [result for result, _ in results if isinstance(result, ImageSummary)]
    errors = [
        None if isinstance(result, ImageSummary) else result for result, _ in results
    ]
    decode_secs = np.array([seconds for _, seconds in results])
    start_time = time.perf_counter()
    is_valid = np.array([error is None for error in errors])
    output_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid).take(
        dict_array.indices
    )
    computed = [
        column.take(output_indices)
        for column in compute_fn(DecodedBatch(images, route_key))
    ]
    work_ms = pa.array(
        1000
        * (
            decode_secs
            + is_valid * (time.perf_counter() - start_time) / max(1, len(images))
        )
    )
    return [
        pa.array(errors, pa.string()).take(dict_array.indices),
        *computed,
        work_ms.take(dict_array.indices),
    ]


def filter_readable(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("problem").isNull()).drop("problem")


def get_decode_failures(
    decoded_df: DataFrame, key_col: str = "object_key"
) -> DataFrame:
    """Return the key and failure `reason` for each row that could not be decoded."""
    return decoded_df.filter(F.col("problem").isNotNull()).select(
        key_col, F.col("problem").alias("reason")
    )


def with_decode_error(df: DataFrame) -> DataFrame:
    return map_images(df, lambda batch: [], {})


def _run_inference(network: Network, batch: DecodedBatch) -> pa.Array:
    return matrix_to_list_array(
        network.outputs_of_resized(batch.at_size(network.image_size))
    )


def with_image_stats(df: DataFrame, **networks: Network) -> DataFrame:
    """Decode images and add their pixel dimensions, per-channel means (0 to 255) and each network's output."""
    broadcast_networks = df.sparkSession.sparkContext.broadcast(list(networks.values()))

    def compute_stats(batch: DecodedBatch) -> list[pa.Array]:
        sizes = np.array(
            [(image.width, image.height) for image in batch.pictures], np.int32
        ).reshape(-1, 2)
        channel_sums = np.array(
            [image.channel_sums for image in batch.pictures], np.float64
        ).reshape(-1, 3)
        stats = [
            pa.array(column)
            for column in (*sizes.T, *(channel_sums.T / sizes.prod(axis=1)))
        ]
        return stats + [
            _run_inference(network, batch) for network in broadcast_networks.value
        ]

    channel_cols = dict.fromkeys(("mean_red", "mean_green", "mean_blue"), "double")
    output_cols = {
        "width": "int",
        "height": "int",
        **channel_cols,
        **dict.fromkeys(networks, "array<double>"),
    }
    return map_images(df, compute_stats, output_cols, networks.values())


def with_model_inputs(df: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Decode images and add one column per network with its resized, normalized input."""
    input_specs = [
        (network.image_size, network.scaling) for network in networks.values()
    ]

    def preprocess(batch: DecodedBatch) -> list[pa.Array]:
        return [
            matrix_to_list_array(normalize_images(batch.at_size(size), scaling))
            for size, scaling in input_specs
        ]

    return map_images(
        df, preprocess, dict.fromkeys(networks, "array<double>"), networks.values()
    )


def with_model_outputs(
    df: DataFrame,
    networks: Mapping[str, Network],
    resize_for: Mapping[str, Network] | None = None,
    timed: bool = False,
) -> DataFrame:
    """Decode images and add one column per network with its output: features or class probabilities.

    Each entry in `resize_for` adds a column of raw RGB bytes at that network's input size, for later augmentation.
    """
    resize_for = resize_for or {}
    # Safe to broadcast: the loader has already validated the networks' size.
    broadcast_networks = [
        df.sparkSession.sparkContext.broadcast(network) for network in networks.values()
    ]
    sizes = [network.image_size for network in resize_for.values()]

    def predict(batch: DecodedBatch) -> list[pa.Array]:
        resized = (
            pa.array([image.tobytes() for image in batch.at_size(size)], pa.binary())
            for size in sizes
        )
        return [
            *(_run_inference(network.value, batch) for network in broadcast_networks),
            *resized,
        ]

    output_cols = dict.fromkeys(networks, "array<double>") | dict.fromkeys(
        resize_for, "binary"
    )
    return map_images(
        df,
        predict,
        output_cols,
        [*networks.values(), *resize_for.values()],
        timed=timed,
    )


def with_routed_output(
    df: DataFrame, route_col: str, networks: Mapping[Any, Network], output_col: str
) -> DataFrame:
    """Decode images and add `output_col`, running only the network selected by each row's `route_col`."""
    broadcast_networks = {
        key: df.sparkSession.sparkContext.broadcast(network)
        for key, network in networks.items()
    }

    def predict(batch: DecodedBatch) -> list[pa.Array]:
        return [_run_inference(broadcast_networks[batch.route].value, batch)]

    return map_images(
        df, predict, {output_col: "array<double>"}, networks.values(), route_col
    )


def networks_by_column(networks: Sequence[Network]) -> dict[str, Network]:
    """Assign each network a unique column name."""
    return {f"network_{index}": network for index, network in enumerate(networks)}


def unpivot_network_outputs(
    decoded_df: DataFrame, networks: Mapping[str, Network], value_col: str
) -> DataFrame:
    """Unpivot network columns into rows of `model_uri` and `value_col`. An unreadable image gets one row of nulls."""
    pairs = F.array(
        *(
            F.struct(F.lit(network.uri), F.col(name).alias(value_col))
            for name, network in networks.items()
        )
    )
    typed_pairs = pairs.cast(
        f"array<struct<model_uri: string, {value_col}: array<double>>>"
    )
    outputs = F.when(F.col("problem").isNull(), typed_pairs).otherwise(
        F.array(F.lit(None))
    )
    return decoded_df.select("*", F.inline(outputs)).drop(*networks)


def size_stats(images_df: DataFrame) -> DataFrame:
    """Summarize dimensions and file sizes of readable images, per class and overall (null class)."""
    stats_df = filter_readable(
        with_image_stats(
            images_df.select(
                "class_name", F.length("content").alias("bytes"), "content"
            )
        )
    )
    agg_fns = {"min": F.min, "max": F.max, "avg": F.avg}
    return stats_df.rollup("class_name").agg(
        F.count("*").alias("images"),
        *(
            agg_fn(dim).alias(f"{name}_{dim}")
            for dim in ("width", "height")
            for name, agg_fn in agg_fns.items()
        ),
        F.avg("bytes").alias("avg_bytes"),
    )


def augmented_variants(
    images_df: DataFrame,
    augmentation: Augmentation,
    num_variants: int,
    seed: int = SEED,
) -> DataFrame:
    """Return `num_variants` rows per readable image, with the sampled parameters and augmented PNG `content`.

    Variants keep the original dimensions. Variant N uses the parameters sampled for epoch N.
    """
    require_positive(variants=num_variants)
    params = F.array(
        *(
            augmentation.draws("object_key", F.lit(variant), seed)
            for variant in range(num_variants)
        )
    )
    with_params_df = images_df.withColumn("draws", params)
    schema = StructType(
        [
            *with_params_df.drop("content").schema,
            *StructType.fromDDL("content array<binary>"),
        ]
    )

    def render_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for valid_batch, images in iter_full_size_images(batches):
            repeated = [image for image in images for _ in range(num_variants)]
            pngs = pa.array(
                _augment_and_encode(
                    repeated, struct_array_to_vectors(valid_batch["draws"].flatten())
                ),
                pa.binary(),
            )
            offsets = pa.array(np.arange(len(images) + 1) * num_variants, pa.int32())
            yield valid_batch.append_column(
                "content", pa.ListArray.from_arrays(offsets, pngs)
            )

    passthrough_cols = images_df.drop("content").columns
    return (
        map_batches(with_params_df, render_variants, schema)
        .select(
            *passthrough_cols,
            F.posexplode(F.arrays_zip("draws", "content")).alias("variant", "rendered"),
        )
        .select(*passthrough_cols, "variant", "rendered.draws.*", "rendered.content")
    )


def _augment_and_encode(
    images: list[np.ndarray], params: Mapping[str, np.ndarray]
) -> list[bytes]:
    """Augment images and encode them as PNG, batching small images of the same shape."""
    indices_by_shape = defaultdict(list)
    for index, image in enumerate(images):
        indices_by_shape[image.shape].append(index)
    pngs = {}
    for (height, width, _), indices in indices_by_shape.items():
        batch_size = get_image_batch_size(height, width)
        for start in range(0, len(indices), batch_size):
            batch_indices = indices[start : start + batch_size]
            batch_params = {
                name: values[batch_indices] for name, values in params.items()
            }
            pngs.update(
                zip(
                    batch_indices,
                    map(
                        encode_png,
                        augment(
                            np.stack([images[i] for i in batch_indices]), batch_params
                        ),
                    ),
                )
            )
    return [pngs[index] for index in range(len(images))]


def iter_full_size_images(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield chunks of readable rows, without `content`, along with their full-size decoded images.

    A chunk is flushed once it reaches `STRIP_PIXELS` pixels or the input batch ends.
    """
    for batch in batches:
        images_by_row, pixel_count = {}, 0
        for row_index, content in enumerate(batch["content"]):
            with suppress(UnreadableImageError):
                images_by_row[row_index] = decode_rgb(content.as_py())
                pixel_count += images_by_row[row_index].size // 3
            if images_by_row and (
                pixel_count >= STRIP_PIXELS or row_index == len(batch) - 1
            ):
                yield batch.drop_columns("content").take(list(images_by_row)), list(
                    images_by_row.values()
                )
                images_by_row, pixel_count = {}, 0
