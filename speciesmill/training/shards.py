"""Training examples cached in shards on the executors, and aggregations over those shards.

A shard that is too large for one task is processed in sequential segments. Each task reads one segment, a range of
the epoch's shuffle order, and passes its state to the next. This bounds task input size for any shard or row count.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.arrow import (
    matrix_to_list_array,
    binary_array_to_images,
    struct_array_to_vectors,
)
from speciesmill.functions.draws import Augmentation
from speciesmill.functions.numbers import floor_div
from speciesmill.imaging.network import Network
from speciesmill.imaging.pixels import augment, get_image_batch_size
from speciesmill.operators.sampling import epoch_shuffle_key
from speciesmill.session import map_batches, get_scratch_dir
from speciesmill.sources import files
from speciesmill.training.examples import (
    PARTITION_BYTES,
    Examples,
    encode_labels,
    pixels_of,
    stored_features,
)

# Maximum number of shards whose vectors a single task, or the driver, sums at once.
FAN_IN = 32
# Spark's default size limit for an Arrow batch.
_BATCH_BYTES = 64 * 1024 * 1024

_PARTIAL_SUMS_SCHEMA = "place bigint, shard bigint, vector array<double>"
_FOLD_STATE_SCHEMA = "shard int, baton binary"

LabelledBatch = tuple[dict[str, np.ndarray], np.ndarray]
"""One batch of a shard: features keyed by backbone URI, and class indices."""


class Fold(NamedTuple):
    """A fold over a shard's batches. Its state is picklable so that another task can resume from it."""

    start: Callable[[int], Any]
    """Return the initial state for a shard index."""

    step: Callable[[Any, Any], Any]
    """Return the updated state after processing a batch."""

    vectors: Callable[[Any], Sequence[np.ndarray]]
    """Return the shard's output vectors from its final state."""


class Shards:
    """A sharded subset of the examples, with one partition per shard segment. Cached inside a `with` block."""

    def __init__(
        self,
        examples: Examples,
        subset: str,
        backbones: Sequence[Network],
        seed: int,
        augmentation: Augmentation | None = None,
        count: int | None = None,
    ):
        self.count = count or examples.partitions(subset)
        self.classes = examples.classes
        self.size = examples.sizes[subset]
        columns = dict.fromkeys(
            map(pixels_of if augmentation else examples.column_of, backbones)
        )
        self.row_bytes = sum(examples.column_bytes[column] for column in columns)
        self.legs = _count_segments(self.size * self.row_bytes / count) if count else 1
        self.rows = examples.sharded(subset, self.count * self.legs, *columns)
        self.backbones = {backbone.uri: backbone for backbone in backbones}
        self.seed, self.augmentation = seed, augmentation

    def __enter__(self) -> Shards:
        self.rows.persist()
        # Safe to broadcast: both were size-checked when loaded.
        self.shared = self.rows.sparkSession.sparkContext.broadcast(
            (self.classes, self.backbones)
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()
        self.shared.unpersist()

    def total(
        self, fold: Fold, backbone_uris: Sequence[str], epoch: int | None = None
    ) -> list[np.ndarray]:
        """Run `fold` on each shard and sum the output vectors by position.

        Each batch is passed as a `LabelledBatch` with features for `backbone_uris`. If `epoch` is given, rows are
        shuffled and augmented. Otherwise they are unordered and each partition is treated as a shard.
        """
        broadcast = self.shared

        def step(state: Any, batch: pa.RecordBatch) -> Any:
            classes, backbones = broadcast.value
            with np.errstate(all="ignore"):
                return fold.step(
                    state,
                    _to_labelled_batch(
                        batch, classes, {uri: backbones[uri] for uri in backbone_uris}
                    ),
                )

        arrow_fold = fold._replace(step=step)
        if epoch is not None and self.legs > 1:
            return self._relay(arrow_fold, epoch)
        df = self.rows if epoch is None else self._in_order(self.rows, epoch)
        partial_sums_df = map_batches(
            df.drop("object_key"), partial(_run_shard, arrow_fold), _PARTIAL_SUMS_SCHEMA
        )
        return _tree_sum(partial_sums_df, self.count * self.legs)

    def _in_order(self, df: DataFrame, epoch: int) -> DataFrame:
        """Sort each partition by the epoch's shuffle key and add augmentation parameters, if enabled.

        The fold state row has a null key, so it sorts first.
        """
        shuffle_key = F.when(
            F.col("object_key").isNotNull(), epoch_shuffle_key(F.lit(epoch), self.seed)
        )
        df = df.sortWithinPartitions(shuffle_key, "object_key")
        if self.augmentation:
            df = df.withColumn(
                "draws", self.augmentation.draws("object_key", F.lit(epoch), self.seed)
            )
        return df

    def _relay(self, fold: Fold, epoch: int) -> list[np.ndarray]:
        """Process all shards one segment at a time.

        Rows are first written partitioned by segment (`leg`), so each segment scans only its own rows.
        """
        spark = self.rows.sparkSession
        max_records = int(
            spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        )
        batch_rows = min(
            math.ceil(_BATCH_BYTES / self.row_bytes),
            max_records if max_records > 0 else math.inf,
        )
        # Shuffle keys are uniformly distributed, so equal-width ranges have similar row counts.
        high_bits = F.shiftright(epoch_shuffle_key(F.lit(epoch), self.seed), 32) + 2**31
        segmented_df = self.rows.withColumn(
            "leg", F.shiftright(high_bits * self.legs, 32)
        )
        with files.temporary_folder(spark, get_scratch_dir(spark), "legs") as temp_dir:
            segmented_df.write.option("parquet.enable.dictionary", False).partitionBy(
                "leg"
            ).parquet(f"{temp_dir}/rows")
            staged_df = spark.read.schema(segmented_df.schema).parquet(
                f"{temp_dir}/rows"
            )
            staged_df = staged_df.withColumn(
                "shard", F.pmod(F.hash("object_key"), F.lit(self.count))
            )

            def process_segment(
                segment: int, state_df: DataFrame, last: bool
            ) -> DataFrame:
                df = (
                    staged_df.filter(F.col("leg") == segment)
                    .drop("leg")
                    .unionByName(state_df, allowMissingColumns=True)
                )
                df = self._in_order(
                    df.repartitionById(self.count, "shard"), epoch
                ).drop("object_key")
                return map_batches(
                    df,
                    partial(_run_segment, fold, batch_rows, last),
                    _PARTIAL_SUMS_SCHEMA if last else _FOLD_STATE_SCHEMA,
                )

            state_df = spark.range(self.count).selectExpr(
                "int(id) as shard", "binary(null) as baton"
            )
            for segment in range(self.legs - 1):
                process_segment(segment, state_df, last=False).write.parquet(
                    f"{temp_dir}/batons-{segment}"
                )
                state_df = spark.read.schema(_FOLD_STATE_SCHEMA).parquet(
                    f"{temp_dir}/batons-{segment}"
                )
            return _tree_sum(
                process_segment(self.legs - 1, state_df, last=True), self.count
            )


def _count_segments(shard_bytes: float) -> int:
    """Return the number of segments per shard.

    Segmenting shuffles all rows again in every epoch, which is not worth the cost for only two segments.
    """
    num_segments = math.ceil(shard_bytes / PARTITION_BYTES)
    return num_segments if num_segments > 2 else 1


def _run_shard(
    fold: Fold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    yield from _emit_partial_sums(
        fold, shard, reduce(fold.step, batches, fold.start(shard))
    )


def _run_segment(
    fold: Fold, batch_rows: int, last: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resume the fold from the serialized state in the first row's `baton` column.

    Rows that do not fill a batch carry over with the state, so batch boundaries match those of an unsegmented shard.
    """
    first_batch = next(batches)
    shard = first_batch["shard"][0].as_py()
    serialized_state = first_batch["baton"][0].as_py()
    state, buffer = (
        pickle.loads(serialized_state)
        if serialized_state
        else (fold.start(shard), pa.table(first_batch[:0]))
    )
    for batch in chain([first_batch[1:]], batches):
        buffer = pa.concat_tables([buffer, pa.table(batch)])
        while len(buffer) >= batch_rows:
            state = fold.step(state, _combine_batches(buffer[:batch_rows]))
            buffer = buffer[batch_rows:]
    if last:
        yield from _emit_partial_sums(
            fold,
            shard,
            fold.step(state, _combine_batches(buffer)) if len(buffer) else state,
        )
    else:
        # Copy the remaining rows, since pickling a slice would serialize its entire parent table.
        serialized_state = pickle.dumps((state, buffer.take(np.arange(len(buffer)))))
        yield pa.record_batch(
            {"shard": first_batch["shard"][:1], "baton": [serialized_state]}
        )


def _combine_batches(table: pa.Table) -> pa.RecordBatch:
    [batch] = table.combine_chunks().to_batches()
    return batch


def _emit_partial_sums(fold: Fold, shard: int, state: Any) -> Iterator[pa.RecordBatch]:
    with np.errstate(all="ignore"):
        vectors = fold.vectors(state)
    for position, vector in enumerate(vectors):
        yield pa.record_batch(
            {
                "place": [position],
                "shard": [shard],
                "vector": matrix_to_list_array(vector.reshape(1, -1)),
            }
        )


def _tree_sum(partial_sums_df: DataFrame, shards: int) -> list[np.ndarray]:
    """Sum the vectors at each position with a fixed-order tree reduction, so results are bitwise reproducible."""
    while shards > FAN_IN:
        grouped = partial_sums_df.groupBy("place", floor_div(F.col("shard"), FAN_IN))
        partial_sums_df = grouped.applyInArrow(_sum_group, _PARTIAL_SUMS_SCHEMA)
        shards = math.ceil(shards / FAN_IN)
    collected_sums = partial_sums_df.toArrow()
    positions = sorted(collected_sums["place"].unique().to_pylist())
    return [
        _sum_in_order(collected_sums.filter(pc.field("place") == position))
        for position in positions
    ]


def _sum_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    position, shard = (part.as_py() for part in key)
    return pa.table(
        {
            "place": [position],
            "shard": [shard],
            "vector": matrix_to_list_array(_sum_in_order(group)[None]),
        }
    )


def _sum_in_order(group: pa.Table) -> np.ndarray:
    return sum(vector.values.to_numpy() for vector in group.sort_by("shard")["vector"])


def _to_labelled_batch(
    batch: pa.RecordBatch, classes: Sequence[str], backbones: dict[str, Network]
) -> LabelledBatch:
    get_features = (
        _extract_augmented_features
        if "draws" in batch.schema.names
        else stored_features
    )
    return {
        uri: get_features(batch, backbone) for uri, backbone in backbones.items()
    }, encode_labels(batch, classes)


def _extract_augmented_features(batch: pa.RecordBatch, backbone: Network) -> np.ndarray:
    features = np.empty((len(batch), backbone.width))
    image_size = backbone.image_size
    chunk_size = get_image_batch_size(image_size, image_size)
    for start in range(0, len(batch), chunk_size):
        chunk = batch.slice(start, chunk_size)
        images = augment(
            binary_array_to_images(chunk[pixels_of(backbone)], image_size),
            struct_array_to_vectors(chunk["draws"]),
        )
        features[start : start + chunk_size] = backbone.outputs_of_resized(images)
    return features
