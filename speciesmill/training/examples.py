"""Labelled feature vectors, split into subsets, and a saved classifier's predictions on them."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.arrow import list_array_to_matrix, binary_array_to_images
from speciesmill.errors import EmptyDatasetError, JobError
from speciesmill.functions.scores import log_loss
from speciesmill.imaging.network import Network, forward
from speciesmill.operators.pictures import with_model_outputs
from speciesmill.operators.sampling import TEST, TRAINING, VALIDATION
from speciesmill.session import map_batches
from speciesmill.training.head import Score, evaluate_labels, compute_score

SUBSETS = (TRAINING, VALIDATION, TEST)

# The class list is stored in the model, so it must fit in memory wherever the model is loaded.
MAX_CLASSES = 100_000
PARTITION_BYTES = 256 * 1024 * 1024


def feature_column_name(backbone: Network) -> str:
    """Return the name of this backbone's feature column."""
    return "features_" + re.sub(r"\W", "_", backbone.uri)


def pixels_of(backbone: Network) -> str:
    """Return the name of the pixel column for this backbone's input size."""
    return f"pixels_{backbone.image_size}"


def extract_features(
    images_df: DataFrame, backbones: Sequence[Network], keep_pixels: bool = False
) -> DataFrame:
    """Decode each image once and run all backbones on it. Training with augmentation requires `keep_pixels`.

    When pixels are kept, scaling-only backbones get no feature column, as it would be eight times the pixels' size.
    """
    pixel_columns = (
        {pixels_of(backbone): backbone for backbone in backbones} if keep_pixels else {}
    )
    extractors = (
        backbone
        for backbone in backbones
        if not (keep_pixels and is_scaling_only(backbone))
    )
    return with_model_outputs(
        images_df,
        {feature_column_name(backbone): backbone for backbone in extractors},
        pixel_columns,
    )


def is_scaling_only(backbone: Network) -> bool:
    return not (backbone.layers or backbone.graph)


def stored_features(batch: pa.RecordBatch, backbone: Network) -> np.ndarray:
    """Return the backbone's feature matrix from the column given by `Examples.column_of`."""
    if feature_column_name(backbone) in batch.schema.names:
        return list_array_to_matrix(
            batch[feature_column_name(backbone)], backbone.width
        )
    return backbone.outputs_of_resized(
        binary_array_to_images(batch[pixels_of(backbone)], backbone.image_size)
    )


@dataclass(frozen=True)
class Examples:
    """Readable images from `extract_features`, each with its `class_name` and `subset`."""

    rows: DataFrame
    classes: tuple[str, ...]
    """The classes of the training subset, in order."""

    class_sizes: tuple[int, ...]
    sizes: dict[str, int]
    """The number of rows in each subset."""

    column_bytes: dict[str, int]
    """Bytes per row for each pixel or feature column."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        backbones: Sequence[Network],
        required_subsets: Sequence[str] = (TRAINING,),
        classes: Sequence[str] | None = None,
    ) -> Examples:
        """Count rows per class and subset, raising if a required subset is empty. `classes` overrides the class list."""
        subset_counts = (
            F.count_if(F.col("subset") == subset).alias(subset) for subset in SUBSETS
        )
        counts = (
            df.groupBy("class_name")
            .agg(*subset_counts)
            .orderBy("class_name")
            .limit(MAX_CLASSES + 1)
            .collect()
        )
        if len(counts) > MAX_CLASSES:
            raise JobError(f"The dataset has more than {MAX_CLASSES:,} classes.")
        sizes = {subset: sum(row[subset] for row in counts) for subset in SUBSETS}
        for subset in required_subsets:
            if not sizes[subset]:
                raise EmptyDatasetError(f"There is no readable image for {subset}.")
        train_counts = {
            row.class_name: row[TRAINING] for row in counts if row[TRAINING]
        }
        if classes is not None:
            train_counts = {name: train_counts.get(name, 0) for name in classes}
        pixel_bytes = {
            pixels_of(net): 3 * net.image_size**2
            for net in backbones
            if pixels_of(net) in df.columns
        }
        feature_bytes = {
            feature_column_name(net): 8 * net.width
            for net in backbones
            if feature_column_name(net) in df.columns
        }
        return cls(
            df,
            tuple(train_counts),
            tuple(train_counts.values()),
            sizes,
            pixel_bytes | feature_bytes,
        )

    def column_of(self, backbone: Network) -> str:
        """Return the name of this backbone's feature column, falling back to its pixel column."""
        return (
            feature_column_name(backbone)
            if feature_column_name(backbone) in self.rows.columns
            else pixels_of(backbone)
        )

    def partitions(self, subset: str) -> int:
        """Return a size-based partition count for a subset, for algorithms that do not depend on that count."""
        return max(
            4,
            math.ceil(
                self.sizes[subset] * sum(self.column_bytes.values()) / PARTITION_BYTES
            ),
        )

    def sharded(self, subset: str, num_partitions: int, *columns: str) -> DataFrame:
        """Return one subset, hash-partitioned by key so that every partition is a representative sample."""
        subset_df = self.rows.filter(F.col("subset") == subset).select(
            "object_key", "class_name", *dict.fromkeys(columns)
        )
        return subset_df.repartition(num_partitions, "object_key")

    def verdicts(self, backbone: Network, model: Network) -> DataFrame:
        """Return each row's key, split, class and subset, with the prediction of a model built on the backbone.

        The added columns are `predicted_class`, `confidence`, `own_probability` (the true class's probability) and
        `in_top_five` (whether the true class ranks in the top five). Classes unknown to the model have probability 0.
        """
        predictor = _make_head_predictor(backbone, model)
        classes = self.classes
        passthrough_columns = ["object_key", "split", "class_name", "subset"]

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probabilities = predictor(batch)
                label_probabilities, in_top_five = evaluate_labels(
                    probabilities, encode_labels(batch, classes)
                )
                predictions = {
                    "predicted_class": pa.array(classes).take(
                        probabilities.argmax(axis=1)
                    ),
                    "confidence": probabilities.max(axis=1),
                    "own_probability": label_probabilities,
                    "in_top_five": in_top_five,
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_columns} | predictions
                )

        schema = (
            "object_key string, split string, class_name string, subset string, "
            "predicted_class string, confidence double, own_probability double, in_top_five boolean"
        )
        return map_batches(
            self.rows.select(*passthrough_columns, self.column_of(backbone)),
            predict,
            schema,
        )

    def scores(
        self, models: Sequence[tuple[Network, Network]]
    ) -> list[dict[str, Score]]:
        """Score each (backbone, model) pair on every subset in a single pass over the data."""
        if not models:
            return []
        predictors = [_make_head_predictor(*pair) for pair in models]
        classes = self.classes

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = encode_labels(batch, classes)
                subset_masks = {
                    subset: np.asarray(pc.equal(batch["subset"], subset))
                    for subset in SUBSETS
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "model": index,
                            "subset": subset,
                            **compute_score(
                                probabilities[mask], labels[mask]
                            )._asdict(),
                        }
                        for index, probabilities in enumerate(
                            predictor(batch) for predictor in predictors
                        )
                        for subset, mask in subset_masks.items()
                    ]
                )

        input_df = self.rows.select(
            "class_name",
            "subset",
            *sorted({self.column_of(backbone) for backbone, _ in models}),
        )
        schema = ", ".join(
            [
                "model bigint",
                "subset string",
                *(f"{name} double" for name in Score._fields),
            ]
        )
        scores = [dict.fromkeys(SUBSETS, Score()) for _ in models]
        totals_df = (
            map_batches(input_df, score_batches, schema)
            .groupBy("model", "subset")
            .sum(*Score._fields)
        )
        for index, subset, *totals in totals_df.collect():
            scores[index][subset] = Score(*totals)
        return scores


def scores_by_subset(predictions_df: DataFrame) -> dict[str, Score]:
    """Aggregate the predictions from `Examples.verdicts` into a score per subset."""
    is_correct = F.col("predicted_class") == F.col("class_name")
    aggs = (
        F.count("*"),
        F.sum(log_loss(F.col("own_probability"))),
        F.count_if(is_correct),
        F.count_if("in_top_five"),
    )
    scores = {
        subset: Score(*sums)
        for subset, *sums in predictions_df.groupBy("subset").agg(*aggs).collect()
    }
    return dict.fromkeys(SUBSETS, Score()) | scores


def encode_labels(batch: pa.RecordBatch, classes: Sequence[str]) -> np.ndarray:
    """Return the index of each row's `class_name` in `classes`, or -1 if it is unknown."""
    return pc.index_in(batch["class_name"], pa.array(classes)).fill_null(-1).to_numpy()


def _make_head_predictor(
    backbone: Network, model: Network
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a function that predicts probabilities from a batch's stored features, without rerunning the backbone."""
    head_layers = model.layers[len(backbone.layers) :]
    if is_scaling_only(backbone):
        return lambda batch: forward(head_layers, stored_features(batch, backbone))
    # Capturing the backbone in the closure would serialise its weights with every task.
    column = feature_column_name(backbone)
    width = backbone.width
    return lambda batch: forward(
        head_layers, list_array_to_matrix(batch[column], width)
    )
