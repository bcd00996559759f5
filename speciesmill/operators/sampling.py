"""Deterministic sampling, splitting and shuffling of an image table keyed by `object_key`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.errors import JobError, require_positive
from speciesmill.functions.draws import SEED, Augmentation, shuffle_key
from speciesmill.functions.numbers import floor_div
from speciesmill.operators.joins import broadcast_if_small, skew_aware_join
from speciesmill.operators.ordered import (
    RangeSlices,
    top_n_per_group,
    row_position,
    with_running,
)
from speciesmill.session import checkpoint

TRAINING = "training"
VALIDATION = "validation"
TEST = "test"
HOLDOUT_FRACTION = 0.2
BATCH_SIZE = 32
EPOCHS = 10


def cap_per_class(images: DataFrame, limit: int) -> DataFrame:
    """Keep the first `limit` images of each class in key order, with a one-based `position`."""
    return top_n_per_group(images, ["class_name"], ["object_key"], limit, "position")


def stratified_split(
    images: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `class_size`, `val_size` and `subset`, assigning exactly `val_size` random images per class to validation.

    `val_size` is `class_size * share`, rounded and at least 1, but capped so that every class keeps a training image.
    """

    def validation_size(size: Column) -> Column:
        return F.least(
            F.greatest(F.round(size * _to_decimal(share)).cast("bigint"), F.lit(1)),
            size - 1,
        )

    flagged = _flag_first_n(
        images, ["class_name"], _split_sort_keys(seed), validation_size
    )
    return _with_subset(flagged, VALIDATION).withColumnsRenamed(
        {"_size": "class_size", "_quota": "val_size"}
    )


def random_split(
    images: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `subset`, randomly assigning exactly `share` of all images (rounded down) to an unstratified test set."""
    flagged = _flag_first_n(
        images, [], _split_sort_keys(seed), lambda size: _sample_size(size, share)
    )
    return _with_subset(flagged, TEST).drop("_size", "_quota")


def leading_split(images: DataFrame, share: float = HOLDOUT_FRACTION) -> DataFrame:
    """Add `subset`, assigning the first `share` of each class in key order (rounded down) to validation."""
    flagged = _flag_first_n(
        images,
        ["class_name"],
        [F.col("object_key")],
        lambda size: _sample_size(size, share),
    )
    return _with_subset(flagged, VALIDATION).drop("_size", "_quota")


def numbered_leading_split(
    images: DataFrame, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Split like `leading_split` and add a one-based `position` within each class. This variant shuffles full rows."""
    slices = RangeSlices.of(images, ["class_name"], ["object_key"])
    class_sizes = slices.rows.groupBy("class_name").agg(F.count("*").alias("_size"))
    ranked = skew_aware_join(
        slices.with_running(position=row_position()).rows,
        class_sizes,
        ["class_name"],
        "inner",
    )
    flagged = ranked.withColumn(
        "_chosen", F.col("position") <= _sample_size(F.col("_size"), share)
    )
    return _with_subset(flagged, VALIDATION).drop("_size")


def epoch_shuffle_key(epoch: Column, seed: int = SEED) -> Column:
    """Return the sort key that determines an epoch's shuffle order."""
    return shuffle_key(seed, "shuffle", "object_key", epoch.cast("string"))


def epoch_batches(
    images: DataFrame,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per image and `epoch`, with its zero-based `position` in shuffle order and its `batch_no`."""
    require_positive(batch_size=batch_size)
    epoch_images = _explode_epochs(images, epochs).withColumn(
        "_ticket", epoch_shuffle_key(F.col("epoch"), seed)
    )
    return (
        with_running(
            epoch_images, ["epoch"], ["_ticket", "object_key"], position=row_position()
        )
        .withColumn("position", F.col("position") - 1)
        .withColumn("batch_no", floor_div(F.col("position"), batch_size))
        .drop("_ticket")
    )


def augmentation_plan(
    images: DataFrame,
    augmentation: Augmentation,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Return the augmentation parameters that training samples for each `object_key` and `epoch`."""
    params = augmentation.draws("object_key", F.col("epoch"), seed)
    return (
        _explode_epochs(images, epochs)
        .withColumn("draws", params)
        .select("object_key", "epoch", "draws.*")
    )


def _explode_epochs(images: DataFrame, epochs: int) -> DataFrame:
    require_positive(epochs=epochs)
    return images.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )


def _to_decimal(share: float) -> Column:
    """Convert `share` to a decimal literal to avoid floating-point error: in doubles, 0.29 * 100 is 28.999..."""
    if not 0 <= share <= 1:
        raise JobError(f"A share must lie between 0 and 1, not {share}.")
    return F.lit(Decimal(str(share)))


def _sample_size(size: Column, share: float) -> Column:
    return F.floor(size * _to_decimal(share)).cast("bigint")


def _split_sort_keys(seed: int) -> list[Column]:
    return [shuffle_key(seed, "split", "object_key"), F.col("object_key")]


def _with_subset(flagged: DataFrame, holdout_label: str) -> DataFrame:
    return flagged.withColumn(
        "subset", F.when(F.col("_chosen"), holdout_label).otherwise(TRAINING)
    ).drop("_chosen")


def _flag_first_n(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    quota_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add each group's `_size` and `_quota`, and flag its first `_quota` rows as `_chosen`.

    Only the sort keys are ranked. One cutoff per group is joined back, so wide rows need not be shuffled.
    """
    sort_keys = {f"_order_{i}": column for i, column in enumerate(order_by)}
    slices = RangeSlices.of(
        df.withColumns(sort_keys).select(*group_by, *sort_keys),
        group_by,
        list(sort_keys),
    )
    ranked = slices.with_running(position=row_position()).rows
    sizes = (
        slices.rows.groupBy(*group_by)
        .agg(F.count("*").alias("_size"))
        .withColumn("_quota", quota_fn(F.col("_size")))
    )
    cutoff_key = F.when(F.col("_quota") > 0, F.struct(*sort_keys))
    cutoffs = (
        _join_group_stats(ranked, sizes, group_by)
        .filter(F.col("position") == F.greatest("_quota", F.lit(1)))
        .select(*group_by, "_size", "_quota", cutoff_key.alias("_cut_off"))
    )
    row_key = F.struct(*(column.alias(name) for name, column in sort_keys.items()))
    joined = _join_group_stats(
        df, broadcast_if_small(cutoffs) if group_by else checkpoint(cutoffs), group_by
    )
    return joined.withColumn("_chosen", row_key <= F.col("_cut_off")).drop("_cut_off")


def _join_group_stats(
    df: DataFrame, group_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    if group_by:
        return skew_aware_join(df, group_stats, group_by, "inner")
    return (
        df.withColumn("_facts", group_stats.select(F.struct("*")).scalar())
        .select("*", "_facts.*")
        .drop("_facts")
    )
