"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `rand()`, they are unaffected by row order, partitioning and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def shuffle_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a bigint hash to use as a random sort key. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(row_hash: Column, salt: str, midpoint: float, half_width: float) -> Column:
    """Sample uniformly within `half_width` of `midpoint`. The same hash gives an independent sample for each salt."""
    unit_sample = F.shiftrightunsigned(F.xxhash64(row_hash, F.lit(salt)), 11) / float(
        2**53
    )
    return midpoint + (2 * unit_sample - 1) * half_width


@dataclass(frozen=True)
class Augmentation:
    """Symmetric augmentation ranges for training images. Shifts are fractions of the image width and height."""

    rotation_degrees: float = 0.0
    shift: float = 0.0
    shear: float = 0.0
    zoom: float = 0.0
    jitter: float = 0.0

    def draws(self, key: Column | str, epoch: Column, seed: int = SEED) -> Column:
        """Sample a struct of augmentation parameters for one image and epoch. The flip probability is 0.5."""
        row_hash = shuffle_key(seed, "augment", key, epoch.cast("string"))
        ranges = {
            "rotation_degrees": (0.0, self.rotation_degrees),
            "shift_x": (0.0, self.shift),
            "shift_y": (0.0, self.shift),
            "shear": (0.0, self.shear),
            "zoom": (1.0, self.zoom),
            "brightness": (1.0, self.jitter),
            "contrast": (1.0, self.jitter),
        }
        samples = [
            uniform(row_hash, name, *param_range).alias(name)
            for name, param_range in ranges.items()
        ]
        return F.struct(
            *samples, (uniform(row_hash, "flip", 0.0, 1.0) >= 0).alias("flip")
        )


# Presets for the staged model, the checkpointed model and stored variants, respectively.
GEOMETRIC_AUGMENTATION = Augmentation(
    rotation_degrees=20, shift=0.2, shear=0.2, zoom=0.2
)
ROTATION_COLOUR_AUGMENTATION = Augmentation(rotation_degrees=15, jitter=0.2)
GEOMETRIC_COLOUR_AUGMENTATION = Augmentation(
    rotation_degrees=20, shift=0.2, shear=0.2, zoom=0.2, jitter=0.2
)
