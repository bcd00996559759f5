"""Human-readable labels for metrics and class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum confidence, as an integer percentage, for the high and medium bands.
HIGH_PERCENT, MEDIUM_PERCENT = 80, 60

# (exclusive lower bound on validation accuracy, quality tier, recommendation), best tier first.
QUALITY_TIERS = (
    (0.85, "excellent", "deploy"),
    (0.75, "good", "stage"),
    (0.65, "acceptable", "retrain"),
    (float("-inf"), "poor", "improve"),
)

OVERFIT_GAP = 0.1
PREVIEW_LENGTH = 20


def confidence_band(confidence: Column) -> Column:
    """Bucket a confidence into 'high', 'medium' or 'low' by its percentage, rounded half up."""
    percent = 100 * confidence
    meets_high, meets_medium = (
        percent >= threshold - 0.5 for threshold in (HIGH_PERCENT, MEDIUM_PERCENT)
    )
    return F.when(meets_high, "high").when(meets_medium, "medium").otherwise("low")


def quality_tier(accuracy: Column) -> Column:
    return F.coalesce(
        *(F.when(accuracy > threshold, tier) for threshold, tier, _ in QUALITY_TIERS),
        F.lit("unknown"),
    )


def recommendation(accuracy: Column) -> Column:
    return F.coalesce(
        *(
            F.when(accuracy > threshold, action)
            for threshold, _, action in QUALITY_TIERS
        ),
        F.lit("check"),
    )


def is_overfit(val_accuracy: Column, test_accuracy: Column) -> Column:
    """Return whether the absolute accuracy difference exceeds `OVERFIT_GAP`, or null if either input is null."""
    return F.abs(val_accuracy - test_accuracy) > OVERFIT_GAP


def truncate_preview(text: Column) -> Column:
    truncated = F.concat(text.substr(1, PREVIEW_LENGTH), F.lit("..."))
    return F.when(F.length(text) > PREVIEW_LENGTH, truncated).otherwise(text)


def to_display_name(class_name: Column) -> Column:
    """Convert a class folder name to a display name, e.g. silver_bream becomes Silver Bream."""
    words = F.split(class_name, "[_ ]")
    capitalised = F.transform(
        words,
        lambda w: F.concat(F.upper(w.substr(1, 1)), F.lower(F.substr(w, F.lit(2)))),
    )
    return F.array_join(capitalised, " ")


def to_folder_name(display_name: Column) -> Column:
    """Invert `to_display_name`, e.g. Silver Bream becomes silver_bream."""
    return F.translate(F.lower(display_name), " ", "_")
