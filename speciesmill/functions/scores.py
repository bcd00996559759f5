"""Column expressions over arrays of per-class scores (probabilities or logits)."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 1e-7


def texts(values: Sequence[str]) -> Column:
    """Build an array literal with one string per class. Passing it as JSON takes one JVM call regardless of length."""
    return F.parse_json(F.lit(json.dumps(list(values)))).cast("array<string>")


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the first maximum score."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_k_classes(scores: Column, k: int) -> Column:
    """Return the indices of the top `k` scores, highest first. Ties are broken by the lower index."""
    sort_keys = F.transform(
        scores,
        lambda score, index: F.struct((-score).alias("cost"), index.alias("position")),
    )
    return F.slice(F.sort_array(sort_keys), 1, k)["position"]


def count_higher_scores(scores: Column, target_score: Column) -> Column:
    """Count the classes that score strictly higher than `target_score`. A count below k is a top-k hit."""
    return F.size(F.filter(scores, lambda score: score > target_score))


def cross_entropy(logits: Column, target_logit: Column, max_logit: Column) -> Column:
    """Compute the negative log-softmax of `target_logit`. Subtracting `max_logit` prevents overflow."""
    sum_exp = F.aggregate(
        logits,
        F.lit(0.0),
        lambda acc, logit: acc + F.exp(logit.cast("double") - max_logit),
    )
    return max_logit - target_logit + F.log(sum_exp)


def log_loss(probability: Column) -> Column:
    """Compute the negative log probability. `PROBABILITY_FLOOR` keeps the result finite and also replaces nulls."""
    return -F.log(F.greatest(probability, F.lit(PROBABILITY_FLOOR)))
