"""Tests for the quality classifier's held-out accuracy and FTRL update rule."""

import random
import zlib

import numpy as np
import pytest

from speciesmill.llm.quality import (
    NgramHasher,
    FtrlOptimizer,
    train_quality_model,
    with_quality_score,
)
from speciesmill.llm.queries import quality_scores
from speciesmill.sources.catalog import create_small_df
from tests.helpers import index_by, read_input_rows, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
)


def make_quality_labels(spark, labels):
    return create_small_df(
        spark,
        [{"doc_id": i, "quality": label} for i, label in labels],
        "doc_id bigint, quality int",
    )


def make_mixed_quality_texts(count):
    """Generate clean prose for odd IDs and prose corrupted with pipe characters for even IDs."""
    rng = random.Random(4)
    return [
        random_prose(rng, 5).replace(" ", " " if doc_id % 2 else " | ")
        for doc_id in range(count)
    ]


def test_ftrl_updates_match_hand_computed_values():
    optimizer = FtrlOptimizer(rate=1.0, smoothing=0.5, l1=0.2, l2=0.0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.2]), label=1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert optimizer.weights(state) == pytest.approx([0.3, 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + np.exp(-0.3))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (np.hypot(0.5, gradient) - 0.5) * 0.3
    )


def test_features_capture_word_order_and_end_of_long_text():
    def get_feature_indices(text):
        return set(NgramHasher().of(text)[0])

    assert get_feature_indices(b"one two") != get_feature_indices(b"two one")
    assert get_feature_indices(
        b"some words " * 100_000 + b"last"
    ) > get_feature_indices(b"some words " * 100_000)


def test_held_out_accuracy_on_sample_corpus(spark, tables):
    scores = index_by("doc_id", quality_scores(spark, tables))
    assert set(scores) == {
        row["doc_id"] for row in read_input_rows(tables, "documents")
    }
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in read_input_rows(tables, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        is_correct = [
            scores[row["doc_id"]]["predicted"] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(spark):
    docs_df = make_documents(spark, make_mixed_quality_texts(80))
    labels = [(doc_id, doc_id % 2) for doc_id in range(70)]
    baseline_model = train_quality_model(
        docs_df, make_quality_labels(spark, labels), max_examples=50, epochs=2
    )
    dirty_labels_df = make_quality_labels(
        spark, [*labels, *labels[:9], (None, 1), (71, None), (72, 5), (999, 0)]
    )
    dirty_docs_df = with_conflicting_columns(docs_df.union(docs_df).repartition(5))
    model = train_quality_model(
        dirty_docs_df,
        with_conflicting_columns(dirty_labels_df),
        max_examples=50,
        epochs=2,
    )
    assert model.weights == pytest.approx(baseline_model.weights, abs=1e-9)
    assert (
        0 < np.count_nonzero(baseline_model.weights) < len(baseline_model.weights) / 10
    )

    texts = [*make_mixed_quality_texts(82)[80:], *EDGE_CASE_TEXTS]
    scored_rows = rows(
        with_quality_score(
            with_conflicting_columns(make_documents(spark, texts * 2, [None] * 26)),
            baseline_model,
        )
    )
    scores = {row["text"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == 26 and scores[texts[0]] < 0.3 < 0.7 < scores[texts[1]]
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(
        make_documents(spark, []), make_quality_labels(spark, []), epochs=1
    )
    assert model.score(b"anything") == 0.5
    assert rows(with_quality_score(make_documents(spark, []), model)) == []
