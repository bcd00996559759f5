"""Tests for locally consistent parsing and the fingerprints derived from it."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speciesmill.llm import parsing
from speciesmill.llm.fingerprints import (
    compute_fingerprints,
    fingerprint_similarity,
    extract_phrase_signatures,
    with_fingerprints,
)
from speciesmill.sources.catalog import create_small_df
from tests.helpers import index_by, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
)

TEXTS = st.lists(
    st.text("ab c", max_size=80).map(str.encode) | st.binary(max_size=40), max_size=8
)


@given(TEXTS)
def test_each_level_covers_full_text_and_last_level_has_one_phrase(texts):
    phrase_counts = {
        text_index: [len(text)] for text_index, text in enumerate(texts) if text
    }
    for level in parsing.parse(texts):
        text_indices = level.text_of_each(np.arange(len(level.names)))
        for text_index in level.texts:
            assert level.lengths[text_indices == text_index].sum() == len(
                texts[text_index]
            )
            phrase_counts[text_index].append((text_indices == text_index).sum())
    for sizes in phrase_counts.values():
        assert sizes[-1] == 1 and all(
            after <= max(1, before // 2) for before, after in zip(sizes, sizes[1:])
        )


@given(TEXTS)
def test_fingerprint_is_independent_of_other_texts_in_batch(texts):
    batch_fingerprints = compute_fingerprints(texts)
    assert batch_fingerprints == [compute_fingerprints([text])[0] for text in texts]
    assert len(set(batch_fingerprints)) == len(set(texts))


@pytest.mark.parametrize("seed", range(20))
def test_fingerprints_are_independent_of_window_size(monkeypatch, seed):
    rng = random.Random(seed)
    fragments = [
        "a",
        "ab",
        "a" * 900,
        "abc" * 400,
        *(random_prose(rng, 3) for _ in range(5)),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 40]))).encode()
        for _ in range(30)
    ]
    monkeypatch.setattr(parsing, "WINDOW", 10**9)
    expected = compute_fingerprints(texts)
    monkeypatch.setattr(parsing, "WINDOW", 150 + seed)
    assert compute_fingerprints(texts) == expected


def test_interior_phrases_are_independent_of_passage_offset(spark):
    rng = random.Random(5)
    passage = random_prose(rng, 120)
    offsets = [0, 1, 2, 7, 100, 1001]
    texts = [
        random_prose(rng, 40)[:offset] + passage + random_prose(rng, 3)
        for offset in offsets
    ]
    interior_phrases = [set() for _ in texts]
    for row in rows(
        extract_phrase_signatures(make_documents(spark, [*texts, None, ""]))
    ):
        start = row["start"] - offsets[row["doc_id"]]
        if (
            row["level"] <= 4
            and start >= 1200
            and start + row["length"] <= len(passage) - 1200
        ):
            interior_phrases[row["doc_id"]].add(
                (row["level"], start, row["length"], row["name"])
            )
    assert len(interior_phrases[0]) > 300 and all(
        phrases == interior_phrases[0] for phrases in interior_phrases
    )


def test_similarity_approximates_text_overlap(spark):
    rng = random.Random(6)
    first, second, third = (random_prose(rng, 2000) for _ in range(3))
    cases = {
        "equal": (first + second, first + second, 1.0, 0),
        "swapped": (first + second, second + first, 1.0, 0.05),
        "half": (first + second, first + third, 1 / 3, 0.15),
        "unrelated": (first, second, 0.0, 0.02),
        "both empty": (None, "", 1.0, 0),
        "one empty": ("", first, 0.0, 0),
        "short": ("a", "b", 0.0, 0),
    }
    records = [
        {"case": case, "one": left, "other": right}
        for case, (left, right, *_) in cases.items()
    ]
    fingerprints_df = with_fingerprints(
        create_small_df(spark, records, "case string, one string, other string"),
        {"a": "one", "b": "other"},
    )
    actual = index_by(
        "case",
        fingerprints_df.select(
            "case", fingerprint_similarity(F.col("a"), F.col("b")).alias("near")
        ),
    )
    for case, (*_, expected, tolerance) in cases.items():
        assert actual[case]["near"] == pytest.approx(expected, abs=tolerance), case


def test_handles_edge_case_rows(spark, like_a_cluster):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 8, [None, 1] * 44)
    )
    actual = rows(with_fingerprints(docs_df))
    assert len(actual) == 88 and list(actual[0]) == docs_df.columns
    assert all(
        [row["fingerprint"]] == compute_fingerprints([(row["text"] or "").encode()])
        for row in actual
    )
    assert compute_fingerprints([b""]) == [bytes(8)]
    assert rows(with_fingerprints(make_documents(spark, []))) == []
