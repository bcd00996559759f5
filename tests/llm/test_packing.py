"""Tests for order-preserving sequence packing against the reference tokenizer and a quadratic split-point search."""

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from speciesmill.llm.packing import PackingConfig, choose_split_points, pack_in_order
from speciesmill.llm.queries import WORD_TOKENIZER, packed_pieces
from speciesmill.llm.vocabularies import pack_ids, read_vocabulary
from speciesmill.llm.word_tokens import SENTENCE_END_FLAG, SentenceTokenizer
from tests.helpers import read_input_rows, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
)


def validate_and_order_pieces(pieces, max_length):
    """Return pieces in training order, asserting that each sequence is contiguous and within `max_length`."""
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    for _, sequence_pieces in groupby(
        sorted_pieces, lambda piece: piece["sequence_id"]
    ):
        offsets, lengths = zip(
            *((piece["offset"], piece["length"]) for piece in sequence_pieces)
        )
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert 0 < min(lengths) <= sum(lengths) <= max_length
    return sorted_pieces


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 15])),
        min_size=1,
        max_size=40,
    )
)
def test_split_points_minimize_total_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(cost for _, cost in steps)]
    min_costs = [0]
    for pos, penalty in zip(positions[1:], penalties[1:]):
        min_costs.append(
            penalty
            + min(
                cost + 10 - (pos - prev)
                for cost, prev in zip(min_costs, positions)
                if pos - prev <= 10
            )
        )
    splits = choose_split_points(positions, penalties, 10)
    assert (
        splits[0] == 0
        and splits[-1] == positions[-1]
        and all(0 < end - start <= 10 for start, end in pairwise(splits))
    )
    assert (
        sum(
            10 - (end - start) + penalties[positions.index(end)]
            for start, end in pairwise(splits)
        )
        == min_costs[-1]
    )


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_on_full_text(name, by_word):
    vocabulary = read_vocabulary(name)
    rng = random.Random(9)
    tokenizer = SentenceTokenizer(vocabulary)
    reference = Tokenizer.from_buffer(vocabulary)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS[:-2])),
        *map(chr, range(0x20, 0x530)),
        *[" ", ". ", "'s", ","] * 99,
    ]
    assert tokenizer.by_word == by_word
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=300)) for _ in range(300)),
    ]:
        assert (
            list(tokenizer.encode(text.encode()) % SENTENCE_END_FLAG)
            == reference.encode(text, add_special_tokens=False).ids
        )
    is_sentence_end = (
        tokenizer.encode(b'Pi is 3.14 or so. "Really?" Yes') >= SENTENCE_END_FLAG
    )
    assert is_sentence_end.sum() == 2 and not is_sentence_end[-1]


def test_preserves_order_and_tokens_of_edge_case_rows_regardless_of_partitioning(
    spark, like_a_cluster, tokenizer_file
):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randint(1, 30)) for _ in range(60)),
        "Twice.",
        "Twice.",
    ]
    doc_ids = [*(1000**power for power in range(6)), *range(-len(texts) + 8, 0), 5, 5]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, "No id."], [*doc_ids, None])
    )
    pieces, repartitioned_pieces = (
        validate_and_order_pieces(
            rows(
                pack_in_order(df, tokenizer_file, 2, PackingConfig(200), run_bytes=9000)
            ),
            200,
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        pieces == repartitioned_pieces
        and len({piece["sequence_id"] >> 32 for piece in pieces}) > 3
    )
    pieces_with_id = [piece for piece in pieces if piece["doc_id"] is not None]
    sorted_texts = [text or "" for _, text in sorted(zip(doc_ids, texts))]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in sorted_texts
    ]
    assert b"".join(piece["token_ids"] for piece in pieces_with_id) == b"".join(
        map(pack_ids, expected)
    )
    assert [
        piece["doc_tokens"] for piece in pieces_with_id if piece["start"] == 0
    ] == list(map(len, expected))
    assert len(pieces) == len(pieces_with_id) + 1


def test_sample_corpus_splits_at_sentence_boundaries_with_little_padding(
    spark, tables, tokenizer_file
):
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    docs = read_input_rows(tables, "documents")
    tokens_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in docs
    }
    pieces = validate_and_order_pieces(rows(packed_pieces(spark, tables)), 4096)
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    is_sentence_end = []
    for piece in pieces:
        token_ids = tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert (piece["start"], piece["ids_crc32"]) == (
            packed_counts[piece["doc_id"]],
            zlib.crc32(pack_ids(token_ids)),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        if packed_counts[piece["doc_id"]] < piece["doc_tokens"]:
            is_sentence_end.append(
                tokenizer.id_to_token(token_ids[-1]).endswith(
                    (".</w>", "!</w>", "?</w>")
                )
            )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.98 * 4096 * len(
        {piece["sequence_id"] for piece in pieces}
    )
    assert np.mean(is_sentence_end) > 0.9


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert rows(pack_in_order(make_documents(spark, []), tokenizer_file, 2)) == []
