"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from speciesmill.llm import vocabularies
from speciesmill.llm.bpe import BpeEncoder, decode_ids, encode_texts
from speciesmill.llm.perfect_hash import PerfectHash
from speciesmill.llm.pre_tokens import Splitter
from speciesmill.llm.queries import bpe_round_trip
from speciesmill.llm.vocabularies import SPLIT_PATTERN, WordCache, pack_ids, parse_ranks
from speciesmill.sources.catalog import create_small_df
from tests.helpers import index_by, read_input_rows, rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200), st.binary(min_size=7))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, unknown_key):
    values = {key: index for index, key in enumerate(keys)}
    table = PerfectHash(values)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert {key: table.get(key) for key in keys} == values and table.get(
        unknown_key
    ) is None


def test_exact_token_match_skips_merging_and_ties_merge_leftmost():
    encoder = BpeEncoder(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    assert encoder.encode("xyz") == pack_ids([257]) and encoder.merge(b"xyz") == list(
        b"xyz"
    )
    assert encoder.merge(b"aaaaa") == [256, 256, ord("a")]


def test_word_cache_evicts_when_full(monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 3)
    cache = WordCache(str.encode)
    assert cache.join("abcabdefa") == b"abcabdefa" and len(cache) <= 3


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, like_a_cluster, rank_file, byte_encoding
):
    rng = random.Random(7)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS[:-2]))
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(alphabet, k=200)) for _ in range(200)
    ]
    texts += [
        "".join(rng.choices("etaoin", k=30_000)),
        "".join(map(chr, range(0x3000))),
        " " * 3000,
    ]
    texts += ["a\u088f's \U00011de0's \U000323b0'll"]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts))
    )
    actual = rows(decode_ids(encode_texts(docs_df, rank_file), rank_file))
    assert len(actual) == len(texts)
    for row in actual:
        assert row["token_ids"] == pack_ids(
            byte_encoding.encode_ordinary(row["text"] or "")
        )
        assert row["decoded"] == (row["text"] or "").encode()


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(
    rank_file, byte_encoding
):
    splitter = Splitter(SPLIT_PATTERN)
    cache = WordCache(BpeEncoder(parse_ranks(rank_file)).encode)
    for block_start in [*range(0, 0xD800, 256), *range(0xE000, 0x40000, 256)]:
        # An apostrophe is grouped with a preceding symbol, but not with a letter or digit.
        text = "".join(
            f"{chr(code_point)}'s"
            for code_point in range(block_start, block_start + 256)
        )
        assert cache.join(splitter.split(text)) == pack_ids(
            byte_encoding.encode_ordinary(text)
        ), hex(block_start)


def test_invalid_token_ids_decode_to_null(spark, rank_file):
    cases = {
        None: b"",
        pack_ids([64]): b"a",
        pack_ids([64, 60_000]): None,
        pack_ids([2**32 - 1]): None,
        b"abc": None,
    }
    packed_df = create_small_df(
        spark, [{"token_ids": ids} for ids in cases], "token_ids binary"
    )
    assert {
        row["token_ids"]: row["decoded"]
        for row in rows(decode_ids(packed_df, rank_file))
    } == cases
    assert (
        rows(decode_ids(encode_texts(make_documents(spark, []), rank_file), rank_file))
        == []
    )


def test_sample_corpus_digests_match_reference(spark, tiny_tables, byte_encoding):
    def build_expected_row(doc):
        ids = np.array(byte_encoding.encode_ordinary(doc["text"]), "<u4")
        return [
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        ]

    actual = {
        doc_id: list(row.values())
        for doc_id, row in index_by(
            "doc_id", bpe_round_trip(spark, tiny_tables)
        ).items()
    }
    assert actual == {
        doc["doc_id"]: build_expected_row(doc)
        for doc in read_input_rows(tiny_tables, "documents")
    }
