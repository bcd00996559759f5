"""Tests for best-fit packing against a linear search, and round-trip tests for token shards."""

import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from speciesmill.errors import JobError
from speciesmill.llm.best_fit import best_fit_decreasing
from speciesmill.llm.queries import token_shards
from speciesmill.llm.token_shards import SequenceLayout, Shard, write_token_shards
from speciesmill.llm.vocabularies import pack_ids
from tests.helpers import read_input_rows, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_conflicting_columns,
)

LAYOUT = SequenceLayout(length=61, end_id=50256, pad_id=50300)


def read_and_validate_segments(folder, index, layout):
    """Return a Counter of the (doc_id, start, token_ids) segments in the shards.

    Validates each shard's three files against each other and the index.
    """
    segments = Counter()
    for row in index:
        shard, offsets = Shard.load(folder, row["shard"]), row["cu_seqlens"]
        token_ids, row_start = (
            shard.input_ids[row["row"]].tolist(),
            row["row"] * layout.length,
        )
        padded_offsets = sorted({*offsets, layout.length})
        assert [
            offset - row_start
            for offset in shard.cu_seqlens
            if 0 <= offset - row_start <= layout.length
        ] == padded_offsets
        assert list(shard.position_ids(row["row"])) == [
            pos for start, end in pairwise(padded_offsets) for pos in range(end - start)
        ]
        assert token_ids[row["n_tokens"] :] == [layout.pad_id] * (
            layout.length - offsets[-1]
        )
        assert row["ids_crc32"] == zlib.crc32(pack_ids(token_ids[: offsets[-1]]))
        segments.update(
            zip(
                row["doc_ids"],
                row["starts"],
                (tuple(token_ids[start:end]) for start, end in pairwise(offsets)),
            )
        )
    return segments


def expected_segments(ids_and_texts, encoding, layout):
    tokenized_docs = [
        (doc_id, [*encoding.encode_ordinary(text or ""), layout.end_id])
        for doc_id, text in ids_and_texts
    ]
    length = layout.length
    return Counter(
        (doc_id, start, tuple(ids[start : start + length]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), length)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_segment_tree_packing_matches_linear_search(case):
    capacity, sizes = case
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=capacity,
        )
        if remaining != capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(
        capacity - sum(sizes[item] for item in items) for items in bins
    ) == sorted(remaining_capacities)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


def test_edge_cases_round_trip_regardless_of_partitioning(
    spark, tmp_path, rank_file, byte_encoding
):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randint(1, 9)) for _ in range(40)),
        " a" * 60,
        *["One hot row."] * 400,
    ]
    doc_ids = [None, *range(len(texts) - 401), *[7] * 400]
    docs_df = with_conflicting_columns(make_documents(spark, texts, doc_ids))
    folders = [str(tmp_path / name) for name in ("first", "second 100%")]
    for folder, df in zip(folders, (docs_df, docs_df.repartition(3))):
        index = rows(
            write_token_shards(df, folder, rank_file, LAYOUT, shard_bytes=12_000)
        )
        assert read_and_validate_segments(folder, index, LAYOUT) == expected_segments(
            zip(doc_ids, texts), byte_encoding, LAYOUT
        )
    first_files, second_files = (
        {path.name: path.read_bytes() for path in Path(folder).glob("shard-*")}
        for folder in folders
    )
    assert first_files == second_files and any("-1." in name for name in first_files)
    with pytest.raises(JobError, match="exists already"):
        write_token_shards(docs_df, folders[0], rank_file, LAYOUT)


def test_sample_corpus_packs_with_under_one_percent_padding(
    spark, tables, output, byte_encoding
):
    index = rows(token_shards(spark, tables, folder=output))
    layout = SequenceLayout(4096, 50256, 50256)
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(tables, "documents")
    ]
    assert read_and_validate_segments(output, index, layout) == expected_segments(
        docs, byte_encoding, layout
    )
    assert sum(row["n_tokens"] for row in index) > 0.99 * 4096 * len(index)


def test_long_whitespace_run_round_trips(spark, output, rank_file, byte_encoding):
    text = "Before" + "\n" * 1_200_001 + "and after."
    layout = SequenceLayout(2**17, 50256, 50256)
    index = rows(
        write_token_shards(make_documents(spark, [text]), output, rank_file, layout)
    )
    actual_ids = [
        token
        for _, _, ids in sorted(read_and_validate_segments(output, index, layout))
        for token in ids
    ]
    prefix_ids, newline_pair_ids, suffix_ids = map(
        byte_encoding.encode_ordinary, ["Before", "\n\n", "\nand after."]
    )
    assert actual_ids == [
        *prefix_ids,
        *newline_pair_ids * 600_000,
        *suffix_ids,
        layout.end_id,
    ]


def test_empty_input_returns_no_rows(spark, output, rank_file):
    assert (
        rows(write_token_shards(make_documents(spark, []), output, rank_file, LAYOUT))
        == []
    )
