"""Test minimum bin slack packing against exhaustive search, and that packed documents round-trip."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from missionlake.llm import jobs, packing
from missionlake.llm.tokenizing import resolve_vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, random_text, read_rows


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, len(
                chunk := token_ids[start : start + capacity]
            ), chunk.tobytes()


def check_packed_sequences(packed_rows, capacity):
    """Assert that chunks are contiguous and fit the capacity, and return each sequence's token count."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_starts_with_longest_chunk_and_minimizes_slack(lengths):
    remaining = sorted(lengths)
    for bin_lengths, num_bins in packing.pack_bins(Counter(lengths), 30):
        for _ in range(num_bins):
            *others, longest = remaining
            sums = (
                longest + sum(subset)
                for size in range(len(remaining))
                for subset in combinations(others, size)
            )
            assert bin_lengths[0] == longest and sum(bin_lengths) == max(
                total for total in sums if total <= 30
            )
            for length in bin_lengths:
                remaining.remove(length)
    assert not remaining


def test_sample_documents_pack_into_near_minimum_sequence_count(spark, sample_dir):
    actual = jobs.packed_sequences(spark, sample_dir).collect()
    expected = expected_chunks(
        read_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted(row[:5] for row in actual) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    token_counts = check_packed_sequences(actual, 2048)
    assert len(token_counts) <= 1.01 * sum(token_counts) / 2048 + 1


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(3000, 1), "a " * 63, "a " * 64]),
        (3, "one"),
        (3, "two"),
        (None, "no id"),
    ]
    docs_df = make_df(spark, rows).selectExpr("*", "1 AS length", "2 AS piece")
    chunks_df = packing.tokenize_and_split(
        docs_df, resolve_vocabulary_path("word_bpe_49k.json"), capacity=64
    )
    packed_df = packing.pack(
        chunks_df.selectExpr("*", "1 AS pool", "2 AS row", "3 AS offset"),
        capacity=64,
        pool_size=40,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    check_packed_sequences(packed_rows, 64)
    unpacked_chunks = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert Counter(unpacked_chunks) == Counter(expected_chunks(rows, 64))
    assert {(row.pool, row.row) for row in packed_rows} == {(1, 2)}


def test_chunks_with_invalid_length_get_null_offset(spark):
    chunks_df = make_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
        "doc_id bigint, piece int, length int",
    )
    assert dict(packing.pack(chunks_df, 8).select("doc_id", "offset").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 0,
    }
