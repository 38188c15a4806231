"""Test that Elias-Fano sequences and token files round-trip losslessly."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from missionlake.llm import elias_fano, jobs, token_store
from missionlake.llm.shared_files import SharedFolder
from missionlake.llm.tokenizing import resolve_vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, random_text, read_rows


def expected_token_ids(rows):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    encodings = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in rows
    )
    return [
        (doc_id, np.array([*encoding.ids, 0], "<u4")) for doc_id, encoding in encodings
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1))
    | st.lists(st.integers(0, 40), max_size=900)
)
@example([-(2**63), 2**63 - 1])
@example([0] * 3000 + [10**9] * 3000)
def test_elias_fano_supports_random_access_to_sorted_values(values):
    values = sorted(values)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence[len(values)]


def test_encoded_boundaries_use_near_optimal_space():
    boundaries = np.random.default_rng(1).integers(1, 2000, 50_000).cumsum()
    assert 8 * len(elias_fano.encode(boundaries)) / 50_000 < np.log2(1000) + 2.3
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode([2, 1])


def test_sample_token_files_match_reference_tokenizer(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(token_store, "_INPUT_BYTES_PER_TASK", 300_000)
    expected = expected_token_ids(
        sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert sorted(jobs.token_files(spark, sample_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(expected, start_offsets, strict=False)
    ]


def test_edge_case_documents_round_trip_across_files_with_task_retries(
    spark, tmp_path, monkeypatch
):
    class FlakySharedFolder(SharedFolder):
        def write(self, pattern, parts):
            name = SharedFolder.write(self, pattern, parts)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made to fail")
            return name

    monkeypatch.setattr(token_store, "SharedFolder", FlakySharedFolder)
    edge_case_id_rows = [
        (2**63 - 1, random_text(50_000, 1)),
        (-(2**63), "first"),
        (3, "one"),
        (3, "two"),
        (None, "no id"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_id_rows]
    output_dir = tmp_path / "with space"
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json")
    docs_df = make_df(spark, rows).selectExpr("*", "1 AS start")
    token_store.write_tokens(
        docs_df, str(output_dir), vocabulary_path, tokens_per_file=20
    )
    actual = token_store.read_tokens(spark, str(output_dir)).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, ids.tobytes()) for doc_id, ids in expected_token_ids(rows)
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    files = [
        token_store.TokenFile(pa.OSFile(str(path)))
        for path in output_dir.glob("*.tokens")
    ]
    assert len(files) > 1 and sum(map(len, files)) == len(rows)
    assert [file[index].tolist() for file in files for index in file.indexes_of(5)] == [
        expected_token_ids(rows)[5][1].tolist()
    ]
    with pytest.raises(FileExistsError):
        token_store.write_tokens(make_df(spark, rows), str(output_dir), vocabulary_path)


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="whole token file"):
        token_store.TokenFile(pa.BufferReader(bytes(100)))
