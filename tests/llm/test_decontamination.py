"""Test benchmark decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from missionlake.llm import arrays, decontamination
from missionlake.llm.words import ALPHANUMERIC, Words
from tests.llm.texts import EDGE_CASE_TEXTS, SCHEMAS, make_df, random_text, random_words

BENCHMARK_WORDS = random_words(25, "item")
BENCHMARK_ITEMS = [
    *[(2, " ".join(BENCHMARK_WORDS))] * 2,
    (10, " ".join(BENCHMARK_WORDS[12:] + random_words(5, "other"))),
    (3, "Short École, item"),
    (4, "one"),
    (None, "item without an id"),
    *[(5, None), (6, ""), (7, "?!")],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(BENCHMARK_WORDS[:9]),
    " ".join(BENCHMARK_WORDS[9:19]),
    "Before é: " + ",\n".join(BENCHMARK_WORDS).upper() + " -- after",
    f"{random_text(200_000, 1)} {' '.join(BENCHMARK_WORDS[-10:])}",
    "SHORT-École_item one; short école item. An item without an ID!",
    "short École",
    "item",
]


def expected_contamination(text):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, item_ids - {None})))


@pytest.mark.parametrize("block_bytes", [200, decontamination.BLOCK_BYTES])
def test_hits_are_independent_of_block_size(spark, block_bytes):
    rows = [*enumerate(TEXTS), (3, "one"), (None, "one")]
    docs_df = make_df(spark, rows).selectExpr("*", "'old' AS spans", "'own' AS _result")
    actual_df = decontamination.find_leaks(
        docs_df,
        make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]),
        block_bytes=block_bytes,
    )
    hits = (
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row._result)
        for row in actual_df.collect()
    )
    assert Counter(hits) == Counter(
        (doc_id, *expected_contamination(text), "own") for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("remove", "expected"),
    [
        ("documents", []),
        (
            "spans",
            [(2, "Before é: \n -- after", 20, "own"), (3, "\n and \n", 7, "own")],
        ),
    ],
)
def test_removes_documents_or_spans_and_preserves_other_columns(
    spark, remove, expected
):
    texts = [None, "clean", TEXTS[-5], "one and One"]
    docs_df = make_df(spark, enumerate(texts)).selectExpr(
        "*", "-1L AS n_chars", "'own' AS n_hit"
    )
    actual_df = decontamination.decontaminate(
        docs_df, make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"]), remove
    )
    assert actual_df.dtypes == docs_df.dtypes
    assert sorted(actual_df.collect()) == [
        (0, None, -1, "own"),
        (1, "clean", -1, "own"),
        *expected,
    ]


def test_empty_benchmark_removes_nothing(spark):
    actual_df = decontamination.decontaminate(
        make_df(spark, enumerate(EDGE_CASE_TEXTS)),
        make_df(spark, [], SCHEMAS["benchmark"]),
    )
    assert sorted(actual_df.collect()) == list(enumerate(EDGE_CASE_TEXTS))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(arrays, "mixed", np.zeros_like)
    index = decontamination._NgramIndex(
        pa.table({"item_id": ["a", "b"], "text": ["red green blue", "pink"]}), 2
    )
    starts, matches = index.occurrences(
        Words(pa.array(["blue green blue red", "green"]), ALPHANUMERIC)
    )
    assert (set(starts), index.item_ids(matches)) == ({1}, ["a"])
