"""Test that joining findings to documents gives the same result with every join strategy."""

from collections import Counter

import pytest

from missionlake.llm import documents
from missionlake.operators import keyed
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, random_text

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *(random_text(5, seed) for seed in range(200))]),
    *[(3, "twice")] * 2,
    (None, "no id"),
]


@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_words"),
    [
        (documents.BROADCAST_BYTES, keyed.FILTER_WORDS),
        (0, keyed.FILTER_WORDS),
        (0, 3),
        (0, 1),
    ],
    ids=["broadcast", "sifted", "crowded filter", "no filter"],
)
def test_findings_match_documents_with_every_join_strategy(
    spark, monkeypatch, broadcast_bytes, filter_words
):
    monkeypatch.setattr(documents, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(keyed, "FILTER_WORDS", filter_words)
    conflicting_cols = ["hash", "_word", "_bits", "_finding", "text_hash", "`a.b`"]
    docs_df = make_df(spark, ROWS, "doc_id int, text string").selectExpr(
        "*", *(f"7 AS {name}" for name in conflicting_cols)
    )
    findings_df = (
        documents.select_keyed_text(docs_df)
        .filter("coalesce(doc_id, 0) % 3 = 0")
        .distinct()
    )
    rows = [(*row, *[7] * len(conflicting_cols)) for row in ROWS]

    assert Counter(
        documents.exclude_documents(docs_df, findings_df).collect()
    ) == Counter(row for row in rows if (row[0] or 0) % 3)
    joined_df, finding_col = documents.join_findings(docs_df, findings_df)
    actual = Counter(
        (
            row[:-1],
            row[finding_col] and (row[finding_col].doc_id, row[finding_col].text),
        )
        for row in joined_df.collect()
    )
    assert actual == Counter(
        (row, None if (row[0] or 0) % 3 else row[:2]) for row in rows
    )
