"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from missionlake.llm import bloom, documents, line_dedup
from tests.conftest import force_large_table_paths
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, random_text

BOILERPLATE_LINE = "This made-up notice is on nearly every page of the site"


def corpus():
    rng = random.Random(1)
    near_min_length_lines = ["é" * 39, "É" * 40, "é" * 40, "\U0001f680" * 39]
    common_lines = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\r",
        f"{BOILERPLATE_LINE}\xa0",
        *near_min_length_lines,
        "",
        " " * 50,
    ]
    lines = [*common_lines, *(random_text(9, seed) for seed in range(40))]
    texts = [
        "\n".join(rng.choices(common_lines, k=2) + rng.choices(lines, k=3))
        for _ in range(70)
    ]
    long_text = "\n".join([BOILERPLATE_LINE, "short"] * 30_000)
    edge_case_id_rows = [
        *[(3, "w" * 40)] * 6,
        (3, BOILERPLATE_LINE),
        (None, f"{BOILERPLATE_LINE}\nrest"),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text, BOILERPLATE_LINE, *texts]),
        *edge_case_id_rows,
    ]


def expected_line_dedup(rows, select_owner):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("keep", "choose", "is_large"),
    [("last", max, False), ("first", min, False), ("last", max, True)],
)
def test_keeps_duplicate_line_only_in_selected_document(
    spark, monkeypatch, keep, choose, is_large
):
    if is_large:
        force_large_table_paths(monkeypatch)
        monkeypatch.setattr(bloom, "BROADCAST_WORDS", 0)
        monkeypatch.setattr(documents, "BROADCAST_BYTES", 0)
        spark = spark.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        # Saturate the Bloom filters so every line is a duplicate candidate.
        monkeypatch.setattr(bloom, "HASHES_PER_WORD", 10**6)
    docs_df = make_df(spark, corpus())
    actual_df = line_dedup.remove_lines(
        docs_df, line_dedup.find_duplicate_lines(docs_df, keep=keep), with_counts=True
    )
    assert Counter(actual_df.collect()) == Counter(
        expected_line_dedup(corpus(), choose)
    )


def test_updates_n_chars_and_preserves_other_columns(spark):
    docs_df = make_df(spark, enumerate([f"é\n{BOILERPLATE_LINE}"] * 5))
    docs_df = docs_df.selectExpr(
        "*", "-1L AS n_chars", "1 AS _lines", "2 AS line", "3 AS n_lines"
    )
    actual_df = line_dedup.remove_lines(
        docs_df, line_dedup.find_duplicate_lines(docs_df)
    )
    assert actual_df.dtypes == docs_df.dtypes
    assert sorted(actual_df.collect()) == [
        *((doc_id, "é", 1, 1, 2, 3) for doc_id in range(4)),
        (4, f"é\n{BOILERPLATE_LINE}", -1, 1, 2, 3),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = make_df(
        spark,
        enumerate(
            [
                None,
                " ",
                BOILERPLATE_LINE,
                BOILERPLATE_LINE,
                f" \n{BOILERPLATE_LINE}\n",
                f"{BOILERPLATE_LINE}\nrest",
                BOILERPLATE_LINE,
            ]
        ),
    )
    actual_df = line_dedup.remove_lines(
        docs_df, line_dedup.find_duplicate_lines(docs_df), drop_emptied=True
    )
    assert sorted(actual_df.collect()) == [
        (0, None),
        (1, " "),
        (5, "rest"),
        (6, BOILERPLATE_LINE),
    ]


def test_bloom_filters_find_all_duplicates_with_few_false_positives(spark):
    num_rows = 1_200_000
    df = spark.range(num_rows, numPartitions=5).selectExpr(
        "id", f"IF(id >= {num_rows - 1000}, {num_rows} - id, id) AS key"
    )
    candidate_counts = Counter(
        row.key
        for row in bloom.find_duplicate_candidates(
            df, num_rows, "key", ["id"]
        ).collect()
    )
    assert all(candidate_counts[key] == 2 for key in range(1, 1001))
    assert len(candidate_counts) - 1000 < num_rows / 500
