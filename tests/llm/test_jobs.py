"""Test jobs against reference SQL and on empty tables, and test each pipeline stage."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from missionlake.llm import jobs, statements
from missionlake.llm.__main__ import main
from missionlake.llm.corpus import read_table
from tests.llm.texts import SCHEMAS, make_df, random_text, write_corpus

REFERENCE_QUERIES = {
    jobs.benchmark_leaks: statements.BENCHMARK_LEAKS_SQL,
    jobs.near_copies: statements.NEAR_DUPLICATES_SQL,
    jobs.deduplicated_lines: statements.DEDUPLICATED_LINES_SQL,
}


def run_reference_query(query, data_dir, **tables):
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - tables.keys():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(query).fetchall()


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, sample_dir, job):
    assert Counter(job(spark, sample_dir).collect()) == Counter(
        run_reference_query(REFERENCE_QUERIES[job], sample_dir)
    )


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    raw_df = read_table(spark, sample_dir, "documents")
    filtered_df, line_deduped_df, near_deduped_df, decontaminated_df, _ = (
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert (
        raw_df.dtypes
        == filtered_df.dtypes
        == line_deduped_df.dtypes
        == near_deduped_df.dtypes
        == decontaminated_df.dtypes
    )
    assert (
        raw_df.count()
        > filtered_df.count()
        > line_deduped_df.count()
        > near_deduped_df.count()
        > decontaminated_df.count()
    )

    def collect_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    labels_df = read_table(spark, sample_dir, "labels")
    assert (
        len(
            collect_ids(filtered_df) & collect_ids(labels_df)
            ^ collect_ids(labels_df.filter("quality = 1 AND toxic = 0"))
        )
        <= labels_df.count() / 100
    )
    line_dedup_rows = run_reference_query(
        statements.DEDUPLICATED_LINES_SQL, sample_dir, documents=filtered_df
    )
    expected_hashes = {
        row[0]: row[-1] for row in line_dedup_rows if row[-1] != sha256(b"").hexdigest()
    }
    assert (
        dict(line_deduped_df.selectExpr("doc_id", "sha2(text, 256)").collect())
        == expected_hashes
    )
    near_dedup_rows = run_reference_query(
        statements.NEAR_DUPLICATES_SQL, sample_dir, documents=line_deduped_df
    )
    assert collect_ids(near_deduped_df) == {
        row[0] for row in near_dedup_rows if row[-1]
    }
    leak_rows = run_reference_query(
        statements.BENCHMARK_LEAKS_SQL, sample_dir, documents=near_deduped_df
    )
    assert (
        collect_ids(packed_df)
        == collect_ids(decontaminated_df)
        == {row[0] for row in leak_rows if not row[-1]}
    )
    assert (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).inputFiles()
        == packed_df.inputFiles()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_conflicts(
    spark, tmp_path, name, stage
):
    blank_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([None, "", " \n"])
    ]
    rows = [
        *blank_rows,
        *[(5, "twice", "en", None, 5)] * 2,
        (None, "no id", None, "a", 5),
        (6, random_text(90_000, 1), "", "", 0),
    ]
    conflicting_cols = [
        "keep",
        "kept",
        "text_hash",
        "n_lines",
        "spans",
        "length",
        "_finding",
        "_result",
        "`a.b`",
    ]
    docs_df = make_df(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", *(f"7 AS {column}" for column in conflicting_cols)
    )
    actual = stage(spark, docs_df, write_corpus(tmp_path, documents=rows)).collect()
    if name == "best_fit_packing":
        assert Counter(row.doc_id for row in actual if row.piece == 0) == Counter(
            row[0] for row in rows
        )
    else:
        expected = rows[len(blank_rows) :] if name == "quality_classifier" else rows
        assert Counter(actual) == Counter(
            (*row, *[7] * len(conflicting_cols)) for row in expected
        )


def test_cli_writes_job_result_and_output_files(spark, sample_dir, tmp_path):
    main(
        [
            "page_archive",
            sample_dir,
            f"{tmp_path}/records",
            "--out",
            f"{tmp_path}/archive",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/records").count()
        == read_table(spark, sample_dir, "pages").count()
    )
    assert list(tmp_path.glob("archive/*.warc.zst"))
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "near_copies",
                sample_dir,
                f"{tmp_path}/groups",
                "--out",
                f"{tmp_path}/nothing",
            ]
        )
