"""Tests for atomic table commits and the scratch data lifecycle."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from missionlake.runtime import files
from missionlake.runtime.concurrency import run_concurrently
from missionlake.runtime.scratch import materialized, scratch_path, scratch_scope
from missionlake.sources import tables
from missionlake.sources.tables import (
    AppendTable,
    KeyedTable,
    PublishedTable,
    SnapshotTable,
)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("kind", "write"),
    [(AppendTable, AppendTable.append), (SnapshotTable, SnapshotTable.replace)],
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind, write):
    table = kind(spark, tmp_path, "id long")
    write(table, spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        write(
            table,
            spark.range(8).selectExpr(
                "IF(id < 7, id, raise_error('made to fail')) AS id"
            ),
        )
    assert ids(table.read()) == [0, 1]
    assert table.commits() == [0]


def test_commit_conflict_rejects_second_writer(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id long")
    commit_no = table.next_commit()
    table.append(spark.range(2), commit_no)
    with pytest.raises(FileExistsError):
        table.append(spark.range(3), commit_no)
    assert ids(table.read()) == [0, 1]


def test_append_absent_skips_commit_when_no_rows_are_new(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id long")
    assert [table.append_absent(spark.range(size), ["id"]) for size in (2, 3, 3)] == [
        2,
        1,
        0,
    ]
    assert table.commits() == [0, 1]


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "id long")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_published_table_exposes_latest_version_and_cleans_up_only_current_run(
    spark, tmp_path, monkeypatch
):
    table = PublishedTable(spark, tmp_path, "id long")
    table.replace(spark.range(1))
    # Simulate the start of a new run.
    monkeypatch.setattr(files, "_own", set())
    for size in (2, 3):
        table.replace(spark.range(size))
    assert ids(spark.read.parquet(str(tmp_path))) == [0, 1, 2]
    assert [
        ids(spark.read.parquet(str(retired_dir)))
        for retired_dir in (tmp_path / "_retired").iterdir()
    ] == [[0]]
    with pytest.raises(FileExistsError):
        table.replace(spark.range(9), number=1)


def test_small_commits_are_compacted_and_remain_readable_by_commit_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_COMMITS", 3)
    table = AppendTable(spark, tmp_path, "id long")
    for commit_no in range(8):
        table.append(spark.range(commit_no, commit_no + 1))
        table.tidy()
        assert len(list(tmp_path.iterdir())) < 3
    assert (table.next_commit(), ids(table.read(since=2, before=5))) == (8, [2, 3, 4])
    assert ids(table.read()) == ids(spark.read.parquet(str(tmp_path))) == list(range(8))


@pytest.mark.parametrize("step", ["move_to", "retire"])
def test_failed_compaction_leaves_table_intact_and_can_be_retried(
    spark, tmp_path, monkeypatch, step
):
    def fail(*_):
        raise OSError("made to fail")

    table = AppendTable(spark, tmp_path, "id long")
    for start in (0, 4):
        table.append(spark.range(start, start + 4))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(files.Location, step, fail)
        table.compact()
    assert ids(table.read()) == list(range(8))
    table.compact()
    (compacted_file,) = table.read().inputFiles()
    table.compact()
    table.append(spark.range(8, 9))
    assert compacted_file in table.read().inputFiles() and ids(
        spark.read.parquet(str(tmp_path))
    ) == list(range(9))


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id long, turn int", key="id", fold_after=2)
    expected = {}
    for version in range(5):
        table.upsert(
            spark.range(version, version + 2).withColumn("turn", F.lit(version))
        )
        expected |= {version: version, version + 1: version}
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = materialized(spark.range(2))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialized(spark.range(2)))
        scratch_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert ids(unscoped_df) == [0, 1]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
