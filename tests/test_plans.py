"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from missionlake.catalog import JOBS
from missionlake.plans.history import crews
from missionlake.plans.ingest.load import validate_page_docs
from missionlake.plans.ingest.records import get_latest_versions
from missionlake.plans.reports.headline import REPORTS
from missionlake.sources import inputs
from missionlake.sources.store import Store
from tests.builders import make_df, make_launch, make_raw_launch_rows


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("report", REPORTS)
def test_report_parses_raw_json_once_and_skips_parsing_for_store(
    spark, awkward_dir, tmp_path, plan, report
):
    launches_df = inputs.raw_launches(spark, awkward_dir)
    assert plan(report(launches_df)).count("from_json(") == 1
    Store(spark, tmp_path).import_launches(launches_df)
    assert "launch_data" not in plan(report(inputs.raw_launches(spark, tmp_path)))


def test_page_validation_avoids_shuffles_and_python_udfs(spark, awkward_dir, plan):
    physical_plan = plan(validate_page_docs(inputs.api_pages(spark, awkward_dir)))
    assert "Exchange" not in physical_plan and "Python" not in physical_plan


def test_launches_are_deduplicated_before_shuffle(spark, awkward_dir, plan):
    physical_plan = plan(
        get_latest_versions(inputs.launch_records(spark, awkward_dir), "date_utc")
    )
    assert "row_number(), 1, Partial" in physical_plan


def test_scans_prune_unused_columns(spark, awkward_dir, plan):
    physical_plan = plan(JOBS["audit_launch_keys"](spark, awkward_dir))
    assert "IsNotNull(upcoming)" in physical_plan and "details" not in physical_plan


def test_top_launches_are_limited_per_partition_before_shuffle(
    spark, awkward_dir, plan
):
    assert "row_number(), 5, Partial" in plan(
        JOBS["top_launches_per_launchpad_year"](spark, awkward_dir)
    )


def test_adhoc_query_scans_and_parses_launches_once(spark, awkward_dir, plan):
    physical_plan = plan(JOBS["adhoc_sql_over_store"](spark.newSession(), awkward_dir))
    assert (
        physical_plan.count("ReadSchema: struct<launch_data")
        == physical_plan.count("parseJson(")
        == 1
    )


def test_nearly_identical_crews_do_not_cause_join_explosion(spark, monkeypatch):
    joined_dfs = []
    original_join = crews.SaltedRows.join
    monkeypatch.setattr(
        crews.SaltedRows,
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    shared_crew = [f"person {n}" for n in range(4000)]
    launch_rows = make_raw_launch_rows(
        make_launch("a", crew=[*shared_crew, "only a"]),
        make_launch("b", crew=[*shared_crew, "only b"]),
    )
    crewmate_counts = dict(
        crews.build_crew_history(make_df(spark, "raw_launches", launch_rows))
        .select("crew_id", "crewmates")
        .collect()
    )
    assert crewmate_counts == dict.fromkeys(shared_crew, 4001) | {
        "only a": 4000,
        "only b": 4000,
    }
    assert max(df.count() for df in joined_dfs) <= 4002
