"""Tests for launch reports against known results, and for the tables they maintain."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from missionlake.catalog import JOBS
from missionlake.plans.reports import headline
from missionlake.plans.reports.adhoc import (
    EXAMPLES_DIR,
    register_launches,
    run_sql_file,
)
from missionlake.plans.reports.summary import update_summary_history, refresh_summary
from missionlake.plans.reports.typed import rebuild_typed_table
from missionlake.sources import inputs
from missionlake.sources.store import Store
from tests.builders import make_df, make_launch, payload, make_raw_launch_rows


@pytest.fixture
def launches(spark):
    payloads = [payload(mass_kg=mass) for mass in (100, None, 50)]
    rows = make_raw_launch_rows(
        make_launch(
            "a",
            "2010-01-01T00:30:00+02:00",
            static_fire_date_utc="2009-12-31T19:30:01Z",
            payloads=payloads,
        ),
        make_launch(
            "b",
            "2010-06-01",
            static_fire_date_utc="2010-06-02",
            success=None,
            payloads=[],
        ),
        make_launch("c", "soon", success=False, payloads=[payload(mass_kg=150)]),
    )
    return make_df(spark, "raw_launches", rows)


def test_null_outcomes_lower_success_rate_and_null_years_sort_last(launches):
    assert headline.yearly_performance(launches).collect() == [
        (2010, 2, 1, 50),
        (None, 1, 0, 0),
    ]


def test_top_payload_mass_excludes_null_mass_and_breaks_ties_by_lowest_id(launches):
    assert headline.top_payload_mass(launches).collect() == [
        ("Flight a", "a", 150),
        ("Flight c", "c", 150),
    ]


def test_null_mass_is_ignored_in_summary_but_zero_in_launchpad_report(
    launches, tmp_path
):
    assert refresh_summary(launches, tmp_path).first().average_payload_mass_kg == 150
    assert headline.launchpad_utilization(launches).collect() == [("north", 3, 100)]


def test_negative_delays_are_included_in_summary_but_not_in_delay_report(
    launches, tmp_path
):
    assert (
        refresh_summary(launches, tmp_path).first().average_launch_delay_seconds
        == (10_799 - 86_400) / 2
    )
    assert headline.static_fire_delay(launches).collect() == [(2010, 1, 2, 2)]


@pytest.mark.parametrize("report", headline.REPORTS)
def test_typed_table_and_example_sql_produce_same_report(
    spark, awkward_dir, tmp_path, report
):
    launches_df = inputs.raw_launches(spark, awkward_dir)
    register_launches(launches_df)
    sql_df = run_sql_file(spark, EXAMPLES_DIR / f"{report.__name__}.sql")
    assert sql_df.collect() == report(launches_df).select(*sql_df.columns).collect()
    assert (
        report(rebuild_typed_table(launches_df, tmp_path)).collect()
        == report(launches_df).collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        "audit_date_fields",
        "core_reuse_history",
        "flatten_launch_payloads",
        "launch_summary_cube",
    ],
)
def test_store_and_raw_documents_produce_same_results(
    spark, awkward_dir, tmp_path, job
):
    Store(spark, tmp_path).import_launches(inputs.raw_launches(spark, awkward_dir))
    assert Counter(JOBS[job](spark, str(tmp_path)).collect()) == Counter(
        JOBS[job](spark, awkward_dir).collect()
    )


def test_sql_files_extract_fields_by_json_path(spark, launches, tmp_path):
    register_launches(launches)
    query_path = tmp_path / "query.sql"
    query_path.write_text(
        """SELECT json_extract_scalar(launch_data, '$.success'), json_extract_scalar(launch_data, '$.ships'),
                  json_extract(launch_data, '$.ships'), json_extract_scalar(payload, '$.mass_kg')
           FROM raw_launches LATERAL VIEW explode(parse_json(launch_data):payloads::array<string>) AS payload
           WHERE id = :id"""
    )
    actual = run_sql_file(spark, query_path, {"id": "a"}).collect()
    assert actual == [("true", None, '["tug"]', mass) for mass in ("100", None, "50")]


def test_republishing_overwrites_reports(launches, tmp_path):
    headline.publish_reports(launches, tmp_path)
    published = headline.publish_reports(launches.filter("id = 'a'"), tmp_path)
    assert [df.count() for df in published.values()] == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "job",
    [
        "build_typed_launch_table",
        "launch_version_history",
        "maintain_aggregates_by_load",
        "refresh_launch_aggregates",
        "upsert_corrected_launches",
    ],
)
def test_rerunning_job_on_same_table_is_idempotent(spark, awkward_dir, tmp_path, job):
    # Collect each result before the next run retires its underlying files.
    result_dfs = (JOBS[job](spark, awkward_dir, str(tmp_path)) for _ in range(2))
    first, second = (
        sorted(df.drop("last_updated_utc", "action", "record_id").collect(), key=repr)
        for df in result_dfs
    )
    assert first == second
    assert spark.read.parquet(str(tmp_path)).count() == len(second)


def test_summary_history_does_not_double_count_day_split_across_updates(
    launches, tmp_path
):
    update_summary_history(launches.filter("id = 'a'"), tmp_path)
    shifted_ingested_at = F.expr(
        "ingested_at + IF(id = 'c', INTERVAL 24 HOURS, INTERVAL 0 HOURS)"
    )
    history_df = update_summary_history(
        launches.withColumn("ingested_at", shifted_ingested_at), tmp_path
    )
    assert [
        (row.added, row.total_launches) for row in sorted(history_df.collect())
    ] == [(2, 2), (1, 3)]
