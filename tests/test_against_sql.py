"""Compare each deterministic job with its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pytest

from missionlake.catalog import JOBS
from missionlake.crosscheck import load_duckdb_statement
from tests.builders import SCHEMAS
from tests.conftest import force_large_table_paths

REFERENCE_QUERIES = {
    "ingest_backfill": "plans/ingest/backfilled_store",
    "ingest_incremental": "plans/ingest/store_after_page_load",
    "ingest_entry_point": "plans/ingest/command_starts",
    "ingest_restart_after_stop": "plans/ingest/store_after_feed_load",
    "ingest_successive_runs": "plans/ingest/successive_runs",
    "extract_launch_pages": "plans/ingest/delivered_documents",
    "validate_launch_documents": "plans/ingest/document_verdicts",
    "refresh_launch_aggregates": "plans/reports/summary_figures",
    "report_yearly_performance": "plans/reports/yearly_performance",
    "report_top_payload_mass": "plans/reports/top_payload_mass",
    "report_static_fire_delay": "plans/reports/static_fire_delay",
    "report_launchpad_utilization": "plans/reports/launchpad_utilization",
    "ingest_and_publish_reports": "plans/ingest/published_figures",
    "populate_launch_payloads": "plans/ingest/populated_launches",
    "export_launch_pages": "plans/ingest/exported_places",
    "normalize_launch_documents": "plans/ingest/normalized_values",
    "insert_absent_launches": "plans/ingest/absent_launches",
    "upsert_corrected_launches": "plans/ingest/corrected_launches",
    "enrich_launch_delay": "plans/ingest/launch_delays",
    "build_typed_launch_table": "plans/reports/typed_launches",
    "flatten_launch_payloads": "plans/reports/flat_payloads",
    "ingest_run_counters": "plans/ingest/run_counters",
    "maintain_aggregates_by_load": "plans/reports/summary_by_load",
    "repair_unpopulated_documents": "plans/ingest/repair_outcomes",
    "adhoc_sql_over_store": "plans/reports/primary_orbits",
    "audit_fetch_completeness": "plans/ingest/fetch_completeness",
    "audit_launch_keys": "plans/audits/repeated_keys",
    "audit_lost_late_launches": "plans/ingest/lost_late_launches",
    "audit_validation_failures": "plans/audits/validation_failures",
    "audit_schema_drift": "plans/audits/schema_drift",
    "profile_stored_fields": "plans/audits/field_profile",
    "audit_date_fields": "plans/audits/date_problems",
    "audit_payload_references": "plans/audits/payload_link_problems",
    "reconcile_store_with_source": "plans/audits/store_differences",
    "find_duplicate_launches": "plans/audits/duplicate_launches",
    "load_freshness_by_month": "plans/audits/load_freshness",
    "launch_summary_cube": "plans/reports/summary_cube",
    "launchpad_year_over_year": "plans/reports/year_over_year",
    "top_launches_per_launchpad_year": "plans/reports/heaviest_launches",
    "delay_percentiles_by_rocket": "plans/reports/delay_percentiles",
    "launchpad_turnaround": "plans/history/turnarounds",
    "launchpad_rolling_activity": "plans/history/rolling_activity",
    "launch_window_conflicts": "plans/history/window_conflicts",
    "rocket_success_streaks": "plans/history/success_streaks",
    "payload_mass_by_orbit": "plans/reports/mass_by_orbit",
    "customer_payload_mass": "plans/reports/mass_by_customer",
    "rideshare_customer_pairs": "plans/reports/customer_pairs",
    "core_reuse_history": "plans/history/core_flights",
    "recovery_success_by_year": "plans/reports/recovery_success",
    "failure_reason_summary": "plans/reports/failure_reasons",
    "crew_flight_history": "plans/history/crew_history",
    "launch_version_history": "plans/history/state_history",
    "launch_schedule_slips": "plans/history/schedule_slips",
    "upcoming_backlog_by_month": "plans/history/monthly_backlog",
    "shared_hardware_families": "plans/history/hardware_families",
    "failure_exposure_hops": "plans/history/failure_exposure",
    "stream_ingest_pages": "streaming/launches_added_from_pages",
    "stream_validate_documents": "streaming/daily_rejections",
    "stream_launch_aggregates": "streaming/feed_summary",
    "stream_latest_launch_state": "streaming/launch_states",
    "stream_launchpad_weekly_launches": "streaming/weekly_launches",
    "stream_populate_payloads": "streaming/populated_records",
    "stream_announcement_to_flight": "streaming/announcement_outcomes",
    "stream_launchpad_busy_periods": "streaming/busy_periods",
    "reload_quarantined_launches": "plans/ingest/launches_won_back",
    "store_high_water_mark": "plans/ingest/load_position",
    "audit_rejected_launches": "plans/ingest/rejected_launches",
    "audit_payload_masses": "plans/audits/mass_problems",
    "query_new_source_fields": "plans/ingest/new_fields",
}
# Columns the reference queries cannot reproduce: the write timestamp and JSON strings with unspecified whitespace.
UNSPECIFIED_COLUMNS = {"last_updated_utc", "document", "launch_data", "value_json"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Return an (actual, expected) future per selected job. Jobs run concurrently because small ones leave cores idle."""
    data_dir = request.getfixturevalue(f"{tables}_dir")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job):
        return JOBS[job](
            spark.newSession(), data_dir
        ).toArrow(), job in REFERENCE_QUERIES and _run_reference_query(job, data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        if tables == "awkward":
            force_large_table_paths(patch)
        return {
            case["job"]: pool.submit(run_job, case["job"])
            for case in selected_cases
            if case["tables"] == tables
        }


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(job, results):
    actual, expected = results[job].result()
    assert [
        name for name in actual.column_names if name not in UNSPECIFIED_COLUMNS
    ] == expected.column_names
    assert _rows(actual.select(expected.column_names), float) == _rows(
        expected, lambda x: pytest.approx(x, rel=1e-9)
    )


@pytest.mark.parametrize("job", sorted(JOBS.keys() - REFERENCE_QUERIES.keys()))
def test_job_without_reference_query_returns_rows_iff_input_is_nonempty(
    job, results, tables
):
    always_emits_total_row = job == "approx_distinct_by_launchpad"
    actual, _ = results[job].result()
    assert (actual.num_rows > 0) == (tables != "empty" or always_emits_total_row)


def _run_reference_query(job, data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            load_duckdb_statement(REFERENCE_QUERIES[job])
        ).to_arrow_table()


def _rows(table, convert_float):
    rows = sorted(
        table.to_pylist(), key=lambda row: repr(_normalize_value(row, lambda _: None))
    )
    return [_normalize_value(row, convert_float) for row in rows]


def _normalize_value(value, convert_float):
    """Recursively convert timezone-aware datetimes to naive UTC and apply ``convert_float`` to floats."""
    if isinstance(value, dict):
        return {
            key: _normalize_value(field_value, convert_float)
            for key, field_value in value.items()
        }
    if isinstance(value, list):
        return [_normalize_value(element, convert_float) for element in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return convert_float(value) if isinstance(value, float) else value
