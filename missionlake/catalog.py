"""Registry of the jobs that run on a directory of the five input tables, indexed by topic and by name."""

from __future__ import annotations

from missionlake.plans.audits import feed, source, stored
from missionlake.plans.estimates import masses, outcomes, outliers, sketches, traffic
from missionlake.plans.history import crews, hardware, versions
from missionlake.plans.history import launchpads as pad_history
from missionlake.plans.ingest import (
    accounting,
    documents,
    new_fields,
    pages,
    records,
    rehearsals,
)
from missionlake.plans.reports import (
    adhoc,
    headline,
    launchpads,
    payloads,
    rockets,
    summary,
    typed,
)
from missionlake.streaming import announcements, loads
from missionlake.streaming import documents as document_streams
from missionlake.streaming import launchpads as pad_streams
from missionlake.streaming import versions as version_streams

TOPICS = {
    "Loading": (
        rehearsals.ingest_backfill,
        rehearsals.ingest_incremental,
        rehearsals.ingest_entry_point,
        rehearsals.ingest_restart_after_stop,
        rehearsals.ingest_successive_runs,
        rehearsals.ingest_and_publish_reports,
        rehearsals.insert_absent_launches,
        rehearsals.reload_quarantined_launches,
        new_fields.query_new_source_fields,
        pages.extract_launch_pages,
        pages.audit_fetch_completeness,
        documents.validate_launch_documents,
        documents.normalize_launch_documents,
        documents.repair_unpopulated_documents,
        records.populate_launch_payloads,
        records.export_launch_pages,
        records.upsert_corrected_launches,
        records.enrich_launch_delay,
        accounting.ingest_run_counters,
        accounting.audit_lost_late_launches,
        accounting.store_high_water_mark,
        accounting.audit_rejected_launches,
    ),
    "Reports": (
        summary.refresh_launch_aggregates,
        summary.maintain_aggregates_by_load,
        summary.launch_summary_cube,
        headline.report_yearly_performance,
        headline.report_top_payload_mass,
        headline.report_static_fire_delay,
        headline.report_launchpad_utilization,
        typed.build_typed_launch_table,
        typed.flatten_launch_payloads,
        adhoc.adhoc_sql_over_store,
        launchpads.launchpad_year_over_year,
        launchpads.top_launches_per_launchpad_year,
        rockets.delay_percentiles_by_rocket,
        rockets.recovery_success_by_year,
        rockets.failure_reason_summary,
        payloads.payload_mass_by_orbit,
        payloads.customer_payload_mass,
        payloads.rideshare_customer_pairs,
    ),
    "Audits": (
        source.audit_launch_keys,
        source.audit_payload_references,
        source.reconcile_store_with_source,
        source.audit_payload_masses,
        feed.audit_validation_failures,
        feed.audit_schema_drift,
        stored.profile_stored_fields,
        stored.audit_date_fields,
        stored.find_duplicate_launches,
        stored.load_freshness_by_month,
        stored.audit_store_integrity,
    ),
    "History": (
        pad_history.launchpad_turnaround,
        pad_history.launchpad_rolling_activity,
        pad_history.launch_window_conflicts,
        hardware.rocket_success_streaks,
        hardware.core_reuse_history,
        hardware.shared_hardware_families,
        hardware.failure_exposure_hops,
        crews.crew_flight_history,
        versions.launch_version_history,
        versions.launch_schedule_slips,
        versions.upcoming_backlog_by_month,
    ),
    "Streams": (
        loads.stream_ingest_pages,
        loads.stream_launch_aggregates,
        document_streams.stream_validate_documents,
        version_streams.stream_latest_launch_state,
        version_streams.stream_populate_payloads,
        pad_streams.stream_launchpad_weekly_launches,
        pad_streams.stream_launchpad_busy_periods,
        announcements.stream_announcement_to_flight,
    ),
    "Estimates": (
        sketches.approx_distinct_by_launchpad,
        sketches.approx_mass_and_delay_quantiles,
        sketches.approx_frequent_customers,
        outcomes.predict_launch_success,
        outcomes.predict_landing_success,
        outcomes.predict_launch_delay,
        masses.impute_payload_mass,
        traffic.forecast_launchpad_launches,
        outliers.detect_unusual_launches,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
