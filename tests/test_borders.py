"""Test boundary conditions against hand-calculated results. All launches are synthetic."""

from datetime import UTC, date, datetime, timedelta

from missionlake.catalog import JOBS
from tests.builders import NOON, make_launch, make_raw_launch_rows, write_tables

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


def make_versions(*rows):
    """Build records from (launch_id, received_at, upcoming, date_utc) tuples, optionally ending in a dict of extra columns."""
    columns = "launch_id", "received_at", "upcoming", "date_utc"
    return [
        {"record_id": n, **dict(zip(columns, row)), **dict(*row[4:])}
        for n, row in enumerate(rows)
    ]


def result(spark, data_dir, job, **tables):
    return sorted(
        tuple(row.values())
        for row in JOBS[job](spark, write_tables(data_dir, **tables))
        .toArrow()
        .to_pylist()
    )


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_flight_matches_announcement_within_inclusive_sixty_day_window(spark, tmp_path):
    window_end = NOON + 60 * DAY
    records = make_versions(
        ("at once", NOON, False, None),
        ("at once", NOON, True, None),
        ("just in time", NOON, True, None),
        ("just in time", window_end, False, None),
        ("too late", NOON, True, None),
        ("too late", window_end + MICROSECOND, False, None),
        ("flown before", NOON, False, None),
        ("flown before", NOON + MICROSECOND, True, None),
    )
    assert result(
        spark, tmp_path, "stream_announcement_to_flight", launch_records=records
    ) == [
        (1, "at once", "flown", 0, 0),
        (2, "just in time", "flown", 3, 60 * 86_400),
        (4, "too late", "overdue", None, None),
        (7, "flown before", "waiting", None, None),
    ]


def test_records_are_late_after_seven_days_and_weeks_start_on_monday(
    spark, tmp_path, either_size
):
    monday = utc(2025, 3, 3)
    records = make_versions(
        ("in time", monday + 7 * DAY, False, "2025-03-03"),
        ("in time", monday, False, "2025-03-03"),
        ("late", monday + 7 * DAY + MICROSECOND, False, "2025-03-03"),
        ("on sunday", monday, False, "2025-03-03T00:59:59+01:00"),
        ("before the calendar", monday + 9 * DAY, False, "0001-01-01T00:00:00+02:00"),
        ("reported first", monday - 30 * DAY, False, "2024-01-01"),
    )
    weekly_df = JOBS["stream_launchpad_weekly_launches"](
        spark, write_tables(tmp_path, launch_records=records)
    )
    assert sorted(
        weekly_df.selectExpr(
            "string(week_start)", "launches", "late_versions"
        ).collect()
    ) == [
        ("0000-12-25", 0, 1),
        ("2024-01-01", 0, 1),
        ("2025-02-24", 1, 0),
        ("2025-03-03", 1, 1),
    ]


def test_gap_of_exactly_two_days_does_not_end_busy_period(spark, tmp_path):
    launch_times = [
        "2024-01-01T00:00:00Z",
        "2024-01-05T00:00:00Z",
        "2024-01-07T00:00:00.000001Z",
        "2024-01-03T00:00:00Z",
    ]
    rows = make_raw_launch_rows(*(make_launch(time, time) for time in launch_times))
    ingested_rows = [
        row | {"ingested_at": NOON + n * DAY} for n, row in enumerate(rows)
    ]
    assert result(
        spark, tmp_path, "stream_launchpad_busy_periods", raw_launches=ingested_rows
    ) == [
        ("north", utc(2024, 1, 1), utc(2024, 1, 5), 3, 300),
        ("north", utc(2024, 1, 7) + MICROSECOND, utc(2024, 1, 7) + MICROSECOND, 1, 100),
    ]


def test_backlog_uses_only_records_received_strictly_before_month_start(
    spark, tmp_path
):
    records = make_versions(
        ("a", utc(2025, 1, 1), True, "2025-02-01"),
        ("b", utc(2025, 2, 1) - MICROSECOND, True, "soon"),
        ("b", utc(2025, 3, 1), False, "2025-02-20"),
    )
    assert result(
        spark, tmp_path, "upcoming_backlog_by_month", launch_records=records
    ) == [
        (date(2025, 2, 1), None, 2, 0),
        (date(2025, 3, 1), None, 2, 1),
        (date(2025, 4, 1), None, 1, 1),
    ]


def test_schedule_slips_count_only_versions_before_first_flight(spark, tmp_path):
    planned_dates = [
        "2025-04-10",
        "2025-04-20",
        "2025-04-20T02:00:00+02:00",
        "unreadable",
        "2025-04-05",
    ]
    history = [
        *((True, text) for text in planned_dates),
        (False, "2025-04-09T23:59:58.5Z"),
        (True, "2026-01-01"),
    ]
    versions = (("a", NOON + n * DAY, *state) for n, state in enumerate(history))
    records = make_versions(*versions, ("b", NOON, True, "2025-05-01"))
    assert result(
        spark, tmp_path, "launch_schedule_slips", launch_records=records + records[:2]
    ) == [
        (
            "a",
            4,
            utc(2025, 4, 10),
            utc(2025, 4, 5),
            1,
            utc(2025, 4, 9, 23, 59, 58, 500_000),
            -1,
        ),
        ("b", 1, utc(2025, 5, 1), utc(2025, 5, 1), 0, None, None),
    ]


def test_upsert_updates_only_changed_records_received_strictly_after_ingestion(
    spark, tmp_path
):
    stored_rows = make_raw_launch_rows(
        *(
            make_launch(id, "2024-01-01", name="old")
            for id in ("changed", "same", "tied")
        )
    )
    base_fields = {"launch_name": "old", "launchpad": "north", "success": True}
    records = make_versions(
        (
            "changed",
            NOON + MICROSECOND,
            False,
            "2024-01-01",
            base_fields | {"success": None},
        ),
        ("changed", NOON + DAY, True, "2030-01-01", base_fields),
        ("new", NOON - DAY, False, "2024-01-01", base_fields),
        ("same", NOON + DAY, False, "2024-01-01", base_fields),
        ("tied", NOON, False, "2024-01-02", base_fields),
    )
    assert result(
        spark,
        tmp_path,
        "upsert_corrected_launches",
        raw_launches=stored_rows,
        launch_records=records,
    ) == [
        ("changed", "updated", "old", "north", "2024-01-01", None, 0),
        ("new", "inserted", "old", "north", "2024-01-01", True, 2),
        ("same", "kept", "old", "north", "2024-01-01", True, None),
        ("tied", "kept", "old", "north", "2024-01-01", True, None),
    ]


def test_profile_counts_only_empty_strings_and_empty_lists_as_empty(spark, tmp_path):
    first_launch = make_launch("a", extra="", other="[]", details="null", window=5)
    rows = make_raw_launch_rows(
        first_launch, make_launch("b", extra=[], other={}, window=5.0)
    )
    profile = {
        row[0]: row[1:]
        for row in result(spark, tmp_path, "profile_stored_fields", raw_launches=rows)
    }
    assert [profile[name] for name in ("extra", "other", "details", "window")] == [
        (2, 0, 2, None),
        (2, 0, 0, None),
        (2, 1, 0, 1),
        (2, 0, 0, 1),
    ]
