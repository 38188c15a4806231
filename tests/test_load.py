"""Tests for load outputs, idempotency and restart recovery, using synthetic pages and documents."""

import io
import json
import os
from datetime import timedelta
from urllib import error, request, response

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from missionlake.plans.ingest import pages as page_jobs
from missionlake.plans.ingest.command import run_load
from missionlake.plans.ingest.fetch import FetchError, fetch_pages
from missionlake.plans.ingest.landed import (
    FetchLog,
    get_landing_state_path,
    load_landed_pages,
)
from missionlake.plans.ingest.load import (
    Load,
    catch_up,
    load_documents,
    load_pages,
    reload_quarantine,
)
from missionlake.plans.ingest.new_fields import detect_new_fields
from missionlake.plans.ingest.records import export_launch_pages, populated_launches
from missionlake.runtime.files import Location
from missionlake.settings import LoadSettings
from missionlake.sources import inputs
from missionlake.sources.api import LaunchApi, http_post
from missionlake.sources.landing import land_pages, read_landed_pages
from missionlake.sources.store import Store
from tests.builders import (
    make_feed_rows,
    make_df,
    make_launch,
    make_page,
    payload,
    make_raw_launch_rows,
    write_tables,
)

# The API is stubbed in these tests, so no real request is sent.
API_URL = "https://launches.example/query"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


def names(store):
    return sorted(store.launches.read().select("id", "name").collect())


def test_backfill_writes_all_tables_and_is_idempotent(spark, store):
    first_launch = make_launch(
        "a",
        name="first",
        static_fire_date_utc="2024-05-01T11:00:00Z",
        flight_number="7",
    )
    rows = [
        make_page(
            1,
            1,
            [make_launch("a", name=None), make_launch("a", upcoming=True)],
            more=True,
        ),
        *[make_page(1, 2, [first_launch, make_launch("a", name="second"), 17])] * 2,
        make_page(2, 1, [make_launch("b")], more=True),
        make_page(2, 2, http_status=503),
    ]
    for _ in range(2):
        load_pages(store, make_df(spark, "api_pages", rows))
        (row,) = store.launches.read().collect()
        assert json.loads(row.launch_data) == first_launch | {
            "flight_number": 7,
            "launch_delay_seconds": 3600,
        }
        assert row.launch_delay_seconds == 3600 and row.ingested_at
        assert store.summary().first()[:5] == (1, 1, 1, 100, 3600)
        quarantined = (
            store.quarantine.read().orderBy("page_no").select("id", "reason").collect()
        )
        assert quarantined == [("a", "name:null"), (None, "$:malformed")]
        assert store.failed_fetches.read().collect() == [(2, 1, "request_failed", 2)]
    log_df = store.load_log.read().select(
        "mode", "fetched", "invalid", "upcoming", "not_newer", "repeated", "inserted"
    )
    assert sorted(log_df.collect()) == [
        ("backfill", 5, 2, 1, 0, 1, 1),
        ("incremental", 5, 2, 1, 2, 0, 0),
    ]


@pytest.mark.parametrize(
    ("keep_late", "added"), [(False, ["new"]), (True, ["late", "new", "tied"])]
)
def test_watermark_filters_late_launches_and_existing_rows_are_unchanged(
    spark, store, keep_late, added
):
    store.import_launches(
        make_df(
            spark,
            "raw_launches",
            make_raw_launch_rows(
                make_launch("held", "2024-01-01"), make_launch("odd", "9999")
            ),
        )
    )
    docs = make_feed_rows(
        make_launch("held", "2025-01-01", name="corrected"),
        make_launch("late", "2023-12-31"),
        make_launch("tied", "2024-01-01T02:00:00+02:00"),
        make_launch("new", "2024-01-01T00:00:00.000001Z"),
    )
    load_documents(store, make_df(spark, "launch_docs", docs), keep_late)
    assert names(store) == [
        (id, f"Flight {id}") for id in sorted(["held", "odd", *added])
    ]


@pytest.mark.parametrize("repair_in_between", [False, True])
def test_restart_reuses_watermark_of_interrupted_load(spark, store, repair_in_between):
    docs_df = make_df(
        spark,
        "launch_docs",
        make_feed_rows(
            *(make_launch(f"in {year}", f"{year}-01-01") for year in (2020, 2025, 2022))
        ),
    )
    load_documents(store, docs_df.filter("doc_id = 0"))
    Load(store).add_docs(docs_df.filter("doc_id = 1"))
    assert (len(names(store)), store.summary().first().total_launches) == (2, 1)
    if repair_in_between:
        reload_quarantine(store, make_df(spark, "payload_records", []))
    load_documents(store, docs_df)
    incremental_summary = store.summary().first()
    store.refresh_summary(recompute=True)
    assert len(names(store)) == incremental_summary.total_launches == 3
    assert store.summary().first()[:5] == incremental_summary[:5]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    rows = [
        make_page(1, n, [make_launch(f"on page {n}"), "cut"], more=n < 6)
        for n in range(1, 7)
    ] * 2
    pages_df = make_df(spark, "api_pages", rows).repartition(3)
    load = load_pages(store, pages_df.mapInArrow(fail_first_attempt, pages_df.schema))
    assert (load.counts["fetched"], load.counts["inserted"]) == (12, 6)
    assert (len(names(store)), store.quarantine.read().count()) == (6, 6)


def test_empty_load_refreshes_summary(spark, store):
    load_pages(store, make_df(spark, "api_pages", []))
    assert store.summary().first()[:5] == (1, 0, None, None, None)


def test_catch_up_advances_watermark_per_run_and_skips_loaded_runs(spark, store):
    year_by_run = {1: 2024, 2: 2023, 3: 2025}
    rows = [
        make_page(
            run_no, 1, [make_launch(f"in {year}", f"{year}-01-01")], run_no=run_no
        )
        for run_no, year in year_by_run.items()
    ]
    catch_up(store, make_df(spark, "api_pages", rows[:2]))
    catch_up(store, make_df(spark, "api_pages", rows))
    assert sorted(store.load_log.read().select("run_no", "inserted").collect()) == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize("broadcast_pages", [0, page_jobs.BROADCAST_PAGES])
def test_extracted_documents_preserve_all_keys_and_values(
    spark, tmp_path, monkeypatch, broadcast_pages
):
    monkeypatch.setattr(page_jobs, "BROADCAST_PAGES", broadcast_pages)
    valid_docs = [
        make_launch(
            unknown={"big": 2**70, "none": None}, details='\U0001f680 "quoted"\n'
        )
    ]
    malformed_docs = [None, '{"id": "in a string"}', 1.5, [], {"id": 5}]
    rows = [
        make_page(1, 1, valid_docs, more=True),
        *[make_page(1, 2, malformed_docs)] * 2,
        make_page(1, 3, valid_docs),
        make_page(2, 2, valid_docs),
    ]
    result_df = page_jobs.extract_launch_pages(
        spark, write_tables(tmp_path, api_pages=rows), f"{tmp_path}/out"
    )
    assert [
        json.loads(row.document) for row in sorted(result_df.collect())
    ] == valid_docs + malformed_docs
    assert spark.read.parquet(f"{tmp_path}/out/failed_fetches").first()[:4] == (
        2,
        1,
        "missing_page",
        1,
    )


def test_run_load_requests_only_launches_after_watermark(spark, tmp_path):
    def make_fake_post(launches):
        def fake_post(url, body, timeout):
            request_body = json.loads(body)
            since = request_body["query"].get("date_utc", {}).get("$gt", "")
            matching_docs = [
                document for document in launches if document["date_utc"] > since
            ]
            page_size = request_body["options"]["limit"]
            end = request_body["options"]["page"] * page_size
            return 200, json.dumps(
                {
                    "docs": matching_docs[end - page_size : end],
                    "hasNextPage": end < len(matching_docs),
                }
            )

        return fake_post

    launches = [
        make_launch(f"in {year}", f"{year}-01-01T00:00:00.000000Z")
        for year in range(2000, 2180)
    ]
    settings = LoadSettings(
        f"{tmp_path}/pages",
        os.path.relpath(tmp_path / "store"),
        API_URL,
        database="fetched",
    )
    assert (
        run_load(spark, settings, make_fake_post(launches[:170])).first().inserted
        == 170
    )
    assert (
        run_load(spark, settings, make_fake_post(launches)).first().total_launches
        == 180
    )
    assert spark.table("spark_catalog.fetched.raw_launches").count() == 180
    assert sorted(
        row.fetched for row in Store(spark, settings.store).load_log.read().collect()
    ) == [10, 170]


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([503, None, 200], True), ([503] * 4 + [200], False), ([404, 200], False)],
)
def test_fetch_retries_only_transient_failures(spark, tmp_path, statuses, succeeds):
    remaining_statuses = list(statuses)
    api = LaunchApi(
        API_URL,
        first_pause_seconds=0,
        post=lambda *_: (remaining_statuses.pop(0), "{}"),
    )
    if succeeds:
        assert fetch_pages(spark, api, str(tmp_path), run_no=1, fetch_id=1) == 1
    else:
        with pytest.raises(FetchError, match="page 1: request_failed"):
            fetch_pages(spark, api, str(tmp_path), run_no=1, fetch_id=1)


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        (response.addinfourl(io.BytesIO(b"{}"), {}, API_URL, 200), (200, "{}")),
        (
            error.HTTPError(API_URL, 429, "Too Many Requests", {}, io.BytesIO(b"wait")),
            (429, "wait"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_post_returns_status_and_body_without_raising(
    monkeypatch, answer, expected
):
    def fake_urlopen(http_request, timeout):
        assert (http_request.get_method(), http_request.data) == ("POST", b"{}")
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert http_post(API_URL, b"{}", timeout=1) == expected


def test_exported_pages_can_be_reloaded(spark, store, sample_dir, tmp_path):
    records_df = inputs.launch_records(spark, sample_dir)
    payloads_df = inputs.payload_records(spark, sample_dir)
    export_launch_pages(spark, sample_dir, f"{tmp_path}/export", "2025-01-01")
    positions_df = export_launch_pages(
        spark, sample_dir, f"{tmp_path}/export", "2024-01-01", populated=True
    )
    load = load_pages(store, read_landed_pages(spark, f"{tmp_path}/export"))
    columns = ("launch_id", "page_no", "doc_index", "total_mass_kg")
    exported = set(
        positions_df.join(populated_launches(records_df, payloads_df), "launch_id")
        .select(*columns)
        .collect()
    )
    loaded = set(
        store.launches.read()
        .withColumn("launch_id", F.col("id"))
        .select(*columns)
        .collect()
    )
    assert (
        load.counts["fetched"]
        == len(exported)
        == len(loaded) + load.counts["upcoming"] + load.counts["invalid"]
    )
    assert loaded <= exported and len(loaded) > len(exported) / 2


def test_load_failing_before_write_does_not_persist_watermark(spark, store, tmp_path):
    settings = LoadSettings(f"{tmp_path}/pages", store.folder.path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_load(spark, settings)
    Load(store).add_docs(make_df(spark, "launch_docs", make_feed_rows("cut")))
    store.import_launches(
        make_df(
            spark,
            "raw_launches",
            make_raw_launch_rows(make_launch("held", "2024-01-01")),
        )
    )
    land_pages(
        make_df(
            spark, "api_pages", [make_page(1, 1, [make_launch("old", "2015-01-01")])]
        ),
        settings.pages,
    )
    result = (
        run_load(spark, settings)
        .selectExpr("mode", "unix_seconds(mark)", "inserted")
        .first()
    )
    assert result == ("incremental", 1704067200, 0)


def test_each_load_processes_only_newly_completed_fetches(spark, store, tmp_path):
    landing_dir = tmp_path / "pages"
    fetch_log = FetchLog(store, get_landing_state_path(store, str(landing_dir)))

    def land_and_load(*pages):
        if pages:
            land_pages(make_df(spark, "api_pages", list(pages)), str(landing_dir))
        counts = load_landed_pages(store, str(landing_dir)).counts
        open_fetches = sorted(
            fetch_log.open_fetches.read().select("fetch_id", "status").collect()
        )
        assert counts["open_fetches"] == len(open_fetches)
        return (
            counts["settled_fetches"],
            counts["fetched"],
            open_fetches,
            {row[0] for row in fetch_log.waiting.read().collect()},
        )

    complete_fetch = make_page(1, 1, [make_launch("a", "2020-01-01"), "cut"])
    partial_fetch = make_page(2, 1, [make_launch("b")], more=True)
    failed_fetches = [(3, "request_failed")]
    assert land_and_load(
        complete_fetch, partial_fetch, make_page(3, 1, http_status=500)
    ) == (1, 2, [(2, "missing_page"), *failed_fetches], {2})
    # Both lines are intentionally malformed.
    (landing_dir / "torn.json").write_text(
        '{"fetch_id": 4, "page_no": 1, "body": "{\n{"page_no": 2}\n'
    )
    assert land_and_load(
        complete_fetch, partial_fetch, make_page(2, 2, [make_launch("c")])
    ) == (1, 2, failed_fetches, set())
    assert land_and_load() == (0, 0, failed_fetches, set())
    assert [id for id, _ in names(store)] == ["a", "b", "c"]
    assert sorted(row.reason for row in store.damaged_lines.read().collect()) == [
        "names_no_page",
        "unreadable",
    ]


@pytest.mark.parametrize(
    "stop_after",
    ["raw_launches.parquet/commit=0", "progress/commit=0", "aggregates/commit=0"],
)
def test_restarted_load_writes_same_logs_as_uninterrupted_load(
    spark, store, tmp_path, stop_after
):
    launches = [
        make_launch("fine", static_fire_date_utc=""),
        *[make_launch("unreadable", static_fire_date_utc="last week")] * 2,
        make_launch(
            "mixed", "2024-05-01T12:00:00", static_fire_date_utc="2024-04-01T00:00:00Z"
        ),
    ]
    land_pages(
        make_df(spark, "api_pages", [make_page(1, 1, [*launches, "cut"])]),
        f"{tmp_path}/pages",
    )
    original_move_to = Location.move_to

    def move_and_fail(source, target):
        original_move_to(source, target)
        if target.path.endswith(stop_after):
            raise OSError("made to fail")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to fail"
    ):
        patch.setattr(Location, "move_to", move_and_fail)
        load_landed_pages(store, f"{tmp_path}/pages")
    load_landed_pages(store, f"{tmp_path}/pages")
    expected = {
        "mode": "backfill",
        "settled_fetches": 1,
        "fetched": 5,
        "invalid": 1,
        "repeated": 1,
        "inserted": 3,
    }
    expected |= {"unreadable_fires": 1, "mixed_zones": 1, "zoneless_dates": 1}
    assert [
        row.asDict() for row in store.load_log.read().select(*expected).collect()
    ] == [expected]
    assert sorted(store.delay_notices.read().collect()) == [
        ("mixed", "mixed_zones", "2024-04-01T00:00:00Z", "2024-05-01T12:00:00"),
        ("unreadable", "unreadable", "last week", "2024-05-01T12:00:00.000Z"),
    ]


def test_reload_quarantine_keeps_earliest_received_duplicate(spark, store):
    docs = make_feed_rows(
        *(make_launch("a", name=name, payloads=["p1"]) for name in ("later", "earlier"))
    )
    docs[0]["received_at"] += timedelta(hours=5)
    load_documents(store, make_df(spark, "launch_docs", docs))
    reload_quarantine(
        store,
        make_df(
            spark, "payload_records", [{"payload_id": "p1", "payload_name": "Relay"}]
        ),
    )
    assert names(store) == [("a", "earlier")]


@pytest.mark.parametrize("is_outage", [False, True])
def test_fetch_requests_at_most_one_extra_page_per_connection(
    spark, tmp_path, is_outage
):
    def fake_post(url, body, timeout):
        page_no = json.loads(body)["options"]["page"]
        (tmp_path / f"{page_no}.asked").touch()
        return 503 if is_outage and page_no >= 70 else 200, json.dumps(
            {"hasNextPage": page_no < 70}
        )

    api = LaunchApi(API_URL, connections=4, first_pause_seconds=0, post=fake_post)
    if is_outage:
        with pytest.raises(FetchError, match="page 70"):
            fetch_pages(spark, api, f"{tmp_path}/pages", run_no=1, fetch_id=1)
    else:
        assert fetch_pages(spark, api, f"{tmp_path}/pages", run_no=1, fetch_id=1) == 70
    assert 70 <= len(list(tmp_path.glob("*.asked"))) < 70 + api.connections


def test_fetched_pages_are_compressed_and_load_with_uncompressed_pages(
    spark, store, tmp_path
):
    body = make_page(1, 1, [make_launch(f"fetched {number}") for number in range(50)])[
        "body"
    ]
    landing_dir = tmp_path / "pages"
    fetch_pages(
        spark,
        LaunchApi(API_URL, post=lambda *_: (200, body)),
        str(landing_dir),
        run_no=1,
        fetch_id=1,
    )
    assert (
        0
        < sum(file.stat().st_size for file in landing_dir.glob("part-*"))
        < len(body) / 4
    )
    assert [
        row.body for row in read_landed_pages(spark, str(landing_dir)).collect()
    ] == [body]
    land_pages(
        make_df(spark, "api_pages", [make_page(2, 1, [make_launch("plain")])]),
        str(landing_dir),
    )
    assert load_landed_pages(store, str(landing_dir)).counts["inserted"] == 51


def test_store_preserves_fields_missing_from_schema(spark, store):
    source_doc = make_launch(
        Name="é",
        payloads=[payload(), payload(dragon={"deep": [1]}, volume=1.5)],
        failures=[{"own": 1}],
    )
    source_doc["links"]["patch"]["id"] = None
    load_documents(store, make_df(spark, "launch_docs", make_feed_rows(source_doc)))
    assert sorted(
        row[1:] for row in detect_new_fields(store.launches.read()).collect()
    ) == [
        ("$", "Name", "string", "é", None, '"é"'),
        ("links.patch", "id", "null", None, None, "null"),
        ("payloads[1]", "dragon", "object", None, None, '{"deep":[1]}'),
        ("payloads[1]", "volume", "number", None, 1.5, "1.5"),
    ]
    assert (
        store.launches.read()
        .selectExpr("parse_json(source_data):payloads[1].dragon.deep[0]::int")
        .first()[0]
        == 1
    )
