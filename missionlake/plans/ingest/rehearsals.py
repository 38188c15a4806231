"""Dry runs of the load jobs, using archived input and an isolated store.

They show what a load would do without modifying the production store. The isolated store is created
under ``out``, or in scratch space by default.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import timestamp_from_micros
from missionlake.plans.ingest.command import run_load
from missionlake.plans.ingest.load import (
    Load,
    catch_up,
    load_documents,
    load_pages,
    reload_quarantine,
)
from missionlake.plans.ingest.pages import reland_api_pages
from missionlake.plans.reports.headline import get_headline_metrics, publish_reports
from missionlake.runtime.concurrency import run_concurrently
from missionlake.runtime.scratch import scratch_path, scratch_scope
from missionlake.settings import LoadSettings
from missionlake.sources import inputs
from missionlake.sources.landing import land_pages
from missionlake.sources.launches import select_launch_columns
from missionlake.sources.store import Store


def create_empty_store(spark: SparkSession, out: str | None) -> Store:
    return Store(spark, out or scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str, out: str | None) -> Store:
    """Create a store seeded with the archived launches. Unlike loaded rows, these have no ``source_id``."""
    store = create_empty_store(spark, out)
    store.import_launches(inputs.raw_launches(spark, data_dir))
    return store


def ingest_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill an empty store with every flown launch in the pages, deduplicated by id."""
    store = create_empty_store(spark, out)
    with scratch_scope(spark):
        load_pages(store, reland_api_pages(spark, data_dir))
    return select_launch_columns(
        store.launches.read(),
        *(
            "id",
            "name",
            "flight_number",
            "success",
            "launch_time",
            "payload_count",
            "launch_delay_seconds",
        ),
    )


def ingest_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load the launches after the high-water mark, and return all stored launches."""
    store = _seed_store_and_load_pages(spark, data_dir, out)
    return _select_stored_launches(
        store, "name", "flight_number", "launch_time", "launch_delay_seconds"
    )


def ingest_entry_point(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the load command three times: on a new store, on that store again, and on a seeded store."""
    folder = out or scratch_path(spark, "starts")
    landing_path, fresh_path, existing_path = (
        f"{folder}/{name}" for name in ("landing", "fresh", "existing")
    )
    run_concurrently(
        spark,
        lambda: land_pages(inputs.api_pages(spark, data_dir), landing_path),
        lambda: create_seeded_store(spark, data_dir, existing_path),
    )
    run_results = [
        run_load(
            spark, LoadSettings.resolve({}, pages=landing_path, store=store_path)
        ).select(F.lit(start_no).alias("start_no"), "*")
        for start_no, store_path in enumerate(
            [fresh_path, fresh_path, existing_path], start=1
        )
    ]
    return reduce(DataFrame.union, run_results)


def ingest_restart_after_stop(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Simulate a feed load that is interrupted halfway, before the summary update, then rerun in full.

    Returns the stored launches, which must match the result of an uninterrupted load.
    """
    store = create_seeded_store(spark, data_dir, out)
    docs = inputs.launch_docs(spark, data_dir)
    cutoff_micros = docs.agg(
        F.percentile_approx(F.unix_micros("received_at"), 0.5)
    ).first()[0]
    Load(store).add_docs(
        docs.filter(F.col("received_at") <= timestamp_from_micros(cutoff_micros))
    )
    load_documents(Store(spark, store.folder.path), docs)
    return _select_stored_launches(store, "name", "launch_time", "launch_delay_seconds")


def ingest_successive_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the scheduled runs in order, and return each run's high-water marks and counts."""
    store = create_seeded_store(spark, data_dir, out)
    catch_up(store, inputs.api_pages(spark, data_dir))
    return store.load_log.read().select(
        "run_no",
        "mark_before",
        "mark_after",
        "inserted",
        "total_launches",
        "successful_launches",
    )


def ingest_and_publish_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a load, publish the four reports from the same snapshot, and return their headline metrics."""
    store = _seed_store_and_load_pages(spark, data_dir, out)
    return get_headline_metrics(
        publish_reports(store.launches.read(), f"{store.folder.path}/reports")
    )


def insert_absent_launches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert every flown launch in the feed that is not yet stored, including late arrivals.

    Returns the inserted launches; ``is_late`` flags those that an incremental load would have skipped.
    """
    store = create_seeded_store(spark, data_dir, out)
    load = load_documents(store, inputs.launch_docs(spark, data_dir), keep_late=True)
    inserted = select_launch_columns(
        get_loaded_launches(store), "id", "source_id", "name", "launch_time"
    )
    is_late = F.coalesce(
        F.col("launch_time") <= timestamp_from_micros(load.mark), F.lit(False)
    )
    return inserted.withColumnRenamed("source_id", "doc_id").withColumn(
        "is_late", is_late
    )


def reload_quarantined_launches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the feed, then reprocess the quarantined documents that can be repaired from the payload records.

    Returns only the launches inserted by the second load.
    """
    store = create_seeded_store(spark, data_dir, out)
    load_documents(store, inputs.launch_docs(spark, data_dir), keep_late=True)
    reload_commit = store.launches.next_commit()
    reload_quarantine(store, inputs.payload_records(spark, data_dir))
    return store.launches.read(since=reload_commit).selectExpr(
        "id",
        "source_id AS doc_id",
        "name",
        "launch_time",
        "payload_count",
        "total_mass_kg",
    )


def get_loaded_launches(store: Store) -> DataFrame:
    """Return the launches inserted by a load, excluding the seed data."""
    return store.launches.read().filter("source_id IS NOT NULL")


def _seed_store_and_load_pages(
    spark: SparkSession, data_dir: str, out: str | None
) -> Store:
    path = out or scratch_path(spark, "store")
    with scratch_scope(spark):
        store, pages = run_concurrently(
            spark,
            lambda: create_seeded_store(spark, data_dir, path),
            lambda: reland_api_pages(spark, data_dir),
        )
        load_pages(store, pages)
    return store


def _select_stored_launches(store: Store, *columns: str) -> DataFrame:
    launches = store.launches.read().withColumn("is_new", F.isnotnull("source_id"))
    return select_launch_columns(launches, "id", "is_new", *columns)
