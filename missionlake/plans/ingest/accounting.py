"""Dry-run load metrics and audits: report each document's outcome without running the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.functions.instants import elapsed, timestamp_from_micros
from missionlake.plans.ingest.load import (
    admission_status,
    validate_feed_docs,
    validate_page_docs,
)
from missionlake.plans.ingest.pages import PAGE_COLUMNS, resolve_fetches
from missionlake.runtime.concurrency import run_concurrently
from missionlake.runtime.scratch import materialize_with_count
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns


def get_high_water_mark(launches: DataFrame) -> int | None:
    """Return the high-water mark of stored launches in epoch microseconds, or None if no date is parseable."""
    return (
        select_launch_columns(launches, "launch_time")
        .agg(F.unix_micros(F.max("launch_time")))
        .first()[0]
    )


def compute_run_metrics(pages: DataFrame, launches: DataFrame) -> DataFrame:
    """Count each run's pages, documents and document outcomes, treating all runs as a single load.

    Documents are pre-aggregated by id and run, so downstream steps see at most one row per pair.
    A new id counts as inserted once, in the earliest run that delivers it; all other copies are duplicates.
    """
    validated_docs = validate_page_docs(pages).select(
        *PAGE_COLUMNS, "doc_index", "id", "status", "upcoming", "launch_time"
    )
    fetches, high_water_mark = run_concurrently(
        pages.sparkSession,
        lambda: resolve_fetches(*materialize_with_count(validated_docs)),
        lambda: get_high_water_mark(launches),
    )
    outcome_counts = (
        fetches.delivered.withColumn("outcome", admission_status(high_water_mark))
        .groupBy(
            "run_no",
            "outcome",
            F.expr("IF(outcome = 'admitted', id, NULL)").alias("id"),
        )
        .agg(F.count("*").alias("documents"))
        .join(launches.selectExpr("id", "true AS is_stored"), "id", "left")
        .withColumn(
            "is_first",
            F.col("run_no") == F.min("run_no").over(Window.partitionBy("id")),
        )
        .withColumn("is_new", F.expr("outcome = 'admitted' AND is_stored IS NULL"))
    )
    metric_exprs = {
        "fetched": "documents",
        **{
            outcome: f"IF(outcome = '{outcome}', documents, 0)"
            for outcome in ("invalid", "upcoming", "not_newer")
        },
        "already_stored": "IF(is_stored, documents, 0)",
        "duplicate": "IF(is_new, documents - int(is_first), 0)",
        "inserted": "int(is_new AND is_first)",
    }
    per_run = outcome_counts.groupBy("run_no").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in metric_exprs.items())
    )
    pages_per_run = fetches.ledger.groupBy("run_no").agg(
        F.count_if("is_counted").alias("pages")
    )
    return pages_per_run.join(per_run, "run_no", "left").fillna(0, list(metric_exprs))


def find_missed_late_launches(docs: DataFrame, launches: DataFrame) -> DataFrame:
    """Return flown launches in the feed that are not stored and have no document dated after the high-water mark."""
    high_water_mark = timestamp_from_micros(get_high_water_mark(launches))
    flown_docs = validate_feed_docs(docs).filter("status = 'valid' AND NOT upcoming")
    per_id = flown_docs.groupBy("id").agg(
        F.count("*").alias("deliveries"),
        F.max("launch_time").alias("newest"),
        F.min(F.struct("turn", "source_id", "launchpad", "launch_time")).alias("first"),
    )
    return (
        per_id.withColumn("mark", high_water_mark)
        .filter("newest <= mark")
        .join(launches.select("id"), "id", "left_anti")
        .select(
            "id",
            "deliveries",
            F.col("first.source_id").alias("doc_id"),
            "first.launchpad",
            "first.launch_time",
            elapsed("first.launch_time", "mark").alias("seconds_behind"),
        )
    )


def find_rejected_launches(docs: DataFrame, launches: DataFrame) -> DataFrame:
    """Return the launch ids in the feed that had a document rejected, with the outcome of each in ``fate``.

    The outcome is ``stored`` if the id is already in the store, ``recovered`` if the feed also has a valid document
    for the flown launch, and otherwise ``lost``: the launch is missing from all reports until its document is fixed.
    ``last_reason`` and ``last_doc_id`` come from the latest rejection.
    """
    rejection_sql = "IF(status = 'valid', NULL, struct(turn, source_id, reason))"
    per_id = (
        validate_feed_docs(docs)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("count_if(status != 'valid')").alias("rejections"),
            F.expr("count_if(status = 'valid' AND NOT upcoming)").alias(
                "valid_reports"
            ),
            F.expr(f"max({rejection_sql})").alias("last"),
        )
        .filter("rejections > 0")
    )
    return per_id.join(
        launches.selectExpr("id", "true AS is_stored"), "id", "left"
    ).selectExpr(
        "id",
        "CASE WHEN is_stored THEN 'stored' WHEN valid_reports > 0 THEN 'recovered' ELSE 'lost' END AS fate",
        "rejections",
        "valid_reports",
        "last.source_id AS last_doc_id",
        "last.reason AS last_reason",
    )


def get_load_position(launches: DataFrame) -> DataFrame:
    """Return one row with the next load's ``mode`` and high-water ``mark``, and the launch that sets the mark.

    A single launch dated far in the future blocks all correctly dated ones, so check this first when loads
    stop inserting launches. Ties go to the higher id.
    """
    latest_launch_sql = "max(IF(launch_time IS NULL, NULL, struct(launch_time, id)))"
    return select_launch_columns(
        launches, "id", "launch_time", "ingested_at"
    ).selectExpr(
        "IF(count(launch_time) = 0, 'backfill', 'incremental') AS mode",
        "max(launch_time) AS mark",
        f"{latest_launch_sql}.id AS mark_launch_id",
        "count(*) AS launches",
        "count_if(launch_time IS NULL) AS unreadable_dates",
        "count_if(launch_time > ingested_at) AS stored_before_flight",
    )


def store_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark for the next load and the launch that sets it."""
    return get_load_position(inputs.raw_launches(spark, data_dir))


def audit_rejected_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launches that failed validation and whether a valid document recovered them."""
    return find_rejected_launches(
        inputs.launch_docs(spark, data_dir), inputs.raw_launches(spark, data_dir)
    )


def ingest_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered documents by outcome: invalid, upcoming, not newer, already stored, duplicate or inserted."""
    return compute_run_metrics(
        inputs.api_pages(spark, data_dir), inputs.raw_launches(spark, data_dir)
    )


def audit_lost_late_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving launches permanently excluded by the high-water mark, and how far behind it they are."""
    return find_missed_late_launches(
        inputs.launch_docs(spark, data_dir), inputs.raw_launches(spark, data_dir)
    )
