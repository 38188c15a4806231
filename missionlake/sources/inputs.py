"""Readers for the five input tables, each a file or folder at ``<data_dir>/<name>.parquet``.

Schemas are explicit so that jobs do not have to infer them from Parquet footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missionlake.runtime.files import Location, is_within_size_limit
from missionlake.sources.commits import CommitLog
from missionlake.sources.launches import TYPED_COLUMNS

API_PAGES_SCHEMA = """
    fetch_id bigint, page_no int, run_no int, fetched_at timestamp_ltz, http_status int, body string"""
LAUNCH_DOCS_SCHEMA = "doc_id bigint, run_no int, received_at timestamp_ltz, doc string"
RAW_LAUNCHES_SCHEMA = "id string, launch_data string, ingested_at timestamp_ltz"
TYPED_LAUNCHES_SCHEMA = ", ".join(
    [RAW_LAUNCHES_SCHEMA, *map(" ".join, TYPED_COLUMNS.items())]
)
PAYLOAD_RECORDS_SCHEMA = """
    payload_id string, payload_name string, payload_type string, mass_kg double, mass_lbs double,
    orbit string, customers array<string>, nationalities array<string>, manufacturers array<string>"""
LAUNCH_RECORDS_SCHEMA = """
    record_id bigint, received_at timestamp_ltz, launch_id string, launchpad string,
    launch_name string, window_seconds bigint, payload_ids array<string>, date_utc string,
    date_unix bigint, date_local string, date_precision string, static_fire_date_utc string,
    static_fire_date_unix bigint, upcoming boolean, tbd boolean, net boolean, auto_update boolean,
    success boolean, rocket string, flight_number bigint, details string, launch_library_id string,
    cores array<struct<
        core: string, flight: bigint, gridfins: boolean, legs: boolean, reused: boolean,
        landing_attempt: boolean, landing_success: boolean, landing_type: string, landpad: string>>,
    fairings struct<
        reused: boolean, recovery_attempt: boolean, recovered: boolean, ships: array<string>>,
    links struct<
        patch: struct<small: string, large: string>,
        reddit: struct<campaign: string, launch: string, media: string, recovery: string>,
        flickr: struct<small: array<string>, original: array<string>>,
        presskit: string, webcast: string, youtube_id: string, article: string, wikipedia: string>,
    ships array<string>, capsules array<string>"""

# Sort key for the versions of a launch, oldest first.
VERSION_ORDER = ("received_at", "record_id")

# Spark's minimum file split size. Row groups cannot be split and are large for pages, hence the higher value.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PAGE_SPLIT_BYTES = 16 << 20
# Up to this size, a single task is faster than a shuffle.
_SINGLE_TASK_MAX_BYTES = 512 << 10


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses, one row per landed page."""
    return _repartition_if_small(
        _read_table(spark, data_dir, "api_pages", API_PAGES_SCHEMA),
        _MIN_PAGE_SPLIT_BYTES,
    )


def launch_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of individual, unvalidated launch documents."""
    return _repartition_if_small(
        _read_table(spark, data_dir, "launch_docs", LAUNCH_DOCS_SCHEMA),
        _MIN_SPLIT_BYTES,
    )


def raw_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored launches, one JSON document per id, with typed columns if ``data_dir`` is a ``Store``."""
    is_store = (
        CommitLog(Location(spark, f"{data_dir}/raw_launches.parquet")).next_number() > 0
    )
    return _read_table(
        spark,
        data_dir,
        "raw_launches",
        TYPED_LAUNCHES_SCHEMA if is_store else RAW_LAUNCHES_SCHEMA,
    )


def launch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all launch versions received from the source. ``record_id`` may contain duplicates."""
    return _read_table(spark, data_dir, "launch_records", LAUNCH_RECORDS_SCHEMA)


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source's payloads, one row per id."""
    return _read_table(spark, data_dir, "payload_records", PAYLOAD_RECORDS_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").drop("commit")
    )


def _repartition_if_small(df: DataFrame, min_split_bytes: int) -> DataFrame:
    """Repartition a table that is too small to give every core a split, since validation is CPU-bound."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if is_within_size_limit(
        df, parallelism * min_split_bytes
    ) and not is_within_size_limit(df, _SINGLE_TASK_MAX_BYTES):
        return df.repartition(parallelism)
    return df
