"""Entry point for scheduled loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import timestamp_from_micros
from missionlake.plans.ingest.fetch import FetchError, fetch_pages
from missionlake.plans.ingest.landed import load_landed_pages
from missionlake.plans.ingest.load import Load, load_pages
from missionlake.runtime.scratch import materialized
from missionlake.settings import LoadSettings
from missionlake.sources.api import LaunchApi, HttpPost, http_post, new_fetch_id
from missionlake.sources.landing import read_landed_pages
from missionlake.sources.store import Store

logger = logging.getLogger(__name__)


def fetch_and_load(load: Load, api: LaunchApi, landing_dir: str) -> int:
    """Run a load with a single fetch of the launches after its high-water mark, and return the page count.

    Pages are written to a new subdirectory of ``landing_dir``. If the fetch fails, it is appended to the store's
    failed fetches, the rest of the store is left unchanged, and ``FetchError`` is raised.
    """
    spark, fetch_id = load.store.spark, new_fetch_id()
    fetch_dir = f"{landing_dir}/fetch-{fetch_id}"
    try:
        page_count = fetch_pages(spark, api, fetch_dir, load.number, fetch_id, load.bar)
    except FetchError as error:
        failure_record = {
            "fetch_id": fetch_id,
            "run_no": load.number,
            "status": error.status,
            "stop_page": error.page_no,
        }
        columns = (F.lit(value).alias(name) for name, value in failure_record.items())
        load.store.failed_fetches.append(
            spark.range(1, numPartitions=1).select(*columns)
        )
        raise
    load.add_pages(read_landed_pages(spark, fetch_dir)).finish()
    return page_count


def run_load(
    spark: SparkSession, settings: LoadSettings, post: HttpPost = http_post
) -> DataFrame:
    """Load the landed pages into the store and register its two main tables so they can be queried by name.

    If an API URL is configured, launches after the high-water mark are first fetched with ``post`` into a new
    landing subdirectory, and only that subdirectory is loaded. Otherwise only files added since the last run
    are read, unless ``keep_late`` is set: late-arriving launches may be on any page.

    Returns one row with the load mode, high-water mark, inserted count and the summary from the registered table.
    Failures are logged and re-raised so that the scheduler sees them.
    """
    try:
        store = Store(spark, settings.store)
        if settings.api_url:
            load = Load(store, settings.keep_late)
            fetch_and_load(load, LaunchApi(settings.api_url, post=post), settings.pages)
        elif settings.keep_late:
            load = load_pages(
                store, read_landed_pages(spark, settings.pages), keep_late=True
            )
        else:
            load = load_landed_pages(store, settings.pages)
        store.register(settings.database)
        prefix = f"{settings.database}." if settings.database else ""
        logger.info(
            "The store holds %d launches", spark.table(f"{prefix}raw_launches").count()
        )
    except Exception:
        logger.exception(
            "The load of %s into %s failed", settings.pages, settings.store
        )
        raise
    load_summary = spark.table(f"{prefix}launch_aggregates").select(
        F.lit(load.mode).alias("mode"),
        timestamp_from_micros(load.mark).alias("mark"),
        F.lit(load.counts["inserted"]).cast("long").alias("inserted"),
        "total_launches",
        "successful_launches",
        "average_payload_mass_kg",
        "average_launch_delay_seconds",
    )
    # Materialize the result because the next load overwrites the summary table.
    return materialized(load_summary)
