"""Streaming ingestion. Each micro-batch runs one ``Load``, whose steps are all idempotent."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from missionlake.plans.ingest.landed import FetchLog
from missionlake.plans.ingest.load import Load
from missionlake.plans.ingest.rehearsals import (
    create_seeded_store,
    create_empty_store,
    get_loaded_launches,
)
from missionlake.runtime.files import Location
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.landing import stream_landed_pages
from missionlake.sources.launches import select_launch_columns
from missionlake.sources.store import Store
from missionlake.streaming.runner import (
    Trigger,
    assign_ordered_batches,
    replay,
    start_foreach_batch,
)


def start_page_load(
    pages: DataFrame, store: Store, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Load pages as they land. The high-water mark is captured in the first batch and persists across restarts.

    A fetch may span batches; see ``FetchLog``, which is stored under ``output_dir``. A fetch with a missing page
    is logged there as open rather than reported as failed, because the page may still arrive.
    """
    fetch_log = FetchLog(store, output_dir)
    high_water_mark_file = Location(store.spark, f"{output_dir}/mark")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = fetch_log.resume(
            Load(store, mark_note=high_water_mark_file, kind="page-stream")
        )
        if load.is_resumed or not fetch_log.has_batch(batch_id):
            fetch_log.add(load, batch_df, batch_id)
            load.finish()

    return start_foreach_batch(pages, output_dir, load_batch, trigger)


def start_feed_load(
    docs: DataFrame, store: Store, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Store the first valid, flown document for each id as the feed arrives, and keep the summary up to date.

    A duplicate can arrive years after the original, so no watermark could bound the deduplication state. The
    store's ids serve as that state, and the summary is updated incrementally from each batch's new launches. The
    load id combines the query and batch ids, so a load that finished just before a stop is not logged again.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = f"{query_id or uuid4().hex}-{batch_id}"
        if not store.has_logged(load_id):
            Load(store, keep_late=True, kind="feed-stream", load_id=load_id).add_docs(
                batch_df
            ).finish()

    return start_foreach_batch(docs, output_dir, load_batch, trigger)


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream API pages into a copy of the store and return the newly loaded launches."""
    output_dir = out or scratch_path(spark, "page-stream")
    store = create_seeded_store(spark, data_dir, f"{output_dir}/store")
    pages = inputs.api_pages(spark, data_dir)
    replay(
        pages,
        assign_ordered_batches(pages, "run_no", "fetch_id", "page_no"),
        output_dir,
        start=lambda stream: start_page_load(stream, store, output_dir),
        read=lambda source_dir: stream_landed_pages(spark, source_dir),
        file_format="json",
    )
    return select_launch_columns(
        get_loaded_launches(store),
        "id",
        "name",
        "flight_number",
        "launch_time",
        "launch_delay_seconds",
    )


def stream_launch_aggregates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed and return the incrementally updated summary, counting each launch once despite duplicates."""
    output_dir = out or scratch_path(spark, "feed-stream")
    store = create_empty_store(spark, f"{output_dir}/store")
    docs = inputs.launch_docs(spark, data_dir)
    batch_id_col = assign_ordered_batches(docs, "unix_micros(received_at)", "doc_id")
    replay(
        docs,
        batch_id_col,
        output_dir,
        lambda stream: start_feed_load(stream, store, output_dir),
    )
    if not store.summaries.commits():
        store.refresh_summary()
    return store.summary().drop("last_updated_utc")
