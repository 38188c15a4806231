"""Streaming jobs over launch versions, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from missionlake.functions.launches import launch_mass
from missionlake.operators.references import resolve_payloads
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.tables import AppendTable, KeyedTable
from missionlake.streaming.runner import (
    Trigger,
    discard,
    assign_unordered_batches,
    replay,
    start_foreach_batch,
)

_STATE_COLUMNS = ("launch_name", "launchpad", "date_utc", "upcoming", "success")


def get_launch_states_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_latest_state``."""
    schema = """
        launch_id string, record_id bigint, received_at timestamp_ltz, launch_name string, launchpad string,
        date_utc string, upcoming boolean, success boolean, first_seen_at timestamp_ltz, ever_flown boolean"""
    return KeyedTable(spark, f"{output_dir}/states", schema, key="launch_id")


def start_latest_state(
    records: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Track each launch's latest version, when it was first seen, and whether it has ever flown.

    Min and max ignore order and duplicates, and are partially aggregated before the shuffle. Late versions are
    always accepted, so there is no watermark, and state is one row per launch. Only affected launches are upserted.
    """
    table = get_launch_states_table(records.sparkSession, output_dir)
    states = (
        records.groupBy("launch_id")
        .agg(
            F.max(F.struct(*inputs.VERSION_ORDER, *_STATE_COLUMNS)).alias("latest"),
            F.min("received_at").alias("first_seen_at"),
            F.expr("bool_or(upcoming IS FALSE)").alias("ever_flown"),
        )
        .select("launch_id", "latest.*", "first_seen_at", "ever_flown")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            discard(batch_df)
        else:
            table.upsert(batch_df, batch_id)

    return start_foreach_batch(
        states, output_dir, upsert_batch, trigger, output_mode="update"
    )


def get_enriched_records_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the output table of ``start_payload_enrichment``."""
    schema = """
        record_id bigint, launch_id string, resolved int, unresolved int, total_mass_kg double,
        customer_count int"""
    return AppendTable(spark, f"{output_dir}/populated", schema)


def start_payload_enrichment(
    records: DataFrame, payloads: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append each flown version once, enriched with its total payload mass and distinct customer count."""
    table = get_enriched_records_table(records.sparkSession, output_dir)
    payload_lookup = payloads.select("payload_id", "mass_kg", "customers")
    distinct_customers_sql = (
        "array_distinct(array_compact(flatten(array_compact(payloads.customers))))"
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            return
        enriched = resolve_payloads(
            table.absent(batch_df, ["record_id"]), "record_id", payload_lookup
        )
        measures = {
            "resolved": F.array_size("payloads"),
            "total_mass_kg": launch_mass(),
            "customer_count": F.array_size(F.expr(distinct_customers_sql)),
        }
        table.append(enriched.withColumns(measures), batch_id)
        table.tidy(["record_id"])

    flown_records = records.filter("NOT upcoming").select(
        "record_id", "launch_id", "payload_ids"
    )
    return start_foreach_batch(flown_records, output_dir, enrich_batch, trigger)


def stream_latest_launch_state(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each launch's latest state, computed from a stream of out-of-order versions."""
    output_dir = out or scratch_path(spark, "state-stream")
    records = inputs.launch_records(spark, data_dir).select(
        "launch_id", *inputs.VERSION_ORDER, *_STATE_COLUMNS
    )
    replay(
        records,
        assign_unordered_batches("record_id"),
        output_dir,
        lambda stream: start_latest_state(stream, output_dir),
    )
    return get_launch_states_table(spark, output_dir).read()


def stream_populate_payloads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate flown versions as they arrive and enrich them with payload mass and customer count."""
    output_dir = out or scratch_path(spark, "payload-stream")
    records = inputs.launch_records(spark, data_dir).select(
        "record_id", "launch_id", "upcoming", "payload_ids"
    )
    payloads = inputs.payload_records(spark, data_dir)
    replay(
        records,
        assign_unordered_batches("record_id"),
        output_dir,
        lambda stream: start_payload_enrichment(stream, payloads, output_dir),
    )
    return get_enriched_records_table(spark, output_dir).read()
