"""Transformations on typed source records: payload resolution, enrichment, upsert and export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import parse_timestamp, instant_sql
from missionlake.functions.launches import delay_status, launch_delay, launch_mass
from missionlake.operators.keyed import first_per_key, last_per_key, prefilter_by_keys
from missionlake.operators.references import as_document_payloads, resolve_payloads
from missionlake.operators.sequences import Sequences, agg_preceding, agg_overall
from missionlake.runtime.files import Location
from missionlake.runtime.scratch import materialized, scratch_path
from missionlake.schema import LAUNCH_SCHEMA
from missionlake.sources import inputs
from missionlake.sources.api import PAGE_SIZE, new_fetch_id
from missionlake.sources.commits import CommitLog
from missionlake.sources.landing import land_pages
from missionlake.sources.launches import select_launch_columns
from missionlake.sources.tables import PublishedTable

EXPORT_SINCE = "2020-01-01T00:00:00Z"

_CORRECTABLE_COLUMNS = ("name", "launchpad", "date_utc", "success")
_CORRECTED_SCHEMA = """
    id string, action string, name string, launchpad string, date_utc string, success boolean,
    record_id bigint, as_of timestamp_ltz"""
_COLUMN_TO_DOCUMENT_FIELD = {
    "launch_id": "id",
    "launch_name": "name",
    "window_seconds": "window",
}


def get_latest_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``launch_id``, ``received_at``, ``record_id`` and ``columns`` for each launch's latest version."""
    projected = records.select("launch_id", *inputs.VERSION_ORDER, *columns)
    return last_per_key(projected, ["launch_id"], inputs.VERSION_ORDER)


def populated_launches(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the latest version of each launch with its payload ids resolved to payload records."""
    latest = get_latest_versions(records, "payload_ids").drop("received_at")
    return resolve_payloads(latest, "launch_id", payloads).select(
        "launch_id",
        "record_id",
        "payloads",
        "unresolved",
        launch_mass().alias("total_mass_kg"),
    )


def compute_launch_delays(records: DataFrame) -> DataFrame:
    """Compute each version's delay in seconds from static fire to launch, with a status explaining nulls."""
    string_cols = ("static_fire_date_utc", "date_utc")
    timestamp_cols = ("fire_time", "launch_time")
    parse_sql = ", ".join(
        f"{instant_sql(column)} AS {alias}"
        for column, alias in zip(string_cols, timestamp_cols)
    )
    delays = records.selectExpr("*", f"inline(array(struct({parse_sql})))").select(
        "record_id",
        "launch_id",
        delay_status(*string_cols, timestamp_cols).alias("status"),
        launch_delay(*string_cols, timestamp_cols).alias("launch_delay_seconds"),
    )
    return delays.distinct()


def merge_corrections(target: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each launch's latest flown version into the target, recording the ``action`` taken.

    ``target`` has ``id``, the correctable columns and ``as_of``, the time their values were received.
    A row is updated only if the source version is newer and its values differ. No rows are deleted.
    """
    columns_sql = ", ".join(_CORRECTABLE_COLUMNS)
    flown = records.filter("NOT upcoming").withColumnRenamed("launch_name", "name")
    source = get_latest_versions(flown, *_CORRECTABLE_COLUMNS).selectExpr(
        "launch_id AS id",
        f"struct({columns_sql}) AS offered",
        "received_at",
        "record_id",
    )
    joined = target.selectExpr("id", f"struct({columns_sql}) AS held", "as_of").join(
        source, "id", "full"
    )
    action_sql = """CASE WHEN held IS NULL THEN 'inserted'
                     WHEN received_at > as_of AND offered != held THEN 'updated' ELSE 'kept' END"""
    return joined.withColumn("action", F.expr(action_sql)).selectExpr(
        "id",
        "action",
        *(
            f"IF(action = 'kept', held, offered).{name} AS {name}"
            for name in _CORRECTABLE_COLUMNS
        ),
        "IF(action = 'kept', NULL, record_id) AS record_id",
        "IF(action = 'kept', as_of, received_at) AS as_of",
    )


def paginate_launches(
    records: DataFrame, since: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the launches whose latest version is dated after ``since``, ordered by flight number."""
    filtered = _filter_dated_after(
        get_latest_versions(records, "flight_number", "date_utc"), since
    ).selectExpr(
        "launch_id", "record_id", "flight_number", "flight_number IS NULL AS unnumbered"
    )
    ordered = Sequences.of(
        filtered, [], ["unnumbered", "flight_number", "launch_id"]
    ).with_running(
        ahead=agg_preceding(F.sum, F.lit(1)), launches=agg_overall(F.sum, F.lit(1))
    )
    return ordered.rows.fillna(0, ["ahead"]).selectExpr(
        "launch_id",
        "record_id",
        "flight_number",
        f"ahead DIV {page_size} + 1 AS page_no",
        f"int(ahead % {page_size}) AS doc_index",
        f"page_no * {page_size} < launches AS has_next_page",
    )


def _filter_dated_after(versions: DataFrame, since: str) -> DataFrame:
    return (
        versions.withColumn("since", F.lit(since))
        .filter(parse_timestamp("date_utc") > parse_timestamp("since"))
        .drop("since")
    )


def export_pages(
    records: DataFrame, folder: str, since: str, payloads: DataFrame | None = None
) -> DataFrame:
    """Write the launches after ``since`` as the pages of a new fetch, and return their page positions.

    Overwrites any earlier export to the same folder.

    If ``payloads`` is given, the documents embed their payload records and can be loaded as is. Otherwise
    they list payload ids, like an unpopulated source response. Only ids and flight numbers are sorted; the
    full documents are joined to their positions afterwards.
    """
    positions = materialized(paginate_launches(records, since))
    candidates = prefilter_by_keys(
        _filter_dated_after(records, since), positions, ["record_id"]
    )
    versions = first_per_key(candidates, ["record_id"], ["received_at"]).join(
        positions.select("record_id", "page_no", "doc_index", "has_next_page"),
        "record_id",
    )
    if payloads is None:
        versions = versions.withColumn("payloads", F.col("payload_ids"))
    else:
        versions = resolve_payloads(versions, "record_id", payloads)
        versions = versions.withColumn("payloads", F.expr(as_document_payloads()))
    pages = versions.groupBy("page_no", "has_next_page").agg(
        F.sort_array(
            F.collect_list(
                F.struct("doc_index", _document_struct(versions).alias("doc"))
            )
        ).alias("docs")
    )
    api_pages = pages.selectExpr(
        f"{new_fetch_id()}L AS fetch_id",
        "page_no",
        "1 AS run_no",
        "current_timestamp() AS fetched_at",
        "200 AS http_status",
        "struct(docs.doc AS docs, has_next_page AS hasNextPage) AS body",
    )
    CommitLog(Location(records.sparkSession, folder)).replace(
        partial(land_pages, api_pages)
    )
    return positions.drop("record_id")


def _document_struct(versions: DataFrame) -> Column:
    """Build a struct of the columns that belong to the launch document, aliased to its field names."""
    field_names = {
        column: _COLUMN_TO_DOCUMENT_FIELD.get(column, column)
        for column in versions.columns
    }
    return F.struct(
        *(
            F.col(column).alias(name)
            for column, name in field_names.items()
            if name in LAUNCH_SCHEMA.names
        )
    )


def populate_launch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each launch's payload ids to payload records, preserving their order."""
    records = inputs.launch_records(spark, data_dir)
    return populated_launches(records, inputs.payload_records(spark, data_dir))


def enrich_launch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch delay of every version, with a status that explains a missing delay."""
    return compute_launch_delays(inputs.launch_records(spark, data_dir))


def upsert_corrected_launches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert source corrections into a keyed table, seeded from the stored launches on the first run."""
    table = PublishedTable(
        spark, out or scratch_path(spark, "corrected"), _CORRECTED_SCHEMA
    )
    commit_number = table.next_commit()
    if commit_number:
        target = table.read(before=commit_number)
    else:
        stored = inputs.raw_launches(spark, data_dir).withColumnRenamed(
            "ingested_at", "as_of"
        )
        target = select_launch_columns(stored, "id", "as_of", *_CORRECTABLE_COLUMNS)
    table.replace(
        merge_corrections(target, inputs.launch_records(spark, data_dir)), commit_number
    )
    return table.read().drop("as_of")


def export_launch_pages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    since: str = EXPORT_SINCE,
    populated: bool = False,
) -> DataFrame:
    """Export the launches after ``since`` in pages of 50, and return each launch's page position.

    ``populated`` embeds the payload records. Without it, a load would quarantine any launch that has payloads.
    """
    payloads = inputs.payload_records(spark, data_dir) if populated else None
    return export_pages(
        inputs.launch_records(spark, data_dir),
        out or scratch_path(spark, "export"),
        since,
        payloads,
    )
