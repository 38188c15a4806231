"""Storage for launches, their summary, and the audit log and rejected records of each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from missionlake.operators.totals import (
    TOTAL_COLUMNS,
    combine_totals,
    aggregate_launch_totals,
    summary_columns,
)
from missionlake.runtime.files import Location
from missionlake.sources.inputs import TYPED_LAUNCHES_SCHEMA
from missionlake.sources.launches import TYPED_COLUMNS, select_launch_columns
from missionlake.sources.tables import AppendTable, PublishedTable

# Source position of a document: fetch id, page number and index, or just the document id for feed documents.
ORIGIN_COLUMNS = ("source_id", "page_no", "doc_index")
_ORIGIN_SCHEMA = "source_id bigint, page_no int, doc_index int"

SUMMARY_SCHEMA = """
    id int, total_launches bigint, successful_launches bigint, average_payload_mass_kg double,
    average_launch_delay_seconds double, last_updated_utc timestamp_ltz"""

# Metadata populated only by loads. These columns are null for imported launches.
_LOAD_METADATA_SCHEMA = f"{_ORIGIN_SCHEMA}, load_id string, delay_status string, has_zone boolean, source_data string"
_LAUNCHES_SCHEMA = f"{TYPED_LAUNCHES_SCHEMA}, {_LOAD_METADATA_SCHEMA}"
_SUMMARY_WITH_TOTALS_SCHEMA = f"""{SUMMARY_SCHEMA}, mass_sum double, mass_count bigint, delay_sum double,
    delay_count bigint, newest_launch_time timestamp_ltz, commits_covered bigint"""
_QUARANTINE_SCHEMA = f"{_ORIGIN_SCHEMA}, run_no int, turn bigint, id string, status string, reason string, document string"
FAILED_FETCHES_SCHEMA = "fetch_id bigint, run_no int, status string, stop_page int"
_CORRUPT_LINES_SCHEMA = "file string, line_hash bigint, reason string, line string"
_DELAY_NOTICES_SCHEMA = (
    "id string, delay_status string, static_fire_date_utc string, date_utc string"
)
_LOAD_LOG_SCHEMA = """
    load_no bigint, run_no int, mode string, mark_before timestamp_ltz, mark_after timestamp_ltz,
    fetched bigint, invalid bigint, upcoming bigint, not_newer bigint, repeated bigint,
    inserted bigint, total_launches bigint, successful_launches bigint, finished_at timestamp_ltz,
    load_id string, settled_fetches bigint, open_fetches bigint, damaged_lines bigint,
    unreadable_fires bigint, mixed_zones bigint, zoneless_dates bigint"""


class Store:
    """The set of tables under one root folder.

    ``launches`` is append-only, with one row per id. It stores typed columns alongside each document, so that
    the high-water mark, the summary and the headline reports need no JSON parsing. It also stores the raw
    document in ``source_data``, to preserve fields that are not in the schema.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.launches = AppendTable(
            spark, f"{path}/raw_launches.parquet", _LAUNCHES_SCHEMA
        )
        self.summaries = PublishedTable(
            spark, f"{path}/launch_aggregates", _SUMMARY_WITH_TOTALS_SCHEMA
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)
        self.failed_fetches = AppendTable(
            spark, f"{path}/failed_fetches", FAILED_FETCHES_SCHEMA
        )
        self.damaged_lines = AppendTable(
            spark, f"{path}/damaged_lines", _CORRUPT_LINES_SCHEMA
        )
        self.delay_notices = AppendTable(
            spark, f"{path}/delay_notices", _DELAY_NOTICES_SCHEMA
        )
        self.load_log = AppendTable(spark, f"{path}/load_log", _LOAD_LOG_SCHEMA)
        self._summaries_seen: dict[int, tuple[int, int | None]] = {0: (0, None)}

    def create(self) -> Store:
        """Create empty raw and summary tables if they do not exist."""
        self.launches.create()
        self.summaries.create()
        return self

    def import_launches(self, raw_df: DataFrame) -> int:
        """Import ``id``, ``launch_data`` and ``ingested_at`` unchanged from an earlier store.

        The ids in ``raw_df`` must be unique. Ids that are already stored are skipped.
        """
        commit_number = self.launches.next_commit()
        if commit_number:
            raw_df = self.launches.absent(raw_df, ["id"], before=commit_number)
        typed_df = select_launch_columns(
            raw_df, "id", "launch_data", "ingested_at", *TYPED_COLUMNS
        )
        null_metadata = {
            field.name: F.lit(None).cast(field.dataType)
            for field in StructType.fromDDL(_LOAD_METADATA_SCHEMA)
        }
        return self.launches.append(typed_df.withColumns(null_metadata), commit_number)

    def compact(self) -> None:
        """Compact small files in all append-only tables. This is idempotent and leaves the data unchanged."""
        for table, sort_columns in self._appended():
            table.compact(sort_columns)

    def tidy(self) -> None:
        """Compact the latest commits of each table that has accumulated many small ones."""
        for table, sort_columns in self._appended():
            table.tidy(sort_columns)

    def has_logged(self, load_id: str) -> bool:
        """Return whether the load log records this load as finished."""
        return not self.load_log.read().filter(F.col("load_id") == load_id).isEmpty()

    def high_water_mark(self) -> int | None:
        """Return the latest stored launch time in epoch microseconds, or None if there is none."""
        covered, high_water_mark = self._summarized()
        if covered == self.launches.next_commit():
            return high_water_mark
        return (
            self._totals(covered).select(F.unix_micros("newest_launch_time")).first()[0]
        )

    def refresh_summary(self, recompute: bool = False) -> None:
        """Refresh the summary row incrementally from new launches, or from all launches if ``recompute`` is set."""
        totals = self._totals(covered=0 if recompute else self._summarized()[0])
        state_columns = [
            name
            for name in totals.columns
            if name not in ("total_launches", "successful_launches")
        ]
        self.summaries.replace(totals.select(*summary_columns(), *state_columns))

    def summary(self) -> DataFrame:
        """Return the summary row, or an empty DataFrame before the first refresh."""
        return self.summaries.read().select(*StructType.fromDDL(SUMMARY_SCHEMA).names)

    def register(self, database: str | None = None) -> None:
        """Register the current data as ``raw_launches`` and ``launch_aggregates`` for SQL queries.

        Creates temporary views, or persistent catalog tables if ``database`` is given.
        """
        if database is None:
            self.launches.read().createOrReplaceTempView("raw_launches")
            self.summary().createOrReplaceTempView("launch_aggregates")
            return
        self._sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", database)
        tables = {
            "raw_launches": (_LAUNCHES_SCHEMA, self.launches),
            "launch_aggregates": (SUMMARY_SCHEMA, self.summaries),
        }
        for name, (schema, table) in tables.items():
            self._sql(
                f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema})
                    USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION :path""",
                f"{database}.{name}",
                table.folder,
            )
            self._sql("REFRESH TABLE IDENTIFIER(:name)", f"{database}.{name}")

    def _appended(self) -> list[tuple[AppendTable, list[str]]]:
        """Return the append-only tables, each paired with its lookup key columns."""
        return [
            (self.launches, ["id"]),
            (self.quarantine, list(ORIGIN_COLUMNS)),
            (self.failed_fetches, ["fetch_id"]),
            (self.damaged_lines, ["file", "line_hash"]),
            (self.delay_notices, ["id"]),
            (self.load_log, ["load_no"]),
        ]

    def _sql(self, statement: str, name: str, location: Location | None = None) -> None:
        self.spark.sql(
            statement, args={"name": name, "path": location and location.uri}
        )

    def _summarized(self) -> tuple[int, int | None]:
        """Return the number of summarized launch commits and their high-water mark, cached per summary commit."""
        commit_number = self.summaries.next_commit()
        if commit_number not in self._summaries_seen:
            summary_state = self.summaries.read(before=commit_number).selectExpr(
                "commits_covered", "unix_micros(newest_launch_time)"
            )
            self._summaries_seen = {commit_number: tuple(summary_state.first())}
        return self._summaries_seen[commit_number]

    def _totals(self, covered: int) -> DataFrame:
        """Return one row combining the stored totals of the first ``covered`` commits with those of later commits."""
        next_commit = self.launches.next_commit()
        totals = aggregate_launch_totals(
            self.launches.read(since=covered, before=next_commit)
        )
        if covered:
            stored_totals = self.summaries.read().selectExpr(*TOTAL_COLUMNS)
            totals = (
                stored_totals
                if covered == next_commit
                else totals.unionByName(stored_totals).agg(*combine_totals())
            )
        return totals.withColumn("commits_covered", F.lit(next_commit).cast("long"))
