"""Load launches: validate, quarantine, deduplicate, append and refresh the summary.

Documents are validated once and materialized to scratch with their validation result, their origin (``source_id``,
``page_no``, ``doc_index``) and a ``turn`` that, together with the origin, defines delivery order. Every later step
is idempotent, so a load interrupted at any point can be recovered by rerunning it.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.functions.instants import timestamp_from_micros, has_timezone, spelled
from missionlake.functions.launches import delay_status
from missionlake.operators.validation import validate_documents, to_stored_json
from missionlake.plans.ingest.documents import repair_docs
from missionlake.plans.ingest.pages import ResolvedFetches, resolve_fetches, unpacked
from missionlake.runtime.concurrency import run_concurrently
from missionlake.runtime.files import Location
from missionlake.runtime.scratch import (
    materialized,
    materialize_with_metrics,
    scratch_scope,
)
from missionlake.sources.launches import select_launch_columns, with_typed_columns
from missionlake.sources.store import ORIGIN_COLUMNS, Store

logger = logging.getLogger(__name__)

DELIVERY_ORDER = ("turn", *ORIGIN_COLUMNS)
_RAW_DATE_COLUMNS = ("launch.static_fire_date_utc", "launch.date_utc")
# Metrics computed over the launches inserted by a load.
_INSERT_METRICS = {
    "inserted": "count(*)",
    "unreadable_fires": "count_if(delay_status = 'unreadable')",
    "mixed_zones": "count_if(delay_status = 'mixed_zones')",
    "zoneless_dates": "count_if(NOT has_zone)",
}
_PAGE_METRICS = ("settled_fetches", "open_fetches", "damaged_lines")
_LOAD_METRICS = (
    "fetched",
    "invalid",
    "upcoming",
    "not_newer",
    "repeated",
    *_INSERT_METRICS,
    *_PAGE_METRICS,
)


def validate_feed_docs(docs: DataFrame, mark: int | None = None) -> DataFrame:
    """Validate document feed rows and add their arrival order."""
    deliveries = docs.selectExpr(
        "run_no",
        "unix_micros(received_at) AS turn",
        "doc_id AS source_id",
        "int(NULL) AS page_no",
        "int(NULL) AS doc_index",
        "doc AS document",
    )
    return _validate_deliveries(deliveries, mark)


def validate_page_docs(pages: DataFrame, mark: int | None = None) -> DataFrame:
    """Explode pages into documents, validate them and add their delivery order."""
    return _validate_page_rows(unpacked(pages), mark)


def _validate_page_rows(df: DataFrame, mark: int | None) -> DataFrame:
    return _validate_deliveries(
        df.selectExpr("*", "bigint(run_no) AS turn", "fetch_id AS source_id"), mark
    )


def _validate_deliveries(deliveries: DataFrame, mark: int | None) -> DataFrame:
    """Add the validation result and typed columns.

    Raw text is retained only for rejected and admitted rows. Admitted rows also get the normalized JSON to store.
    """
    return (
        with_typed_columns(validate_documents(deliveries), "launch")
        .withColumns(
            {
                "id": F.col("launch_id"),
                "launch_data": F.when(
                    admission_status(mark) == "admitted", to_stored_json()
                ),
                "source_data": F.when(
                    admission_status(mark) == "admitted", F.col("document")
                ),
                "delay_status": delay_status(
                    *_RAW_DATE_COLUMNS, ("static_fire_time", "launch_time")
                ),
                "has_zone": has_timezone("launch.date_utc"),
            }
        )
        .withColumn("document", F.expr("IF(status = 'valid', NULL, document)"))
        .drop("launch", "launch_id")
    )


def admission_status(mark: int | None) -> Column:
    """Classify a validated row before deduplication: invalid, upcoming, not_newer or admitted."""
    return F.expr(
        f"""CASE WHEN status != 'valid' THEN 'invalid' WHEN upcoming THEN 'upcoming'
                 WHEN unix_micros(launch_time) <= {"NULL" if mark is None else mark} THEN 'not_newer'
                 ELSE 'admitted' END"""
    )


def record_failed_fetches(
    store: Store, fetches: ResolvedFetches, pages_may_follow: bool = False
) -> None:
    """Record failed fetches in the store. With ``pages_may_follow``, a missing page is not yet a failure."""
    if not fetches.incomplete:
        return
    failed_df = (
        fetches.failed.filter("status != 'missing_page'")
        if pages_may_follow
        else fetches.failed
    )
    if inserted_count := store.failed_fetches.append_absent(failed_df, ["fetch_id"]):
        logger.warning(
            "%d fetches failed; see %s",
            inserted_count,
            store.failed_fetches.folder.path,
        )


class Load:
    """A single load into a store, from reading the high-water mark to refreshing the summary.

    If the store has no launch time yet, the load is a backfill. Otherwise it is incremental and admits only launches
    strictly after the mark. ``keep_late`` disables that cutoff (``bar``) and relies on deduplication by id alone.

    Just before its first insert, a load checkpoints its id and mark in the store. If it is interrupted, the
    next load of the same ``kind`` resumes it. The resumed load must not recompute the mark: launches already
    written would advance it past earlier ones still unwritten. Loads given the same ``mark_note`` share the mark
    of the first one. A caller that might replay a finished load should pass a ``load_id`` and check the log for it.
    """

    def __init__(
        self,
        store: Store,
        keep_late: bool = False,
        run_no: int | None = None,
        mark_note: Location | None = None,
        kind: str = "load",
        load_id: str | None = None,
    ) -> None:
        self.store = store.create()
        self.run_no = run_no
        self.number = store.load_log.next_commit()
        self._mark_note = mark_note
        self._note = (
            store.folder
            / f"marks/unfinished-{kind}{'-of-late-launches' if keep_late else ''}"
        )
        checkpoint = self._unfinished()
        self.is_resumed = bool(checkpoint)
        self.id = checkpoint.get("id") or load_id or uuid4().hex
        self._first_commit = checkpoint.get(
            "first_commit", store.launches.next_commit()
        )
        if mark_note and mark_note.exists():
            self.mark = json.loads(mark_note.read_text())
        elif checkpoint and not self.added().isEmpty():
            self.mark = checkpoint["mark"]
        else:
            self.mark = store.high_water_mark()
        self.bar = None if keep_late else self.mark
        self.mode = "backfill" if self.mark is None else "incremental"
        self.counts: Counter[str] = Counter()
        logger.info(
            "Load %d begins as %s, mark %s", self.number, self.mode, spelled(self.mark)
        )

    def added(self) -> DataFrame:
        """Return the launches this load has inserted so far, including before an interruption."""
        return self.store.launches.read(since=self._first_commit).filter(
            F.col("load_id") == self.id
        )

    def add_docs(self, docs: DataFrame) -> Load:
        """Route document feed rows to the store or to quarantine."""
        with scratch_scope(self.store.spark):
            return self.add_judged(materialized(validate_feed_docs(docs, self.bar)))

    def add_pages(self, pages: DataFrame) -> Load:
        """Route documents from complete fetches to the store or to quarantine."""
        with scratch_scope(self.store.spark):
            return self.add_fetches(
                resolve_fetches(*self.written(validate_page_docs(pages, self.bar)))
            )

    def written(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``unpacked`` rows to scratch and record corrupt lines. Return the rows and their count."""
        corrupt_count = F.count("damage" if "damage" in df.columns else F.lit(None))
        df, metrics = materialize_with_metrics(
            df, size=F.count("*"), damaged=corrupt_count
        )
        if metrics["damaged"]:
            corrupt_df = df.filter("damage IS NOT NULL").selectExpr(
                "damage.*", "xxhash64(damage.line) AS line_hash"
            )
            self.store.damaged_lines.append_absent(corrupt_df, ["file", "line_hash"])
            self.counts["damaged_lines"] += metrics["damaged"]
            logger.warning(
                "%d lines are no pages; see %s",
                metrics["damaged"],
                self.store.damaged_lines.folder.path,
            )
        return df.drop("damage"), metrics["size"]

    def add_fetches(
        self,
        fetches: ResolvedFetches,
        is_judged: bool = True,
        pages_may_follow: bool = False,
    ) -> Load:
        """Load the rows from complete fetches and record the failed fetches."""
        df = fetches.delivered
        run_concurrently(
            self.store.spark,
            lambda: self.add_judged(
                df if is_judged else materialized(_validate_page_rows(df, self.bar))
            ),
            lambda: record_failed_fetches(self.store, fetches, pages_may_follow),
        )
        self.counts.update(
            settled_fetches=fetches.complete, open_fetches=fetches.incomplete
        )
        return self

    def add_judged(self, validated_df: DataFrame) -> Load:
        """Insert the first admitted row for each id not yet in the store, and quarantine rejected rows."""
        outcome = admission_status(self.bar)
        audit_columns = {
            "ingested_at": F.current_timestamp(),
            "load_id": F.lit(self.id),
        }
        admitted_df = validated_df.filter(outcome == "admitted").withColumns(
            audit_columns
        )
        self._take_note()
        *_, outcome_counts = run_concurrently(
            self.store.spark,
            lambda: self.store.launches.append_absent(
                admitted_df, ["id"], DELIVERY_ORDER
            ),
            lambda: self.store.quarantine.append_absent(
                validated_df.filter("status != 'valid'"), ORIGIN_COLUMNS
            ),
            lambda: dict(validated_df.groupBy(outcome).count().collect()),
        )
        self.counts.update(outcome_counts, fetched=sum(outcome_counts.values()))
        return self

    def finish(self) -> Load:
        """Refresh the summary, even if nothing was inserted, and record the load as complete."""
        has_inserts = self.store.launches.has_commit(self._first_commit)
        post_insert_steps = (
            (self._count_added, self._notice_delays) if has_inserts else ()
        )
        run_concurrently(
            self.store.spark, self.store.refresh_summary, *post_insert_steps
        )
        self.counts["repeated"] = max(
            self.counts["admitted"] - self.counts["inserted"], 0
        )
        log_entry = self.store.summaries.read().selectExpr(
            "*",
            f"{self.number}L AS load_no",
            f"'{self.mode}' AS mode",
            "newest_launch_time AS mark_after",
            "last_updated_utc AS finished_at",
            *(f"{self.counts[name]}L AS {name}" for name in _LOAD_METRICS),
        )
        run_columns = {
            "run_no": F.lit(self.run_no).cast("int"),
            "mark_before": timestamp_from_micros(self.mark),
        }
        self.store.load_log.append(
            log_entry.withColumns({**run_columns, "load_id": F.lit(self.id)}),
            self.number,
        )
        if self._note.exists():
            self._note.retire()
        metrics_summary = ", ".join(
            f"{self.counts[name]} {name}" for name in _LOAD_METRICS
        )
        logger.info("Load %d finished: %s", self.number, metrics_summary)
        self.store.tidy()
        return self

    def _unfinished(self) -> dict:
        """Return the checkpoint of an interrupted load of this kind, or ``{}`` if absent or already logged."""
        if not self._note.exists():
            return {}
        checkpoint = json.loads(self._note.read_text())
        if not self.store.has_logged(checkpoint["id"]):
            return checkpoint
        self._note.retire()
        return {}

    def _take_note(self) -> None:
        if self._mark_note and not self._mark_note.exists():
            self._mark_note.create_text(json.dumps(self.mark))
        checkpoint_json = json.dumps(
            {"id": self.id, "first_commit": self._first_commit, "mark": self.mark}
        )
        if self._note.exists() and self._note.read_text() != checkpoint_json:
            self._note.retire()
        if not self._note.exists():
            self._note.create_text(checkpoint_json)

    def _count_added(self) -> None:
        for name, count in zip(
            _INSERT_METRICS, self.added().selectExpr(*_INSERT_METRICS.values()).first()
        ):
            self.counts[name] = count

    def _notice_delays(self) -> None:
        """Record inserted launches that have both dates but no computable delay."""
        notices = self.store.delay_notices
        missing_delay_df = self.added().filter(
            "delay_status IN ('unreadable', 'mixed_zones')"
        )
        notices.append_absent(
            select_launch_columns(missing_delay_df, *notices.schema.names), ["id"]
        )


def load_documents(store: Store, docs: DataFrame, keep_late: bool = False) -> Load:
    """Run an end-to-end load of document feed rows."""
    return Load(store, keep_late).add_docs(docs).finish()


def load_pages(store: Store, pages: DataFrame, keep_late: bool = False) -> Load:
    """Run an end-to-end load of response pages, treating all their runs as one batch."""
    return Load(store, keep_late).add_pages(pages).finish()


def reload_quarantine(store: Store, payloads: DataFrame) -> Load:
    """Reload quarantined documents that become valid once their payload ids are resolved.

    These are now late-arriving records, so the high-water mark does not apply. Their quarantine rows are retained.
    """
    rejected = store.quarantine.read().filter(
        F.col("reason").contains("payloads[]:wrong_type")
    )
    docs = rejected.selectExpr(
        "monotonically_increasing_id() AS doc_id",
        "run_no",
        *DELIVERY_ORDER,
        "document AS doc",
    )
    with scratch_scope(store.spark):
        repaired_df = repair_docs(docs, payloads).filter("outcome = 'repaired'")
        deliveries = repaired_df.selectExpr(
            "run_no", *DELIVERY_ORDER, "doc AS document"
        )
        validated_df = materialized(_validate_deliveries(deliveries, mark=None))
        return (
            Load(store, keep_late=True, kind="repair").add_judged(validated_df).finish()
        )


def catch_up(store: Store, pages: DataFrame) -> None:
    """Load the scheduled runs in ``pages`` in order, each from the high-water mark left by the previous run.

    Documents from all runs are validated together; only the inserts must be sequential.
    Runs already in the store's load log are skipped, so an interrupted catch-up is safe to rerun.
    """
    loaded_runs = [
        row.run_no for row in store.load_log.read().select("run_no").dropna().collect()
    ]
    with scratch_scope(store.spark):
        validated_df = validate_page_docs(
            pages.filter(~F.col("run_no").isin(loaded_runs))
        )
        staged_df, metrics = materialize_with_metrics(
            validated_df, partition_by=["run_no"], size=F.count("*")
        )
        fetches = resolve_fetches(staged_df, metrics["size"])
        record_failed_fetches(store, fetches)
        is_complete = F.col("status") == "complete"
        counts_by_run = fetches.outcomes.groupBy("run_no").agg(
            F.count_if(is_complete), F.count_if(~is_complete)
        )
        for run_no, complete_count, incomplete_count in sorted(counts_by_run.collect()):
            load = Load(store, run_no=run_no)
            load.counts.update(
                settled_fetches=complete_count, open_fetches=incomplete_count
            )
            load.add_judged(
                fetches.delivered.filter(F.col("run_no") == run_no)
            ).finish()
