"""Incrementally load a landing folder, at a cost proportional to the number of new pages.

Spark's file stream tracks which files have been read. A fetch may span files and restarts, so its documents are
buffered, unvalidated, until its last page lands. Once a fetch completes or fails, it is tracked by id only and any
late-arriving pages are ignored. Each document is therefore validated once.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.operators.keyed import prefilter_by_keys
from missionlake.plans.ingest.load import Load
from missionlake.plans.ingest.pages import (
    ResolvedFetches,
    resolve_fetches,
    select_page_rows,
    unpacked,
)
from missionlake.runtime.concurrency import run_concurrently
from missionlake.runtime.files import Location
from missionlake.sources.commits import CommitLog
from missionlake.sources.landing import stream_landed_pages
from missionlake.sources.store import FAILED_FETCHES_SCHEMA, Store
from missionlake.sources.tables import AppendTable, PublishedTable
from missionlake.streaming.runner import start_foreach_batch

_PENDING_SCHEMA = """
    fetch_id bigint, page_no int, copy_no bigint, run_no int, page_status string, doc_count int, doc_index int,
    document string"""
# With at most this many pending pages, the buffer is rewritten as soon as any other page can be evicted.
_SMALL_PAGE_COUNT = 1000


class FetchLog:
    """Fetch state for a stream of pages, persisted under a folder.

    ``open_fetches`` lists fetches that have landed pages but are incomplete, including failed ones.
    """

    def __init__(self, store: Store, folder: str) -> None:
        self.open_fetches = PublishedTable(
            store.spark, f"{folder}/open_fetches", FAILED_FETCHES_SCHEMA
        )
        self.waiting = AppendTable(
            store.spark, f"{folder}/waiting_documents", _PENDING_SCHEMA
        )
        self._closed = AppendTable(
            store.spark, f"{folder}/closed_fetches", FAILED_FETCHES_SCHEMA
        )
        self._progress = CommitLog(Location(store.spark, f"{folder}/progress"))

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self._progress.next_number()

    def resume(self, load: Load) -> Load:
        """Restore a load's counts from the batches it processed before it was interrupted."""
        for latest_commit in self._progress.current()[-1:]:
            progress = json.loads(
                (self._progress.folder / latest_commit.name).read_text()
            )
            counts = Counter(progress["counts"])
            load.counts = (
                counts
                if progress["load_id"] == load.id
                else Counter(open_fetches=counts["open_fetches"])
            )
        return load

    def add(self, load: Load, batch_df: DataFrame, batch_id: int) -> None:
        """Load the fetches completed by a micro-batch of pages. Replaying the latest batch is a no-op."""
        if self.has_batch(batch_id):
            return
        # Hash the batch id into copy_no because duplicates of a page can arrive in different batches.
        new_rows, _ = load.written(
            unpacked(batch_df).withColumn(
                "copy_no", F.expr(f"xxhash64({batch_id}L, copy_no)")
            )
        )
        all_rows = new_rows.unionByName(self.waiting.read(before=batch_id))
        closed_ids = prefilter_by_keys(
            self._closed.read(before=batch_id).select("fetch_id"),
            all_rows,
            ["fetch_id"],
        )
        fetches = resolve_fetches(
            all_rows, select_page_rows(all_rows).count(), closed_ids
        )
        run_concurrently(
            load.store.spark,
            lambda: load.add_fetches(fetches, is_judged=False, pages_may_follow=True),
            lambda: self._list(fetches, batch_id),
            lambda: self._hold(fetches, new_rows, batch_id),
        )
        load.counts["open_fetches"] = self.open_fetches.read().count()
        progress = json.dumps({"load_id": load.id, "counts": load.counts})
        self._progress.replace(
            lambda path: Location(load.store.spark, path).create_text(progress),
            batch_id,
        )
        self._release(fetches, batch_id)
        self._closed.tidy(["fetch_id"])

    def _list(self, fetches: ResolvedFetches, batch_id: int) -> None:
        if not self._closed.has_commit(batch_id):
            self._closed.append(
                fetches.outcomes.filter("status != 'missing_page'"), batch_id
            )
        if not self.open_fetches.has_commit(batch_id):
            previously_failed = self._closed.read(before=batch_id).filter(
                "status != 'complete'"
            )
            self.open_fetches.replace(
                previously_failed.unionByName(fetches.failed).hint("rebalance"),
                batch_id,
            )

    def _hold(
        self, fetches: ResolvedFetches, new_rows: DataFrame, batch_id: int
    ) -> None:
        if fetches.waiting_pages and not self.waiting.has_commit(batch_id):
            self.waiting.append(fetches.waiting(new_rows), batch_id)

    def _release(self, fetches: ResolvedFetches, batch_id: int) -> None:
        """Evict the buffered documents of closed fetches, unless that would rewrite many more pending ones."""
        stale_page_count = (
            select_page_rows(self.waiting.read()).count() - fetches.waiting_pages
        )
        if stale_page_count and fetches.waiting_pages <= max(
            stale_page_count, _SMALL_PAGE_COUNT
        ):
            self.waiting.retain(fetches.waiting, batch_id)
        else:
            self.waiting.tidy()


def get_landing_state_path(store: Store, landing_dir: str) -> str:
    """Return the store path that holds the ``FetchLog`` and stream checkpoint for a landing folder."""
    return f"{store.folder.path}/landings/{sha256(Location(store.spark, landing_dir).uri.encode()).hexdigest()[:16]}"


def load_landed_pages(store: Store, landing_dir: str) -> Load:
    """Run an end-to-end load of the fetches completed since the previous load."""
    pages = stream_landed_pages(store.spark, landing_dir)
    state_path = get_landing_state_path(store, landing_dir)
    fetch_log = FetchLog(store, state_path)
    load = fetch_log.resume(Load(store))
    start_foreach_batch(
        pages, state_path, partial(fetch_log.add, load)
    ).awaitTermination()
    return load.finish()
