"""Fetch paginated launch API responses into the landing folder."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import spelled
from missionlake.plans.ingest.pages import opened
from missionlake.runtime.scratch import materialize_with_metrics, scratch_scope
from missionlake.sources.api import LaunchApi
from missionlake.sources.landing import land_pages

logger = logging.getLogger(__name__)

_PAGES_PER_CONNECTION = 1000


class FetchError(RuntimeError):
    """Raised when the API does not return every page. Pages already received are landed but never loaded."""

    def __init__(self, fetch_id: int, page_no: int, status: str) -> None:
        super().__init__(f"Fetch {fetch_id} ended at page {page_no}: {status}")
        self.page_no, self.status = page_no, status


def fetch_pages(
    spark: SparkSession,
    api: LaunchApi,
    landing_dir: str,
    run_no: int,
    fetch_id: int,
    mark: int | None = None,
) -> int:
    """Land the launches after the high-water mark (all launches if it is None) and return the page count.

    The page count is unknown until the last page, so pages are requested in batches that double in size.
    Responses beyond the last page or the first failed page are dropped.

    Pages are written with gzip. These files are not splittable, but capping the batch size bounds their size.
    """
    since = None if mark is None else spelled(mark)
    page_range = range(1, 2)
    while True:
        with scratch_scope(spark):
            pages, metrics = materialize_with_metrics(
                opened(api.responses(spark, page_range, since)).drop(
                    "documents", "doc_count", "copy_no"
                ),
                stop=F.min(
                    F.when(
                        F.col("page_status") != "continues",
                        F.struct("page_no", "page_status"),
                    )
                ),
            )
            last_page, status = metrics["stop"] or (page_range[-1], "continues")
            to_land = pages.filter(F.col("page_no") <= last_page).drop("page_status")
            land_pages(
                to_land.withColumns(
                    {"fetch_id": F.lit(fetch_id), "run_no": F.lit(run_no)}
                ),
                landing_dir,
                "gzip",
            )
        logger.info("Fetch %d has landed pages up to %d", fetch_id, last_page)
        if status == "complete":
            return last_page
        if status != "continues":
            raise FetchError(fetch_id, last_page, status)
        batch_size = min(
            max(2 * len(page_range), api.connections),
            api.connections * _PAGES_PER_CONNECTION,
        )
        page_range = range(page_range.stop, page_range.stop + batch_size)
