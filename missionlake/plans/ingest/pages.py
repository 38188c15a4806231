"""Extract documents from paginated API responses.

A fetch spans page 1 through the first page that reports no next page. If any page in that range is
missing, failed or unparseable, the fetch delivers no documents: loading a partial fetch would advance
the high-water mark past launches that were never loaded.

Each response body is parsed once, in the task that reads it, and is never shuffled. Completeness is
then determined from one small metadata row per page. A backfill is a single fetch of unbounded size,
so even the metadata rows are not collected into one partition per fetch.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from missionlake.functions import json_values
from missionlake.functions.json_values import let
from missionlake.operators.sequences import Sequences, agg_preceding, agg_overall
from missionlake.runtime.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_path,
)
from missionlake.schema import BOOLEAN, TEXT
from missionlake.sources import inputs
from missionlake.sources.landing import land_pages, read_landed_pages
from missionlake.sources.store import FAILED_FETCHES_SCHEMA
from missionlake.sources.tables import PublishedTable

logger = logging.getLogger(__name__)

# Maximum number of excluded pages whose keys are broadcast in a join.
BROADCAST_PAGES = 500_000
_PAGE_KEY = ["fetch_id", "page_no", "copy_no"]
# Page metadata needed to check fetch completeness.
PAGE_COLUMNS = (*_PAGE_KEY, "run_no", "page_status", "doc_count")
# Status of a fetch processed by an earlier load. It sorts before all other statuses, so it takes precedence.
_STATUS_CLOSED = "already_closed"


def opened(pages: DataFrame) -> DataFrame:
    """Parse each page, adding ``documents`` (JSON strings), ``doc_count``, ``page_status`` and ``copy_no``.

    The status is request_failed, bad_body, continues or complete. ``copy_no`` distinguishes duplicates
    of a page and is stable only after the rows are materialized.
    """
    return pages.selectExpr(
        "*",
        f"inline(array(IF(http_status < 400, {_parse_envelope_sql('body')}, NULL)))",
    ).selectExpr(
        *pages.columns,
        "monotonically_increasing_id() AS copy_no",
        "docs AS documents",
        "coalesce(array_size(docs), 0) AS doc_count",
        """CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
                WHEN docs IS NULL THEN 'bad_body'
                WHEN hasNextPage THEN 'continues' ELSE 'complete' END AS page_status""",
    )


def _parse_envelope_sql(body: str) -> str:
    """Build SQL to extract ``docs`` and ``hasNextPage`` from a body; ``docs`` is null if it is malformed.

    The fast parse is used only when every element is guaranteed to be an unaltered JSON object, with
    VARIANT parsing as the fallback. The fast parse would mistake a string starting with a brace for an
    object, and render a number that overflows a double as "Infinity".
    """
    fast_parse_sql = json_values.parse_struct(
        body, StructType().add("docs", ArrayType(TEXT)).add("hasNextPage", BOOLEAN)
    )
    is_fast_parse_safe = rf"""
        forall(cheap.docs, doc -> startswith(doc, '{{') AND NOT contains(doc, 'Infinity"'))
        AND NOT contains({body}, '"{{') AND NOT contains({body}, r'\u007')"""
    variant_parse_sql = let(
        "page",
        f"try_cast({json_values.parse_variant(body)} AS STRUCT<docs: VARIANT, hasNextPage: VARIANT>)",
        """struct(
            IF(page IS NOT NULL AND page.docs IS NULL, array(),
               transform(try_cast(page.docs AS ARRAY<VARIANT>), doc -> to_json(doc))) AS docs,
            to_json(page.hasNextPage) = 'true' AS hasNextPage)""",
    )
    return let(
        "cheap", fast_parse_sql, f"IF({is_fast_parse_safe}, cheap, {variant_parse_sql})"
    )


def unpacked(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``document``; a page with none yields one row with a null ``doc_index``.

    The ``damage`` column of landed pages is preserved.
    """
    metadata_columns = [*PAGE_COLUMNS, *({"damage"} & set(pages.columns))]
    return opened(pages).select(
        *metadata_columns,
        F.posexplode_outer("documents").alias("doc_index", "document"),
    )


def select_page_rows(rows: DataFrame) -> DataFrame:
    """Select one row of ``PAGE_COLUMNS`` per page from the output of ``unpacked``."""
    return rows.filter(
        "fetch_id IS NOT NULL AND (doc_index IS NULL OR doc_index = 0)"
    ).select(*PAGE_COLUMNS)


def build_page_ledger(pages: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add the fetch's ``status`` and ``stop_page``, plus ``is_first``, ``is_repeat`` and ``is_counted``, to each page.

    A fetch stops at the lowest-numbered page that is missing or does not continue. See
    ``Sequences.of`` for ``row_count``.
    """
    stop_sql = """
        CASE WHEN page_no > greatest(previous, 0) + 1L
             THEN struct(greatest(previous, 0) + 1 AS page, 'missing_page' AS status)
             WHEN page_no >= 1 AND page_status != 'continues'
             THEN struct(page_no AS page, page_status AS status) END"""
    page_sequences = (
        Sequences.of(pages, ["fetch_id"], ["page_no", "copy_no"], row_count)
        .with_running(previous=agg_preceding(F.max, "page_no"))
        .with_running(
            stop=agg_overall(F.min, F.expr(stop_sql)),
            last_page=agg_overall(F.max, "page_no"),
        )
    )
    return page_sequences.rows.selectExpr(
        *pages.columns,
        "coalesce(stop.status, 'missing_page') AS status",
        "coalesce(stop.page, greatest(last_page, 0) + 1) AS stop_page",
        "previous IS NULL AS is_first",
        "previous <=> page_no AS is_repeat",
        "status = 'complete' AND page_no >= 1 AND page_no <= stop_page AND NOT is_repeat AS is_counted",
    )


@dataclass(frozen=True)
class ResolvedFetches:
    """Result of ``resolve_fetches``: the ``delivered`` rows, the page ``ledger``, and fetch and page counts."""

    delivered: DataFrame
    ledger: DataFrame
    complete: int
    incomplete: int
    waiting_pages: int

    @property
    def outcomes(self) -> DataFrame:
        first_pages = self.ledger.filter(f"is_first AND status != '{_STATUS_CLOSED}'")
        return first_pages.select("fetch_id", "run_no", "status", "stop_page")

    @property
    def failed(self) -> DataFrame:
        return self.outcomes.filter("status != 'complete'")

    def waiting(self, rows: DataFrame) -> DataFrame:
        """Filter ``unpacked`` rows to fetches that stopped at a missing page."""
        return _join_on_page_key(
            rows,
            self.ledger.filter("status = 'missing_page'"),
            self.waiting_pages,
            "left_semi",
        )


def resolve_fetches(
    rows: DataFrame, row_count: int | None = None, closed: DataFrame | None = None
) -> ResolvedFetches:
    """Determine which ``unpacked`` rows were delivered. The rows must be materialized and may have extra columns.

    Fetches whose ``fetch_id`` is in ``closed`` are excluded from both the delivered rows and the counts.
    """
    pages = select_page_rows(rows)
    if closed is not None:
        closed_markers = closed.selectExpr(
            "fetch_id",
            "1 AS page_no",
            "0L AS copy_no",
            f"'{_STATUS_CLOSED}' AS page_status",
        )
        pages = pages.unionByName(closed_markers, allowMissingColumns=True)
    has_excluded_docs = F.expr("NOT is_counted AND doc_count > 0")
    ledger, metrics = materialize_with_metrics(
        build_page_ledger(pages, row_count),
        void=F.count_if(has_excluded_docs),
        complete=F.expr("count_if(is_first AND status = 'complete')"),
        incomplete=F.expr(
            f"count_if(is_first AND status NOT IN ('complete', '{_STATUS_CLOSED}'))"
        ),
        waiting_pages=F.expr("count_if(status = 'missing_page')"),
    )
    delivered = rows.filter("doc_index IS NOT NULL")
    if metrics["void"]:
        delivered = _join_on_page_key(
            delivered, ledger.filter(has_excluded_docs), metrics["void"], "left_anti"
        )
    return ResolvedFetches(
        delivered,
        ledger,
        metrics["complete"],
        metrics["incomplete"],
        metrics["waiting_pages"],
    )


def _join_on_page_key(
    rows: DataFrame, pages: DataFrame, count: int, how: str
) -> DataFrame:
    keys = pages.select(*_PAGE_KEY)
    return rows.join(
        F.broadcast(keys) if count <= BROADCAST_PAGES else keys.hint("merge"),
        _PAGE_KEY,
        how,
    )


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Summarize each fetch's status, stop page, and page and document counts."""
    return (
        build_page_ledger(opened(pages).select(*PAGE_COLUMNS))
        .groupBy("fetch_id", "run_no", "status", "stop_page")
        .agg(
            F.expr("count_if(NOT is_repeat)").alias("pages_landed"),
            F.count_if("is_repeat").alias("repeated_rows"),
            F.expr("count_if(NOT is_repeat AND page_no > stop_page)").alias(
                "ignored_pages"
            ),
            F.expr("sum(IF(is_counted, doc_count, 0))").alias("documents"),
        )
    )


def reland_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived pages as JSON landing files and read them back as the load command does."""
    landing_dir = scratch_path(spark, "landing")
    land_pages(inputs.api_pages(spark, data_dir), landing_dir)
    return read_landed_pages(spark, landing_dir)


def extract_launch_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return one row per delivered document, valid or not, and write failed fetches to a report table."""
    fetches = resolve_fetches(
        *materialize_with_count(unpacked(reland_api_pages(spark, data_dir)))
    )
    report = PublishedTable(
        spark,
        f"{out or scratch_path(spark, 'extract')}/failed_fetches",
        FAILED_FETCHES_SCHEMA,
    )
    report.replace(fetches.failed)
    logger.info(
        "Failed fetches and the pages at which they ended are in %s", report.folder.path
    )
    id_and_name_sql = (
        "try_cast(try_parse_json(document) AS STRUCT<id: BINARY, name: BINARY>)"
    )
    return fetches.delivered.selectExpr(
        "*", f"{id_and_name_sql} AS heading"
    ).selectExpr(
        "fetch_id",
        "page_no",
        "doc_index",
        "run_no",
        "string(heading.id) AS launch_id",
        "string(heading.name) AS launch_name",
        "document",
    )


def audit_fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches failed or have missing pages, and the page at which each fetch stopped."""
    return fetch_completeness(inputs.api_pages(spark, data_dir))
