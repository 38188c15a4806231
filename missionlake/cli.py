"""Load rocket-launch records into a store, and report on them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from missionlake.catalog import JOBS, TOPICS
from missionlake.plans.audits.stored import storage_profile
from missionlake.plans.ingest.command import run_load
from missionlake.plans.ingest.landed import get_landing_state_path
from missionlake.plans.ingest.load import reload_quarantine
from missionlake.plans.ingest.records import EXPORT_SINCE, export_launch_pages
from missionlake.plans.reports.adhoc import run_sql_file
from missionlake.plans.reports.headline import REPORTS, publish_reports
from missionlake.runtime.session import get_session
from missionlake.settings import LoadSettings, MissingSettings
from missionlake.sources.inputs import PAYLOAD_RECORDS_SCHEMA, RAW_LAUNCHES_SCHEMA
from missionlake.sources.landing import stream_landed_pages
from missionlake.sources.store import Store
from missionlake.streaming.loads import start_page_load

logger = logging.getLogger(__name__)

_REPORTS = {report.__name__: report for report in REPORTS}


class UsageError(ValueError):
    """The arguments are well formed but cannot be acted on."""


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Wrong usage ends with status 2, and any other failure with its error."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("missionlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingSettings, UsageError) as error:
        parser.error(str(error))


def _load(options: Namespace) -> None:
    """Load new launches from landed pages, or from the API, and refresh the summary."""
    names = ("pages", "store", "api_url", "database", "keep_late")
    settings = LoadSettings.resolve(**{name: getattr(options, name) for name in names})
    run_load(get_session(), settings).show(truncate=False, vertical=True)


def _follow(options: Namespace) -> None:
    """Load pages as they land, once or continuously, all under the mark of the first start."""
    settings = LoadSettings.resolve(pages=options.pages, store=options.store)
    store = Store(get_session(), settings.store)
    trigger = {"processingTime": f"{options.every} seconds"} if options.every else None
    pages = stream_landed_pages(store.spark, settings.pages)
    start_page_load(
        pages, store, get_landing_state_path(store, settings.pages), trigger
    ).awaitTermination()


def _import(options: Namespace) -> None:
    """Take over the id, launch_data and ingested_at of an earlier store from Parquet files."""
    store = Store(get_session(), options.store)
    added = store.import_launches(
        store.spark.read.schema(RAW_LAUNCHES_SCHEMA).parquet(options.table)
    )
    store.refresh_summary()
    logger.info("Imported %d launches", added)


def _repair(options: Namespace) -> None:
    """Load the quarantined documents whose bare payload ids a Parquet table of payloads can fill in."""
    store = _require_store(options)
    reload_quarantine(
        store, store.spark.read.schema(PAYLOAD_RECORDS_SCHEMA).parquet(options.payloads)
    )


def _refresh(options: Namespace) -> None:
    """Recompute the summary from all stored launches."""
    store = _require_store(options)
    store.refresh_summary(recompute=True)
    store.summary().show(truncate=False, vertical=True)


def _compact(options: Namespace) -> None:
    """Merge the small files that loads have left in the store."""
    store = _require_store(options)
    store.compact()
    storage_profile(store).show(truncate=False, vertical=True)


def _export(options: Namespace) -> None:
    """Replace a folder of pages with the source's launches after a date, in the form that load reads."""
    export_launch_pages(
        get_session(),
        options.data_dir,
        options.folder,
        options.since,
        populated=not options.bare_ids,
    )


def _report(options: Namespace) -> None:
    """Give one of the four headline reports."""
    _save_or_show(
        _REPORTS[options.name](_require_store(options).launches.read()), options
    )


def _publish(options: Namespace) -> None:
    """Replace the four report tables below a folder, all from one state of the store."""
    publish_reports(_require_store(options).launches.read(), options.folder)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL file against raw_launches and launch_aggregates."""
    store = _require_store(options)
    store.register()
    _save_or_show(run_sql_file(store.spark, options.file, dict(options.set)), options)


def _run(options: Namespace) -> None:
    """Run a job on a folder of input tables."""
    job = JOBS[options.job]
    if options.out and "out" not in inspect.signature(job).parameters:
        raise UsageError(
            f"{options.job} keeps no tables of its own; use --save for its result"
        )
    _save_or_show(
        job(
            get_session(),
            options.data_dir,
            **({"out": options.out} if options.out else {}),
        ),
        options,
    )


def _jobs(_: Namespace) -> None:
    """List the jobs."""
    for topic, jobs in TOPICS.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}")


def _require_store(options: Namespace) -> Store:
    store = Store(get_session(), options.store)
    if not store.launches.folder.exists():
        raise UsageError(f"there is no store at {options.store}")
    return store


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="missionlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        return added

    loading, stored, result = (ArgumentParser(add_help=False) for _ in range(3))
    loading.add_argument(
        "--pages", help="the landing folder; default $MISSIONLAKE_PAGES"
    )
    loading.add_argument(
        "--store", help="the store's folder; default $MISSIONLAKE_STORE"
    )
    stored.add_argument("--store", required=True, help="the store's folder")
    result.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    result.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    result.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --save",
    )

    load = command(_load, loading)
    load.add_argument(
        "--api-url",
        help="fetch from this query endpoint first; default $MISSIONLAKE_API_URL",
    )
    load.add_argument(
        "--database",
        help="name both tables in this catalog database; default $MISSIONLAKE_DATABASE",
    )
    load.add_argument(
        "--keep-late",
        action="store_true",
        help="also store launches at or before the mark",
    )
    command(_follow, loading).add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for pages"
    )
    command(_import, stored).add_argument("table")
    command(_repair, stored).add_argument("payloads")
    command(_refresh, stored)
    command(_compact, stored)
    export = command(_export)
    export.add_argument("data_dir")
    export.add_argument("folder")
    export.add_argument("--since", default=EXPORT_SINCE, metavar="DATE")
    export.add_argument(
        "--bare-ids", action="store_true", help="list payloads by their ids alone"
    )
    command(_report, stored, result).add_argument("name", choices=_REPORTS)
    command(_publish, stored).add_argument("folder")
    sql = command(_sql, stored, result)
    sql.add_argument("file")
    sql.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind :NAME",
    )
    run = command(_run, result)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--out",
        metavar="FOLDER",
        help="keep the tables that the job writes in this folder",
    )
    command(_jobs)
    return parser
