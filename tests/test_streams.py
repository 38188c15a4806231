"""Tests for stream recovery from mid-batch failures, and for related records split across micro-batches."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from missionlake.catalog import JOBS, TOPICS
from missionlake.runtime.files import Location
from missionlake.sources import inputs
from missionlake.sources.landing import land_pages, stream_landed_pages
from missionlake.sources.store import Store
from missionlake.streaming.loads import start_feed_load, start_page_load
from tests.builders import make_df, make_launch, make_page

STREAMING_JOBS = [job.__name__ for job in TOPICS["Streams"]]


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    """Run each streaming job twice: as a baseline, and with a failure injected after each table's second commit."""
    base_dir = tmp_path_factory.mktemp("streams")
    original_move_to = Location.move_to

    def move_and_fail(source, target):
        original_move_to(source, target)
        if target.path.startswith(str(base_dir)) and target.path.endswith(
            ("commit=1", "batch=1")
        ):
            raise OSError("made to fail")

    def run_with_retries(job, output_dir=None):
        for failure_count in range(20):
            try:
                return (
                    Counter(
                        JOBS[job](spark.newSession(), awkward_dir, output_dir).collect()
                    ),
                    failure_count,
                )
            except (OSError, StreamingQueryException) as error:
                assert "made to fail" in str(error)
        raise AssertionError("the stream makes no progress")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Location, "move_to", move_and_fail)
        return {
            job: (
                pool.submit(run_with_retries, job),
                pool.submit(run_with_retries, job, f"{base_dir}/{job}"),
            )
            for job in STREAMING_JOBS
        }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_restarts_do_not_lose_or_duplicate_rows(runs, job):
    (baseline, _), (resumed, failure_count) = (future.result() for future in runs[job])
    assert failure_count > 0
    assert resumed == baseline


def test_fetch_is_loaded_only_after_last_page_lands(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")

    def land_and_load(*pages):
        land_pages(make_df(spark, "api_pages", list(pages)), f"{tmp_path}/pages")
        start_page_load(
            stream_landed_pages(spark, f"{tmp_path}/pages"), store, f"{tmp_path}/stream"
        ).awaitTermination()
        return sorted(row.id for row in store.launches.read().collect())

    assert land_and_load(
        make_page(1, 1, [make_launch("newest", "2030-01-01")]),
        make_page(2, 1, [make_launch("a")], more=True),
    ) == ["newest"]
    assert land_and_load(
        make_page(2, 2, [make_launch("b")]), make_page(3, 1, http_status=500)
    ) == ["a", "b", "newest"]
    assert store.summary().first().total_launches == 3
    assert [row.fetch_id for row in store.failed_fetches.read().collect()] == [3]


def test_feed_batch_replayed_after_log_write_is_logged_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = Store(spark, f"{tmp_path}/store")
    docs_df = inputs.launch_docs(spark, awkward_dir)
    docs_df.write.parquet(f"{tmp_path}/feed")

    def run_feed_load(stream_name):
        feed_df = spark.readStream.schema(docs_df.schema).parquet(f"{tmp_path}/feed")
        start_feed_load(feed_df, store, f"{tmp_path}/{stream_name}").awaitTermination()
        return [
            (row.fetched, row.inserted)
            for row in store.load_log.read().orderBy("load_no").collect()
        ]

    def fail(_):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Store, "tidy", fail)
        run_feed_load("first")
    expected_log = [(docs_df.count(), store.launches.read().count())]
    assert run_feed_load("first") == expected_log
    assert run_feed_load("another") == [*expected_log, (docs_df.count(), 0)]
