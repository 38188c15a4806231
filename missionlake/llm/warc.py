"""Read and write web pages as WARC archives stored in seekable Zstandard bundles.

Records are grouped into frames, which compress far better than single records while keeping random access cheap.
The archive index maps each record id to its bundle, its frame and its offset within that frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.llm import warc_records
from missionlake.llm.seekable import SeekableReader, SeekableWriter
from missionlake.llm.shared_files import SharedFolder
from missionlake.llm.tasks import Columns, map_partitions
from missionlake.llm.warc_records import Page, Record
from missionlake.operators.joins import SaltedRows, null_safe_join
from missionlake.operators.keyed import sifted
from missionlake.runtime.scratch import materialize_with_count

_INDEX_SCHEMA = (
    "record_id string, page_id bigint, file string, frame int, offset int, length int"
)
_RECORD_SCHEMA = """
    record_id string, record_type string, page_id bigint, url string, payload_bytes bigint, payload_digest string,
    refers_to bigint, refers_to_record string, payload binary"""

# Approximate size of each batch of records that a task returns to Spark.
_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD = 512
# A bundle's index stays in memory until it closes. Revisits compress too well for the byte limit alone to bound it.
_RECORDS_PER_BUNDLE = 200_000


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 128 << 20,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (default: now).

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the lowest id, with ties broken by
    URL, is written as a response and the others as revisits. A row with a null id is never a revisit target. Rows
    that match on all three columns produce identical records.

    Null HTML becomes an empty payload, a null or empty URL is written as ``about:blank``, and other URLs are
    percent-encoded where needed. A record is never split across frames, regardless of size. Empty input produces
    an archive with no bundles. Other columns are ignored.
    """
    target = SharedFolder(pages.sparkSession, folder)
    target.create(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bundle, index = SeekableWriter(), []
        for content, entries in _frames(_rows(batches), date, frame_bytes):
            frame = bundle.add_frame(content)
            index += [(*entry, frame) for entry in entries]
            if bundle.size >= bundle_bytes or len(index) >= _RECORDS_PER_BUNDLE:
                yield _write_bundle(target, bundle, index)
                bundle, index = SeekableWriter(), []
        if index:
            yield _write_bundle(target, bundle, index)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # Compare payloads by SHA-256, since the SHA-1 digest stored in the records is vulnerable to crafted collisions.
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    ).withColumn("fingerprint", F.unhex(F.sha2("payload", 256)))
    revisits, revisit_count = materialize_with_count(
        _find_revisits(
            hashed_df.filter(F.length("payload") >= least_revisit_bytes).drop("payload")
        )
    )
    # Only candidate revisits are joined to their original. All other pages are written without a shuffle.
    page_hash = F.xxhash64("page_id", "url")
    candidates, responses = sifted(
        hashed_df, page_hash, revisits.select(page_hash), revisit_count
    )
    joined = null_safe_join(
        candidates, revisits, ["page_id", "url", "fingerprint"], "left"
    )
    records = joined.unionByName(responses, allowMissingColumns=True).drop(
        "fingerprint"
    )
    target.commit(map_partitions(records, write_partition, _INDEX_SCHEMA))


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``file``, ``frame``, and the in-frame ``offset`` and ``length``."""
    return SharedFolder(spark, folder).manifest(spark, _INDEX_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records with the ``Record`` schema, verifying the checksum of every frame and payload."""
    source = SharedFolder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for entry in _rows(batches):
            with source.open(entry["file"]) as stream:
                for content in SeekableReader(stream):
                    yield from warc_records.parse_records(content)

    files, file_count = materialize_with_count(
        read_archive_index(spark, folder)
        .filter("frame = 0 AND offset = 0")
        .select("file")
    )
    return map_partitions(
        files.repartition(max(file_count, 1)),
        lambda batches: _batch_records(read_partition(batches)),
        _RECORD_SCHEMA,
    )


def fetch_records(ids_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``ids_df``, reading only the frames that contain them, once each."""
    source = SharedFolder(ids_df.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for file, file_entries in groupby(_rows(batches), itemgetter("file")):
            with source.open(file) as stream:
                bundle = SeekableReader(stream)
                for frame, frame_entries in groupby(file_entries, itemgetter("frame")):
                    content = bundle[frame]
                    yield from (
                        next(warc_records.parse_records(content, entry["offset"]))
                        for entry in frame_entries
                    )

    locations = read_archive_index(ids_df.sparkSession, folder).join(
        ids_df.select("record_id").distinct(), "record_id"
    )
    sorted_locations = locations.repartition("file").sortWithinPartitions(
        "file", "frame"
    )
    return map_partitions(
        sorted_locations,
        lambda batches: _batch_records(fetch_partition(batches)),
        _RECORD_SCHEMA,
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return pages that duplicate another page's payload, with that ``original``, without shuffling payloads."""
    pages, page_count = materialize_with_count(pages)
    page = F.struct("page_id", "url")
    original = F.min(F.when(F.col("page_id").isNotNull(), page)).alias("original")
    duplicate_groups = (
        pages.groupBy("fingerprint")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    duplicates = SaltedRows(
        pages, ["fingerprint"], ["page_id", "url"], page_count
    ).join(duplicate_groups)
    return duplicates.filter(page != F.col("original")).distinct()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _frames(
    rows: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each frame's content and its index entries as (record id, page id, offset, length) tuples."""
    content, entries = bytearray(), []
    for row in rows:
        original = row["original"] and Page(**row["original"])
        record_id, record = warc_records.serialize_record(
            Page(row["page_id"], row["url"]), row["payload"], original, date
        )
        entries.append((record_id, row["page_id"], len(content), len(record)))
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _write_bundle(
    target: SharedFolder, bundle: SeekableWriter, index: list[tuple]
) -> Columns:
    file_name = target.write("{}.warc.zst", bundle.parts())
    columns = zip(
        ("record_id", "page_id", "offset", "length", "frame"),
        zip(*index, strict=True),
        strict=True,
    )
    return {"file": [file_name] * len(index), **dict(columns)}


def _batch_records(records: Iterator[Record]) -> Iterator[Columns]:
    while True:
        batch, batch_bytes = [], 0
        while batch_bytes < _BATCH_BYTES and (record := next(records, None)):
            batch.append(record)
            batch_bytes += len(record.payload or b"") + _RECORD_OVERHEAD
        if not batch:
            return
        yield dict(zip(Record._fields, zip(*batch, strict=True), strict=True))
