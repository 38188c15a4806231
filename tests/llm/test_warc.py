"""Test WARC full scans and record lookups using synthetic pages and simulated file corruption."""

import hashlib
import io
from base64 import b32encode
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from missionlake.llm import jobs, warc, warc_records
from missionlake.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.texts import EDGE_CASE_TEXTS, SCHEMAS, make_df, random_text, read_rows

COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    random_text(100_000, 1),
    *["<p>a copy</p>"] * 60,
]
PAGES = [
    *(
        (100 - index, f"https://example.org/{index}", html)
        for index, html in enumerate(HTML)
    ),
    *[(0, None, "twice")] * 2,
    (-5, "https://example.org/a b\r\nWARC-Type: revisit", "one"),
    (None, "", "one"),
    (None, None, "only without an id"),
]


def expected_warc_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                id
                for id, _, other_html in pages
                if (other_html or "") == (html or "") and id is not None
            ),
            default=page_id,
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def test_archives_sample_pages(spark, sample_dir):
    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    assert Counter(jobs.page_archive(spark, sample_dir).collect()) == Counter(
        expected_warc_records(pages)
    )


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_edge_case_pages_round_trip_via_scan_lookup_and_standard_zstd(
    spark, tmp_path, either_size, least_bytes
):
    pages_df = make_df(spark, PAGES, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    warc.write_archive(
        pages_df,
        str(tmp_path),
        least_revisit_bytes=least_bytes,
        frame_bytes=2000,
        bundle_bytes=1000,
    )
    records = warc.read_archive(spark, str(tmp_path)).collect()
    assert Counter(tuple(row[name] for name in COLUMNS) for row in records) == Counter(
        expected_warc_records(PAGES, least_bytes)
    )
    payloads = {row.record_id: row.payload for row in records}
    resolved = (
        (row.page_id, payloads[row.refers_to_record or row.record_id].decode())
        for row in records
    )
    assert Counter(resolved) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )

    lookup_ids = {row.record_id for row in records[::3]}
    lookup_df = make_df(
        spark, [(id,) for id in [*lookup_ids, "unknown", None]], "record_id string"
    )
    fetched_df = warc.fetch_records(lookup_df, str(tmp_path))
    assert Counter(fetched_df.collect()) == Counter(
        row for row in records if row.record_id in lookup_ids
    )

    concatenated = io.BytesIO(
        b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert set(warc_records.parse_records(decompressed)) == set(records)


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    writer = SeekableWriter()
    for content in (b"first frame", b"second frame"):
        writer.add_frame(content)
    archive_bytes = b"".join(writer.parts())
    corrupt_reader = SeekableReader(
        pa.BufferReader(archive_bytes.replace(b"first", b"fir5t"))
    )
    assert corrupt_reader[1] == b"second frame"
    with pytest.raises(ValueError, match="Frame 0"):
        corrupt_reader[0]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(archive_bytes[:-1]))
