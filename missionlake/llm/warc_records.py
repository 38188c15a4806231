"""Serialize and parse WARC 1.1 (ISO 28500) records: responses, and revisits that reference a response's payload."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that are valid in a URI and are not percent-encoded.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. Size and digest describe the full payload, which only response records contain."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def serialize_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> tuple[str, bytes]:
    """Return the id and bytes of a page's record: a revisit if ``original`` is given, otherwise a response."""
    digest = _payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += _BLANK_LINE if original else _BLANK_LINE + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return fields["WARC-Record-ID"], _BLANK_LINE.join(
        ["\r\n".join(lines).encode(), block, b""]
    )


def parse_records(content: bytes, offset: int = 0) -> Iterator[Record]:
    """Yield consecutive records starting at ``offset``. Raise ``ValueError`` on a payload digest mismatch."""
    while offset < len(content):
        if not content.startswith(b"WARC/", offset):
            raise ValueError(f"No record starts at byte {offset}.")
        fields, block_start = _parse_header(content, offset)
        http_fields, body_start = _parse_header(content, block_start)
        block_end = block_start + int(fields["content-length"])
        payload = (
            content[body_start:block_end] if fields["warc-type"] == "response" else None
        )
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and _payload_digest(payload) != digest:
            raise ValueError(f"The payload of {fields['warc-record-id']} is damaged.")
        yield Record(
            record_id=fields["warc-record-id"],
            record_type=fields["warc-type"],
            page_id=_parse_optional_int(fields.get("page-id")),
            url=(
                None
                if fields["warc-target-uri"] == _NO_URL
                else fields["warc-target-uri"]
            ),
            payload_bytes=(
                int(http_fields["content-length"]) if payload is None else len(payload)
            ),
            payload_digest=digest,
            refers_to=_parse_optional_int(fields.get("refers-to-page-id")),
            refers_to_record=fields.get("warc-refers-to"),
            payload=payload,
        )
        offset = block_end + len(_BLANK_LINE)


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields after the start line, keyed by lowercase name, and the offset past the header."""
    end = content.index(_BLANK_LINE, start)
    lines = (
        line.partition(":") for line in content[start:end].decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, end + len(
        _BLANK_LINE
    )


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _make_record_id(page: Page, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page.page_id} {digest} {page.url}').urn}>"


def _uri(page: Page) -> str:
    return quote(page.url, _URI_CHARACTERS) if page.url else _NO_URL


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
