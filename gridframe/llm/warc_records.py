"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


class CaptureKey(NamedTuple):
    """The key that identifies a page's record. `copy` is a sequence number that distinguishes exact duplicate rows."""

    page_id: int | None
    sort_key: str
    url: str | None
    copy: int = 0


class Page(NamedTuple):
    """A parsed response or revisit record. Length and digest describe the full payload, which a revisit omits."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _gzip_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=31
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _gzip_record(
        fields, b"software: gridframe\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: CaptureKey, payload: bytes, date: str, original: CaptureKey | None
) -> bytes:
    """Build a response record with its payload or, if `original` is set, a revisit record with only the HTTP header."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture.sort_key, capture.copy, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture.url),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return _gzip_record(fields, block + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.sort_key, original.copy, date),
        "WARC-Refers-To-Target-URI": _target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _gzip_record(fields | revisit_fields, block)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (
            version != _VERSION
            or stream.read(4) != _BLANK_LINE
            or _digest(block) != fields.get("WARC-Block-Digest")
        ):
            raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
        yield fields, block


def read_pages(stream: BinaryIO) -> Iterator[Page]:
    """Yield pages from an uncompressed WARC stream. Raise `ValueError` if a record fails digest validation."""
    for fields, block in _parse_records(stream):
        if (record_type := fields["WARC-Type"]) == "warcinfo":
            continue
        header, _, payload = block.partition(_BLANK_LINE)
        if (
            record_type == "response"
            and _digest(payload) != fields["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"damaged payload in WARC record {fields['WARC-Record-ID']}"
            )
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        yield Page(
            page_id,
            fields["WARC-Target-URI"],
            record_type,
            fields["WARC-Record-ID"],
            refers_to,
            fields.get("WARC-Refers-To"),
            (
                len(payload)
                if record_type == "response"
                else int(header.rpartition(b"Content-Length: ")[2])
            ),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            payload if record_type == "response" else None,
        )
