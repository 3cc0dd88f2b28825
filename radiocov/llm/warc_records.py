"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

RECORD_SCHEMA = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "captured_at": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "payload_bytes": "bigint",
    "payload": "binary",
}
"""Schema of a parsed record. Digest and length describe the full payload, even for revisits."""

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"


def record_id(key: bytes) -> str:
    """Derive a record ID (a UUID URN) from the record's unique digest."""
    return uuid.UUID(bytes=key[:16], version=5).urn


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _encode_target_uri(url: bytes | None) -> str:
    """Percent-encode a URL to prevent header injection through line breaks."""
    return quote(url, string.punctuation) if url else _DEFAULT_URL


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _HEADER_TERMINATOR


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    stop = data.index(_HEADER_TERMINATOR, start)
    lines = (
        line.partition(":") for line in data[start:stop].decode().split("\r\n")[1:]
    )
    return {name: value.strip() for name, _, value in lines}, stop + len(
        _HEADER_TERMINATOR
    )


def format_record(page: dict, captured_at: str) -> bytes:
    """Serialise a page as a response record, or as a revisit if it has an ``original_key``."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if page["original_key"] else "response",
        "WARC-Record-ID": f"<{record_id(page['key'])}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["original_key"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_id(page['original_key'])}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": captured_at,
        }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(frame: bytes, start: int) -> tuple[tuple, int]:
    """Parse the record at offset ``start`` of a frame, verifying the digest of a response payload.

    Return a row matching ``RECORD_SCHEMA`` and the offset of the next record.
    """
    fields, block_start = _parse_header(frame, start)
    http_headers, payload_start = _parse_header(frame, block_start)
    stop = block_start + int(fields["Content-Length"])
    warc_id = fields["WARC-Record-ID"][1:-1]
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    payload = None
    size = int(http_headers["Content-Length"])
    if fields["WARC-Type"] == "response":
        payload = frame[payload_start:stop]
        if (_base32(hashlib.sha1(payload).digest()), len(payload)) != (digest, size):
            raise ValueError(
                f"the payload of {warc_id} is not the one that was written"
            )
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    metadata = (
        fields["WARC-Type"],
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Date"],
    )
    refers_to = fields.get("WARC-Refers-To", "")[1:-1] or None
    return (warc_id, *metadata, refers_to, digest, size, payload), stop + len(
        _HEADER_TERMINATOR
    )


def parse_frame(frame: bytes) -> Iterator[tuple]:
    offset = 0
    while offset < len(frame):
        record, offset = parse_record(frame, offset)
        yield record
