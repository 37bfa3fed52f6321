"""Serialize and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
from urllib.parse import quote

# Target URI for pages that have no URL.
_PLACEHOLDER_URI = "about:invalid"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: str | None,
    date: str,
) -> bytes:
    """Serialize a response, or a revisit if ``original_id`` references a record with the same payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_id else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URI, _URI_CHARACTERS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(_VERSION, warc_headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a record into its fields. Raise if it is truncated or fails the payload digest check."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is not whole")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length]
        if _payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} is damaged"
            )
    page_id = fields.get("WARC-Page-ID")
    url = fields["WARC-Target-URI"]
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": None if url == _PLACEHOLDER_URI else url,
        "date": fields["WARC-Date"],
        "payload_digest": digest,
        "original_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }
