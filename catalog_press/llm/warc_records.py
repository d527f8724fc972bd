"""Encode and decode WARC 1.1 records (ISO 28500), each as a separate gzip member to allow random access."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + _BLANK_LINE
)
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """The fields of a WARC record. A revisit has no payload, only the digest of the payload it refers to."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to_record: str | None
    payload_digest: str
    payload: bytes | None


def record_id(page_id: int | None, payload_digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response without reading it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{payload_digest}')}>"


def encode(record: Record, payload_length: int, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % payload_length + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if record.url is None
            else quote(record.url, safe=string.punctuation)
        ),
        "WARC-Profile": record.refers_to_record and _REVISIT_PROFILE,
        "WARC-Refers-To": record.refers_to_record,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record.payload_digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Page-ID": record.page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def decode(member: bytes) -> Record:
    """Parse one record, raising an error if it is incomplete or its payload does not match the declared digest."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("The bytes are not one whole WARC record")

    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = (
        None
        if fields["warc-type"] == REVISIT
        else body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]
    )
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not have its digest"
        )
    return Record(
        page_id=int(fields["page-id"]) if "page-id" in fields else None,
        url=(
            None
            if fields["warc-target-uri"] == _PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        record_type=fields["warc-type"],
        record_id=fields["warc-record-id"],
        refers_to_record=fields.get("warc-refers-to"),
        payload_digest=digest,
        payload=payload,
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
