"""Format and parse WARC 1.1 response and revisit records for HTML pages."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

# The standard WARC profile URI for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    def record_id(self, digest: str) -> str:
        """Return a deterministic id for this page and payload, stable across task retries."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.page_id} {digest} {self.url!a}"
        ).urn

    @property
    def target_uri(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else UNKNOWN_URL


class Record(NamedTuple):
    """A parsed WARC record. A revisit omits the ``payload`` but includes its length and digest."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to: int | None
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_bytes bigint, "
    "payload_digest string, refers_to_record string, refers_to bigint, payload binary"
)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def format_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or of a revisit if ``original`` is given."""
    digest = hashlib.sha1(payload).digest()
    record_id = page.record_id(digest.hex())
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original.record_id(digest.hex())}>",
            "WARC-Refers-To-Target-URI": original.target_uri,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_records(frame: bytes, offset: int = 0) -> Iterator[Record]:
    """Yield a frame's records from ``offset``. Raise ValueError on a payload digest mismatch."""
    while offset < len(frame):
        if not frame.startswith(b"WARC/", offset):
            raise ValueError(f"no WARC record starts at offset {offset}")
        fields, block_start = _parse_header(frame, offset)
        http_headers, payload_start = _parse_header(frame, block_start)
        block_end = block_start + int(fields["Content-Length"])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        payload = (
            frame[payload_start:block_end]
            if fields["WARC-Type"] == "response"
            else None
        )
        if payload is not None and hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        page_id = fields.get("Page-ID")
        refers_to = fields.get("Refers-To-Page-ID")
        yield Record(
            record_id=fields["WARC-Record-ID"].strip("<>"),
            record_type=fields["WARC-Type"],
            page_id=page_id and int(page_id),
            url=fields["WARC-Target-URI"],
            payload_bytes=(
                int(http_headers["Content-Length"]) if payload is None else len(payload)
            ),
            payload_digest=digest.hex(),
            refers_to_record=fields.get("WARC-Refers-To", "").strip("<>") or None,
            refers_to=refers_to and int(refers_to),
            payload=payload,
        )
        offset = block_end + len(_BLANK_LINE)
