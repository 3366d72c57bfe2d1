"""Serialize and parse WARC 1.1 (ISO 28500) records. Each record is a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so use this one for pages without a URL.
PLACEHOLDER_URL = "about:blank"
_END_OF_HEADER = b"\r\n\r\n"


class PageKey(NamedTuple):
    """The key that identifies a page. The id is stored in the extension fields `Page-ID` and `Refers-To-Page-ID`.

    `repeat` is the index among exact duplicate rows, which gives each a unique record id.
    """

    page_id: int | None
    url: str
    repeat: int = 0

    def target(self) -> str:
        """Return the URL with whitespace, control characters and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) or PLACEHOLDER_URL

    def record_id(self, digest: str) -> str:
        return _make_record_id(f"{self.page_id} {self.url} {self.repeat} {digest}")


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
    }
    block = b"software: shelfcast\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        {**headers, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: PageKey, payload: bytes, original: PageKey | None, date: str
) -> bytes:
    """Build a response record, or a revisit of `original` (a page with the same payload). Headers are deterministic."""
    digest = base32_sha1(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _build_gzip_member(
        headers, http_header.encode() + (b"" if original else payload)
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a decompressed stream. Raises ValueError on a digest or length mismatch."""
    while version := stream.readline():
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != _END_OF_HEADER:
            raise ValueError("A WARC record is cut off or malformed.")
        _verify_digest(headers, "warc-block-digest", block)
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_END_OF_HEADER)
        is_response = headers["warc-type"] == "response"
        if is_response:
            _verify_digest(headers, "warc-payload-digest", payload)
        page_id, refers_to = (
            headers.get(name) and int(headers[name])
            for name in ("page-id", "refers-to-page-id")
        )
        yield {
            "page_id": page_id,
            "url": headers["warc-target-uri"],
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "refers_to": refers_to,
            "payload_bytes": (
                len(payload)
                if is_response
                else int(_fields(http_header.splitlines()[1:])["content-length"])
            ),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload if is_response else None,
        }


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _END_OF_HEADER + block + _END_OF_HEADER, wbits=31
    )


def _fields(lines) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if headers.get(header_name) != f"sha1:{base32_sha1(content)}":
        raise ValueError(
            f"The {header_name} of record {headers.get('warc-record-id')} is wrong."
        )
