"""Encoding and decoding of WARC 1.1 response and revisit records (ISO 28500). Each record is a separate gzip member."""

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_SCAN_BYTES = 2**16
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "urn:x-no-url"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """WARC record for a fetched page. Revisits omit `payload`, keep its size and digest, and reference the original."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_digest: str | None
    payload_bytes: int | None
    refers_to: int | None = None
    refers_to_url: str | None = None
    payload: bytes | None = None


def encode(record: Record, warc_date: str) -> bytes:
    """Serialize a record as a gzip member. Spaces and control characters in URLs are percent-encoded."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _url_to_target_uri(record.url),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
    }
    if record.record_type == "revisit":
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(record.refers_to, record.payload_digest),
            "WARC-Refers-To-Target-URI": _url_to_target_uri(record.refers_to_url),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": record.refers_to,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def decode(gzip_member: bytes | memoryview) -> Record:
    """Parse the record in a gzip member. Content-Length delimits the block, so payloads may contain WARC-like data."""
    return _parse_record(zlib.decompress(gzip_member, _GZIP_WBITS))


def scan(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, length, record) for each record in an archive, keeping only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        bytes_read = len(buffer)
        while not decompressor.eof:
            if not (buffer := archive.read(_SCAN_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            bytes_read += len(buffer)
        buffer = decompressor.unused_data
        yield offset, bytes_read - len(buffer), _parse_record(b"".join(chunks))
        offset += bytes_read - len(buffer)


def _parse_record(content: bytes) -> Record:
    warc_headers, rest = _parse_headers(content)
    length = int(warc_headers.get("content-length", 0))
    if not content.startswith(b"WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("The gzip member does not hold exactly one WARC record.")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, body = (
        _parse_headers(rest[:length]) if is_http else ({}, rest[:length])
    )
    is_revisit = warc_headers["warc-type"] == "revisit"
    digest = warc_headers.get("warc-payload-digest", "")
    return Record(
        page_id=_parse_int(warc_headers.get("warc-page-id")),
        url=_target_uri_to_url(warc_headers.get("warc-target-uri")),
        record_type=warc_headers["warc-type"],
        payload_digest=(
            digest.removeprefix("sha256:")
            if re.fullmatch("sha256:[0-9a-f]{64}", digest)
            else None
        ),
        payload_bytes=(
            _parse_int(http_headers.get("content-length")) if is_revisit else len(body)
        ),
        refers_to=_parse_int(warc_headers.get("warc-refers-to-page-id")),
        refers_to_url=_target_uri_to_url(warc_headers.get("warc-refers-to-target-uri")),
        payload=None if is_revisit else body,
    )


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, rest = content.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, rest


def _record_id(page_id: int, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _url_to_target_uri(url: str | None) -> str:
    return (
        _NO_URL
        if url is None
        else _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _target_uri_to_url(uri: str | None) -> str | None:
    return None if uri == _NO_URL else uri


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("-?[0-9]+", value) else None
