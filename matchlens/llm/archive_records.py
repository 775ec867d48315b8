"""Record-level web archive support: parse ARC versions 1 and 2, and parse and serialise WARC 1.1 (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# ARC record header patterns by version. Legacy crawlers left unescaped spaces in URLs and content types.
_ARC_COMMON_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.*?) "
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_COMMON_PATTERN + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _ARC_COMMON_PATTERN + rb"(?:-?\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_VERSION_BLOCK_PREFIX = "filedesc://"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_UNSAFE_IN_HEADER = re.compile(rb"[^\x20-\x7E]")
_MAX_LINE_BYTES = 2**16
_READ_SIZE = 2**24


class Capture(NamedTuple):
    """An ARC record with its fields in WARC format. ``record_id`` depends only on the file path and record position."""

    record_id: str
    record_type: str
    url: str | None
    ip: str | None
    date: str
    content_type: str
    http_headers: bytes
    payload: bytes
    is_truncated: bool = False


def parse_arc(path: str, content: bytes) -> Iterator[Capture]:
    """Yield the records of a plain or gzipped ARC file. Each version block sets the format of subsequent headers.

    Bodies are read by declared length, regardless of content. Bytes outside any record become a ``metadata``
    record, and parsing resumes at the next header line. A truncated file ends with a record marked as truncated.
    """
    stream, version, unparsed = _open_archive(content), 1, bytearray()
    ids = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{index}').urn}>"
        for index in count()
    )

    def build_unparsed_record(is_truncated: bool = False) -> Capture:
        content_type = "application/octet-stream"
        return Capture(
            next(ids),
            "metadata",
            None,
            None,
            _UNKNOWN_DATE,
            content_type,
            b"",
            bytes(unparsed),
            is_truncated,
        )

    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(_VERSION_BLOCK_PREFIX.encode()):
                version = 2 if _ARC_HEADER_PATTERNS[2].fullmatch(line) else 1
            if header := _ARC_HEADER_PATTERNS[version].fullmatch(line):
                if unparsed.strip():
                    yield build_unparsed_record()
                unparsed.clear()
                yield _build_capture(
                    next(ids), header, _read_in_chunks(stream, int(header["length"]))
                )
            else:
                unparsed += line
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield build_unparsed_record(is_truncated=True)
    else:
        if unparsed.strip():
            yield build_unparsed_record()


def _build_capture(record_id: str, header: re.Match, body: bytes) -> Capture:
    url, ip, content_type = (
        _escape_header_value(header[name]) for name in ("url", "ip", "content_type")
    )
    if url.startswith(_VERSION_BLOCK_PREFIX):
        record_type = "warcinfo"
    elif url.lower().startswith(("http:", "https:")) and body.startswith(b"HTTP/"):
        record_type = "response"
        content_type = "application/http;msgtype=response"
    else:
        record_type = "resource"
    parts = split_http(body) if record_type == "response" else (b"", body)
    known_ip = None if ip in ("-", "0", "0.0.0.0") else ip
    date = _to_iso_date(header["date"].decode())
    is_truncated = len(body) < int(header["length"])
    return Capture(
        record_id,
        record_type,
        url.replace(" ", "%20"),
        known_ip,
        date,
        content_type,
        *parts,
        is_truncated,
    )


def _escape_header_value(value: bytes) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]).encode(), value).decode()


def _to_iso_date(digits: str) -> str:
    try:
        return f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]}').isoformat()}Z"
    except ValueError:
        return _UNKNOWN_DATE


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the trailing blank line, and its payload."""
    end = match.end() if (match := _END_OF_HEADERS.search(message)) else len(message)
    return message[:end], message[end:]


def build_warc_record(
    capture: Capture, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialise a capture as a WARC record.

    If ``original`` is given, build a revisit record that references its ``record_id``, ``url`` and ``date``.
    """
    block = capture.http_headers if original else capture.http_headers + capture.payload
    fields = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Block-Digest": _compute_digest(block),
        "WARC-Truncated": "unspecified" if capture.is_truncated else None,
        "Content-Type": capture.content_type,
        "Content-Length": str(len(block)),
    }
    if capture.record_type == "warcinfo":
        fields["WARC-Filename"] = capture.url.removeprefix(_VERSION_BLOCK_PREFIX)
    elif capture.url:
        fields |= {"WARC-Target-URI": capture.url, "WARC-IP-Address": capture.ip}
        fields["WARC-Payload-Digest"] = _compute_digest(capture.payload)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
        }
        fields |= {
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_warc(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record of a plain or gzipped WARC file. Field names are lower-cased."""
    stream = _open_archive(content)
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        fields = {}
        while field := stream.readline().decode(errors="replace").strip():
            name, _, value = field.partition(":")
            fields[name.lower()] = value.lstrip()
        length = int(fields.get("content-length", 0))
        block = _read_in_chunks(stream, length)
        if not line.startswith(b"WARC/") or len(block) != length:
            raise ValueError(f"{path} is not a complete WARC file")
        yield fields, block


def parse_sha1_digest(digest: str | None) -> str | None:
    """Convert a base32 or base16 SHA-1 digest field to hexadecimal. Return None for any other value."""
    if match := re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (digest or "").lower()
    ):
        return match[2] or base64.b32decode(match[1], casefold=True).hex()
    return None


def _compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _open_archive(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so the file size bounds memory use even if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_SIZE))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
