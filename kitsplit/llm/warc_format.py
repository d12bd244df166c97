"""Serialisation and parsing of Web ARChive records (WARC 1.1, ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,20}")
_READ_CHUNK_BYTES = 1 << 24

Fields = dict[str, str]


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains an invalid record."""


def compute_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialise fields as `name: value` lines, skipping None values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def format_message(
    start_line: str, fields: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialise an HTTP or WARC message: start line, header fields, blank line and body."""
    return b"".join(
        [start_line.encode(), _LINE_END, format_fields(fields), _LINE_END, body]
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record as a standalone gzip member."""
    record = format_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
    return zlib.compress(record + 2 * _LINE_END, level=1, wbits=31)


def parse_fields(lines: bytes) -> Fields:
    """Parse fields by lower-case name, unfolding lines and joining repeated fields with commas."""
    fields, name = {}, None
    for line in lines.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_http(block: bytes) -> tuple[str, Fields, bytes]:
    """Parse an HTTP message into its start line, header fields and raw body."""
    stream = io.BytesIO(block)
    start_line = stream.readline().decode(errors="replace").strip()
    return start_line, _read_fields(stream), stream.read()


def parse_records(archive: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
            if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
                raise CorruptArchiveError(
                    f"no record with a length begins at {line[:40]!r}"
                )
            length = int(fields["content-length"])
            if len(block := _read_block(stream, length)) < length:
                raise CorruptArchiveError(
                    f"a record of {length} bytes ends after {len(block)}"
                )
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while chunk := stream.read(min(length, _READ_CHUNK_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(stream: io.BufferedIOBase) -> Fields:
    lines = []
    while (line := stream.readline()) not in (_LINE_END, b"\n", b""):
        lines.append(line)
    return parse_fields(b"".join(lines))
