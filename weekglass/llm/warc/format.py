"""Serialization and parsing of WARC records."""

import base64
import hashlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs

Fields = dict[str, list[str]]

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_LINE_BYTES = 1 << 20


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    return (
        fs.FileSystem.from_uri(quote(path, safe="/:@"))
        if urlsplit(path).scheme
        else (fs.LocalFileSystem(), path)
    )


def digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize (name, value) pairs as header lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into value lists keyed by lowercase name. Indented lines continue the previous value."""
    fields, values = {}, [""]
    for line in lines.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")):
            values[-1] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding the Content-Length header."""
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
        serialize_fields([*fields.items(), ("Content-Length", len(block))]),
        block,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes, str | None]]:
    """Yield (fields, block, error) for each record, where error is None if parsing succeeded.

    Each run of bytes outside a record is reported once, and parsing resumes at the next record.
    """
    out_of_sync = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = parse_fields(b"".join(header_lines))
            length = fields.get("content-length", [""])[0]
            if out_of_sync := not (length.isdecimal() and len(length) < 19):
                yield fields, b"", "no valid length"
            else:
                block = _read(stream, int(length))
                yield fields, block, None if len(block) == int(length) else "cut short"
        elif line.strip() and not out_of_sync:
            out_of_sync = True
            yield {}, b"", "bytes outside any record"


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot allocate more memory than the file's size."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
