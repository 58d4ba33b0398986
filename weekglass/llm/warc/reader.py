"""Read WARC archives into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekglass.llm.tasks import SLICE_BYTES, configure_worker_imports
from weekglass.llm.warc.format import (
    Fields,
    digest,
    resolve_file_system,
    parse_fields,
    parse_records,
)

RECORDS_SCHEMA = """
    path string, number bigint, error string,
    record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string,
    start_line string, fields map<string, string>, payload_bytes bigint, payload_digest string, payload binary
"""
# Maps WARC header names to output columns.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
}
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BASE32_SHA1_PATTERN = re.compile("sha1:([A-Z2-7]{32})")
_GZIP_MAGIC = b"\x1f\x8b"
_ROW_OVERHEAD_BYTES = 1024


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every .warc and .warc.gz file under `folder`."""
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path")


def read_records(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped files in the `path` column of `archives`, returning one row per record.

    Files are streamed, so each task buffers only a few megabytes or a single record. `start_line` and `fields` are
    parsed from an HTTP message or a WARC fields block, and the payload is the rest of the block. Payload size and
    digest are computed rather than copied from the header. If `with_payloads` is False, they are still returned
    but the payload is null.

    Corrupt data never fails the job: it produces a row with an `error`, and anything recoverable is still read.
    """
    configure_worker_imports(archives.sparkSession)
    read_partition = partial(
        _read_files,
        with_payloads=with_payloads,
        schema=to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA)),
    )
    paths = archives.select("path").where(F.isnotnull("path"))
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], with_payloads: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record_number, (fields, block, error) in enumerate(
            _iter_file_records(path)
        ):
            rows.append(
                {
                    "path": path,
                    "number": record_number,
                    **_build_record_row(fields, block, error, with_payloads),
                }
            )
            buffered_bytes += len(block) + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_file_records(path: str) -> Iterator[tuple[Fields, bytes, str | None]]:
    file_system, fs_path = resolve_file_system(path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), 1 << 20
    ) as file:
        try:
            yield from parse_records(
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(_GZIP_MAGIC)
                else file
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {}, b"", f"broken compression: {error}"


def _build_record_row(
    header: Fields, block: bytes, error: str | None, with_payloads: bool
) -> dict:
    row = {
        column: header[name][0]
        for name, column in _HEADER_TO_COLUMN.items()
        if name in header
    }
    content_type, field_lines, payload = (
        header.get("content-type", [""])[0].lower(),
        b"",
        block,
    )
    if content_type.startswith("application/http"):
        header_end = _HEADER_END_PATTERN.search(block)
        start_line, _, field_lines = block[: header_end.start()].partition(b"\n")
        row["start_line"], payload = (
            start_line.decode(errors="replace").strip(),
            block[header_end.end() :],
        )
    elif content_type.startswith("application/warc-fields"):
        field_lines, payload = block, b""

    if payload or row.get("record_type") in ("response", "resource"):
        row |= {"payload_bytes": len(payload), "payload_digest": digest(payload)}
        row["payload"] = payload if with_payloads else None
        declared_digest = _BASE32_SHA1_PATTERN.fullmatch(
            header.get("warc-payload-digest", [""])[0]
        )
        if declared_digest and declared_digest[1] != row["payload_digest"]:
            error = error or "payload differs from its digest"
    fields = [
        (name, ", ".join(values)) for name, values in parse_fields(field_lines).items()
    ]
    return row | {
        "error": error,
        "concurrent_to": header.get("warc-concurrent-to", []),
        "fields": fields,
    }
