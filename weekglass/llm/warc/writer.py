"""Write pages to WARC archives, deduplicating payloads as a crawler would."""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.llm.rows import row_key, text_or_empty
from weekglass.llm.tasks import configure_worker_imports, slice_batches
from weekglass.llm.warc.format import (
    REVISIT_PROFILE,
    digest,
    serialize_fields,
    resolve_file_system,
    serialize_record,
)
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

UNKNOWN_URI = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Write `pages` (page_id, url, html) to `folder` and return a manifest of the archives (path, captures, bytes).

    Each page produces a request, a response and a metadata record containing its page_id, linked by
    WARC-Concurrent-To and compressed individually. Among pages with identical payloads of at least
    `min_revisit_bytes`, the largest page_id gets the response and the others get revisit records that refer to it.

    Each task attempt writes uniquely named files, and only files from successful attempts are returned. Use the
    manifest rather than listing the folder, which may contain orphaned files after an executor is lost.

    Null html becomes an empty payload, and a null URL becomes about:blank. Characters not allowed in a URI are
    percent-encoded. A null page_id sorts first. Rows identical in all three columns are deduplicated.
    Other columns are ignored, and empty input produces no archives.
    """
    configure_worker_imports(pages.sparkSession)
    payload = text_or_empty("html").cast("binary").alias("payload")
    captures = pages.select(row_key("page_id", "url", "html"), "url", payload)
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    ).alias("content")
    payload_index = materialise_as_parquet(
        captures.groupBy("key", content_hash).count(), "payloads"
    )
    originals = payload_index.groupBy("content").agg(
        F.max("key").alias("original"), F.count("*").alias("pages")
    )
    revisits = join_hot_keys(
        payload_index, originals.filter("pages > 1"), "content"
    ).filter("key != original")
    # Materialise revisits so Spark knows their size and can broadcast them if small, avoiding a payload shuffle.
    revisits = materialise_as_parquet(revisits.select("key", "original"), "revisits")
    if not payload_index.filter("count > 1").isEmpty():
        captures = captures.dropDuplicates(["key"])
    write_partition = partial(
        _write_partition, folder=folder.rstrip("/"), date=date, file_bytes=file_bytes
    )
    manifest = captures.join(revisits, "key", "left").mapInArrow(
        write_partition, "path string, captures bigint, bytes bigint"
    )
    return materialise_as_parquet(manifest, "archives")


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    transactions = (
        _serialize_capture(date, **row)
        for batch in slice_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    file_system, fs_path = resolve_file_system(folder)
    for first_transaction in transactions:
        file_name = (
            f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
        )
        num_captures = 0
        file_system.create_dir(fs_path)
        with file_system.open_output_stream(
            f"{fs_path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            bytes_written = 0
            for transaction in chain([first_transaction], transactions):
                num_captures, bytes_written = (
                    num_captures + 1,
                    bytes_written + file.write(transaction),
                )
                if bytes_written >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "path": f"{folder}/{file_name}",
                    "captures": num_captures,
                    "bytes": bytes_written,
                }
            ]
        )


def _serialize_capture(
    date: str, key: dict, url: str | None, payload: bytes, original: dict | None
) -> bytes:
    uri = quote(url or UNKNOWN_URI, safe="!#$%&'()*+,/:;=?@[]")
    host, _, resource = uri.partition("://")[2].partition("#")[0].partition("/")
    capture_id = _make_record_id(key, "capture")

    def build_record(
        record_type: str, content_type: str, block: bytes, fields: dict[str, object]
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return zlib.compress(
            serialize_record(common_fields | fields, block),
            zlib.Z_BEST_SPEED,
            _GZIP_WBITS,
        )

    def build_companion_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        link_fields = {
            "WARC-Record-ID": _make_record_id(key, record_type),
            "WARC-Concurrent-To": capture_id,
        }
        return build_record(record_type, content_type, block, link_fields)

    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Record-ID": capture_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if original:
        fields |= {
            "WARC-Refers-To": _make_record_id(original, "capture"),
            "WARC-Profile": REVISIT_PROFILE,
        }
    record_type, block = (
        ("revisit", response_header)
        if original
        else ("response", response_header + payload)
    )
    return (
        build_companion_record("request", "application/http; msgtype=request", request)
        + build_record(record_type, "application/http; msgtype=response", block, fields)
        + build_companion_record(
            "metadata",
            "application/warc-fields",
            serialize_fields([("page-id", key["id"])]),
        )
    )


def _make_record_id(key: dict, role: str) -> str:
    """Derive a deterministic ID from the row key, so a revisit can reference a record written by another task."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{role}/{key['id']}/{key['digest']}').urn}>"
    )
