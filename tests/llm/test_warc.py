"""Tests for lossless WARC round trips and capture assembly from other crawlers' archives. All records are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

from tests.llm.support import table, with_conflicting_columns
from weekglass.llm.queries import archived_pages
from weekglass.llm.recipe import read_table
from weekglass.llm.warc.captures import assemble_captures
from weekglass.llm.warc.reader import list_archives, read_records
from weekglass.llm.warc.writer import write_archives

SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "http://example.com/a b\r\nWARC-Type: x", ""),
    (-3, "http://example.com/é", "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (-4, "", "long " * 1_000_000),
    *((-10 - i, f"http://example.org/{i}", "<p>the same") for i in range(50)),
]


def record(
    warc_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archived_pages_returns_one_row_per_page(spark, sample_dir, tmp_path):
    pages = [
        *map(tuple, read_table(spark, sample_dir, "pages").collect()),
        *EDGE_CASE_PAGES,
    ]
    with_conflicting_columns(
        table(spark, SCHEMA, [*pages, pages[0], pages[-1]])
    ).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert (
        sorted(row[:5] for row in archived_pages(spark, str(tmp_path)).collect())
        == expected
    )


def test_payloads_round_trip_exactly_with_one_gzip_member_per_record(spark, tmp_path):
    output_dir = str(tmp_path / "my crawl")
    pages = [*EDGE_CASE_PAGES, (None, None, "no id")]
    files = write_archives(
        table(spark, SCHEMA, pages), output_dir, min_revisit_bytes=100, file_bytes=9000
    ).collect()
    assert len(files) > 2 and sum(file.captures for file in files) == len(pages)
    first_member = zlib.decompressobj(31).decompress(Path(files[0].path).read_bytes())
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        and first_member.count(b"WARC-Record-ID") == 1
    )

    captures = assemble_captures(
        read_records(list_archives(spark, output_dir))
    ).collect()
    assert {
        (len(row.requests), len(row.metadata), row.response.error) for row in captures
    } == {(1, 1, None)}
    actual = {
        row.metadata[0].fields.get("page-id", "None"): row.response.payload.decode()
        for row in captures
    }
    assert actual == {str(page_id): html or "" for page_id, _, html in pages}


def test_links_concurrent_records_in_both_directions_across_files_without_loss(
    spark, tmp_path
):
    plain_records = [
        record("response", "a", "a-req"),
        record("request", "b-req", "b"),
        record("metadata", "b-meta", "b-req"),
    ]
    gzip_records = [
        record("request", "a-req"),
        record("revisit", "b"),
        record("metadata", "both", "a", "b"),
        plain_records[1],
    ]
    gzip_records += [record("request", "orphan", "gone"), record("resource", "hot")]
    gzip_records += [record("metadata", f"m{i}", "hot") for i in range(60)]
    (tmp_path / "1.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    rows = assemble_captures(
        read_records(list_archives(spark, str(tmp_path))), max_companions=10
    ).collect()

    def concat_record_ids(records: list) -> str:
        return "".join(warc_record.record_id for warc_record in records)

    non_hot_key_rows = [row for row in rows if row.capture_id != "<hot>"]
    assert {
        row.capture_id: (
            concat_record_ids(row.requests),
            concat_record_ids(row.metadata),
        )
        for row in non_hot_key_rows
    } == {
        "<a>": ("<a-req>", "<both>"),
        "<b>": ("<b-req>", "<b-meta><both>"),
        None: ("<orphan>", ""),
    }
    hot_key_counts = [len(row.metadata) for row in rows if row.capture_id == "<hot>"]
    assert sum(hot_key_counts) == 60 and max(hot_key_counts) < 30


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    valid_record = record("resource", "good", block=b"fine")
    bad_digest_record = valid_record.replace(
        b"warc-type", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nwarc-type"
    )
    (tmp_path / "1.warc").write_bytes(
        b"junk\nmore\n"
        + valid_record
        + valid_record.replace(b": 4", b": x")
        + bad_digest_record
        + valid_record[:-6]
    )
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:12]
    )
    rows = (
        read_records(list_archives(spark, str(tmp_path)))
        .orderBy("path", "number")
        .collect()
    )
    assert [(row.error or "none").split(":")[0] for row in rows] == [
        *(
            "bytes outside any record",
            "none",
            "no valid length",
            "payload differs from its digest",
            "cut short",
        ),
        *("none", "broken compression"),
    ]
