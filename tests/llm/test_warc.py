"""Test WARC serialization, round trips and revisit records. All pages are synthetic."""

import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cartcast.llm.revisits import deduplicate, build_response_records, resolve_revisits
from cartcast.llm.warc_files import read_archives, write_archives
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    list_data_files,
    physical_plan,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAYLOADS = [
    "\r\n\r\n",
    "a\r\n",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r",
    "﻿a\0",
]


def round_trip_pages(spark, pages, output_dir, **options):
    records_df = build_response_records(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA))
    )
    write_archives(
        deduplicate(with_conflicting_columns(records_df)), output_dir, **options
    )
    return resolve_revisits(read_archives(spark, output_dir))


def members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@pytest.mark.usefixtures("without_broadcast")
def test_payloads_round_trip_and_large_payloads_are_deduplicated(spark, output):
    html_bodies = [*EDGE_CASE_TEXTS, *EDGE_CASE_PAYLOADS, SMALL, SMALL, *[LARGE] * 10]
    pages = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    pages += [(None, None, LARGE), pages[-2], pages[-1]]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 25
        type_and_reference = ("revisit", 25) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                payload,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    columns = (
        "page_id payload payload_bytes payload_digest record_type refers_to".split()
    )
    result_df = round_trip_pages(spark, pages, output, records_per_file=4)
    assert_same_rows(collect_sorted_rows(result_df, *columns), expected)
    records = [record for file in list_data_files(output) for record in members(file)]
    assert (
        len(records) == len(pages)
        and sum(LARGE.encode() in record for record in records) == 2
    )


def test_revisit_has_new_headers_referencing_original_record(spark, output):
    pages_df = table(
        spark,
        [(1, "http://a/x y\r\nForged: 1", LARGE), (2, "http://b/", LARGE)],
        PAGE_SCHEMA,
    )
    records_df = build_response_records(
        pages_df.coalesce(1), datetime(2020, 1, 2, 3, tzinfo=timezone.utc)
    )
    record_ids = dict(collect_sorted_rows(records_df, "page_id", "record_id"))
    deduplicated_df = deduplicate(records_df)
    assert ") Exchange" not in physical_plan(deduplicated_df)
    write_archives(deduplicated_df, output)
    [file] = list_data_files(output)
    warc_header, _, body = next(members(file)).decode().partition("\r\n\r\n")
    version, *lines = warc_header.split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert file.name.endswith(".warc.gz") and version == "WARC/1.1"
    assert headers["WARC-Record-ID"] not in record_ids.values()
    assert body.endswith("Content-Length: 1000\r\n\r\n\r\n\r\n")
    expected = {
        "WARC-Type": "revisit",
        "WARC-Target-URI": "http://a/x%20y%0D%0AForged:%201",
        "WARC-Refers-To": record_ids[2],
        "WARC-Refers-To-Target-URI": "http://b/",
        "WARC-Refers-To-Date": "2020-01-02T03:00:00Z",
        "Content-Length": str(len(body) - 4),
    }
    assert expected.items() <= headers.items()


def test_existing_archives_can_be_deduplicated_and_rewritten(spark, tmp_path, output):
    pages_df = table(
        spark, [(page_id, None, LARGE) for page_id in range(3)], PAGE_SCHEMA
    )
    write_archives(build_response_records(pages_df), str(tmp_path / "crawl"))
    write_archives(
        deduplicate(deduplicate(read_archives(spark, str(tmp_path / "crawl")))), output
    )
    result_df = resolve_revisits(read_archives(spark, output, with_payloads=False))
    assert collect_sorted_rows(result_df, "page_id", "refers_to") == [
        (0, 2),
        (1, 2),
        (2, None),
    ]


def test_deduplicates_records_with_only_page_id_and_payload(spark, output):
    html_bodies = [LARGE, LARGE, "no\r\n\r\nhead", ""]
    records_df = build_response_records(
        table(
            spark, [(n, None, html) for n, html in enumerate(html_bodies)], PAGE_SCHEMA
        )
    )
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in records_df.dtypes
        if name != "page_id"
    }
    minimal_df = records_df.withColumns(
        null_columns | {"payload": F.nullif("payload", F.lit(b""))}
    )
    write_archives(deduplicate(minimal_df), output)
    result_df = resolve_revisits(read_archives(spark, output))
    assert collect_sorted_rows(
        result_df, "page_id", "http_head", "payload", "refers_to"
    ) == [
        (n, b"", html.encode(), None if n else 1) for n, html in enumerate(html_bodies)
    ]


def test_rewriting_non_http_response_preserves_payload(spark, tmp_path):
    dns_answer = b"example.com. 60 IN A 192.0.2.1"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: text/dns\r\n"
    record += b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(dns_answer), dns_answer)
    (tmp_path / "dns.warc.gz").write_bytes(gzip.compress(record))
    write_archives(read_archives(spark, str(tmp_path)), str(tmp_path / "copy"))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path / "copy")), "payload"
    ) == [(dns_answer,)]


def test_escapes_line_breaks_to_prevent_header_injection(spark, output):
    records_df = build_response_records(table(spark, [(1, None, "x")], PAGE_SCHEMA))
    write_archives(
        records_df.withColumn("date", F.lit("now\r\nWARC-Type: revisit")), output
    )
    actual = collect_sorted_rows(read_archives(spark, output), "record_type", "date")
    assert actual == [("response", "now%0D%0AWARC-Type: revisit")]


def test_record_over_16_mib_is_not_truncated(spark, output):
    result_df = round_trip_pages(
        spark, [(1, None, "x" * 17_000_000), (2, None, "y")], output
    )
    assert collect_sorted_rows(result_df, "page_id", "payload_bytes") == [
        (1, 17_000_000),
        (2, 1),
    ]


def test_empty_input_produces_no_records(spark, output):
    assert round_trip_pages(spark, [], output).isEmpty()


def test_skips_other_record_types_and_allows_orphaned_revisits(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:" + b"A" * 32
    )
    revisit += b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(warcinfo + revisit))
    result_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(result_df, "payload_digest", "payload", "refers_to") == [
        ("0" * 40, None, None)
    ]


# Deliberately malformed records.
@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort", "is cut off"),
        (b"WARC/1.1\r\nContent-Length: 2\r\n\r\nlonger\r\n\r\n", "wrong length"),
        (b"plain text", "not the start of a WARC record"),
    ],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, data, complaint):
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(data))
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, str(tmp_path)).collect()
