"""Read and write WARC 1.1 archives with one gzip member per record.

I/O goes through Spark's text source and sink, so archives can be stored on any file system Spark
supports, failed tasks leave no partial files, and an archive is never fully loaded into memory.

Each record is a row with these columns:

- `record_type`: `response` or `revisit`;
- `record_id`, `target_uri` and `date`: the corresponding WARC header values;
- `payload_digest`: the SHA-1 of the full payload in lower-case hex;
- `http_head`: the HTTP status line and headers, including the trailing blank line; empty for
  non-HTTP records, such as DNS;
- `payload`: the body after `http_head`, which is not stored for revisits;
- `page_id`: the page's id in the corpus, stored in the extension header `WARC-Page-ID`;
- `original`: the `record_id`, `target_uri` and `date` of the response that a revisit refers to.
"""

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.filesystem import HadoopPath
from cartcast.llm.texts import ROWS_PER_SLICE, slice_batches

HEADER_COLUMNS = {
    "record_type": "string",
    "record_id": "string",
    "target_uri": "string",
    "date": "string",
    "payload_digest": "string",
    "page_id": "long",
    "original": "struct<record_id: string, target_uri: string, date: string>",
}
BLOCK_COLUMNS = {"http_head": "binary", "payload": "binary"}
REFERS_TO_HEADERS = {
    "record_id": "WARC-Refers-To",
    "target_uri": "WARC-Refers-To-Target-URI",
    "date": "WARC-Refers-To-Date",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_TYPE = "application/http; msgtype=response"
OTHER_TYPE = "application/octet-stream"
BLANK_LINE = b"\r\n\r\n"
SUFFIX = ".warc.gz"
COMPRESSION_LEVEL = 3
MAX_CONCURRENT_RENAMES = 32


def write_archives(
    records: DataFrame, path: str, records_per_file: int = 100_000
) -> None:
    """Write records as WARC archives to a new directory, with separate files per task.

    Content lengths and block digests are recomputed. A null record type defaults to `response`, a
    null `http_head` or `payload` is treated as empty, and any other null omits its header. Line
    breaks in header values are percent-encoded. Rows are not deduplicated, and extra columns are
    ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = [
                _encode_for_text_sink(_serialize_record(record))
                for record in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = records.select(*HEADER_COLUMNS, *BLOCK_COLUMNS).mapInArrow(
        encode, "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    _add_archive_suffix(HadoopPath(records.sparkSession, path))


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory's `.warc.gz` files, one file per task.

    Other record types are skipped, and a corrupt or truncated record fails the job. For responses,
    `payload_digest` and the extra `payload_bytes` column are computed from the bytes read. If
    `with_payloads` is false, `http_head` and `payload` are omitted.
    """
    columns = (
        HEADER_COLUMNS
        | {"payload_bytes": "long"}
        | (BLOCK_COLUMNS if with_payloads else {})
    )
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
    chunks = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{SUFFIX}"
    )
    return chunks.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    ).mapInArrow(partial(_parse_files, to_arrow_schema(schema)), schema)


def _add_archive_suffix(directory: HadoopPath) -> None:
    """Rename the text sink's part files to `.warc.gz`, concurrently since renames are I/O-bound."""

    def rename(name: str) -> None:
        (directory / name).rename(directory / (name.removesuffix(".txt") + SUFFIX))

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename, (name for name in directory.names() if name.startswith("part-"))
            )
        )


def _serialize_record(record: dict[str, Any]) -> bytes:
    is_revisit = record["record_type"] == "revisit"
    http_head = record["http_head"] or b""
    block = http_head + (b"" if is_revisit else record["payload"] or b"")
    original = record["original"] or {}
    headers = {
        "WARC-Type": record["record_type"] or "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Page-ID": record["page_id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        **{header: original.get(field) for field, header in REFERS_TO_HEADERS.items()},
        "WARC-Payload-Digest": _to_labelled_digest(record["payload_digest"]),
        "WARC-Block-Digest": _to_labelled_digest(hashlib.sha1(block).hexdigest()),
        "Content-Type": HTTP_TYPE if http_head else OTHER_TYPE,
        "Content-Length": len(block),
    }
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = (field.replace("\r", "%0D").replace("\n", "%0A") for field in fields)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _encode_for_text_sink(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the sink restores as its `lineSep`."""
    member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
    # A gzip member ends with its uncompressed size in little-endian order. For records of 16 MiB
    # or more the last byte is nonzero, so append an empty member to get a trailing zero.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _to_labelled_digest(hex_digest: str | None) -> str | None:
    return hex_digest and "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _to_hex_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _parse_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in slice_batches(batches)
        for pair in zip(*batch.to_pydict().values())
    )
    records = (
        _record_to_row(headers, block)
        for _, file_chunks in groupby(chunks, itemgetter(0))
        for headers, block in _split_records(
            chunk + BLANK_LINE for _, chunk in file_chunks
        )
        if headers.get("warc-type") in ("response", "revisit")
    )
    while rows := list(islice(records, ROWS_PER_SLICE)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Split a stream into (headers, block) pairs by `Content-Length`, regardless of block content."""
    buffer, headers = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while buffer:
            if headers is None:
                raw_headers, _, buffer = buffer.lstrip(b"\r\n").partition(BLANK_LINE)
                headers = (
                    _parse_headers(raw_headers.decode(errors="replace"))
                    if raw_headers
                    else None
                )
            elif len(buffer) >= (length := int(headers["content-length"])) + len(
                BLANK_LINE
            ):
                if not buffer.startswith(BLANK_LINE, length):
                    raise ValueError(
                        f"record {headers.get('warc-record-id')} has a wrong length"
                    )
                yield headers, bytes(buffer[:length])
                buffer = buffer[length + len(BLANK_LINE) :]
                headers = None
            else:
                break
    if headers is not None:
        raise ValueError(f"record {headers.get('warc-record-id')} is cut off")


def _parse_headers(raw_headers: str) -> dict[str, str]:
    version, *lines = (
        raw_headers.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not version.startswith("WARC/") or "content-length" not in headers:
        raise ValueError(f"not the start of a WARC record: {raw_headers[:80]!r}")
    return headers


def _record_to_row(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, separator, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    row = {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "http_head": http_head + separator,
    }
    if row["record_type"] == "revisit":
        original = {
            field: headers.get(name.lower())
            for field, name in REFERS_TO_HEADERS.items()
        }
        digest = _to_hex_digest(headers.get("warc-payload-digest", ""))
        return row | {"payload_digest": digest, "original": original}
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload_digest": digest,
        "payload": payload,
        "payload_bytes": len(payload),
    }
