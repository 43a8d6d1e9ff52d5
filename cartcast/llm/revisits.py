"""Deduplicate crawl payloads using WARC revisit records, and resolve revisits to their originals.

Both operations select originals by grouping headers on payload digest. Partial aggregation before
the shuffle keeps this safe under any degree of skew. The results are materialized before being
joined back, so Spark can broadcast them if they are small, or otherwise split skewed partitions.
See `warc_files` for the record schema.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.texts import text_or_empty
from cartcast.llm.warc_files import BLOCK_COLUMNS, HEADER_COLUMNS
from cartcast.workspace import materialize

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
NO_URL = "about:blank"
# Columns used to derive the record id of a new response.
RECORD_ID_COLUMNS = ("page_id", "target_uri", "date", "payload_digest")
# Below this payload size, a revisit's extra headers cancel out most or all of the savings.
MIN_REVISIT_BYTES = 1000


def build_response_records(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Build a WARC response record from each row's `page_id`, `url` and `html`.

    Records are dated `fetched_at`, which defaults to now. Null HTML becomes an empty payload, and
    a null or empty URL becomes `about:blank`. Whitespace in URLs is percent-encoded to prevent
    header injection. Duplicate rows produce identical records. Other input columns are ignored.
    """
    timestamp = (fetched_at or datetime.now()).astimezone(timezone.utc)
    payload = text_or_empty("html").cast("binary")
    uri = F.coalesce(F.nullif(text_or_empty("url"), F.lit("")), F.lit(NO_URL))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    records = pages.select(
        F.lit("response").alias("record_type"),
        uri.alias("target_uri"),
        F.lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.sha1(payload).alias("payload_digest"),
        F.col("page_id").cast("long"),
        F.lit(None).cast(HEADER_COLUMNS["original"]).alias("original"),
        F.format_string(HTTP_HEAD, F.length(payload)).cast("binary").alias("http_head"),
        payload.alias("payload"),
    )
    return records.withColumn("record_id", _deterministic_uuid(*RECORD_ID_COLUMNS))


def deduplicate(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Convert responses with duplicate payloads of at least `min_bytes` into revisit records.

    The response with the largest `page_id` is kept as the original, along with any exact duplicates
    of that record. Nulls sort lowest and `record_id` breaks ties. New revisits get a new id and a
    null payload; existing revisits remain revisits. A missing type defaults to response, and
    missing ids and response digests are computed. Other input columns are ignored.

    Payloads are shuffled only if there are too many duplicate digests to broadcast.
    """
    is_response = F.col("record_type") == "response"
    computed_digest = F.when(is_response, F.sha1(F.coalesce("payload", F.lit(b""))))
    records = (
        records.select(*HEADER_COLUMNS, *BLOCK_COLUMNS)
        .fillna({"record_type": "response"})
        .withColumn("payload_digest", F.coalesce("payload_digest", computed_digest))
        .withColumn(
            "record_id",
            F.coalesce("record_id", _deterministic_uuid(*RECORD_ID_COLUMNS)),
        )
    )
    originals = _select_original_responses(
        records.filter(is_response & (F.length("payload") >= min_bytes))
    )
    duplicate_digests = materialize(
        originals.filter("copies > 1").drop("copies"), "repeated-payloads"
    )
    is_duplicate = is_response & (F.col("record_id") != F.col("first.record_id"))
    updates = {
        "record_type": F.lit("revisit"),
        "record_id": _deterministic_uuid("record_id", "first.record_id"),
        "original": F.col("first").dropFields("page_id"),
        "payload": F.lit(None),
    }
    return (
        records.join(duplicate_digests, "payload_digest", "left")
        .withColumns(
            {k: F.when(is_duplicate, v).otherwise(F.col(k)) for k, v in updates.items()}
        )
        .select(records.columns)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate the revisit records from `read_archives` with data from their original responses.

    Sets `payload_bytes`, `payload` (if it was read) and `refers_to`, the response's `page_id`. All
    three are null if no response matches the digest. `refers_to` is always null for responses.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    block_cols = BLOCK_COLUMNS if "payload" in payload_cols else ()
    materialized = materialize(
        records.select(*HEADER_COLUMNS, "payload_bytes", *block_cols), "warc-records"
    )
    responses = materialized.filter(F.col("record_type") == "response")
    revisits = materialized.filter(F.col("record_type") == "revisit").drop(
        *payload_cols
    )
    digests = materialize(
        revisits.select("payload_digest").distinct(), "revisited-digests"
    )
    referenced = responses.join(digests, "payload_digest", "left_semi")
    originals = _select_original_responses(
        referenced, *(F.first(name).alias(name) for name in payload_cols)
    ).select("payload_digest", F.col("first.page_id").alias("refers_to"), *payload_cols)
    resolved = revisits.join(
        materialize(originals, "originals"), "payload_digest", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _select_original_responses(responses: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the original's headers (`first`) and response count (`copies`) per payload digest."""
    headers = F.struct("page_id", "record_id", "target_uri", "date")
    by_digest = responses.groupBy("payload_digest")
    return by_digest.agg(
        F.max(headers).alias("first"), F.count("*").alias("copies"), *extra_aggs
    )


def _deterministic_uuid(*columns: str) -> Column:
    """Build a name-based (version 3) UUID so that task retries write identical headers."""
    digest = F.md5(
        F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
