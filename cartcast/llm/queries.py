"""Predefined reports, each running one operator over a whole corpus with default settings.

Each report takes a Spark session and the directory containing the tables. Long values are hashed
with SHA-256 so that results can be compared row by row across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import quality, secret_scan
from cartcast.llm.corpus import PIECE_MODEL_FILE, Corpus, held_out
from cartcast.llm.decontamination import mark_contamination
from cartcast.llm.language import identify_language, learn_profiles
from cartcast.llm.near_duplicates import find_duplicate_components
from cartcast.llm.piece_model import load_piece_model
from cartcast.llm.revisits import deduplicate, build_response_records, resolve_revisits
from cartcast.llm.sharding import HashRing, assign_shards
from cartcast.llm.texts import text_or_empty
from cartcast.llm.tokenization import decode_ids, encode_texts
from cartcast.llm.toxicity import score_toxicity
from cartcast.llm.warc_files import read_archives, write_archives
from cartcast.workspace import materialize, create_scratch_folder

SHARDS = 8


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits, and base and current policy results."""
    docs = Corpus(spark, data_dir).table("documents")
    ledger = materialize(quality.build_ledger(docs), "quality-ledger")
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    corpus = Corpus(spark, data_dir)
    return mark_contamination(
        corpus.table("documents"), corpus.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one.

    Bounded-load assignment depends on other rows, so `grown_shard` cannot be derived from the id.
    """
    docs = Corpus(spark, data_dir).table("documents")
    manifest = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest, HashRing(SHARDS)).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    return score_toxicity(corpus.table("documents"), corpus.toxicity_model()).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
        _count("clauses").alias("n_clauses"),
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the held-out documents."""
    docs = Corpus(spark, data_dir).table("documents")
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate component."""
    return find_duplicate_components(Corpus(spark, data_dir).table("documents")).drop(
        "digest"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = load_piece_model(PIECE_MODEL_FILE)
    encoded = encode_texts(Corpus(spark, data_dir).table("documents"), model)
    return decode_ids(encoded, model).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for base kinds.

    Spans for base kinds cover the full match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def format_spans(*kinds: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))
        return F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    docs = Corpus(spark, data_dir).table("documents")
    return secret_scan.find_secrets(docs, with_context=base_kinds).select(
        "doc_id",
        *(_count(format_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _list_digest(format_spans(*base_kinds)).alias("base_sha256"),
        F.array_join(
            format_spans(*(rule.kind for rule in secret_scan.RULES)), ","
        ).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back record metadata."""
    warc_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(
        deduplicate(build_response_records(Corpus(spark, data_dir).table("pages"))),
        warc_dir,
    )
    records = resolve_revisits(read_archives(spark, warc_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _list_digest(values: Column | str) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
