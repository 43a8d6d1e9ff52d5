"""Test corpus queries on the sample tables against reference SQL or by holdout accuracy."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
import sentencepiece

from cartcast.llm import queries
from cartcast.llm.corpus import PIECE_MODEL_FILE, Corpus
from tests.llm.corpora import collect_by_doc_id, make_documents
from tests.support import assert_matches_sql, collect_sorted_rows, get_reference_sql


@pytest.fixture(scope="module")
def corpus(spark, sample):
    return Corpus(spark, sample.folder)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_ledger,
        queries.benchmark_overlap,
        queries.near_duplicate_groups,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, small_sample, query):
    assert_matches_sql(
        query(spark, small_sample.folder), get_reference_sql(query), small_sample.folder
    )


def test_detects_toxic_documents_in_holdout_set(spark, samples_folder):
    corpus = Corpus(spark, os.path.join(samples_folder, "sf0.1"))
    scored_df = queries.toxicity_scores(spark, corpus.folder).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_rows(
            scored_df.join(corpus.table("labels"), "doc_id"), "toxic", "predicted"
        )
    )
    assert confusion_matrix[1, 1] >= 9 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_language_labels_are_accurate_on_holdout_set(spark, corpus):
    predictions_df = queries.language_labels(spark, corpus.folder).join(
        corpus.table("documents"), "doc_id"
    )
    rows = collect_sorted_rows(
        predictions_df.filter("held_out"), "doc_id", "lang", "lang_pred"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, *_ in rows)
    assert sum(lang == predicted for _, lang, predicted in rows) >= 0.98 * len(rows) > 0


def test_shard_manifest_reports_size_checksum_and_slot(spark, tmp_path):
    make_documents(spark, ["é", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = queries.ring_shards(spark, str(tmp_path))
    expected = [(3, zlib.crc32("é".encode()), 0), (1, 0, 0)]
    assert collect_by_doc_id(manifest_df, "size", "text_crc32", "slot") == expected


def test_token_digests_match_sentencepiece(spark, corpus, tokenizer_folder):
    processor = sentencepiece.SentencePieceProcessor(
        os.path.join(tokenizer_folder, PIECE_MODEL_FILE)
    )
    encoded = processor.encode(collect_by_doc_id(corpus.table("documents"), "text"))
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(processor.decode(ids)))
        for ids in encoded
    ]
    digests_df = queries.token_digests(spark, corpus.folder)
    assert (
        collect_by_doc_id(digests_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_secret_spans_are_sorted_by_start_then_kind(spark, tmp_path):
    # These credentials are fake.
    text = f"é ftp://made:up@host token={'0' * 24} AKIA{'X' * 16}"
    make_documents(spark, [text, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:21:51,hex:27:51,access:52:72"
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 1, 1, sha256(base_spans), f"url_login:8:16,{base_spans}"),
        (1, 0, 0, 0, sha256(""), ""),
    ]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are fake.
    texts = ['😀 "Api_Key" : "madeup"', "password = short"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 0, 0, sha256("assign:3:21"), "assign:3:21"),
        (1, 0, 0, 0, sha256(""), ""),
    ]
