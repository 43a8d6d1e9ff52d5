"""Tests for rank-order n-gram language identification against a pure-Python reference."""

from collections import Counter

import pytest
import regex

from cartcast.llm import language
from cartcast.llm.language import identify_language, learn_profiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {"aa": "ba ko mi ne ru", "bb": "ba sch ung kö ne", "cc": "ड़ा की मे ба ba"}


def build_ngram_profile(texts, size):
    words = [
        f" {w} "
        for text in texts
        for w in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    ]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :size
    ]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


def find_nearest_language(text, profiles):
    if not regex.search(r"\p{L}", text or ""):
        return None, "und"
    doc_profile = build_ngram_profile([text], 20).items()
    return min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else 50
                for ngram, rank in doc_profile
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )


def test_distances_match_python_reference(spark):
    train_rows = [
        (lang, generate_text(80, n, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    train_rows += [train_rows[0], ("aa", None), ("dd", "123"), (None, "no label")]
    reference_profiles = {
        lang: build_ngram_profile(
            [text for label, text in train_rows if label == lang and text], 50
        )
        for lang in SYLLABLES
    }
    test_rows = [
        (n, generate_text(n, n, syllables).title())
        for syllables in SYLLABLES.values()
        for n in range(20, 30)
    ]
    rows = EDGE_CASE_ROWS + test_rows

    profiles = learn_profiles(
        with_conflicting_columns(table(spark, train_rows, LABELLED_SCHEMA)), size=50
    )
    predictions_df = identify_language(
        with_conflicting_columns(table(spark, rows)), profiles, document_size=20
    )
    expected = [
        (doc_id, *find_nearest_language(text, reference_profiles))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(predictions_df, "doc_id", "distance", "lang_pred"), expected
    )
    assert [lang for *_, lang in expected[-30:]] == ["aa"] * 10 + ["bb"] * 10 + [
        "cc"
    ] * 10
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted_rows(predictions_df, "score")
    )


def test_tie_is_broken_alphabetically_and_scores_zero(spark):
    profiles = learn_profiles(
        table(spark, [("zz", "same"), ("yy", "same")], LABELLED_SCHEMA)
    )
    predictions_df = identify_language(make_documents(spark, ["same", "字"]), profiles)
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [
        ("yy", 0.0),
        ("yy", 0.0),
    ]


def test_language_is_undetermined_without_training_data(spark):
    profiles = learn_profiles(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(make_documents(spark, ["one"]), profiles).first().lang_pred
        == "und"
    )
    assert identify_language(table(spark, []), profiles).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 values"):
        learn_profiles(table(spark, [("aa", "one"), ("bb", "two")], LABELLED_SCHEMA))
