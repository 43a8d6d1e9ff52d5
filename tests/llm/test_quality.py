"""Tests for the quality ledger, filtering policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from cartcast.llm import quality
from cartcast.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    QualityRule,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = generate_text(80).split()
# Synthetic low-quality texts, each designed to fail exactly one rule.
FAILING_TEXTS = {
    "too_few_words": generate_text(49),
    "repeated_phrases": " ".join(WORDS[:30] * 2),
    "many_symbols": "# ".join(WORDS),
    "repeated_lines": "".join(f"{word}\nhome\nnext\n" for word in WORDS),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(WORDS)),
    "bullet_list": "\n".join("- " + " ".join(WORDS[start::8]) for start in range(8)),
    "cut_off_lines": "...\n".join(WORDS),
    "broken_encoding": "� ".join(WORDS),
}


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "#", " ", " ", "\n", "\r\n"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(20, 120)
    ]
    ledger_df = quality.build_ledger(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(
        collect_sorted_rows(ledger_df, "doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    ledger_df = quality.build_ledger(
        make_documents(spark, [*FAILING_TEXTS.values(), generate_text(50)])
    )
    results = collect_by_doc_id(
        quality.apply_policy(ledger_df), "failure_bits", "failed_rules", "kept"
    )
    assert results == [
        *((rule.mask, [rule.name], False) for rule in RULES),
        (0, [], True),
    ]


def test_policies_and_ablations_require_only_persisted_ledger(spark, output):
    texts = [
        generate_text(60),
        generate_text(20),
        "# # #",
        FAILING_TEXTS["many_symbols"],
        FAILING_TEXTS["many_symbols"],
    ]
    quality.build_ledger(make_documents(spark, texts)).write.parquet(output)
    ledger_df = spark.read.parquet(output)
    assert collect_by_doc_id(quality.apply_policy(ledger_df, BASE_POLICY), "kept") == [
        1,
        0,
        0,
        1,
        1,
    ]
    assert collect_sorted_rows(
        quality.compare_policies(ledger_df, BASE_POLICY, CURRENT_POLICY)
    ) == [
        (False, False, 2, 23),
        (True, False, 2, 160),
        (True, True, 1, 60),
    ]
    assert collect_sorted_rows(
        quality.ablate_rules(ledger_df, QualityPolicy(3, RULES[:3]))
    ) == [
        ("many_symbols", 3, 2, 160, 0b100, 0b101),
        ("repeated_phrases", 0, 0, 0, 0, 0),
        ("too_few_words", 2, 1, 20, 0b001, 0b101),
    ]


def test_empty_input_yields_empty_ledger_and_no_rule_failures(spark):
    ledger_df = quality.build_ledger(table(spark, []))
    assert quality.apply_policy(ledger_df).isEmpty()
    assert set(collect_sorted_rows(quality.ablate_rules(ledger_df), "n_failed")) == {
        (0,)
    }


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="a bit of its own"):
        quality.build_ledger(
            table(spark, []), [*RULES, QualityRule(0, "again", "true")]
        )


def test_policy_filter_tokenizes_once_without_shuffle_or_python_udf(spark, output):
    make_documents(spark, ["text"]).write.parquet(output)
    ledger_df = quality.build_ledger(spark.read.parquet(output))
    plan = physical_plan(quality.apply_policy(ledger_df).filter("kept"))
    assert plan.count(f"{quality.WORD_PATTERN}, 0)") == 1
    assert "Exchange" not in plan and "Python" not in plan
