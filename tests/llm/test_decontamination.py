"""Tests for automaton-based benchmark contamination detection against a brute-force reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import decontamination
from cartcast.llm.decontamination import (
    NgramScanner,
    NgramPrefilter,
    mark_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    with_scan_counter,
    physical_plan,
    collect_sorted_rows,
)

ITEM_SCHEMA = "item_id long, text string"
TEXT_STRATEGY = st.lists(st.sampled_from(["a", "A", "b", "é", ","]), max_size=9).map(
    " ".join
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window_words):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "bytes_per_scan", [1 << 20, 90], ids=["one scan", "several scans"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, bytes_per_scan):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCREEN", 1)
    rng = random.Random(2)

    def make_text(n_words):
        words = rng.choices(["a", "A", "ab", "b", "é", "É"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, make_text(rng.randint(3, 9))) for item_id in range(12)]
    items += [
        items[0],
        (2, "One"),
        (None, "another"),
        (20, None),
        (21, "?!"),
        (22, "😀 字"),
    ]
    rows = EDGE_CASE_ROWS + [(n, make_text(n)) for n in range(20, 80)]
    docs_df = with_conflicting_columns(table(spark, rows))
    benchmark_df = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    marked_df = mark_contamination(
        docs_df, benchmark_df, window_words=4, bytes_per_scan=bytes_per_scan
    )
    assert_same_rows(
        collect_sorted_rows(
            marked_df,
            "doc_id",
            "_digest",
            "n_words",
            "n_hit",
            "item_ids",
            "contaminated",
        ),
        [
            (doc_id, "mine", *brute_force_contamination(text, items, 4))
            for doc_id, text in rows
        ],
    )


@settings(deadline=None)
@given(
    st.lists(TEXT_STRATEGY.map(str.encode), max_size=3),
    TEXT_STRATEGY.map(str.encode),
    st.integers(1, 4),
)
def test_prefilter_agrees_with_scanner(items, text, window_words):
    _, spans, _ = NgramScanner([(None, item) for item in items], window_words)(text)
    assert NgramPrefilter(items, window_words)(text) == (bool(spans),)


def test_multi_block_benchmark_scans_corpus_twice(spark):
    items = [(item_id, generate_text(12, seed=item_id)) for item_id in range(12)]
    texts = [text for _, text in items]
    docs_df, get_scan_count = with_scan_counter(
        make_documents(spark, [*texts, generate_text(50, seed=99)])
    )
    block_bytes = len("".join(texts)) // 4
    marked_df = mark_contamination(
        docs_df, table(spark, items, ITEM_SCHEMA), bytes_per_scan=block_bytes
    )
    assert collect_by_doc_id(marked_df, "item_ids") == [
        *([str(item_id)] for item_id, _ in items),
        [],
    ]
    assert get_scan_count() == 2


def test_span_offsets_refer_to_original_text(spark):
    question = generate_text(12, seed=1).replace(".", "")
    answer = "forty two"
    quoted = " --\n".join(question.upper().split())
    text = f"Ünï 😀: {quoted}? It is (Forty-Two), not forty twos."
    benchmark_df = table(
        spark, [(7, question, answer)], "item_id int, question string, answer string"
    )
    marked_df = mark_contamination(
        make_documents(spark, [text]), benchmark_df, ["question", "answer"]
    )
    [(spans, n_hit)] = collect_by_doc_id(marked_df, "spans", "n_hit")
    assert ([text[s["start"] : s["end"]] for s in spans], n_hit) == (
        [quoted, "Forty-Two"],
        14,
    )


def test_partial_item_match_requires_ten_words(spark):
    words = generate_text(15).split()
    docs_df = make_documents(spark, [" ".join(words[3:12]), " ".join(words[3:13])])
    marked_df = mark_contamination(
        docs_df, table(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    )
    assert collect_by_doc_id(marked_df, "n_hit") == [0, 10]
    plan = physical_plan(marked_df.filter("contaminated"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_corpus_or_benchmark(spark):
    assert mark_contamination(
        table(spark, []), table(spark, [(1, "one")], ITEM_SCHEMA)
    ).isEmpty()
    marked_df = mark_contamination(
        make_documents(spark, ["one"]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_by_doc_id(marked_df, "n_words", "contaminated") == [(1, False)]
