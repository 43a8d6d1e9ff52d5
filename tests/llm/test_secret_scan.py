"""Test the regex automata and secret scanner against Python's `re`. All credentials are fake."""

import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.automata import compile_matcher
from cartcast.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCANNER = SecretScanner(RULES)
FRAGMENTS = (
    "token TOKEN passwd Api_Key apikey secret = : \" ' AKIA x é 😀 K ſecret \n".split(
        " "
    )
)
FRAGMENTS += [" ", "0123456789ab", "ABCDEFGH", "abcde"]
REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", ".", "[^a]", r"\x63"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from("? * + {2} {1,3} {2,} {0}".split())
    ),
    max_leaves=5,
)
EXAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmadeUP==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0-" * 10 + "x",
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJ" + "x" * 12 + ".eyJ" + "x" * 12 + ".x",
}


def brute_force_scan(text):
    spans = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.secret})", text, re.ASCII
        ):
            if len(match["secret"]) >= rule.min_bytes:
                spans.append((match.start("secret"), rule_index, match.end("secret")))
    return [
        (RULES[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=12).map("".join))
def test_single_pass_scan_matches_per_rule_search(text):
    assert SCANNER.scan(text.encode()) == brute_force_scan(text)


@settings(max_examples=300, deadline=None)
@given(REGEX_STRATEGY, st.text("abc", max_size=7))
def test_matcher_agrees_with_re_and_scanner_takes_longest_match(pattern, text):
    def find_match_ends(start):
        return [
            n
            for n in range(start, len(text) + 1)
            if re.fullmatch(pattern, text[start:n])
        ]

    assert list(
        compile_matcher(pattern).match_ends(text.encode(), 0)
    ) == find_match_ends(0)
    expected, start = [], 0
    while start < len(text):
        if (end := max(find_match_ends(start), default=0)) > start:
            expected.append(("any", start, end))
        start = max(end, start + 1)
    rules = [SecretRule("any", pattern), SecretRule("other", "z")]
    assert SecretScanner(rules).scan(text.encode()) == expected


def test_automaton_is_minimal():
    # Four live states plus the dead state.
    assert len(compile_matcher("(a|b)*abb|[ab]*ab{2}").transitions) == 5


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "a+?", "(?=a)", r"(a)\1", "(a", "a)", "é"]
)
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="unsupported syntax"):
        compile_matcher(pattern)


@pytest.mark.parametrize(("kind", "secret"), EXAMPLE_SECRETS.items())
def test_detects_known_secret_formats(kind, secret):
    assert SCANNER.scan(f"é {secret} é".encode()) == [(kind, 2, 2 + len(secret))]


def test_match_below_min_length_still_consumes_input():
    assert SCANNER.scan(b"token: token = madeup123") == []


def test_peak_memory_is_a_small_multiple_of_secret_length():
    hex_dump = b"f" * 100_000
    tracemalloc.start()
    try:
        spans = SCANNER.scan(hex_dump)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert spans == [("hex", 0, len(hex_dump))] and peak_bytes < 10 * len(hex_dump)


def test_overlapping_secrets_get_one_placeholder(spark):
    texts = [f'😀 Token = "x{"0" * 30}y", https://made:up@example.com', "clean", None]
    redacted_df = redact_secrets(make_documents(spark, texts))
    expected_text = '😀 Token = "[REDACTED]", https://[REDACTED]example.com'
    assert collect_by_doc_id(find_secrets(redacted_df), "text", "secrets") == [
        (text, []) for text in [expected_text, *texts[1:]]
    ]


def test_handles_edge_case_rows_and_very_long_secrets(spark):
    rows = [*EDGE_CASE_ROWS, (20, "token=" * 50_000), (21, "f" * 300_000)]
    docs_df = with_conflicting_columns(table(spark, rows))
    expected_spans = {20: [("assign", 6, 300_000)], 21: [("hex", 0, 300_000)]}
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(docs_df).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, expected_spans.get(doc_id, [])) for doc_id, _ in rows]
    )
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert redact_secrets(find_secrets(table(spark, []))).isEmpty()
