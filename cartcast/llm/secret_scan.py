"""Detect and redact credentials using a single deterministic finite automaton (DFA) for all rules.

The DFA scans the text once in reverse and records every offset where a match of any rule starts,
so its cost is independent of the number of rules. A second scan runs only from those candidate
offsets to find where the matches end.
"""

import heapq
from array import array
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.automata import START, compile_matcher, compile_start_finder
from cartcast.llm.texts import map_texts, unused_column_name

SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of credential. See `automata` for the pattern syntax.

    Matches of a single rule are leftmost-longest and non-overlapping.

    Attributes:
        kind: Label used to report findings.
        secret: Pattern matching the credential itself.
        context: Pattern that must immediately precede the credential.
        min_bytes: Minimum secret length to report. Shorter matches still consume input.
    """

    kind: str
    secret: str
    context: str = ""
    min_bytes: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_bytes=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common credentials. Lengths are enforced by `min_bytes`, because each counted
# repetition would multiply the number of states in the combined DFA.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_bytes=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=24),
    SecretRule("google", r"AIza[\w-]+", min_bytes=39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=32),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", context=r"Bearer\x20+", min_bytes=24),
    SecretRule("url_login", r"[\w.%-]+:[\w.%!$*+=-]+@", context=r"://"),
)


class SecretScanner:
    """Scans text for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        self.finder = compile_start_finder(
            [_build_full_pattern(rule) for rule in rules]
        )
        self._contexts = [compile_matcher(rule.context) for rule in rules]
        self._secrets = [compile_matcher(rule.secret) for rule in rules]

    def scan(
        self, data: bytes, with_context: Collection[str] = ()
    ) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret in UTF-8 text, sorted by start, then rule.

        Offsets are in characters. For kinds in `with_context`, the span includes the context.
        """
        spans = self._byte_spans(data, with_context)
        byte_to_char, prev_offset = {0: 0}, 0
        for offset in sorted(
            {offset for start, _, end in spans for offset in (start, end)}
        ):
            segment = data[prev_offset:offset].decode(errors="replace")
            byte_to_char[offset], prev_offset = (
                byte_to_char[prev_offset] + len(segment),
                offset,
            )
        return [
            (self.rules[i].kind, byte_to_char[start], byte_to_char[end])
            for start, i, end in spans
        ]

    def redact(self, data: bytes, placeholder: str) -> str | None:
        """Replace secrets with `placeholder`, merging overlaps. Return None if none are found."""
        segments, position = [], 0
        for start, _, end in self._byte_spans(data):
            if start >= position:
                segments.append(data[position:start])
            position = max(position, end)
        if not segments:
            return None
        return (
            placeholder.encode()
            .join([*segments, data[position:]])
            .decode(errors="replace")
        )

    def _byte_spans(
        self, data: bytes, with_context: Collection[str] = ()
    ) -> list[tuple[int, int, int]]:
        if not (starts := self._starts(data)):
            return []
        spans = []
        for rule_idx, rule in enumerate(self.rules):
            rule_starts = (
                reversed(offsets)
                for mask, offsets in starts.items()
                if mask >> rule_idx & 1
            )
            last_end = 0
            for position in heapq.merge(*rule_starts):
                if position >= last_end and (
                    span := self._secret_at(data, position, rule_idx)
                ):
                    start, last_end = span
                    if last_end - start >= rule.min_bytes:
                        span_start = position if rule.kind in with_context else start
                        spans.append((span_start, rule_idx, last_end))
        return sorted(spans)

    def _starts(self, data: bytes) -> dict[int, array]:
        """Map each rule bitmask to its candidate start offsets (descending) in one reverse pass.

        A match may start at every byte of a long secret, so offsets are stored in compact arrays.
        """
        transitions = self.finder.transitions
        accepts = self.finder.accepts
        state = START
        starts = defaultdict(partial(array, "I"))
        remaining = iter(data.translate(self.finder.classes)[::-1])
        for byte_class in remaining:
            state = transitions[state][byte_class]
            if accepts[state]:
                starts[accepts[state]].append(remaining.__length_hint__())
        return starts

    def _secret_at(
        self, data: bytes, position: int, rule_idx: int
    ) -> tuple[int, int] | None:
        """Return the secret's span or None, preferring the longest context, then longest secret."""
        for start in reversed(
            list(self._contexts[rule_idx].match_ends(data, position))
        ):
            if end := max(
                self._secrets[rule_idx].match_ends(data, start), default=None
            ):
                return start, end
        return None


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    with_context: Collection[str] = (),
) -> DataFrame:
    """Add a `secrets` array of (kind, start, end) for each full text, sorted by start, then rule.

    Secrets of different kinds may overlap. Null or empty text yields an empty array. No shuffle is
    needed. For kinds in `with_context`, the span covers the full match, e.g. a key and its value.
    """
    scan = partial(SecretScanner(rules).scan, with_context=with_context)
    return map_texts(
        docs, lambda: lambda text: (scan(text),), f"secrets {SECRETS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Redact secrets in the `text` column. Nulls and texts without secrets are unchanged."""
    scanner = SecretScanner(rules)
    redacted_col = unused_column_name(docs, "_redacted")
    scanned = map_texts(
        docs,
        lambda: lambda text: (scanner.redact(text, placeholder),),
        f"{redacted_col} string",
    )
    return scanned.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _build_full_pattern(rule: SecretRule) -> str:
    """Concatenate a rule's context and secret patterns.

    If either is case-insensitive, so is the result. This only adds candidate offsets to verify.
    """
    context, secret = (
        part.removeprefix("(?i)") for part in (rule.context, rule.secret)
    )
    flag = "" if (context, secret) == (rule.context, rule.secret) else "(?i)"
    return f"{flag}({context})({secret})"
