"""Rule-based quality filtering, backed by a ledger of text metrics and failure bitmasks.

`build_ledger` scans the texts once. A policy is a mask over the stored bits, so evaluating a new
policy or the impact of a single rule needs no rescan. Everything runs as native Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.texts import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_ALPHA_WORD_PATTERN = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
)
INVALID_CHAR_PATTERN = r"[\x00-\x08\x0E-\x1F\uFFFD]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A rejection rule: a SQL predicate on text metrics and the bit that records its failure.

    Stored ledgers depend on bit positions, so assign a new bit (0 to 62) when a predicate changes.
    """

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: int
    rules: tuple[QualityRule, ...]

    def violations(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(sum({rule.mask for rule in self.rules}))


BASE_RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
)
RULES = (
    *BASE_RULES,
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule(5, "few_letters", "100 * n_letterless_words > 20 * n_words"),
    QualityRule(6, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(7, "cut_off_lines", "100 * n_cut_off_lines > 30 * n_lines"),
    QualityRule(8, "broken_encoding", "100 * n_broken_chars > word_chars"),
)
BASE_POLICY = QualityPolicy(1, BASE_RULES)
CURRENT_POLICY = QualityPolicy(2, RULES)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute metrics over each full text and evaluate every rule, without a shuffle.

    Returns one row per input row, including duplicates, with `keep_cols`, the metrics and
    `failure_bits`. Other columns are dropped, as are any `keep_cols` whose names collide with a
    computed column. All metrics are 0 for null or empty text, so it fails `too_few_words`.
    A rule passes if its predicate evaluates to null.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failures = F.lit(0).cast("long")
    for rule in rules:
        failures = failures.bitwiseOR(
            F.when(F.expr(rule.fails_when), rule.mask).otherwise(0)
        )
    return _compute_text_metrics(docs, keep_cols).withColumn("failure_bits", failures)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `policy_version`, `kept` and `failed_rules` (an array of rule names) to a ledger."""
    violations = policy.violations()
    rule_names = [
        F.when(violations.bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": violations == 0,
            "failed_rules": F.array_compact(F.array(*rule_names).cast("array<string>")),
        }
    )


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return ablation statistics with one row per `rule`. All values are 0 for an empty ledger.

    `n_failed` counts the documents that fail the rule. `n_rescued` and `rescued_words` count the
    documents and words that would be kept if it were removed. `always_with` and `ever_with` are
    bitmasks of the policy's rules that fail on all and on any of the `n_failed` documents.
    """
    violation_counts = ledger.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def summarize_rule(rule: QualityRule) -> Column:
        fails_rule = F.col("bits").bitwiseAND(rule.mask) != 0
        is_only_failure = F.col("bits") == rule.mask
        aggregates = {
            "n_failed": F.sum(F.when(fails_rule, F.col("docs"))),
            "n_rescued": F.sum(F.when(is_only_failure, F.col("docs"))),
            "rescued_words": F.sum(F.when(is_only_failure, F.col("words"))),
            "always_with": F.bit_and(F.when(fails_rule, F.col("bits"))),
            "ever_with": F.bit_or(F.when(fails_rule, F.col("bits"))),
        }
        fields = (
            F.coalesce(value, F.lit(0)).alias(name)
            for name, value in aggregates.items()
        )
        return F.struct(F.lit(rule.name).alias("rule"), *fields)

    rule_stats = violation_counts.agg(
        F.array(*map(summarize_rule, policy.rules)).alias("effects")
    )
    return rule_stats.select(F.inline("effects"))


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words, grouped by `kept_before` and `kept_after`."""
    return ledger.groupBy(
        (old.violations() == 0).alias("kept_before"),
        (new.violations() == 0).alias("kept_after"),
    ).agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def _compute_text_metrics(docs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(F.col("phrases")),
        "n_letterless_words": F.regexp_count(text, F.lit(NON_ALPHA_WORD_PATTERN)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_cut_off_lines": F.size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
        "n_broken_chars": F.regexp_count(text, F.lit(INVALID_CHAR_PATTERN)),
    }
    passthrough = F.struct(*(name for name in keep_cols if name.lower() not in metrics))
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return (
        docs.select(passthrough.alias("carried"), text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("phrases", _sorted_ngrams(words))
        # The generator blocks predicate pushdown, which would tokenize the text repeatedly.
        .select("carried.*", F.inline(F.array(metrics_struct)))
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    ngram_count = F.greatest(F.size(words) - (PHRASE_WORDS - 1), F.lit(0))

    def build_ngram(_: Column, position: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[position + offset] for offset in range(PHRASE_WORDS))
        )
        return F.struct(ngram.alias("run"), position.alias("position"))

    return F.sort_array(F.transform(F.slice(words, 1, ngram_count), build_ngram))


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ngrams, index - 1)
        next_ngram = F.get(ngrams, index + 1)
        return (ngram["run"] == prev_ngram["run"]) | (ngram["run"] == next_ngram["run"])

    starts = F.filter(ngrams, is_duplicate)["position"]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + (PHRASE_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(positions)))
