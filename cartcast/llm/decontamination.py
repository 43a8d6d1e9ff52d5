"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

The corpus and benchmark are normalized the same way: A to Z are lowercased, and non-alphanumeric
ASCII characters separate words. Each n-gram of `window_words` words in a benchmark item is a
pattern; shorter items are matched in full. One scan of a text finds all patterns, and no text is
shuffled.

A benchmark too large for one automaton is split into blocks. Blocks after the first scan only
candidate texts: the distinct texts that pass an n-gram hash prefilter.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.shingles import hash_shingles, hash_words
from cartcast.llm.texts import map_texts, unused_column_name, text_or_empty
from cartcast.workspace import materialize

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMAL_BYTES = bytes(b if WORD.match(chr(b)) else ord(" ") for b in range(256)).lower()
SPANS_TYPE = "array<struct<start: long, end: long, start_word: long, end_word: long>>"
# An automaton uses several hundred bytes of memory per byte of benchmark text.
BENCHMARK_BYTES_PER_SCAN = 1 << 20
# A prefilter uses at most four bytes per byte of text, so one corpus pass covers this many blocks.
BLOCKS_PER_SCREEN = 32


class NgramScanner:
    """Scans texts for the n-grams of benchmark items, given as (ID, UTF-8 text) pairs."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], window_words: int
    ) -> None:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = _normalize_words(text)
            for start in range(max(len(words) - window_words + 1, 1) if words else 0):
                item_ids_by_ngram[
                    _join_with_padding(words[start : start + window_words])
                ].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            self._automaton.add_word(
                ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None}))
            )
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> tuple[int, list[tuple[int, ...]], list[str]]:
        """Return a text's word count, contaminated spans and matched item IDs."""
        words = _normalize_words(text)
        normalized = _join_with_padding(words)
        word_ranges, item_id_sets = [], set()
        end_word = prev_offset = 0
        matches = self._automaton.iter(normalized) if self._automaton else ()
        for end_offset, (length, item_ids) in matches:
            end_word += normalized.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            word_ranges.append((end_word - length, end_word))
            item_id_sets.add(item_ids)
        return (
            len(words),
            _to_original_spans(text, word_ranges),
            sorted(set().union(*item_id_sets)),
        )


class NgramPrefilter:
    """A prefilter holding the sorted n-gram hashes of UTF-8 texts, grouped by n-gram length."""

    def __init__(self, texts: Iterable[bytes], window_words: int) -> None:
        hashes_by_length = defaultdict(list)
        for words in filter(None, map(_normalize_words, texts)):
            n = min(window_words, len(words))
            hashes_by_length[n].append(hash_shingles(hash_words(words), n))
        self._hashes = {
            n: np.sort(np.concatenate(hashes)) for n, hashes in hashes_by_length.items()
        }

    def __call__(self, text: bytes) -> tuple[bool]:
        """Return whether a text may contain a known n-gram. There are no false negatives."""
        word_hashes = hash_words(_normalize_words(text))
        for n, known_hashes in self._hashes.items():
            hashes = hash_shingles(word_hashes, n)
            if (
                known_hashes.take(known_hashes.searchsorted(hashes), mode="clip")
                == hashes
            ).any():
                return (True,)
        return (False,)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Annotate each document with the spans that match a benchmark and the matching item IDs.

    The new columns are `n_words`, `spans`, `item_ids` (sorted, as strings), `n_hit` (the number of
    words in the spans) and `contaminated`. Overlapping or adjacent matches are merged into one
    span. Each span has offsets into the original text, and word indices.

    Null and empty texts have no words, in both documents and benchmark items. Duplicate documents
    get identical results, and duplicate items count once. An item with a null ID still marks
    documents as contaminated but is omitted from `item_ids`. An empty benchmark flags no documents.

    Args:
        docs: The documents to check.
        benchmark: Benchmark items with an `item_id`.
        fields: The benchmark's text columns, such as question and answer. N-grams never span
            multiple fields.
        window_words: The number of consecutive words required for a match.
        bytes_per_scan: Approximate bytes of benchmark text per automaton, which every task holds
            in memory. A larger benchmark gives the same result, with one extra pass over the
            corpus for every `BLOCKS_PER_SCREEN` additional blocks of this size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    first_block, *other_blocks = _split_benchmark(benchmark, fields, bytes_per_scan)
    marked = _scan(docs, first_block, window_words)
    if other_blocks:
        marked = _merge_matches(
            marked, _scan_prefiltered_blocks(docs, other_blocks, window_words)
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    return marked.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL_BYTES).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _to_original_spans(
    text: bytes, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent word ranges and map them to offsets in the original text."""
    if not word_ranges:
        return []
    merged: list[list[int]] = []
    for start, end in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_offsets = [
        word.span() for word in WORD.finditer(text.decode(errors="replace"))
    ]
    return [
        (word_offsets[start][0], word_offsets[end - 1][1], start, end)
        for start, end in merged
    ]


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], limit: int
) -> list[DataFrame]:
    """Hash-partition a benchmark's distinct item texts into blocks of about `limit` bytes."""
    texts = F.array(*(text_or_empty(field).cast("binary") for field in fields))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(texts).alias("text")
    )
    items = items.filter(F.length("text") > 0).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / limit)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.filter(block_id == i) for i in range(num_blocks)]


def _scan(docs: DataFrame, block: DataFrame, window_words: int) -> DataFrame:
    items = [(item_id, bytes(text)) for item_id, text in block.collect()]
    schema = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    return map_texts(docs, partial(NgramScanner, items, window_words), schema)


def _scan_prefiltered_blocks(
    docs: DataFrame, blocks: Sequence[DataFrame], window_words: int
) -> Iterator[DataFrame]:
    """Yield the matches for each block, prefiltering the corpus once per batch of blocks."""
    for start in range(0, len(blocks), BLOCKS_PER_SCREEN):
        batch = blocks[start : start + BLOCKS_PER_SCREEN]
        candidates = _find_candidate_texts(docs, batch, window_words)
        yield from (
            _find_block_matches(candidates, block, window_words) for block in batch
        )


def _find_candidate_texts(
    docs: DataFrame, blocks: Sequence[DataFrame], window_words: int
) -> DataFrame:
    texts = (bytes(item.text) for block in blocks for item in block.collect())
    prefilter = NgramPrefilter(texts, window_words)
    flagged = map_texts(docs.select("text"), lambda: prefilter, "is_suspect boolean")
    return materialize(
        flagged.filter("is_suspect").select("text").distinct(), "suspects"
    )


def _find_block_matches(
    docs: DataFrame, block: DataFrame, window_words: int
) -> DataFrame:
    """Return the matches for one block, with one row per distinct contaminated text."""
    matches = _scan(docs.select("text"), block, window_words).filter(
        F.size("spans") > 0
    )
    keyed = matches.select(F.sha2("text", 256).alias("digest"), "spans", "item_ids")
    return materialize(keyed.distinct(), "contamination")


def _merge_matches(marked: DataFrame, block_matches: Iterable[DataFrame]) -> DataFrame:
    """Merge the matches from the remaining blocks into the first block's results."""
    join_key = unused_column_name(marked, "_digest")
    extra_col = unused_column_name(marked, "_more")
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    by_text = reduce(DataFrame.union, block_matches).groupBy(
        F.col("digest").alias(join_key)
    )
    # Materialize so that Spark can broadcast the matches if small, or else split skewed partitions.
    matches = materialize(
        by_text.agg(F.struct(*agg_exprs).alias(extra_col)), "contamination"
    )
    joined = marked.withColumn(join_key, F.sha2(text_or_empty(), 256)).join(
        matches, join_key, "left"
    )

    def union_arrays(name: str) -> Column:
        return F.sort_array(
            F.coalesce(F.array_union(name, F.col(extra_col)[name]), name)
        )

    merged = {
        "spans": _merge_spans(union_arrays("spans")),
        "item_ids": union_arrays("item_ids"),
    }
    return joined.withColumns(merged).drop(join_key, extra_col)


def _merge_spans(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField(
            "end", F.greatest(last["end"], span["end"])
        ).withField("end_word", F.greatest(last["end_word"], span["end_word"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        should_merge = span["start_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(spans, F.array().cast(SPANS_TYPE), add_span)
