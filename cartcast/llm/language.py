"""Language identification using ranked n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency.
Words are lowercased and padded with a space on both sides. Each document is assigned the language
whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.texts import map_texts, slice_batches, text_or_empty

UNDETERMINED = "und"
# Limit the number of languages because every task holds all profiles in memory.
MAX_LANGUAGES = 500
# Bits per code point when packing an n-gram into an integer.
CODE_BITS = 21
SPACE = ord(" ")
LETTER = regex.compile(r"\p{L}")
WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}]")
MAX_CODE_POINT = 0x10FFFF


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, in descending order of frequency."""

    ngrams: Mapping[str, Sequence[int]]
    size: int


class NgramCounter:
    """Counts character n-grams, caching whether each code point is a word character."""

    def __init__(self) -> None:
        # Lookup table: word characters map to themselves, others to a space; 0 means not cached.
        self._normal = np.zeros(MAX_CODE_POINT + 1, np.int32)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of a text in ascending order, along with their counts."""
        raw_codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<i4")
        codes = self._normal.take(raw_codes)
        if not codes.all():
            for code in set(raw_codes[codes == 0].tolist()):
                self._normal[code] = code if WORD_CHARACTER.match(chr(code)) else SPACE
            codes = self._normal.take(raw_codes)
        codes = codes.astype(np.int64)
        in_word = codes != SPACE
        bigrams = codes[:-1] << CODE_BITS | codes[1:]
        trigrams = bigrams[:-1] << CODE_BITS | codes[2:]
        ngrams = [
            codes[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
        return np.unique(np.concatenate(ngrams), return_counts=True)


class ProfileMatcher:
    """Finds the language profile closest to a text by out-of-place distance."""

    def __init__(self, profiles: LanguageProfiles, document_size: int) -> None:
        self._count = NgramCounter()
        self._languages = sorted(profiles.ngrams)
        self._penalty = profiles.size
        self._document_size = min(document_size, profiles.size)
        lang_ngrams = [
            np.asarray(profiles.ngrams[lang], np.int64) for lang in self._languages
        ]
        # The last entry is a sentinel, larger than any n-gram, for out-of-vocabulary n-grams.
        self._known = np.unique(
            np.concatenate([*lang_ngrams, [np.iinfo(np.int64).max]])
        )
        self._ranks = np.full((len(self._known), len(lang_ngrams)), -1, np.int32)
        for column, ngrams in enumerate(lang_ngrams):
            self._ranks[np.searchsorted(self._known, ngrams), column] = np.arange(
                len(ngrams)
            )

    def __call__(self, data: bytes) -> tuple[str, float, int | None]:
        text = data.decode(errors="replace")
        if not (self._languages and LETTER.search(text)):
            return UNDETERMINED, 0.0, None
        ngrams, counts = self._count(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        indices = np.searchsorted(self._known, profile)
        ranks = self._ranks[np.where(self._known[indices] == profile, indices, -1)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks < 0, self._penalty, rank_diffs).sum(axis=0).tolist()
        best, second = sorted([*distances, self._penalty * len(profile)])[:2]
        return (
            self._languages[distances.index(best)],
            1 - best / second if second else 0.0,
            best,
        )


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams for each `lang`.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then by code points. Counts are pre-aggregated
    within each task so that a dominant language does not skew the shuffle.
    """
    counts = (
        docs.select(
            F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
        )
        .where(F.col("lang").isNotNull())
        .mapInArrow(_count_ngrams_by_language, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    profiles = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Add `lang_pred`, `score` and `distance`, using the top `document_size` n-grams of each text.

    The score is the relative margin between the two smallest distances, `1 - best / second`. Ties
    score 0 and resolve to the language that sorts first. If the text is null or has no letters, or
    there are no profiles, the result is `und` with score 0 and a null distance. Does not shuffle.
    """
    matcher_factory = partial(ProfileMatcher, profiles, document_size)
    return map_texts(
        docs, matcher_factory, "lang_pred string, score double, distance long"
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count_ngrams = NgramCounter()
    for batch in slice_batches(batches):
        for language, texts in batch.to_pandas().groupby("lang")["text"]:
            ngrams, counts = count_ngrams(b" ".join(texts).decode(errors="replace"))
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "ngram": ngrams, "count": counts})
