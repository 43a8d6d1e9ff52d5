"""Word shingling and filter bounds for a Jaccard similarity threshold."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

Number = TypeVar("Number", Column, np.ndarray)

# An odd 64-bit multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each `width`-word shingle, or an empty array if too few words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their shingles is at least `percent`%.

    A shingle is `shingle_words` consecutive words, after splitting on ASCII whitespace and
    lowercasing A-Z. A shorter text yields a single shingle, and a text with no words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage lies between 1 and 100"
            )

    def tokens(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a UTF-8 text as sorted 64-bit hashes."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.int64)
        hashes = np.sort(
            hash_shingles(hash_words(words), min(self.shingle_words, len(words)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def reached(self, overlap: Number, size: Number, other_size: Number) -> Number:
        """Check whether two sets meet the threshold, using exact integer arithmetic."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def reachable(self, max_overlap: Column, size: Column) -> Column:
        """Check whether a set sharing at most `max_overlap` tokens can meet the threshold."""
        return self.reached(max_overlap, size, max_overlap)

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix filter length.

        Any subset of this many tokens shares at least one token with every similar set.
        """
        return F.call_function("div", size * (100 - self.percent), F.lit(100)) + 1

    def surplus(self, max_overlap: Column, size: Column) -> Column:
        """Return a set's margin over the threshold, given at most `max_overlap` shared tokens.

        Two sets can be similar only if the sum of their surpluses is non-negative.
        """
        return (100 + self.percent) * max_overlap - 2 * self.percent * size
