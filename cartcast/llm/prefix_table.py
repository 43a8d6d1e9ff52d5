"""Linear-time byte-pair encoding (BPE) using a prefix table.

Removing the last token from a BPE encoding leaves the encoding of a prefix, so each prefix of a
word has a unique last token. Of the pieces ending at that position, it is the only one *compatible*
with the preceding token, meaning that encoding their concatenation yields the same two pieces.
An Aho-Corasick automaton finds the candidate pieces, the table stores the last token of each
prefix, and the token ids are recovered by backtracking.
"""

import math
import re
from array import array
from collections.abc import Callable, Hashable
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np

from cartcast.llm.piece_model import NORMAL, SPACE_MARKER, PieceModel

# Pre-tokenization pattern. Pieces never span these word boundaries.
WORD = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
# Cache limits: total characters of cached words, and total cached automaton transitions and
# compatibility checks. Exceeding a limit clears the corresponding caches.
REMEMBERED_CHARACTERS = 1 << 22
REMEMBERED_STEPS = 1 << 20
# Table sentinel for the start of a word or an out-of-vocabulary character. Neither can be merged.
NO_TOKEN = -1


class MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self[key] = self._compute(key)
        return value


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, leftmost on ties."""

    def __init__(self, model: PieceModel) -> None:
        self._pieces = model.pieces
        self._byte_ids = model.byte_ids()
        self._lengths = [len(piece) for piece in model.pieces]
        self._dummy_prefix = SPACE_MARKER if model.add_dummy_prefix else ""
        self._tokens = {
            model.pieces[token]: token for token in model.ids_of_kind(NORMAL)
        }
        self._scores = {
            piece: model.scores[token] for piece, token in self._tokens.items()
        }
        self._beginnings = {
            piece[:n] for piece in self._tokens for n in range(len(piece) + 1)
        }
        self._histories = MemoDict(self._history)
        self._states = MemoDict(self._state)
        self._verdicts = MemoDict(
            lambda right: MemoDict(partial(self._compatible, right=right))
        )
        self._words = MemoDict(self._encode_word)
        self._n_characters = self._n_steps = 0

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        words = (
            WORD.findall(self._dummy_prefix + text.replace(" ", SPACE_MARKER))
            if text
            else ()
        )
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    def _encode_word(self, word: str) -> bytes:
        """Encode a word as packed int32 token ids."""
        self._make_room(len(word))
        last_tokens = self._last_tokens(word)
        ids, position = array("i"), len(word)
        while position:
            token = last_tokens[position]
            if token == NO_TOKEN:
                position -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[position].encode())
                )
            else:
                position -= self._lengths[token]
                ids.append(token)
        ids.reverse()
        return ids.tobytes()

    def _last_tokens(self, word: str) -> list[int]:
        """Build the prefix table, where entry `n` is the last token of `word[:n]`."""
        last_tokens = [NO_TOKEN]
        transitions, _ = self._states[""]
        for character in word:
            transitions, matches = transitions[character]
            for token, offset, compatible_with in matches:
                if compatible_with[last_tokens[offset]]:
                    last_tokens.append(token)
                    break
            else:
                last_tokens.append(NO_TOKEN)
        return last_tokens

    def _state(self, suffix: str) -> tuple[MemoDict, list[tuple[int, int, MemoDict]]]:
        """Build the transitions and matches of an Aho-Corasick state on first visit.

        `suffix` is the longest suffix of the consumed input that is a prefix of some piece.
        """
        candidates = (suffix[start:] for start in range(len(suffix)))
        tokens = (
            self._tokens[candidate]
            for candidate in candidates
            if candidate in self._tokens
        )
        matches = [
            (t, -self._lengths[t], self._verdicts[t])
            for t in tokens
            if self._histories[t]
        ]
        return MemoDict(partial(self._step, suffix)), matches

    def _step(self, suffix: str, character: str) -> tuple[MemoDict, list]:
        self._n_steps += 1
        suffix += character
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._states[suffix]

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        self._n_steps += 1
        if left == NO_TOKEN:
            return True
        left_history = self._histories[left]
        right_history = self._histories[right]
        i = 0
        j = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """Return a token's merge history as (next merge score, first symbol, last symbol) tuples.

        The history is empty if merging the piece's characters never produces the piece.
        """
        symbols, history = list(self._pieces[token]), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _make_room(self, n_characters: int) -> None:
        self._n_characters += n_characters
        if self._n_characters > REMEMBERED_CHARACTERS:
            self._words.clear()
            self._n_characters = n_characters
        if self._n_steps > REMEMBERED_STEPS:
            self._states.clear()
            self._verdicts.clear()
            self._n_steps = 0
