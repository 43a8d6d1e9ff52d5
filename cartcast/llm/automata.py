"""Compile byte-level regular expressions into minimal deterministic finite automata (DFAs).

Patterns may use literals, `.`, character classes, single-byte escapes, groups, `|`, and the
quantifiers `?`, `*`, `+` and `{m,n}`. A leading `(?i)` ignores ASCII case. Features the automata
can't express, such as anchors, lookaround, lazy quantifiers and backreferences, are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

ATOM_PATTERN = re.compile(
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\[^AbBZz0-9]|[^\\\[()|?*+{^$]"
)
GROUP = re.compile(r"\((?:\?:)?")
QUANTIFIER_PATTERN = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
IGNORE_CASE = "(?i)"
DEAD, START = 0, 1


@dataclass(frozen=True)
class Dfa:
    """A DFA with initial state `START` and sink state `DEAD`.

    Attributes:
        classes: The equivalence class of each byte. Bytes that no pattern distinguishes share one.
        transitions: The next state, indexed by current state and byte class.
        accepts: For each state, a bitmask of the patterns that it accepts.
    """

    classes: bytes
    transitions: list[tuple[int, ...]]
    accepts: list[int]

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of every match that begins at `start`, in ascending order."""
        state, position = START, start
        while state != DEAD:
            if self.accepts[state]:
                yield position
            if position == len(data):
                return
            state = self.transitions[state][self.classes[data[position]]]
            position += 1


def compile_matcher(pattern: str) -> Dfa:
    """Compile a DFA that accepts the texts that fully match `pattern`."""
    nfa = _GlushkovNfa()
    root = nfa.add_pattern(pattern)
    nfa.follows[0] = root.first
    return _minimize(nfa.determinize([root.last | root.may_be_empty]))


def compile_start_finder(patterns: Sequence[str]) -> Dfa:
    """Compile all patterns into one DFA that finds match starts by scanning a text in reverse.

    After consuming a byte, it accepts the patterns that have a nonempty match starting there.
    """
    nfa = _GlushkovNfa()
    roots = [nfa.add_pattern(pattern) for pattern in patterns]
    nfa.reverse()
    nfa.follows[0] = reduce(or_, (root.last for root in roots), 1)
    return _minimize(nfa.determinize([root.first for root in roots]))


class _Fragment(NamedTuple):
    """A subexpression, with bitsets of the positions that can match its first and last byte."""

    may_be_empty: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNfa:
    """A Glushkov NFA, with one state per atom plus the initial state 0."""

    def __init__(self) -> None:
        self.follows = [0]
        self._readers = [1] * 256
        self._pattern, self._at, self._flags = "", 0, 0

    def add_pattern(self, pattern: str) -> _Fragment:
        self._pattern, self._at = pattern.removeprefix(IGNORE_CASE), 0
        self._flags = re.IGNORECASE if pattern.startswith(IGNORE_CASE) else 0
        root = self._alternatives() if pattern.isascii() else None
        if self._at < len(self._pattern):
            raise ValueError(
                f"unsupported syntax at position {self._at} of {self._pattern!r}"
            )
        return root

    def reverse(self) -> None:
        predecessors = [0] * len(self.follows)
        for position, successors in enumerate(self.follows):
            for successor in _members(successors):
                predecessors[successor] |= 1 << position
        self.follows = predecessors

    def determinize(self, finals: Sequence[int]) -> Dfa:
        """Build a DFA by subset construction. `finals` holds each pattern's accepting positions."""
        class_masks = list(dict.fromkeys(self._readers))
        subsets = [0, 1]
        state_ids = {0: DEAD, 1: START}
        transitions = []
        for subset in subsets:
            successors = reduce(
                or_, (self.follows[position] for position in _members(subset)), 0
            )
            targets = [successors & mask for mask in class_masks]
            for target in targets:
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
            transitions.append(tuple(state_ids[target] for target in targets))
        accepts = [
            sum(1 << n for n, final in enumerate(finals) if s & final) for s in subsets
        ]
        return Dfa(bytes(map(class_masks.index, self._readers)), transitions, accepts)

    def _take(self, token: re.Pattern | str) -> re.Match | None:
        if match := re.compile(token).match(self._pattern, self._at):
            self._at = match.end()
        return match

    def _alternatives(self) -> _Fragment:
        sequence = _Fragment()
        while factor := self._factor():
            sequence = self._chain(sequence, factor)
        if self._take(r"\|"):
            return _Fragment(*map(or_, sequence, self._alternatives()))
        return sequence

    def _factor(self) -> _Fragment | None:
        start, unit = self._at, self._unit()
        if not unit or not (quantifier := self._take(QUANTIFIER_PATTERN)):
            return unit
        min_count, max_count = _parse_quantifier_bounds(quantifier)
        copies = [unit]
        # Reparse the unit for each copy, because every copy needs its own NFA positions.
        while len(copies) < (min_count if max_count is None else max_count):
            self._at = start
            copies.append(self._unit())
        self._at = quantifier.end()
        if max_count is None:
            self._chain(copies[-1], copies[-1])
        optional = [
            copy._replace(may_be_empty=True) for copy in copies[min_count:max_count]
        ]
        return reduce(self._chain, copies[:min_count] + optional, _Fragment())

    def _unit(self) -> _Fragment | None:
        if self._take(GROUP):
            inner = self._alternatives()
            if not self._take(r"\)"):
                raise ValueError(
                    f"unsupported syntax at position {self._at} of {self._pattern!r}"
                )
            return inner
        if not (atom := self._take(ATOM_PATTERN)):
            return None
        position_bit = 1 << len(self.follows)
        self.follows.append(0)
        for (byte,) in re.findall(atom[0].encode(), bytes(range(256)), self._flags):
            self._readers[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _members(left.last):
            self.follows[position] |= right.first
        return _Fragment(
            left.may_be_empty and right.may_be_empty,
            left.first | (right.first if left.may_be_empty else 0),
            right.last | (left.last if right.may_be_empty else 0),
        )


def _parse_quantifier_bounds(quantifier: re.Match) -> tuple[int, int | None]:
    min_count, comma, max_count = quantifier.groups()
    if min_count is None:
        return {"?": (0, 1), "*": (0, None), "+": (1, None)}[quantifier[0]]
    return int(min_count), (
        int(max_count or min_count) if max_count or not comma else None
    )


def _members(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _minimize(dfa: Dfa) -> Dfa:
    """Merge equivalent states using Moore's partition refinement."""
    blocks, num_blocks = dfa.accepts, 0
    while True:
        block_ids: dict[tuple, int] = {}
        blocks = [
            block_ids.setdefault((block, *map(blocks.__getitem__, row)), len(block_ids))
            for block, row in zip(blocks, dfa.transitions, strict=True)
        ]
        if len(block_ids) == num_blocks:
            break
        num_blocks = len(block_ids)
    if blocks[START] == DEAD:
        raise ValueError("the patterns match nothing")
    state_by_block = {block: state for state, block in enumerate(blocks)}
    transitions = [
        tuple(blocks[t] for t in dfa.transitions[s]) for s in state_by_block.values()
    ]
    return Dfa(
        dfa.classes,
        transitions,
        [dfa.accepts[state] for state in state_by_block.values()],
    )
