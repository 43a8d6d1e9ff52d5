"""A weighted grammar for scoring abusive clauses.

A lexicon maps the tokens of a clause to symbols, which are fed to a composition of five
transducers. Two detect insults and threats, and three adjust their weights for second-person
targeting, negation and reported speech.
"""

import re
from collections.abc import Mapping
from functools import reduce

import ahocorasick

from cartcast.llm.transducers import Transducer

CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+[.!?;]*[\"”»]?")
TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'t\b)?|[\"“”„«»]")
# A lexicon entry that ends in this wildcard matches any word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)

# The words that map to each symbol, in English, German, French and Spanish.
FUNCTION_WORDS = {
    "target": "you your yours yourself du dich dir euch tu toi vous tú usted ustedes",
    "intent": "will ll gonna going shall werde werden vais allons voy vamos",
    "violence": "kill murder stab shoot strangle punch hurt töte töten umbringen tuer matar",
    "negation": (
        "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't"
        " nicht kein keine niemals pas jamais nunca"
    ),
    "report": (
        "said says told wrote writes called calls shouted claimed quoted reported"
        " sagte schrieb nannte dit écrit dijo escribió llamó"
    ),
    "quote": '" “ ” „ « »',
}
# Seed insults that need no training, grouped by weight. The mild ones also have benign meanings.
STRONG_INSULTS = (
    "idiot idiots moron morons imbecile cretin scum scumbag asshole bastard dumbass loser losers"
    " arschloch dummkopf abschaum connard imbécile crétin abruti idiota imbécil gilipollas"
)
MILD_INSULTS = "stupid dumb ugly pathetic worthless disgusting filthy trash garbage clown fool jerk"
SEED_INSULTS = dict.fromkeys(STRONG_INSULTS.split(), 1.0) | dict.fromkeys(
    MILD_INSULTS.split(), 0.7
)

MATCH_KINDS = ("insult", "threat")
ALPHABET = ("word", "slur", *FUNCTION_WORDS, *MATCH_KINDS, "end")

STACKED_INSULT_WEIGHT = 1.25
INTENT_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
NEGATED_WEIGHT = 0.2
REPORTED_SPEECH_WEIGHT = 0.25
THREAT_WINDOW = 2
NEGATION_WINDOW = 4


def insult_step(after_slur: bool, symbol: str) -> tuple[bool, str, float]:
    """Emit an insult for each abusive word, weighted higher if it directly follows another."""
    if symbol == "slur":
        return True, "insult", STACKED_INSULT_WEIGHT if after_slur else 1.0
    return False, symbol, 1.0


def threat_step(state: tuple[bool, str, int], symbol: str) -> tuple[tuple, str, float]:
    """Emit a threat when a violent word and a target occur close together, in either order.

    The threat is weighted higher if it follows a word that expresses intent.
    """
    has_intent, expected_symbol, remaining = state
    if symbol == expected_symbol:
        return (has_intent, "", 0), "threat", INTENT_WEIGHT if has_intent else 1.0
    if symbol in ("violence", "target"):
        expected_symbol = "target" if symbol == "violence" else "violence"
        return (has_intent, expected_symbol, THREAT_WINDOW), symbol, 1.0
    pending_match = (expected_symbol, remaining - 1) if remaining > 1 else ("", 0)
    return (has_intent or symbol == "intent", *pending_match), symbol, 1.0


def target_step(addressed: bool, symbol: str) -> tuple[bool, str, float]:
    """Increase the final weight of a clause that addresses someone, before or after the abuse."""
    weight = TARGETED_WEIGHT if addressed and symbol == "end" else 1.0
    return addressed or symbol in ("target", "threat"), symbol, weight


def negation_step(reach: int, symbol: str) -> tuple[int, str, float]:
    """Downweight matches within `NEGATION_WINDOW` tokens after a negation."""
    weight = NEGATED_WEIGHT if reach and symbol in MATCH_KINDS else 1.0
    return (
        NEGATION_WINDOW if symbol == "negation" else max(reach - 1, 0),
        symbol,
        weight,
    )


def report_step(state: tuple[bool, bool], symbol: str) -> tuple[tuple, str, float]:
    """Downweight matches after a reporting verb or inside quotation marks."""
    reported, quoted = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (reported or quoted) and symbol in MATCH_KINDS
        else 1.0
    )
    return (
        (reported or symbol == "report", quoted != (symbol == "quote")),
        symbol,
        weight,
    )


def build_transducers() -> list[Transducer]:
    """Build the grammar's transducers, in composition order."""
    return [
        Transducer.explore(False, insult_step, ALPHABET),
        Transducer.explore((False, "", 0), threat_step, ALPHABET),
        Transducer.explore(False, target_step, ALPHABET),
        Transducer.explore(0, negation_step, ALPHABET),
        Transducer.explore((False, False), report_step, ALPHABET),
    ]


def tokens(text: str) -> list[str]:
    """Tokenize a text into lowercase words and quotation marks."""
    return TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def get_stems(word: str) -> list[str]:
    """Return the wildcard stems that match a word, longest first."""
    return [
        word[:length] + STEM_WILDCARD
        for length in reversed(STEM_LENGTHS)
        if length <= len(word)
    ]


class ClauseScorer:
    """Scores clauses with the composed grammar and a weighted lexicon of abusive words and stems."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._grammar = reduce(Transducer.compose, build_transducers())
        self._lexicon = {term: ("slur", weight) for term, weight in insults.items()}
        for symbol, words in FUNCTION_WORDS.items():
            self._lexicon.update(dict.fromkeys(words.split(), (symbol, 1.0)))
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*insults, *FUNCTION_WORDS["violence"].split()):
            self._triggers.add_word(term.removesuffix(STEM_WILDCARD))
        self._triggers.make_automaton()

    def clauses(self, text: str) -> list[tuple[int, int, str, float]]:
        """Return the start, end, kind and weight of every clause that the grammar matches."""
        if not self._may_match(text):
            return []
        return [
            (*clause.span(), *match)
            for clause in CLAUSE_PATTERN.finditer(text)
            if self._may_match(clause[0]) and (match := self._match(clause[0]))
        ]

    def _may_match(self, text: str) -> bool:
        """Return whether the text contains an abusive or violent term, which any match requires."""
        return any(self._triggers.iter(text.lower()))

    def _match(self, clause: str) -> tuple[str, float] | None:
        """Return the highest-weighted match's kind and the clause's score, or None if no match.

        The score is the sum of the match weights multiplied by the weight of the `end` symbol.
        """
        symbols, word_weights = zip(
            *map(self._look_up, tokens(clause)), ("end", 1.0), strict=True
        )
        path = list(self._grammar.run(symbols))
        matches = [
            (weight * word_weight, output)
            for (output, weight), word_weight in zip(path, word_weights, strict=True)
            if output in MATCH_KINDS
        ]
        if not matches:
            return None
        return max(matches)[1], sum(weight for weight, _ in matches) * path[-1][1]

    def _look_up(self, word: str) -> tuple[str, float]:
        """Return a word's symbol and weight, falling back to its longest stem in the lexicon."""
        if word in self._lexicon:
            return self._lexicon[word]
        for stem in get_stems(word):
            if stem in self._lexicon:
                return self._lexicon[stem]
        return "word", 1.0
