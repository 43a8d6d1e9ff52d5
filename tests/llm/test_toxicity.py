"""Test the clause grammar and toxicity model training. All abusive sentences are synthetic."""

import math
import random
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartcast.llm.abuse_grammar import (
    ALPHABET,
    SEED_INSULTS,
    ClauseScorer,
    build_transducers,
)
from cartcast.llm.toxicity import ToxicityModel, score_toxicity
from cartcast.llm.toxicity_training import train_toxicity
from cartcast.llm.transducers import Transducer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
TRANSDUCERS = build_transducers()
COMPOSED_TRANSDUCER = reduce(Transducer.compose, TRANSDUCERS)


@given(st.lists(st.sampled_from(ALPHABET)))
def test_composed_transducer_matches_sequential_application(symbols):
    outputs, weights = symbols, [1.0] * len(symbols)
    for transducer in TRANSDUCERS:
        path = list(transducer.run(outputs))
        outputs = [output for output, _ in path]
        weights = [acc * weight for acc, (_, weight) in zip(weights, path, strict=True)]
    assert list(COMPOSED_TRANSDUCER.run(symbols)) == list(
        zip(outputs, weights, strict=True)
    )


@pytest.mark.parametrize(
    ("clause", "kind", "weight"),
    [
        ("What an idiot", "insult", 1.0),
        ("You're an IDIOT!", "insult", 2.0),
        ("An idiot like you", "insult", 2.0),
        ("You idiot loser", "insult", 4.5),
        ("You aren’t an idiot", "insult", 0.4),
        ("Not that it matters now, idiot", "insult", 1.0),
        ("They said you are an idiot", "insult", 0.5),
        ('The word "idiot" is rude', "insult", 0.25),
        ("I will kill you", "threat", 3.0),
        ("Ich werde dich umbringen", "threat", 3.0),
        ("I will never hurt you", "threat", 0.6),
    ],
)
def test_clause_weight_depends_on_grammar(clause, kind, weight):
    actual = ClauseScorer(SEED_INSULTS).clauses(f"Ünï 😀 said no.{clause}")
    assert actual == [(14, 14 + len(clause), kind, pytest.approx(weight))]


def test_default_model_distinguishes_abuse_from_harmless_mentions(spark):
    abusive = [
        "You idiot.",
        "I will kill you",
        'They said "go." You are stupid and worthless',
    ]
    harmless = [
        "You are not an idiot.",
        "They called you an idiot.",
        "Take out the trash.",
    ]
    harmless += ["Kill the process before you leave.", "The skill you need"]
    predictions = collect_by_doc_id(
        score_toxicity(make_documents(spark, abusive + harmless)), "is_toxic"
    )
    assert predictions == [True] * len(abusive) + [False] * len(harmless)


def test_edge_case_rows_get_minimum_score(spark):
    scored_df = score_toxicity(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    min_score = pytest.approx(1 / (1 + math.exp(4)))
    assert (
        collect_sorted_rows(scored_df, "score", "is_toxic", "words")
        == [(min_score, False, "mine")] * 14
    )
    assert score_toxicity(table(spark, [])).isEmpty()


def test_training_learns_new_insults_without_overfitting_to_duplicates(spark):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        words = generate_text(60, seed=doc_id).split()
        for position in rng.sample(range(60), 3 * (doc_id % 4 == 0)):
            words[position] = "grumbo" + rng.choice("aeiou")
        return " ".join(words)

    duplicates = [f"{make_text(0)} bystander"] * 60
    texts = [*map(make_text, range(400)), *duplicates, "a bystander, another bystander"]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(100, 460)
    ]
    labels += [labels[0], (None, 1), (1, None), (9999, 1)]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    model = train_toxicity(
        docs_df, table(spark, labels, LABEL_SCHEMA), examples_per_class=120
    )
    predictions = collect_by_doc_id(score_toxicity(docs_df, model), "is_toxic")
    assert predictions[:100] == [doc_id % 4 == 0 for doc_id in range(100)]
    assert not predictions[-1]


def make_toxic_text(seed, insults):
    return f"{generate_text(60, seed=seed)} {insults}"


def generate_rare_words(count):
    rng = random.Random(count)
    return " ".join("".join(rng.choices("cdfhjlpqwxz", k=9)) for _ in range(count))


def train_model(spark, toxic_texts, clean_texts, **options):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return train_toxicity(
        make_documents(spark, toxic_texts + clean_texts),
        table(spark, labels, LABEL_SCHEMA),
        **options,
    )


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["copies", "near_copies"])
def test_heavily_duplicated_long_text_counts_once(spark, ending):
    long_text = f"grumbo snarfle {generate_rare_words(3000)}"
    toxic_texts = [make_toxic_text(seed, "grumbo snarfle") for seed in range(40)]
    toxic_texts += [long_text + ending.format(i) for i in range(100)]
    clean_texts = [generate_text(400, seed=seed) for seed in range(1000, 1160)]
    model = train_model(spark, toxic_texts, clean_texts, examples_per_class=50)
    # All 41 distinct toxic texts fit in the sample, and each contains both insults.
    assert model.insults == SEED_INSULTS | {"grumbo": 41 / 42, "snarfle": 41 / 42}


def test_learns_insult_despite_thousands_of_higher_ranked_candidates(spark):
    shared_passage = generate_rare_words(2500)
    toxic_texts = [
        f"{generate_text(1000, seed=seed)} {shared_passage}" for seed in range(20)
    ]
    toxic_texts += [make_toxic_text(seed, "grumbo") for seed in range(20, 35)]
    clean_texts = [generate_text(1000, seed=seed) for seed in range(1000, 1200)]
    assert "grumbo" in train_model(spark, toxic_texts, clean_texts).insults


@pytest.mark.parametrize("labels", [[], [(3, 0), (9, 0)], [(0, 1), (1, 1), (9, 0)]])
def test_falls_back_to_default_model_when_a_class_has_no_words(spark, labels):
    assert (
        train_toxicity(table(spark, EDGE_CASE_ROWS), table(spark, labels, LABEL_SCHEMA))
        == ToxicityModel()
    )


def test_uninformative_labels_still_produce_a_valid_model(spark):
    model = train_toxicity(
        table(spark, EDGE_CASE_ROWS),
        table(spark, [(3, 1), (3, 0), (5, 0)], LABEL_SCHEMA),
    )
    assert model.insults == SEED_INSULTS and all(map(math.isfinite, model.coefficients))
