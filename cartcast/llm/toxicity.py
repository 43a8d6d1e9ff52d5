"""Score document toxicity based on abusive clauses.

The grammar in `abuse_grammar` assigns each clause a weight. A logistic model converts the total
weight and its density in the text into a score. `toxicity_training` fits both the weights and the
model to labelled documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.abuse_grammar import SEED_INSULTS, ClauseScorer
from cartcast.llm.texts import TextMapper, map_texts

# Smoothing term added to the word count so one word in a very short text doesn't inflate density.
DENSITY_PADDING_WORDS = 50
CLAUSES_TYPE = "array<struct<start: long, end: long, kind: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and coefficients for the toxicity scorer. The defaults work without training.

    Attributes:
        insults: Weight of each abusive word or stem (marked by a trailing `*`).
        coefficients: Logistic model intercept, followed by the amount and density coefficients.
    """

    insults: Mapping[str, float] = field(default_factory=SEED_INSULTS.copy)
    coefficients: tuple[float, float, float] = (-4.0, 4.0, 1.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add each document's abusive `clauses`, a `score` from 0 to 1, and `is_toxic` (score >= 0.5).

    The model's two log-scaled features, `amount` and `density`, are also added. The score depends
    only on the text, so duplicate rows score the same. Text with no matched clauses, including null
    or empty text, gets the intercept-only score. No shuffle is needed.
    """
    schema = f"clauses {CLAUSES_TYPE}, amount double, density double"
    features = map_texts(docs, partial(_make_clause_scorer, model.insults), schema)
    intercept, amount_coef, density_coef = model.coefficients
    logit = intercept + amount_coef * F.col("amount") + density_coef * F.col("density")
    scored = features.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("is_toxic", F.col("score") >= 0.5)


def _make_clause_scorer(insults: Mapping[str, float]) -> TextMapper:
    scorer = ClauseScorer(insults)

    def extract_features(text: bytes) -> tuple[list, float, float]:
        clauses = scorer.clauses(text.decode(errors="replace"))
        if not clauses:
            return [], 0.0, 0.0
        total_weight = sum(weight for *_, weight in clauses)
        weight_per_100_words = (
            100 * total_weight / (len(text.split()) + DENSITY_PADDING_WORDS)
        )
        return clauses, math.log1p(total_weight), math.log1p(weight_per_100_words)

    return extract_features
