"""Train the abuse lexicon and the logistic toxicity scoring model from labelled documents.

A *term* is a word or a stem. A *mention* is a distinct (example, word) pair that matches a term.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.abuse_grammar import (
    SEED_INSULTS,
    STEM_LENGTHS,
    STEM_WILDCARD,
    get_stems,
    tokens,
)
from cartcast.llm.near_duplicates import find_duplicate_components
from cartcast.llm.texts import map_texts, text_or_empty
from cartcast.llm.toxicity import ToxicityModel, score_toxicity
from cartcast.workspace import materialize, materialize_steps

# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio for a candidate term.
MIN_LIFT = 8.0
MIN_STRENGTH = 6.0
# A toxic example is covered once this many of its words match selected terms.
MIN_WORDS_TO_COVER = 2
# A candidate is selected if it adds coverage to at least this many examples.
MIN_COVERED_EXAMPLES = 2
# Terms whose learned weight is below this threshold are dropped from the lexicon.
MIN_WEIGHT = 0.3
NEWTON_STEPS = 50
# Initial oversampling factor, and its growth factor when deduplication leaves too few examples.
INITIAL_SAMPLE_FACTOR = 2
SAMPLE_GROWTH_FACTOR = 4


def train_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 10_000
) -> ToxicityModel:
    """Fit a toxicity model to the documents that `labels` marks with `toxic` 1 or 0.

    Labels with a null in either column, or without a matching document, are ignored. An id with
    multiple labels is toxic if any of them is, and an id with multiple texts uses the maximum text.
    If either class has no words, the classes can't be compared and the default model is returned.

    Each cluster of exact and near duplicates counts as one example per class it is labelled with,
    so duplicates neither inflate word counts nor displace other documents from the sample.

    Args:
        docs: The documents.
        labels: Rows of `doc_id` and `toxic`.
        examples_per_class: Maximum number of training examples per class, sampled by a hash of the
            id. This bounds all data that training collects or explicitly broadcasts.
    """
    examples = _build_training_examples(docs, labels, examples_per_class)
    mentions = dict(examples.groupBy("toxic").agg(F.sum(F.size("words"))).collect())
    if not (mentions.get(True) and mentions.get(False)):
        return ToxicityModel()
    insults = _learn_insult_weights(examples, mentions[True] / mentions[False])
    scored = score_toxicity(examples, ToxicityModel(insults))
    train_df = scored.select(
        "amount", "density", F.col("toxic").cast("double"), "stands_for"
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(*map(np.asarray, train_df.toArrow().columns))
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Return the sampled texts with their distinct `words` and sample weight (`stands_for`)."""
    valid = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = materialize(
        valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    sampled = materialize_steps(
        docs.sparkSession,
        partial(_sample_distinct_groups, docs, doc_labels, per_class),
        "sample",
    )
    texts = _attach_texts(docs, F.broadcast(sampled))
    with_words = map_texts(texts, lambda: _distinct_words, "words array<string>")
    return materialize(with_words, "examples")


def _sample_distinct_groups(
    docs: DataFrame, verdicts: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to `per_class` duplicate clusters per class, keeping one label from each.

    The sample grows until it has enough clusters or the labels are exhausted. Only sampled texts
    are compared, and the number of clusters in the remaining texts is extrapolated from them.
    """
    label_counts = _class_sizes(verdicts)
    limits = dict.fromkeys((True, False), INITIAL_SAMPLE_FACTOR * per_class)
    sampled = F.broadcast(materialize(_sample_labels(verdicts, limits), "drawn"))
    while True:
        clusters = materialize(_deduplicate_labels(docs, sampled), "groups")
        cluster_counts = _class_sizes(clusters)
        increased_limits = {
            toxic: SAMPLE_GROWTH_FACTOR * limit
            for toxic, limit in limits.items()
            if cluster_counts[toxic] < per_class and limit < label_counts[toxic]
        }
        if not increased_limits:
            break
        limits |= increased_limits
        sampled = materialize(_sample_labels(verdicts, limits), "drawn")

    def sample_weight(toxic: bool) -> float:
        return max(1.0, label_counts[toxic] / limits[toxic]) * max(
            1.0, cluster_counts[toxic] / per_class
        )

    weight = F.when(F.col("toxic"), sample_weight(True)).otherwise(sample_weight(False))
    return _sample_labels(clusters, dict.fromkeys(limits, per_class)).withColumn(
        "stands_for", weight
    )


def _class_sizes(verdicts: DataFrame) -> Counter[bool]:
    return Counter(dict(verdicts.groupBy("toxic").count().collect()))


def _sample_labels(verdicts: DataFrame, limits: Mapping[bool, int]) -> DataFrame:
    """Deterministically sample labels up to each class's limit, ordering by a hash of `doc_id`."""

    def sample_class(toxic: bool) -> DataFrame:
        ordered = verdicts.filter(F.col("toxic") == toxic).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        return ordered.limit(limits[toxic])

    return sample_class(True).union(sample_class(False))


def _deduplicate_labels(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keep the label with the lowest `doc_id` per class in each exact or near-duplicate cluster."""
    clusters = find_duplicate_components(_attach_texts(docs, verdicts)).join(
        verdicts, "doc_id"
    )
    deduplicated = clusters.groupBy("component_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated.select("doc_id", "toxic")


def _attach_texts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    labelled = docs.select("doc_id", "text").join(verdicts, "doc_id")
    return labelled.groupBy(*verdicts.columns).agg(F.max(text_or_empty()).alias("text"))


def _distinct_words(text: bytes) -> tuple[list[str]]:
    return (list(dict.fromkeys(tokens(text.decode(errors="replace")))),)


def _explode_terms(word: Column) -> Column:
    stems = (
        F.when(
            F.length(word) >= length,
            F.concat(F.left(word, F.lit(length)), F.lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    )
    return F.explode(F.array_compact(F.array(word, *stems)))


def _learn_insult_weights(examples: DataFrame, class_ratio: float) -> dict[str, float]:
    """Reweight the seed insults from the labels and add newly learned terms.

    `class_ratio` is the ratio of toxic to clean mentions. A term's weight is close to 1 if it
    occurs only in toxic examples, and 0 if it is equally frequent in clean ones.
    """
    words = examples.select("doc_id", "toxic", F.explode("words").alias("word"))
    terms = materialize(_count_discriminative_terms(words, class_ratio), "terms")
    # Stems that match exactly the same words are redundant, so keep only the longest.
    candidates = (
        terms.filter("is_candidate")
        .groupBy("first_word", "n_toxic", "n_clean", "strength")
        .agg(
            F.max_by(
                "term", F.struct(~F.col("term").endswith(STEM_WILDCARD), "term")
            ).alias("term")
        )
    )
    selected = _select_covering_terms(words.filter("toxic"), candidates)
    counts = {
        row.term: np.array([row.n_toxic, row.n_clean]) for row in candidates.collect()
    }
    mentions = {term: counts[term] for term in counts if term in selected}
    # Weight candidate words that match a selected stem separately, and subtract their counts from it.
    for word in (term for term in counts if not term.endswith(STEM_WILDCARD)):
        for stem in selected.intersection(get_stems(word)):
            mentions[word], mentions[stem] = counts[word], mentions[stem] - counts[word]
    mentions |= {
        row.term: (row.n_toxic, row.n_clean)
        for row in terms.filter("is_seed").collect()
    }

    weights = dict(SEED_INSULTS)
    for term, (n_toxic, n_clean) in mentions.items():
        excess = n_toxic - n_clean * class_ratio + SEED_INSULTS.get(term, 0.0)
        weights[term] = float(excess / (n_toxic + n_clean + 1))
    return {term: weight for term, weight in weights.items() if weight >= MIN_WEIGHT}


def _count_discriminative_terms(words: DataFrame, class_ratio: float) -> DataFrame:
    """Count mentions per class for seed insults and terms overrepresented in toxic examples."""
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    toxic_share = class_ratio / (1 + class_ratio)

    def log_likelihood_ratio(count: Column, share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((n_toxic + n_clean) * share))
        ).otherwise(0)

    meets_min_lift = n_toxic >= MIN_LIFT * class_ratio * (n_clean + 1)
    return (
        words.groupBy("word")
        .agg(
            F.count_if("toxic").alias("n_toxic"),
            F.count_if(~F.col("toxic")).alias("n_clean"),
        )
        .withColumn("term", _explode_terms(F.col("word")))
        .groupBy("term")
        .agg(
            F.sum(n_toxic).alias("n_toxic"),
            F.sum(n_clean).alias("n_clean"),
            F.min(F.xxhash64("word")).alias("first_word"),
        )
        .withColumn(
            "strength",
            log_likelihood_ratio(n_toxic, toxic_share)
            + log_likelihood_ratio(n_clean, 1 - toxic_share),
        )
        .withColumn(
            "is_candidate", meets_min_lift & (F.col("strength") >= MIN_STRENGTH)
        )
        .withColumn("is_seed", F.col("term").isin(*SEED_INSULTS))
        .filter("is_candidate OR is_seed")
    )


def _select_covering_terms(toxic_words: DataFrame, candidates: DataFrame) -> set[str]:
    """Greedily select candidates that add coverage of toxic examples, by descending `strength`.

    This excludes words that only co-occur with insults, such as those in a passage quoted by many
    toxic texts. Mentions are streamed to the driver one sorted partition at a time.
    """
    first_words = F.slice(F.sort_array(F.collect_list("word")), 1, MIN_WORDS_TO_COVER)
    ranked = (
        toxic_words.withColumn("term", _explode_terms(F.col("word")))
        .join(candidates.select("term", "strength"), "term")
        .groupBy("term", "strength", "doc_id")
        .agg(first_words.alias("words"))
        .groupBy("term", "strength")
        .agg(F.collect_list(F.struct("doc_id", "words")).alias("mentions"))
        .orderBy(F.desc("strength"), "term")
    )
    selected = set()
    matched = set()
    match_counts = Counter()
    for term, _, mentions in ranked.toLocalIterator(prefetchPartitions=True):
        new_mentions = {
            (doc_id, word) for doc_id, words in mentions for word in words
        } - matched
        uncovered_docs = {
            doc_id
            for doc_id, _ in new_mentions
            if match_counts[doc_id] < MIN_WORDS_TO_COVER
        }
        if len(uncovered_docs) >= MIN_COVERED_EXAMPLES:
            selected.add(term)
            matched |= new_mentions
            match_counts.update(doc_id for doc_id, _ in new_mentions)
    return selected


def _fit_logistic_regression(
    amount: np.ndarray,
    density: np.ndarray,
    toxic: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[float, float, float]:
    """Fit logistic regression by damped Newton steps, L2-regularized towards the default model."""
    features = np.column_stack([np.ones_like(amount), amount, density])
    prior = np.array(ToxicityModel().coefficients)
    coefficients = prior.copy()
    for _ in range(NEWTON_STEPS):
        prob = 0.5 * (1 + np.tanh(features @ coefficients / 2))
        gradient = features.T @ (sample_weight * (prob - toxic)) + coefficients - prior
        hessian = (
            features.T * (sample_weight * prob * (1 - prob))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
