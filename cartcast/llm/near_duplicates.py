"""Jaccard similarity join on word shingles and near-duplicate removal.

All pruning is exact rather than probabilistic, so there are no false negatives. Shingles are
compared by 64-bit hash. Exact duplicates share one shingle set, and a prefilter drops texts with
too many unique shingles to match. The remaining texts are joined using the `token_groups` matrix.

Texts that are null or have no words never match. Matching is based on text, so sharing a `doc_id`
does not make two rows duplicates. Rows with a null `doc_id` match normally, but null is never the
component id when a non-null id is available. Empty input produces empty output.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm import token_groups
from cartcast.llm.components import connected_components
from cartcast.llm.shingles import JaccardSimilarity
from cartcast.llm.texts import TextMapper, map_texts, unused_column_name, text_or_empty
from cartcast.session import configured
from cartcast.workspace import SHUFFLE_CLEANUP_CONF, materialize

# Prefilter sampling rate, as a multiple of the fraction of shingles that a match may be missing.
PREFILTER_MARGIN = 1.5


class SimilarityIndex(NamedTuple):
    """Precomputed inputs to the similarity join.

    Attributes:
        rows: The `doc_id`, text `digest` and `n_shingles` of each document.
        texts: The `digest`, minimum `doc_id` and `node` id of each text that passed the prefilter.
        matrix: The token-group matrix of those texts.
    """

    rows: DataFrame
    texts: DataFrame
    matrix: DataFrame


class SimilarTexts(NamedTuple):
    """Similarity join result, with exact duplicates grouped by digest rather than paired.

    Attributes:
        pairs: One row per pair of distinct, similar texts (`digest_a`, `digest_b`), with the
            minimum document id of each text (`doc_id_a`, `doc_id_b`).
        members: The `doc_id` and text `digest` of each document.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_texts(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> SimilarTexts:
    """Find all similar text pairs. Output grows quadratically with near-duplicate cluster size."""
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        index = _build_index(docs, similarity)
        pairs = token_groups.find_all_edges(index.matrix, similarity)
    for side in "ab":
        nodes = index.texts.select("node", "digest", "doc_id")
        pairs = pairs.join(
            nodes.toDF(side, f"digest_{side}", f"doc_id_{side}"), side
        ).drop(side)
    return SimilarTexts(pairs, index.rows.select("doc_id", "digest"))


def find_duplicate_components(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and the SHA-256 text `digest` for each row.

    `component_id` is the minimum `doc_id` in the row's connected component, including the row
    itself. Other input columns are ignored.
    """
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        index = _build_index(docs, similarity)
        edges = materialize(
            token_groups.find_spanning_edges(index.matrix, similarity), "links"
        )
        nodes = index.texts.join(connected_components(edges), "node", "left")
        nodes = materialize(
            nodes.withColumn("component", F.coalesce("component", "node")), "components"
        )
        min_ids = nodes.groupBy("component").agg(F.min("doc_id").alias("least_id"))
        components = nodes.drop("doc_id").join(
            materialize(min_ids, "component-ids"), "component"
        )
    return index.rows.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("least_id", "doc_id").alias("component_id"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts sharing that id are all kept.
    """
    components = find_duplicate_components(docs, similarity)
    representatives = components.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    return _join_documents(
        docs, representatives.select("doc_id", "digest"), "left_semi"
    )


def _build_index(docs: DataFrame, similarity: JaccardSimilarity) -> SimilarityIndex:
    docs = docs.select("doc_id", "text")
    sampled = map_texts(
        docs,
        partial(_make_shingle_sampler, similarity),
        "n_shingles long, sample array<long>",
    )
    samples = materialize(
        sampled.withColumn("digest", _digest()).drop("text"), "shingle-samples"
    )
    candidates = materialize(
        samples.filter(F.col("n_shingles") > 0)
        .join(_find_singleton_docs(samples, similarity), "doc_id", "left_anti")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "screened-texts",
    )
    shingled = map_texts(
        _join_documents(docs, candidates, "inner"),
        lambda: lambda text: (similarity.tokens(text),),
        "tokens array<long>",
    )
    shingle_sets = materialize(shingled.select("node", "tokens"), "shingle-sets")
    return SimilarityIndex(
        samples.drop("sample"),
        candidates,
        token_groups.build_matrix(shingle_sets, similarity),
    )


def _make_shingle_sampler(similarity: JaccardSimilarity) -> TextMapper:
    """Build a mapper that returns a text's shingle count and its hashes within a fixed range."""
    sample_fraction = min(
        1.0, PREFILTER_MARGIN * max(100 - similarity.percent, 1) / 100
    )
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def sample_shingles(text: bytes) -> tuple[int, np.ndarray]:
        tokens = similarity.tokens(text)
        return len(tokens), tokens[tokens <= max_hash]

    return sample_shingles


def _find_singleton_docs(
    samples: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ids of documents with too many unique shingles to meet the similarity threshold.

    All documents sample the same hash range, so a shingle sampled once is unique in the corpus.
    This rules out most documents without shuffling the majority of the shingles.
    """
    unique_counts = (
        samples.select("doc_id", F.explode("sample").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
        .filter("count = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    sizes = samples.groupBy("doc_id").agg(
        F.max("n_shingles").alias("size"), F.count("*").alias("n")
    )
    cannot_match = ~similarity.reachable(
        F.col("size") - F.col("n_private"), F.col("size")
    )
    return (
        sizes.filter("n = 1")
        .join(unique_counts, "doc_id")
        .filter(cannot_match)
        .select("doc_id")
    )


def _join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Deduplicate `docs` by id and text, then join to `lookup` on `doc_id` and text `digest`."""

    def build_join_key(digest: Column) -> Column:
        return F.concat(digest, text_or_empty("doc_id").cast("binary"))

    join_key = unused_column_name(docs, "_row")
    distinct_docs = docs.withColumn(join_key, build_join_key(_digest())).dropDuplicates(
        [join_key]
    )
    keyed_lookup = lookup.withColumn(join_key, build_join_key(F.col("digest"))).drop(
        "doc_id", "digest"
    )
    return distinct_docs.join(keyed_lookup, join_key, how).drop(join_key)


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
