"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartcast.llm import token_groups
from cartcast.llm.components import connected_components
from cartcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_components,
    find_similar_texts,
)
from cartcast.llm.shingles import JaccardSimilarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(texts, similarity):
    shingle_sets = enumerate(shingles(text, similarity.shingle_words) for text in texts)
    return [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= similarity.percent * len(x | y)
    ]


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed):
    """Generate distinct texts by applying successive random edits.

    Many pairs are close to the similarity threshold, and some texts share a common passage.
    """
    rng = random.Random(seed)
    texts = [
        generate_text(rng.choice([3, 12, 60, 150]), seed=n).split() for n in range(8)
    ]
    texts += [
        generate_text(60, seed=50).split() + generate_text(n, seed=100 + n).split()
        for n in range(0, 40, 2)
    ]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(3)] = generate_text(
            rng.randrange(3), seed=rng.randrange(9)
        ).split()
        texts.append(words)
    rng.shuffle(texts)
    return list(dict.fromkeys(map(" ".join, texts)))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(token_groups, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(token_groups, "TOKENS_PER_PRODUCT", 50)


@pytest.mark.usefixtures("small_blocks", "without_broadcast")
@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(), JaccardSimilarity(2, 55)], ids=str
)
def test_components_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.percent)
    texts += texts[:20] + [text.upper().replace(" ", " \n") for text in texts[:20]]
    components_df = find_duplicate_components(make_documents(spark, texts), similarity)
    shingle_counts = [len(shingles(text, similarity.shingle_words)) for text in texts]
    component_ids = find_connected_components(
        len(texts), find_similar_pairs(texts, similarity)
    )
    assert collect_by_doc_id(components_df, "n_shingles", "component_id") == list(
        zip(shingle_counts, component_ids, strict=True)
    )


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(), JaccardSimilarity(1, 95)], ids=str
)
def test_returns_each_similar_pair_once(spark, similarity):
    texts = generate_near_duplicates(7)
    pairs_df, members_df = find_similar_texts(
        make_documents(spark, texts + texts[:5]), similarity
    )
    actual_pairs = sorted(
        tuple(sorted(pair))
        for pair in collect_sorted_rows(pairs_df, "doc_id_a", "doc_id_b")
    )
    assert actual_pairs == find_similar_pairs(texts, similarity)
    digests = collect_by_doc_id(members_df, "digest")
    assert digests[:5] == digests[-5:] and len(set(digests)) == len(texts)


@given(st.integers(1, 100), st.integers(1, 50), st.integers(0, 20), st.integers(0, 20))
def test_surplus_sum_is_non_negative_iff_threshold_is_reached(
    percent, overlap, left_only, right_only
):
    similarity = JaccardSimilarity(percent=percent)
    sizes = (overlap + left_only, overlap + right_only)
    surplus = sum(similarity.surplus(overlap, size) for size in sizes)
    assert (surplus >= 0) == similarity.reached(overlap, *sizes)


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    words_a = generate_text(104, seed=1).split()
    words_b = generate_text(104, seed=2).split()
    boundary_docs = enumerate([words_a, words_a[:84], words_b, words_b[:83]], 20)
    rows = EDGE_CASE_ROWS + [
        (doc_id, " ".join(words)) for doc_id, words in boundary_docs
    ]
    components_df = find_duplicate_components(
        with_conflicting_columns(table(spark, rows))
    )
    duplicate_to_component = {(4, "one"): 3, (None, "one"): 3, rows[-3]: 20}
    expected = [
        (row[0], len(shingles(row[1], 5)), duplicate_to_component.get(row, row[0]))
        for row in rows
    ]
    assert_same_rows(collect_sorted_rows(components_df.drop("digest")), expected)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = set(EDGE_CASE_ROWS) - {(4, "one"), (None, "one")}
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text", "digest"),
        [(*r, "mine") for r in expected],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_yields_one_edge_per_node(spark):
    base_tokens = list(range(100))
    variants = (
        [*base_tokens[: n % 95], -n, *base_tokens[n % 95 + 5 :]] for n in range(1, 3000)
    )
    token_sets_df = table(
        spark,
        list(enumerate([base_tokens, *variants])),
        "node long, tokens array<long>",
    )
    matrix_df = token_groups.build_matrix(token_sets_df, JaccardSimilarity())
    assert (
        max(
            size
            for (size,) in collect_sorted_rows(matrix_df.selectExpr("size(members)"))
        )
        < 700
    )
    edges_df = token_groups.find_spanning_edges(matrix_df, JaccardSimilarity())
    assert sorted(collect_sorted_rows(edges_df)) == [(node, 0) for node in range(3000)]


def test_shared_template_cluster_needs_no_block_expansion(spark):
    """Sets with 10 or 15 unique tokens are connected, while those with 20 are isolated."""
    template = list(range(100))
    pages = [
        template + [-(100 * n + i + 1) for i in range(10 + n % 3 * 5)]
        for n in range(3000)
    ]
    token_sets_df = table(
        spark, list(enumerate(pages)), "node long, tokens array<long>"
    )
    matrix_df = token_groups.build_matrix(token_sets_df, JaccardSimilarity())
    pairs_df = token_groups.find_candidate_group_pairs(matrix_df, JaccardSimilarity())
    assert collect_sorted_rows(
        pairs_df.selectExpr("query = target", "query.tight")
    ) == [(True, True)]
    edges_df = token_groups.find_spanning_edges(matrix_df, JaccardSimilarity())
    assert sorted(collect_sorted_rows(edges_df)) == [
        (node, 0) for node in range(3000) if node % 3 < 2
    ]


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1300)]
    labels = dict(
        collect_sorted_rows(connected_components(table(spark, edges, "a long, b long")))
    )
    assert len(labels) == 601
    assert {(node < 1000, label < 1000) for node, label in labels.items()} == {
        (0, 0),
        (1, 1),
    }
    assert len(set(labels.values())) == 2
