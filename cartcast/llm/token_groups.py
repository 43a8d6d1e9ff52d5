"""Exact set similarity join using a token-group matrix, based on Li, Yu and Koudas (2021).

1. Sort each set's tokens by ascending document frequency.
2. Group similar sets: a set's leader is the most representative set that shares a rare token with
   it. Members similar to their leader form its *tight* group, and the rest form its *loose* group.
3. Store the groups in the matrix as blocks of bounded size, each with the union of its tokens.
4. Pair two groups if they share a rare token followed by enough tokens to meet the threshold.
5. Query each set against the groups paired with its own. Its overlap with a block's token union is
   an upper bound on its overlap with any member, so blocks whose bound is too low are pruned.

Grouping affects performance, never the result. A tight group is known to be connected, so finding
connected components skips comparisons within it, however many near-duplicates it contains.

Tables joined on a token or leader are materialized first. Both sides of the join then read directly
from a shuffle, which lets Spark split skewed partitions.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.shingles import JaccardSimilarity
from cartcast.workspace import materialize

GROUP = ["leader", "tight"]
# Approximate block size in tokens or members, whichever limit is reached first.
BLOCK_TOKENS = 1 << 16
BLOCK_MEMBERS = 512
# Number of union tokens per matrix multiplication when computing overlaps.
TOKENS_PER_PRODUCT = 4096


def build_matrix(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build and materialize the token-group matrix from rows of `node` and distinct `tokens`.

    The result has one row per block of each group, with columns `leader`, `tight`, `block`,
    `n_blocks`, `members` and `token_union`. Sets that cannot match any other set are dropped.
    """
    sorted_sets = materialize(
        _sort_tokens_by_frequency(sets, similarity), "ordered-sets"
    )
    grouped = materialize(_assign_leaders(sorted_sets, similarity), "grouped-sets")
    load = F.greatest(F.size("tokens") / BLOCK_TOKENS, F.lit(1 / BLOCK_MEMBERS))
    sizes = grouped.groupBy(GROUP).agg(
        F.least(F.ceil(F.sum(load)), F.count("*")).alias("n_blocks")
    )
    blocks = (
        grouped.join(materialize(sizes, "group-sizes"), GROUP)
        .groupBy(
            *GROUP, F.pmod(F.xxhash64("node"), "n_blocks").alias("block"), "n_blocks"
        )
        .agg(F.collect_list(F.struct("node", "size", "tokens")).alias("members"))
        .withColumn("token_union", F.array_distinct(F.flatten("members.tokens")))
    )
    return materialize(blocks, "token-group-matrix")


def find_candidate_group_pairs(
    matrix: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return (`query`, `target`) group pairs that may contain similar sets.

    `query` is the group with fewer blocks. The rarest token shared by two similar sets is in both
    prefixes, and they share no earlier token. For each token, a group is scored by its member with
    the highest surplus, so a group that shares boilerplate but too little else is pruned entirely.
    """
    postings = (
        matrix.select(F.struct("n_blocks", *GROUP).alias("group"), F.inline("members"))
        .withColumn("n_listed", F.size("tokens").cast("long"))
        .select(
            "group",
            "size",
            "n_listed",
            F.posexplode(_prefix_tokens(similarity)).alias("at", "token"),
        )
    )
    surplus = similarity.surplus(F.col("n_listed") - F.col("at"), F.col("size"))
    max_surplus = postings.groupBy("token", "group").agg(
        F.max(surplus).alias("surplus")
    )
    prefix_index = materialize(max_surplus, "group-prefixes")
    group_cols = ("x.group", "y.group")
    return (
        prefix_index.alias("x")
        .join(prefix_index.filter("surplus >= 0").alias("y"), "token")
        .filter("x.surplus + y.surplus >= 0")
        .select(
            F.least(*group_cols).alias("query"), F.greatest(*group_cols).alias("target")
        )
        .distinct()
    )


def find_all_edges(matrix: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each pair of similar sets exactly once, as an edge between nodes `a` and `b`."""
    return _search_group_pairs(
        matrix,
        find_candidate_group_pairs(matrix, similarity),
        similarity,
        spanning=False,
    )


def find_spanning_edges(matrix: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return about one edge (`a`, `b`) per set, with the same components as `find_all_edges`."""
    pairs = find_candidate_group_pairs(matrix, similarity).filter(
        "query != target OR NOT query.tight"
    )
    leader_edges = matrix.filter("tight").select(
        F.explode("members.node").alias("a"), "leader"
    )
    return _search_group_pairs(matrix, pairs, similarity, spanning=True).union(
        leader_edges
    )


def _sort_tokens_by_frequency(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Sort each set's tokens by document frequency, dropping tokens that occur in only one set.

    `size` still counts all tokens. `oddity` is their mean inverse frequency; lower values indicate
    a more representative set.
    """
    postings = sets.select(
        "node",
        F.size("tokens").cast("long").alias("size"),
        F.explode("tokens").alias("token"),
    )
    doc_freqs = materialize(
        postings.groupBy("token").count().filter("count > 1"), "shared-tokens"
    )
    n_singletons = F.col("size") - F.count("*")
    return (
        postings.join(doc_freqs, "token")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            F.round(
                (n_singletons + F.sum(1 / F.col("count"))) / F.col("size"), 12
            ).alias("oddity"),
        )
        .filter(similarity.reachable(F.size("tokens").cast("long"), F.col("size")))
    )


def _prefix_tokens(similarity: JaccardSimilarity) -> Column:
    """Return a set's rarest tokens for prefix filtering.

    Tokens unique to the set sort first and count toward the prefix length, but aren't in `tokens`.
    """
    n_singletons = F.col("size") - F.size("tokens")
    slice_length = F.greatest(
        similarity.prefix_length(F.col("size")) - n_singletons, F.lit(0)
    )
    return F.slice("tokens", 1, slice_length.cast("int"))


def _assign_leaders(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Add each set's `leader` and a `tight` flag that is true if the set is similar to it."""
    postings = sets.select(
        "node", "size", "oddity", F.explode(_prefix_tokens(similarity)).alias("token")
    )
    candidates = postings.groupBy("token").agg(
        F.min(F.struct("oddity", "node", "size")).alias("best")
    )
    sizes = F.col("size"), F.col("best.size")
    size_mismatch = ~similarity.reached(F.least(*sizes), *sizes)
    leaders = (
        postings.join(materialize(candidates, "typical-sets"), "token")
        .groupBy("node")
        .agg(F.min(F.struct(size_mismatch, "best"))["best"]["node"].alias("leader"))
    )
    leader_sets = sets.select(
        F.col("node").alias("leader"), F.struct("size", "tokens").alias("theirs")
    )
    overlap = F.size(F.array_intersect("tokens", "theirs.tokens")).cast("long")
    is_similar = similarity.reached(overlap, F.col("size"), F.col("theirs.size"))
    is_tight = (F.col("node") == F.col("leader")) | is_similar
    members = sets.join(leaders, "node").join(leader_sets, "leader")
    return members.select("node", "size", "tokens", "leader", is_tight.alias("tight"))


def _search_group_pairs(
    matrix: DataFrame, pairs: DataFrame, similarity: JaccardSimilarity, spanning: bool
) -> DataFrame:
    """Join the blocks of each candidate group pair and find edges between their members."""
    for side in ("query", "target"):
        block_ids = F.sequence(F.lit(0), F.col(f"{side}.n_blocks") - 1)
        block_key = F.struct(f"{side}.leader", f"{side}.tight", "block")
        pairs = pairs.withColumn("block", F.explode(block_ids)).withColumn(
            side, block_key
        )
    is_same_group = F.expr(
        "query.leader = target.leader AND query.tight = target.tight"
    )
    pairs = pairs.filter(
        ~is_same_group | (F.col("query.block") <= F.col("target.block"))
    )
    block_key = F.struct(*GROUP, "block")
    return (
        materialize(pairs.select("query", "target"), "block-pairs")
        .join(
            matrix.select(block_key.alias("query"), F.col("members").alias("queries")),
            "query",
        )
        .join(
            matrix.select(block_key.alias("target"), "token_union", "members"), "target"
        )
        .mapInArrow(
            partial(_compare_block_batches, similarity, spanning), "a long, b long"
        )
    )


class Members(NamedTuple):
    """A block's sets as a sparse binary matrix in COO format, with one column per union token."""

    nodes: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def over(cls, members: pa.StructArray, union: np.ndarray) -> "Members":
        token_lists = members.field("tokens")
        tokens = token_lists.flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(members)), token_lists.value_lengths().to_numpy()
        )
        columns = np.searchsorted(union, tokens) % len(union)
        in_union = union[columns] == tokens
        nodes = members.field("node").to_numpy()
        sizes = members.field("size").to_numpy()
        return cls(nodes, sizes, rows[in_union], columns[in_union])

    def dense(self, first_column: int, width: int) -> np.ndarray:
        in_range = (self.columns >= first_column) & (
            self.columns < first_column + width
        )
        matrix = np.zeros((len(self.nodes), width), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - first_column] = 1
        return matrix


def _compare_block_batches(
    similarity: JaccardSimilarity, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_block_edges(pair, similarity, spanning)
            for pair in batch.to_struct_array()
        ]
        a, b = np.hstack([np.empty((2, 0), np.int64), *edges])
        yield pa.record_batch({"a": a, "b": b})


def _find_block_edges(
    pair: pa.StructScalar, similarity: JaccardSimilarity, spanning: bool
) -> np.ndarray:
    """Return the edges between a query block and a target block as a (2, n) array of node IDs."""
    union = np.sort(pair["token_union"].values.to_numpy())
    queries = Members.over(pair["queries"].values, union)
    max_overlap = np.bincount(queries.rows, minlength=len(queries.nodes))
    min_size = pair["members"].values.field("size").to_numpy().min()
    is_candidate = similarity.reached(
        max_overlap, queries.sizes, np.maximum(max_overlap, min_size)
    )
    if not is_candidate.any():
        return np.empty((2, 0), np.int64)

    queries = Members.over(pair["queries"].values.filter(is_candidate), union)
    members = Members.over(pair["members"].values, union)
    overlap = np.zeros((len(queries.nodes), len(members.nodes)), np.int64)
    width = min(len(union), TOKENS_PER_PRODUCT)
    for start in range(0, len(union), width):
        overlap += (queries.dense(start, width) @ members.dense(start, width).T).astype(
            np.int64
        )
    rows, columns = np.nonzero(
        similarity.reached(overlap, queries.sizes[:, None], members.sizes)
    )
    edges = np.stack([queries.nodes[rows], members.nodes[columns]])

    query = pair["query"].as_py()
    target = pair["target"].as_py()
    if not spanning:
        return edges[:, edges[0] < edges[1]] if query == target else edges
    for endpoints, block in zip(edges, (query, target), strict=True):
        if block["tight"]:
            endpoints[:] = block["leader"]
    return _spanning_forest(edges)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` to one edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    a, b = endpoints.reshape(edges.shape)
    labels = np.arange(len(nodes))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    return np.stack([nodes, nodes[labels]])[:, nodes != nodes[labels]]
