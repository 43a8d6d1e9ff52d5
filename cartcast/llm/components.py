"""Connected components of arbitrarily large graphs, using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node of its `component`.

    Self-loops are ignored. Each iteration labels every node with the lowest-hash node among itself
    and its neighbors, then merges nodes with the same label. Ordering by hash prevents long chains
    from taking one iteration per node. Adjacency lists are never collected, and every iteration is
    materialized to shared storage.
    """
    edges = edges.filter(F.col("a") != F.col("b"))
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        mapping = materialize(_label_by_min_neighbor(edges), "component-names")
        edges = materialize(_contract_edges(edges, mapping), "component-edges")
        label_mappings.append(mapping)
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return labels


def _label_by_min_neighbor(edges: DataFrame) -> DataFrame:
    min_node = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("name")
    )
    return candidates.groupBy("node").agg(
        F.min_by("name", F.xxhash64("name")).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labeled_edges = edges.join(labels.toDF("a", "x"), "a").join(
        labels.toDF("b", "y"), "b"
    )
    cross_edges = labeled_edges.filter(F.col("x") != F.col("y"))
    return cross_edges.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()
