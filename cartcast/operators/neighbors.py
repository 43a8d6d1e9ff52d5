"""Item-to-item similarity based on co-purchases or latent factors.

Similarities are rounded to `DECIMALS` places for ranking, so floating-point summation order never
breaks a tie. Ties are broken by ascending id.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.vectors import dot
from cartcast.operators.candidates import aggregate_within_catalog
from cartcast.operators.events import distinct_keys, purchases
from cartcast.operators.joins import (
    SLICES_PER_PARTITION,
    fits_broadcast,
    lookup_join,
    lookup_joins,
    repartition_for_fanout,
)
from cartcast.operators.ranking import top_within
from cartcast.operators.retrieval import best_products
from cartcast.operators.scoring import FactorModel
from cartcast.schema import ITEM, PAIR, USER
from cartcast.session import shuffle_partitions
from cartcast.settings import ITEM_NEIGHBORS, TOP_ITEMS
from cartcast.workspace import materialize

DECIMALS = 6
# Approximate number of items per bucket (`piece`) when splitting a user's purchases.
PIECE_ITEMS = 256
USER_PIECE = [*USER, "piece"]
# Approximate maximum number of (purchase, neighbor) rows that one task aggregates and ranks.
PROPOSALS_PER_TASK = 500_000


def recommend_also_bought(
    log: DataFrame,
    catalog: DataFrame,
    k: int = TOP_ITEMS,
    neighbors: int = ITEM_NEIGHBORS,
) -> DataFrame:
    """Return each buyer's top `k` unpurchased catalog items by similarity to their purchases.

    Candidates are the `item_neighbors` of each purchased catalog item. A candidate's `score` is the
    sum of its similarities to the purchases that generated it. Each user bucket is aggregated,
    filtered and ranked in one task, so only its top `k` candidates are shuffled again.
    """
    catalog_purchases = aggregate_within_catalog(log, catalog, purchases)
    # Sort by item so that purchases with the same neighbors are adjacent and compress well.
    purchases_df = materialize(
        catalog_purchases.sortWithinPartitions(*ITEM), "purchases"
    )
    candidates = (
        _generate_candidates(purchases_df, neighbors)
        .groupBy(*USER_PIECE, F.col("neighbor_id").alias("item_id"))
        .agg(
            F.sum("similarity").alias("score"),
            F.every(F.isnotnull("similarity")).alias("is_new"),
        )
        .filter("is_new")
    )
    order = [_rounded_desc("score"), "item_id"]
    top_per_bucket = top_within(candidates, USER_PIECE, *order, k=k).select(
        *PAIR, "score"
    )
    # Each bucket is already limited to k rows, so repartition first to avoid another map-side sort.
    return top_within(top_per_bucket.repartition(*USER), USER, *order, k=k)


def item_neighbors(purchases_df: DataFrame, k: int = ITEM_NEIGHBORS) -> DataFrame:
    """Return each item's `k` nearest neighbors as `neighbor_id` and `similarity`.

    `purchases_df` must contain distinct user-item pairs. Items are compared by the cosine
    similarity of their buyer sets, and pairs with no common buyer are omitted.
    """
    buyer_counts = materialize(purchases_df.groupBy(*ITEM).count(), "buyers")
    lookups = [(buyer_counts.toDF(side, f"buyers_{side}"), [side]) for side in "ab"]
    cosine = F.col("count") / F.sqrt(F.col("buyers_a") * F.col("buyers_b"))
    symmetric_pairs = lookup_joins(_count_common_buyers(purchases_df), lookups).select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("item_id", "neighbor_id"),
        cosine.alias("similarity"),
    )
    return top_within(
        symmetric_pairs, ITEM, _rounded_desc("similarity"), "neighbor_id", k=k
    ).drop("rank")


def similar_catalog_items(
    model: FactorModel, catalog: DataFrame, k: int = TOP_ITEMS
) -> DataFrame:
    """Return the `k` most similar other catalog items for each item in the item model.

    `similarity` is the cosine similarity of the feature vectors and may be negative. It is
    undefined for zero vectors, so those items are excluded as both queries and candidates.
    """
    queries = _normalize_product_factors(model).select(
        F.col("item_id").alias("user_id"),
        "features",
        F.array("item_id").alias("excluded"),
    )
    candidates = _normalize_product_factors(model.for_products(catalog))
    similarity_model = FactorModel(queries, candidates, "item_id", model.rank)
    neighbors_df = best_products(similarity_model, k, decimals=DECIMALS)
    return neighbors_df.toDF("item_id", "similar_item_id", "similarity", "rank")


def _generate_candidates(purchases_df: DataFrame, neighbors: int) -> DataFrame:
    """Return `neighbor_id` and `similarity` rows for each purchase, partitioned by `USER_PIECE`.

    A purchase with a non-null user also emits its own item with a null similarity. This flags the
    item as already purchased without a join on the full candidate set.
    """
    self_pairs = distinct_keys(purchases_df, ITEM).withColumn(
        "neighbor_id", F.col("item_id")
    )
    neighbors_with_self = item_neighbors(purchases_df, neighbors).unionByName(
        self_pairs, allowMissingColumns=True
    )
    neighbors_df = materialize(neighbors_with_self, "item-neighbors")
    num_pairs, num_items = purchases_df.agg(
        F.count("*"), F.count_distinct("item_id")
    ).first()
    min_partitions = math.ceil(
        num_pairs * min(neighbors + 1, num_items) / PROPOSALS_PER_TASK
    )
    num_partitions = max(shuffle_partitions(purchases_df.sparkSession), min_partitions)
    salted_purchases = _replicate_purchases(
        purchases_df, max(1, num_pairs // (num_partitions * SLICES_PER_PARTITION))
    )

    def join_neighbors(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, neighbors_df, ITEM)
            .filter(F.pmod(F.xxhash64("neighbor_id"), "pieces") == F.col("piece"))
            .filter("user_id IS NOT NULL OR similarity IS NOT NULL")
            .select(*USER_PIECE, "neighbor_id", "similarity")
        )

    # If the neighbors can be broadcast, only the purchases need to be shuffled.
    if fits_broadcast(neighbors_df):
        return join_neighbors(salted_purchases.repartition(num_partitions, *USER_PIECE))
    return join_neighbors(salted_purchases).repartition(num_partitions, *USER_PIECE)


def _replicate_purchases(purchases_df: DataFrame, bucket_size: int) -> DataFrame:
    """Replicate each user's purchases across the salt buckets that split their candidates.

    Adds the bucket index `piece` and the bucket count `pieces`, with one bucket per `bucket_size`
    purchases. Since that size is a fixed fraction of a partition, only a few users per partition
    have multiple buckets, so their bucket counts are safe to broadcast.
    """
    bucket_counts = purchases_df.groupBy(*USER).agg(
        F.ceil(F.count("*") / bucket_size).alias("pieces")
    )
    joined = purchases_df.join(
        F.broadcast(bucket_counts.filter("pieces > 1")), USER, "left"
    ).fillna({"pieces": 1})
    return joined.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )


def _count_common_buyers(purchases_df: DataFrame) -> DataFrame:
    """Return the `count` of common buyers for each co-purchased item pair `a` < `b`.

    A guest account may have bought most of the catalog. To handle this skew, each user's purchases
    are hashed into buckets and the bucket pairs are distributed across all tasks, which
    pre-aggregate the item pairs before shuffling them.
    """
    purchase_counts = purchases_df.groupBy(*USER).count().filter("count > 1")
    bucket = F.pmod(F.xxhash64("item_id"), F.ceil(F.col("count") / PIECE_ITEMS)).alias(
        "piece"
    )
    by_bucket = lookup_join(purchases_df, purchase_counts, USER).groupBy(*USER, bucket)
    buckets = materialize(
        by_bucket.agg(F.collect_list("item_id").alias("items")), "basket-pieces"
    )
    other_buckets = buckets.toDF(*USER, "other_piece", "other_items")
    bucket_pairs = lookup_join(buckets, other_buckets, USER).filter(
        "piece <= other_piece"
    )
    return (
        repartition_for_fanout(bucket_pairs, [*USER, "piece", "other_piece"])
        .withColumn("x", F.explode("items"))
        .withColumn("y", F.explode("other_items"))
        .filter("piece < other_piece OR x < y")
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .count()
    )


def _normalize_product_factors(model: FactorModel) -> DataFrame:
    """L2-normalize the model's product features, dropping zero vectors."""
    features = [F.col("features")[i] for i in range(model.rank)]
    # Scale by the maximum absolute value first so that squaring doesn't overflow or underflow.
    max_abs = F.array_max(F.array(*map(F.abs, features)))
    df = model.products.filter(max_abs > 0)
    for divisor in (max_abs, F.sqrt(dot("features", "features", model.rank))):
        scaled = F.array(*(feature / F.col("divisor") for feature in features))
        df = df.withColumn("divisor", divisor).withColumn("features", scaled)
    return df.select(model.product_key, "features")


def _rounded_desc(column: str) -> Column:
    return F.round(column, DECIMALS).desc()
