"""Test item-to-item recommendations against hand-computed rows and a Python reference."""

import math
import random
import re
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cartcast import schema
from cartcast.operators import neighbors
from cartcast.operators.retrieval import best_products
from cartcast.session import configured
from cartcast.sources.shop import Shop
from tests.shops import write_shop
from tests.support import assert_same_rows, hour, physical_plan, collect_sorted_rows


def make_shop(spark, folder, catalog_items, purchases=(), nullable=False, **tables):
    log_rows = [
        (user, item, schema.BUY, None, 1, hour("12-01 10")) for user, item in purchases
    ]
    tables |= {
        "behavior_log": log_rows,
        "item_catalog": [(item, None, 1) for item in catalog_items],
    }
    return Shop(spark, write_shop(folder, tables, nullable=nullable))


def brute_force_also_bought(purchases, k, n_neighbors):
    def get_top_n(scores, n):
        return sorted(
            scores.items(), key=lambda entry: (-round(entry[1], 6), entry[0])
        )[:n]

    buyers = defaultdict(set)
    baskets = defaultdict(set)
    rows = []
    for user, item in purchases:
        buyers[item].add(user)
        baskets[user].add(item)
    for user, basket in baskets.items():
        scores = defaultdict(float)
        for item in basket:
            similarities = {
                neighbor: len(buyers[item] & users)
                / math.sqrt(len(buyers[item]) * len(users))
                for neighbor, users in buyers.items()
                if neighbor != item and buyers[item] & users
            }
            for neighbor, similarity in get_top_n(similarities, n_neighbors):
                if neighbor not in basket:
                    scores[neighbor] += similarity
        rows += [
            (user, *entry, rank) for rank, entry in enumerate(get_top_n(scores, k), 1)
        ]
    return rows


def test_also_bought_recommends_co_purchased_items(spark, tmp_path):
    # One purchase is duplicated, and item 99 is not in the catalog.
    purchases = [
        (1, 10),
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 30),
        (2, 99),
        (3, 20),
        (3, 99),
        (4, 40),
    ]
    shop = make_shop(spark, tmp_path, [10, 10, 20, 30, 40], purchases)
    assert_same_rows(
        collect_sorted_rows(neighbors.recommend_also_bought(shop.log, shop.catalog)),
        [(1, 30, math.sqrt(0.5), 1), (2, 20, 0.5, 1), (3, 10, 0.5, 1)],
    )


@pytest.mark.usefixtures("without_broadcast")
def test_chunking_large_baskets_preserves_results(spark, tmp_path):
    rng = random.Random(3)
    items = [2**40 + n for n in range(30)]
    purchases = [(user, rng.choice(items)) for user in range(25) for _ in range(4)]
    purchases += [(-1, item) for item in items[:-2]]
    shop = make_shop(spark, tmp_path, items, purchases)
    with mock.patch.object(neighbors, "PIECE_ITEMS", 3):
        result_df = neighbors.recommend_also_bought(
            shop.log, shop.catalog, k=3, neighbors=5
        )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_also_bought(purchases, 3, 5)
    )


@pytest.mark.parametrize(("threshold", "shuffles"), [("10mb", 0), ("-1", 1)])
def test_candidates_are_shuffled_at_most_once_before_top_k(
    spark, tmp_path, threshold, shuffles
):
    purchases = [(user, (user * step) % 23) for user in range(30) for step in (1, 2, 5)]
    purchases += [(-1, item) for item in range(15)]
    shop = make_shop(spark, tmp_path, range(23), purchases)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = neighbors.recommend_also_bought(
            shop.log, shop.catalog, k=3, neighbors=8
        )
        plan = physical_plan(result_df)
        assert_same_rows(
            collect_sorted_rows(result_df), brute_force_also_bought(purchases, 3, 8)
        )
    plan_before_top_k = re.split(r"\(\d+\) Window\n", plan)[0]
    exchanges = re.findall(
        r"\) Exchange\nInput .*user_id#.*(?:neighbor_id|score)#", plan_before_top_k
    )
    assert len(exchanges) == shuffles


@pytest.mark.usefixtures("without_broadcast")
def test_partition_count_scales_with_candidates_for_single_user(spark):
    purchases_df = spark.range(100).selectExpr("7L AS user_id", "id AS item_id")
    with mock.patch.object(neighbors, "PROPOSALS_PER_TASK", 500):
        candidates_df = neighbors._generate_candidates(purchases_df, neighbors=10**6)
    partition_sizes = [
        size
        for _, size in candidates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert candidates_df.rdd.getNumPartitions() == 20
    assert (
        sum(partition_sizes) == 100 * 100
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("threshold", ["10mb", "-1"])
def test_null_user_purchases_affect_similarity_but_do_not_exclude_items(
    spark, tmp_path, threshold
):
    # Synthetic purchases that deliberately include nulls and duplicates.
    purchases = [
        (1, 10),
        (1, 20),
        (2, 10),
        (2, None),
        (None, 10),
        (None, 20),
        (None, 30),
    ] * 2
    shop = make_shop(spark, tmp_path, [10, 20, 30, None], purchases, nullable=True)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_sorted_rows(
            neighbors.recommend_also_bought(shop.log, shop.catalog)
        )
    similarity = 1 / math.sqrt(3 * 2)
    assert_same_rows(
        actual,
        [(2, 20, similarity, 1), (None, 10, similarity, 1), (None, 20, similarity, 2)],
    )


def test_item_similarity_ignores_vector_magnitude(spark, tmp_path):
    features = [[3.0, 4.0], [6e200, 8e200], [-1e-200, 0.0], [0.0, 0.0], [0.0, 2.0]]
    items = list(enumerate(features, 1))
    model_tables = {"item_model_users": [(1, [1.0, 0.0])], "item_model_items": items}
    shop = make_shop(spark, tmp_path, [1, 1, 2, 3, 4, 6], **model_tables)
    assert_same_rows(
        collect_sorted_rows(
            neighbors.similar_catalog_items(shop.item_model, shop.catalog, k=2)
        ),
        [
            *[(1, 2, 1.0, 1), (1, 3, -0.6, 2)],
            *[(2, 1, 1.0, 1), (2, 3, -0.6, 2)],
            *[(3, 1, -0.6, 1), (3, 2, -0.6, 2)],
            *[(5, 1, 0.8, 1), (5, 2, 0.8, 2)],
        ],
    )


@pytest.mark.parametrize("block_rows", [1000, 200], ids=["broadcast", "tiled"])
def test_rounded_score_ties_are_broken_by_lowest_id(spark, tmp_path, block_rows):
    items = [(item, [0.5 + item * 1e-10]) for item in range(600)] + [(700, [0.500001])]
    shop = make_shop(
        spark, tmp_path, [], item_model_users=[(1, [1.0])], item_model_items=items
    )
    top_k_df = best_products(shop.item_model, 3, block_rows, decimals=6)
    assert collect_sorted_rows(top_k_df, "rank", "item_id") == [
        (1, 700),
        (2, 0),
        (3, 1),
    ]
