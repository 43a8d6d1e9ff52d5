"""Test operator behavior with large tables and skewed keys."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from cartcast.operators import carts, evaluation, joins, recommend
from cartcast.operators.joins import (
    anti_join,
    blocked_cross_join,
    find_skewed_keys,
    lookup_join,
)
from cartcast.operators.ranking import number_rows, top_within
from cartcast.plans import all_queries
from cartcast.session import configured
from cartcast.settings import RECENT_START
from cartcast.sources.shop import Shop
from tests.support import with_scan_counter, physical_plan, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with key 0 in half of the rows and a few null keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id") % 997)
    return spark.range(20_000).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    duplicated_df = lookup.union(lookup.filter("key < 3"))
    joined_df = lookup_join(facts, duplicated_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(duplicated_df, "key", how), *joined_df.columns
    )


@pytest.mark.usefixtures("without_broadcast")
def test_skewed_key_is_distributed_across_partitions(spark, facts, lookup):
    with configured(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(facts, lookup, ["key"], "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.usefixtures("without_broadcast")
def test_key_weights_mitigate_skew_without_extra_fact_scan(spark, facts, lookup):
    weights_df = facts.groupBy("key").agg(F.count("*").alias("weight"))
    instrumented_df, get_scan_count = with_scan_counter(facts)
    with configured(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            instrumented_df, lookup, ["key"], "left", weights=weights_df
        )
        assert get_scan_count() == 0
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, "key", "left"), *joined_df.columns
    )


def test_find_skewed_keys_returns_only_skewed_keys(facts):
    # 10,010 of 20,000 rows fill slightly more than 16 of the 32 salt buckets.
    skew_by_key, skew_by_id = find_skewed_keys(facts, [["key"], ["id"]])
    [(zero_key_hash,)] = collect_sorted_rows(
        facts.limit(1).select(F.xxhash64(F.lit("0")))
    )
    assert (collect_sorted_rows(skew_by_key), skew_by_id) == (
        [(zero_key_hash, 17)],
        None,
    )


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    assert "_slice" not in physical_plan(lookup_join(facts, lookup, ["key"]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "_slice" in physical_plan(lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize("threshold", ["10mb", "-1"])
def test_anti_join_returns_unmatched_rows(spark, facts, threshold):
    incoming_df = spark.range(990, 1000).toDF("key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_rows(anti_join(incoming_df, facts, ["key"])) == [
            (997,),
            (998,),
            (999,),
        ]


def test_semi_join_broadcasts_small_key_set(spark, facts):
    matched_df = joins.semi_join(facts, spark.range(1, 3).toDF("key"), ["key"])
    assert collect_sorted_rows(matched_df, "id") == collect_sorted_rows(
        facts.filter("key IN (1, 2)"), "id"
    )
    assert "BroadcastHashJoin LeftSemi" in physical_plan(matched_df)


@pytest.mark.usefixtures("without_broadcast")
def test_blocked_cross_join_returns_all_pairs_across_blocks(spark):
    joined_df = blocked_cross_join(
        spark.range(7).toDF("row"), spark.range(50).toDF("column"), block_rows=4
    )
    assert sorted(collect_sorted_rows(joined_df)) == [
        (row, column) for row in range(7) for column in range(50)
    ]


def test_rows_are_numbered_across_partitions(spark):
    unsorted_df = spark.range(5000).select(
        ((F.col("id") * 7919) % 5000 - 2500).alias("value")
    )
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(unsorted_df, ["value"])
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(collect_sorted_rows(numbered_df)) == [
        (value, value + 2501) for value in range(-2500, 2500)
    ]


def test_top_within_applies_partial_limit_before_shuffle(facts):
    assert ", Partial" in physical_plan(top_within(facts, ["key"], "id", k=3))


def test_open_carts_uses_predicate_pushdown_and_column_pruning(example):
    plan_lines = physical_plan(carts.open_carts(example.log, RECENT_START)).splitlines()
    [pushed_filters] = [line for line in plan_lines if line.startswith("PushedFilters")]
    [read_schema] = [line for line in plan_lines if line.startswith("ReadSchema")]
    assert (
        "In(behavior" in pushed_filters
        and "GreaterThanOrEqual(event_time" in pushed_filters
    )
    assert "geohash" not in read_schema and "category_id" not in read_schema


def shuffled_columns(plan):
    """Return the set of input column names for each shuffle in a physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "job", [recommend.recommend_items, evaluation.sweep_recommender_settings]
)
def test_item_candidates_are_never_shuffled(example, job):
    sources = (example.log, example.catalog, example.category_model, example.item_model)
    shuffles = shuffled_columns(physical_plan(job(*sources)))
    assert shuffles and not any(
        {"score", "chosen_0"} & s and "item_id" in s for s in shuffles
    )


def test_unbought_candidates_are_limited_before_single_shuffle(example):
    sources = (example.log, example.catalog, example.category_model, example.item_model)
    plan = physical_plan(recommend.recommend_unbought_items(*sources))
    assert (
        sum({"item_id", "score"} <= columns for columns in shuffled_columns(plan)) == 1
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


@pytest.mark.parametrize("order", ["id", "score"])
def test_category_scores_are_shuffled_only_for_large_catalogs(awkward, order):
    def build_recommendations():
        sources = (awkward.log, awkward.catalog, awkward.category_model)
        return recommend.recommend_categories(*sources, limit=7, order=order)

    plan = physical_plan(build_recommendations())
    assert "Exchange" not in plan[: plan.index("Generate")]
    with mock.patch.object(recommend, "MAX_CATEGORIES_IN_ROW", 0):
        cross_join_rows = collect_sorted_rows(build_recommendations())
    assert collect_sorted_rows(build_recommendations()) == cross_join_rows


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("extract_feature_tables", 1),
        ("pair_features", 1),
        ("pair_cross_ratios", 1),
        ("user_category_features", 1),
        ("holdout_feature_table", 1),
        ("score_observed_items", 1),
        ("wide_feature_table", 2),
        ("audit_stored_models", 2),
        ("export_text_results", 2),
    ],
)
def test_queries_avoid_redundant_scans_of_large_log(spark, example, name, scans):
    log_df, get_scan_count = with_scan_counter(example.log)
    with mock.patch.object(Shop, "log", log_df):
        all_queries()[name](spark, example.folder).collect()
    assert get_scan_count() == scans
