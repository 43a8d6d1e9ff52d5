"""Tests that aggregations and joins scale partition count, not partition size, with the input."""

import math
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cartcast.operators import activity, joins, windows
from cartcast.plans import all_queries
from cartcast.schema import EVENT, PAIR
from cartcast.session import shuffle_partitions
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
    get_reference_sql,
    written_plans,
)

NUM_TASKS = 13


@pytest.fixture
def large(awkward, without_broadcast):
    """Yield a shop whose log is sized at `NUM_TASKS` tasks, more than the session default."""
    bytes_per_task = math.ceil(joins.estimated_bytes(awkward.log) / NUM_TASKS)
    with mock.patch.object(joins, "SOURCE_BYTES_PER_TASK", bytes_per_task):
        yield awkward


def verify_and_get_plans(shop, query_name):
    """Check a query against its reference SQL and return its write plans, then its result plan."""
    query = all_queries()[query_name]
    with written_plans() as plans:
        result_df = query(shop.spark, shop.folder)
    plans.append(physical_plan(result_df))
    assert_matches_sql(result_df, get_reference_sql(query), shop.folder)
    return plans


def assert_pair_shuffles_resized(shop, query_name):
    """Assert that every user-item shuffle uses more partitions than the session default."""
    shuffle_pattern = r"hashpartitioning\(user_id#\w+, item_id#.*?(\d+)\), [A-Z]"
    partition_counts = re.findall(
        shuffle_pattern, "\n".join(verify_and_get_plans(shop, query_name))
    )
    assert partition_counts and min(map(int, partition_counts)) > shuffle_partitions(
        shop.spark
    )


def max_shuffle_partitions(plan, keys):
    """Return the largest partition count among the plan's shuffles on exactly these keys."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return max(map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)))


def test_partition_count_scales_with_input_size(large):
    assert joins.estimate_partition_count(large.log) == NUM_TASKS
    assert joins.estimate_partition_count(large.log.union(large.log)) == 2 * NUM_TASKS


def test_small_or_unknown_size_inputs_use_default_partitioning(spark, example):
    assert joins.repartition_for_aggregation(example.log, PAIR) is example.log
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert joins.estimate_partition_count(unknown_size_df) == shuffle_partitions(spark)


@pytest.mark.usefixtures("without_broadcast")
def test_skewed_pair_is_partitioned_by_hour(spark):
    event_time_expr = (
        "timestampadd(HOUR, id % 500, TIMESTAMP_NTZ '2014-11-18') AS event_time"
    )
    log_df = spark.range(5000).selectExpr(
        "1 AS user_id", "2 AS item_id", event_time_expr
    )
    partition_sizes_df = (
        activity.repartition_by_slot(log_df, PAIR, "hour")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 5000 / 4


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 0, nullif(id, 1))"])
def test_lookup_join_partition_count_scales_with_fact_table(spark, key):
    facts_df = spark.range(100 * NUM_TASKS).selectExpr("id", f"{key} AS key")
    lookup_df = spark.range(900).groupBy(F.col("id").alias("key")).count()
    with mock.patch.object(joins, "SOURCE_BYTES_PER_TASK", 100 * 8):
        joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], "left")
    assert joined_df.rdd.getNumPartitions() == NUM_TASKS
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left"), *joined_df.columns
    )


def test_daily_pair_features_scale_shuffle_partitions(large):
    assert_pair_shuffles_resized(large, "pair_features_by_day")


def test_feature_extraction_scales_shuffle_partitions(large):
    assert_pair_shuffles_resized(large, "extract_feature_tables")


def test_shuffles_with_user_totals_use_more_partitions(large):
    plans = "\n".join(verify_and_get_plans(large, "extract_feature_tables"))
    for keys in (PAIR, ["user_id", "event_time"]):
        assert max_shuffle_partitions(plans, keys) >= 1.5 * max_shuffle_partitions(
            plans, ["item_id", "event_time"]
        )


def test_pair_features_scale_shuffle_partitions(large):
    assert_pair_shuffles_resized(large, "pair_features")


def test_pair_conversion_scales_shuffle_partitions(large):
    assert_pair_shuffles_resized(large, "pair_conversion")


def test_active_slots_scale_shuffle_partitions(large):
    assert_pair_shuffles_resized(large, "pair_active_slots")


def test_stream_deduplication_scales_shuffle_partitions_with_log(large):
    append_plan, _ = verify_and_get_plans(large, "stream_dedupe_events")
    assert max_shuffle_partitions(append_plan, EVENT) == NUM_TASKS


@pytest.mark.parametrize("side_by_side", [windows.MAX_WINDOWS_SIDE_BY_SIDE, 0])
def test_window_counts_scale_shuffle_partitions(large, side_by_side):
    with mock.patch.object(windows, "MAX_WINDOWS_SIDE_BY_SIDE", side_by_side):
        assert_pair_shuffles_resized(large, "pair_window_counts")


def test_wide_table_shuffles_pairs_once_by_item_and_once_by_user(large):
    *write_plans, result_plan = verify_and_get_plans(large, "wide_feature_table")
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput .*", result_plan, re.MULTILINE)
    assert sum(activity.AFTER_FIRST_BUY in columns for columns in shuffles) == 2
    assert not any("SortMergeJoin" in plan for plan in write_plans)


def test_pair_features_use_shuffled_hash_join_for_user_totals(large):
    plans = "\n".join(verify_and_get_plans(large, "pair_features"))
    assert "ShuffledHashJoin Inner BuildRight" in plans and "SortMergeJoin" not in plans


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 0, id)"])
@pytest.mark.parametrize(
    ("count", "join"), [(900, "ShuffledHashJoin"), (5000, "SortMergeJoin")]
)
def test_lookup_join_uses_hash_join_only_if_build_side_fits(spark, key, count, join):
    facts_df = spark.range(100 * NUM_TASKS).selectExpr("id", f"{key} AS key")
    with mock.patch.object(joins, "SOURCE_BYTES_PER_TASK", 100 * 8):
        joined_df = joins.lookup_join(facts_df, spark.range(count).toDF("key"), ["key"])
    assert join in physical_plan(joined_df)


def test_stream_deduplication_uses_micro_batch_as_build_side(large):
    append_plan, _ = verify_and_get_plans(large, "stream_dedupe_events")
    assert (
        "ShuffledHashJoin LeftOuter BuildLeft" in append_plan
        and "SortMergeJoin" not in append_plan
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("count", "join"), [(50, "ShuffledHashJoin"), (5000, "SortMergeJoin")]
)
def test_anti_join_uses_hash_join_only_if_build_side_fits(spark, count, join):
    existing_df = spark.range(100 * NUM_TASKS).selectExpr("nullif(id % 40, 3) AS key")
    incoming_df = spark.range(count).selectExpr("id", "nullif(id % 45, 7) AS key")
    with mock.patch.object(joins, "SOURCE_BYTES_PER_TASK", 100 * 8):
        unmatched_df = joins.anti_join(incoming_df, existing_df, ["key"])
    assert join in physical_plan(unmatched_df)
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        incoming_df.join(existing_df, "key", "left_anti")
    )
