"""Test hash ring sharding: load balance, rebalancing and clockwise overflow."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartcast.llm import sharding
from cartcast.llm.sharding import RING_BITS, HashRing, assign_shards, write_shards
from cartcast.session import configured
from tests.llm.corpora import EDGE_CASE_ROWS, table, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    list_data_files,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(4003).toDF("doc_id")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which every third row has a null `doc_id`."""
    return spark.range(6000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )


def count_rows_per_shard(sharded_df):
    """Return each shard's row count, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


def test_clockwise_assignment_skips_only_full_shards(ids):
    ring = HashRing(8, virtual_nodes=3, slack=0.1)
    nodes = ring.nodes()
    sharded_df = assign_shards(ids, ring)
    counts = count_rows_per_shard(sharded_df)
    capacities = ring.capacities(4003)
    assert all(
        count <= capacity for count, capacity in zip(counts, capacities, strict=True)
    )
    position_col = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - RING_BITS)
    skip_counts = Counter()
    for position, shard in collect_sorted_rows(
        sharded_df.select(position_col, "shard")
    ):
        node_index = bisect.bisect_left(nodes, position, key=lambda node: node.position)
        while (visited := nodes[node_index % len(nodes)].shard) != shard:
            skip_counts[visited], node_index = skip_counts[visited] + 1, node_index + 1
    assert skip_counts and all(
        counts[shard] == capacities[shard] for shard in skip_counts
    )


def test_adding_a_shard_reassigns_a_bounded_fraction_of_keys(ids):
    eight_shards_df, nine_shards_df = (
        assign_shards(ids, HashRing(num_shards)) for num_shards in (8, 9)
    )
    assert count_rows_per_shard(eight_shards_df) == [501] * 3 + [500] * 5
    before, after = (
        dict(collect_sorted_rows(df, "doc_id", "shard"))
        for df in (eight_shards_df, nine_shards_df)
    )
    assert sum(before[key] != after[key] for key in before) < 1.7 * 4003 / 9


def test_assignment_ignores_order_and_partitioning_and_runs_natively(ids):
    shuffled_df = assign_shards(
        ids.orderBy(F.hash("doc_id")).repartition(5), HashRing(3)
    )
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(
        assign_shards(ids, HashRing(3))
    )
    assert not any(
        operator in physical_plan(shuffled_df)
        for operator in ("Python", "RDD", "NestedLoop")
    )


@pytest.mark.parametrize(
    "columns", [["id", "doc_id"], ["doc_id"]], ids=["one key", "one row"]
)
def test_skewed_rows_are_balanced_across_shards_and_partitions(
    spark, lopsided, columns
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(lopsided.select(columns), HashRing(8))
        partition_sizes = [
            size
            for _, size in sharded_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert count_rows_per_shard(sharded_df) == [750] * 8 and max(partition_sizes) < 1200


def test_skew_splitting_does_not_change_assignments(lopsided, monkeypatch):
    df = lopsided.select("doc_id")
    ring = HashRing(2, virtual_nodes=1)
    monkeypatch.setattr(sharding, "CROWDED_SHARE", 1)
    unsplit_rows = collect_sorted_rows(assign_shards(df, ring))
    monkeypatch.setattr(sharding, "CROWDED_SHARE", 0)
    monkeypatch.setattr(sharding, "MIN_CROWD", 3)
    assert collect_sorted_rows(assign_shards(df, ring)) == unsplit_rows


def test_edge_case_rows_get_slots_and_keep_their_columns(spark, output):
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), HashRing(4)
    )
    assert count_rows_per_shard(sharded_df) == [4, 4, 3, 3]
    actual = collect_sorted_rows(sharded_df, "doc_id", "text", "rank", "row", "`a.b`")
    assert_same_rows(actual, [(*row, "mine", "mine", "mine") for row in EDGE_CASE_ROWS])
    write_shards(sharded_df, output)
    assert {file.parent.name for file in list_data_files(output)} == {
        f"shard={n}" for n in range(4)
    }


@pytest.mark.parametrize("size", [0, 3])
def test_handles_fewer_rows_than_shards(ids, size):
    assert (
        count_rows_per_shard(
            assign_shards(ids.filter(F.col("doc_id") < size), HashRing(8))
        )
        == [1] * size
    )


@pytest.mark.parametrize("ring", [(0, 1, 0), (1, 0, 0), (1, 1, -0.1), (10_000, 256, 0)])
def test_rejects_invalid_and_oversized_rings(ring):
    with pytest.raises(ValueError, match="a ring"):
        HashRing(*ring)
