"""Shard rows using consistent hashing with virtual nodes and bounded loads.

A key maps to the arc (hash range) that ends at the next virtual node clockwise. If that node's
shard is full, rows overflow clockwise to the first node with spare capacity. All rows in an arc
share a probe sequence, so overflow is resolved from per-arc row counts and each row only needs its
rank within the arc. Rows are shuffled once and processed entirely in Spark SQL.
"""

import hashlib
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.workspace import materialize

RING_BITS = 48
# Limits the size of the broadcast ring lookup tables, which have up to two rows per node.
MAX_RING_NODES = 1 << 18
# Each arc is ranked in this many hash buckets (lanes), so even one hot key spreads over many tasks.
LANES = 1024
LANE = ["arc", "lane"]
# Skew threshold: only duplicate rows can push a bucket above this fraction of all rows. Fewer than
# 512 buckets can exceed it, so they are safe to broadcast. Buckets with at most MIN_CROWD rows are
# never split.
CROWDED_SHARE = 2 / LANES
MIN_CROWD = 1000


class VirtualNode(NamedTuple):
    position: int
    shard: int
    replica: int


class RankRange(NamedTuple):
    """The shard assignment for an arc's rows ranked `first_rank` to `last_rank`, inclusive."""

    arc: int
    first_rank: int
    last_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring that assigns rows to shards.

    Attributes:
        shards: Number of shards. Adding a shard does not move existing virtual nodes.
        virtual_nodes: Virtual nodes per shard. Higher values reduce overflow.
        slack: Fraction by which a shard may exceed the mean size. At 0, sizes differ by at most 1.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of at least 0"
            )
        if self.shards * self.virtual_nodes > MAX_RING_NODES:
            raise ValueError(
                f"a ring has at most {MAX_RING_NODES} nodes; use fewer for each shard"
            )

    def nodes(self) -> list[VirtualNode]:
        """Return the virtual nodes in clockwise order. Arc `i` ends at node `i`."""
        return sorted(
            VirtualNode(_node_position(shard, replica), shard, replica)
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        )

    def capacities(self, rows: int) -> list[int]:
        """Return each shard's capacity for the given total row count."""
        base, remainder = divmod(rows + math.ceil(rows * self.slack), self.shards)
        return [base + (shard < remainder) for shard in range(self.shards)]

    def settle(self, arc_counts: Mapping[int, int]) -> list[RankRange]:
        """Allocate each arc's rows to shards, probing clockwise until all rows are assigned."""
        nodes = self.nodes()
        capacity = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        assigned = dict.fromkeys(arc_counts, 0)
        ranges = []
        # Use an order independent of the shard count so the same arcs overflow after resharding.
        pending = sorted(
            arc_counts, key=lambda arc: (nodes[arc].replica, nodes[arc].shard)
        )
        step = 0
        while pending:
            for arc in pending:
                shard = nodes[(arc + step) % len(nodes)].shard
                if n_rows := min(
                    arc_counts[arc] - assigned[arc], capacity[shard] - loads[shard]
                ):
                    start = assigned[arc]
                    ranges.append(
                        RankRange(arc, start, start + n_rows - 1, shard, loads[shard])
                    )
                    assigned[arc] += n_rows
                    loads[shard] += n_rows
            pending = [arc for arc in pending if assigned[arc] < arc_counts[arc]]
            step += 1
        return ranges


def assign_shards(
    rows: DataFrame, ring: HashRing, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous 0-based index within the shard.

    The result depends only on row values, not on order or partitioning. `rows` is evaluated more
    than once and must be deterministic. Null keys are hashed like any other. Duplicate keys and
    duplicate rows each get their own slot and overflow normally. Empty input yields empty output.
    """
    spark = rows.sparkSession
    bucketed = _place_on_ring(rows, ring, keys)
    bucket_counts = materialize(bucketed.groupBy(LANE).count(), "lanes")
    arc_counts = dict(bucket_counts.groupBy("arc").sum("count").collect())
    rank_ranges = _literal_table(spark, ring.settle(arc_counts), RankRange._fields)
    skewed = bucket_counts.filter(
        F.col("count") > max(MIN_CROWD, CROWDED_SHARE * sum(arc_counts.values()))
    )
    if not skewed.isEmpty():
        bucketed = _split_skewed_buckets(bucketed, F.broadcast(skewed))
        bucket_counts = materialize(bucketed.groupBy(LANE).count(), "lanes")

    running_total = F.sum("count").over(Window.partitionBy("arc").orderBy("lane"))
    offsets = bucket_counts.select(
        *LANE, (running_total - F.col("count")).alias("offset")
    )
    bucket_window = Window.partitionBy(LANE).orderBy("position", "fingerprint")
    rank = F.col("offset") + F.row_number().over(bucket_window) - 1
    return (
        bucketed.join(offsets.hint("merge"), LANE)
        .withColumn("rank", rank)
        .join(F.broadcast(rank_ranges), "arc")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "row.*",
            F.col("shard").cast("int"),
            (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _node_position(shard: int, replica: int) -> int:
    digest = hashlib.sha256(f"{shard}:{replica}".encode()).digest()
    return int.from_bytes(digest[: RING_BITS // 8], "big")


def _place_on_ring(rows: DataFrame, ring: HashRing, keys: Sequence[str]) -> DataFrame:
    """Pack each row into a struct and compute its `arc` and hash bucket (`lane`)."""
    ends = [node.position for node in ring.nodes()]
    # Positions past the last node wrap around to the first.
    bounds = zip([-1, *ends], [*ends, (1 << RING_BITS) - 1], strict=True)
    spans = [
        (arc % len(ends), prev_end, end) for arc, (prev_end, end) in enumerate(bounds)
    ]
    # Split the ring into equal-width bins, about one per arc, to make the range join an equi-join.
    bin_bits = RING_BITS - len(ends).bit_length() + 1
    bins = F.sequence(F.shiftright("after", bin_bits), F.shiftright("end", bin_bits))
    arcs = _literal_table(rows.sparkSession, spans, ("arc", "after", "end"))

    payload = rows.drop("shard", "slot")
    return (
        rows.select(
            F.struct(payload["*"]).alias("row"),
            F.shiftrightunsigned(F.xxhash64(*keys), 64 - RING_BITS).alias("position"),
        )
        .withColumn("fingerprint", F.xxhash64(F.col("row").cast("string")))
        .withColumn("lane", F.pmod("fingerprint", F.lit(LANES)))
        .withColumn("cell", F.shiftright("position", bin_bits))
        .join(F.broadcast(arcs.withColumn("cell", F.explode(bins))), "cell")
        .filter(
            (F.col("position") > F.col("after")) & (F.col("position") <= F.col("end"))
        )
        .select("row", "position", "fingerprint", "arc", "lane")
    )


def _split_skewed_buckets(bucketed: DataFrame, skewed: DataFrame) -> DataFrame:
    """Salt the `skewed` buckets into smaller ones while preserving sort order.

    Duplicate rows are salted round-robin. Their relative rank doesn't matter, but a task retry
    could assign different salts, so the salted rows are materialized.
    """
    salt = (F.monotonically_increasing_id() % LANES).alias("copy")
    salted = materialize(
        bucketed.join(skewed, LANE, "left_semi").select("*", salt), "crowded-lanes"
    )
    rebucketed = salted.withColumn(
        "lane", F.array("lane", "position", "fingerprint", "copy")
    )
    unsalted = bucketed.join(skewed, LANE, "left_anti").withColumn(
        "lane", F.array("lane")
    )
    return unsalted.unionByName(rebucketed.drop("copy"))


def _literal_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], names: Sequence[str]
) -> DataFrame:
    """Build an integer DataFrame from a single query plan literal, avoiding Python workers."""
    values = F.from_json(F.lit(json.dumps(rows)), "array<array<long>>")
    exploded = spark.range(1, numPartitions=1).select(F.explode(values).alias("values"))
    return exploded.select(
        *(F.col("values")[i].alias(name) for i, name in enumerate(names))
    )
