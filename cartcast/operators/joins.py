"""Skew-aware joins for data dominated by a single key, such as a guest account.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Here one side is usually an aggregate on the join key, which prevents that, so skewed keys are salted.
"""

import math
import re
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.session import shuffle_partitions
from cartcast.workspace import materialize

# Skewed keys are split into salt buckets (slices), sized so this many fit in an average partition.
SLICES_PER_PARTITION = 4
# Target source table bytes per aggregation or join task.
# In a hash table or a sort, rows take roughly 20x their compressed size.
SOURCE_BYTES_PER_TASK = 6 << 20
# Spark estimates a source of unknown size at exabytes, or a fraction of that after column pruning.
UNKNOWN_BYTES = 1 << 50
# Target number of right-side rows packed into each array in a blocked cross join.
GRID_BLOCK_ROWS = 4096
# Logical plan operators that are too expensive to recompute.
COSTLY_STEP = re.compile(r"\b(Aggregate|Join|Window)\b")

# A lookup table and its join keys.
Lookup = tuple[DataFrame, Sequence[str]]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def materialize_for_reuse(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` for reuse unless it is cheap to recompute.

    It is cheap if its plan has no aggregate, join or window, or its sources fit in a broadcast.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    is_cheap = _has_small_sources(df) or not COSTLY_STEP.search(plan.toString())
    return df if is_cheap else materialize(df, label)


def materialize_for_size_estimate(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to get an accurate size if its estimate exceeds the broadcast threshold.

    Spark estimates a filtered table to be as large as its source, even when the result is small.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` across all shuffle partitions before a fan-out.

    AQE sizes tasks by their input and would concentrate the large output in a few tasks. The keys
    are hashed so that Spark doesn't skip the shuffle when `df` is already partitioned by them.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), F.xxhash64(*keys))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count for aggregating or joining `df` from its source sizes.

    The result is at least the session's shuffle partition count. Sources of unknown size are ignored.
    """
    known_bytes = sum(size for size in _source_sizes(df) if size < UNKNOWN_BYTES)
    return max(
        shuffle_partitions(df.sparkSession),
        math.ceil(known_bytes / SOURCE_BYTES_PER_TASK),
    )


def repartition_for_aggregation(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` into partitions of bounded size before an aggregation.

    By default, Spark holds the groups of a whole file split in memory, then those of a fixed
    fraction of the table. That is wasteful for keys with few rows each. Use this only for such keys,
    as there is no partial aggregation before this shuffle. Small tables and streams are unchanged.
    """
    if df.isStreaming or _has_small_sources(df):
        return df
    return df.repartition(estimate_partition_count(df), *keys)


def find_skewed_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]], weights: DataFrame | None = None
) -> list[DataFrame | None]:
    """Find the skewed values of each set of key columns in a single pass.

    Returns one DataFrame per key set, with each skewed value's hash (`_key`) and salt bucket count
    (`_slices`), or None if there is no skew. Only values that need more than one bucket are included.
    That leaves a few per partition at any key cardinality, so they are safe to collect and broadcast.

    If `weights` is given (see `lookup_joins`), weights are summed instead of counting rows.
    """
    spark = df.sparkSession
    source, weight = (df, F.lit(1)) if weights is None else (weights, F.col("weight"))
    key_hashes = F.posexplode(F.array(*map(_key_hash, key_sets))).alias("_set", "_key")
    counts = (
        source.select("*", key_hashes)
        .groupBy("_set", "_key")
        .agg(F.sum(weight).alias("count"))
    )
    row_fraction = (
        F.col("count") * len(key_sets) / counts.select(F.sum("count")).scalar()
    )
    num_buckets = F.ceil(
        row_fraction * estimate_partition_count(df) * SLICES_PER_PARTITION
    )
    skewed_keys = (
        counts.select("_set", "_key", num_buckets.alias("_slices"))
        .filter("_slices > 1")
        .toArrow()
    )
    tables = (
        skewed_keys.filter(pc.field("_set") == index) for index in range(len(key_sets))
    )
    return [
        spark.createDataFrame(table).drop("_set") if len(table) else None
        for table in tables
    ]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a single lookup table. See `lookup_joins`."""
    return lookup_joins(facts, [(lookup, keys)], how, weights=weights)


def lookup_joins(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "inner",
    *,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to each lookup table and append its columns.

    A lookup within the broadcast threshold is broadcast. A larger one is shuffled, with each skewed
    key salted across several tasks and only that key's lookup rows replicated. To detect skew, the
    facts are computed eagerly, once, and the keys of all joins are counted in one pass. If the lookup
    is small enough per partition, a shuffled hash join streams the facts without sorting them.

    Args:
        facts: The left side. Rows should be distinct, because duplicates get the same salt.
        lookups: The right sides, each with the columns of `facts` to join on.
        how: "inner", "left", "left_semi" or "left_anti".
        weights: The join keys and a `weight` approximating the number of fact rows per key.
            If given, the facts are neither materialized nor counted. The tasks that compute them
            then feed the joins directly and don't have to hold a broadcast lookup as well.
    """
    shuffle_join_keys = {
        index: keys
        for index, (lookup, keys) in enumerate(lookups)
        if weights is not None or not fits_broadcast(lookup)
    }
    skewed_keys = {}
    num_partitions = shuffle_partitions(facts.sparkSession)
    if shuffle_join_keys and not _has_small_sources(facts):
        facts = materialize_for_reuse(facts, "facts") if weights is None else facts
        skewed_keys = dict(
            zip(
                shuffle_join_keys,
                find_skewed_keys(facts, list(shuffle_join_keys.values()), weights),
                strict=True,
            )
        )
        num_partitions = estimate_partition_count(facts)
    for index, (lookup, keys) in enumerate(lookups):
        if skewed_keys.get(index) is not None:
            joined = _salted_join(
                facts, lookup, list(keys), how, skewed_keys[index], num_partitions
            )
        elif index in shuffle_join_keys:
            right = (
                lookup.hint("shuffle_hash")
                if skewed_keys and _fits_hash_join(lookup, num_partitions)
                else lookup
            )
            joined = _shuffle_join(facts, right, list(keys), how, num_partitions)
        else:
            joined = facts.join(F.broadcast(lookup), list(keys), how)
        facts = joined.select(*dict.fromkeys(facts.columns + joined.columns))
    return facts


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `df` whose key is in `lookup`. `df` isn't shuffled if the keys fit a broadcast."""
    lookup = lookup.select(*keys).distinct()
    right = F.broadcast(lookup) if fits_broadcast(lookup) else lookup
    return df.join(right, list(keys), "left_semi")


def anti_join(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose key isn't in the much larger `existing` table.

    The incoming rows, which should be distinct, are the build side and existing rows are streamed.
    Falls back to a sort-merge join only if `incoming` is too large for a hash join.
    """
    if fits_broadcast(incoming.select(*keys)):
        existing_keys = semi_join(existing, incoming, keys).select(*keys).distinct()
        return incoming.join(existing_keys, list(keys), "left_anti")
    num_partitions = estimate_partition_count(existing)
    if _fits_hash_join(incoming, num_partitions):
        # Unlike an anti join, an outer join can use its left side as the build side.
        existing_keys = existing.select(*keys, F.lit(True).alias("_known"))
        joined = _shuffle_join(
            incoming.hint("shuffle_hash"),
            existing_keys,
            list(keys),
            "left",
            num_partitions,
        )
        return joined.filter(F.isnull("_known")).drop("_known")
    existing_keys = repartition_for_aggregation(existing.select(*keys), keys).distinct()
    return _shuffle_join(
        incoming, existing_keys, list(keys), "left_anti", num_partitions
    )


def blocked_cross_join(
    df: DataFrame, axis: DataFrame, block_rows: int = GRID_BLOCK_ROWS
) -> DataFrame:
    """Cross join `df` with `axis`, for results that require the full Cartesian product.

    `axis` is packed into arrays of about `block_rows` rows, which are joined on block ID and
    exploded last, so the expanded rows are never shuffled.
    """
    num_blocks = max(1, math.ceil(axis.count() / block_rows))
    block_id = (
        F.pmod(F.xxhash64(axis.columns[0]), F.lit(num_blocks))
        .cast("int")
        .alias("_block")
    )
    axis_blocks = axis.groupBy(block_id).agg(
        F.collect_list(F.struct(*axis.columns)).alias("_members")
    )
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return lookup_join(replicated, axis_blocks, ["_block"]).select(
        *df.columns, F.inline("_members")
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _source_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def _has_small_sources(df: DataFrame) -> bool:
    """Return whether the total size of the sources of `df` is within the broadcast threshold."""
    return sum(_source_sizes(df)) <= _broadcast_threshold(df)


def _fits_hash_join(df: DataFrame, num_partitions: int) -> bool:
    """Return whether `df`, split into `num_partitions`, fits in per-task hash tables."""
    return estimated_bytes(df) <= num_partitions * SOURCE_BYTES_PER_TASK


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, num_partitions: int
) -> DataFrame:
    """Join on `keys`, repartitioning only if `num_partitions` exceeds the session's setting."""
    if num_partitions > shuffle_partitions(left.sparkSession):
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    return left.join(right, keys, how)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings so both sides match even if their integer types differ."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    skewed_keys: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join on the keys plus a salt, which is 0 for non-skewed keys."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(skewed_keys), _key_hash(keys) == F.col("_key"), "left"
        )
        return joined.select(*df.columns, salt.alias("_slice"))

    fact_salt = F.coalesce(
        F.pmod(F.xxhash64(*facts.columns), F.col("_slices")), F.lit(0)
    )
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("_slices"), F.lit(1)) - 1)
    )
    left = add_salt(facts, fact_salt)
    right = add_salt(lookup, lookup_salts)
    right = (
        right.hint("shuffle_hash") if _fits_hash_join(lookup, num_partitions) else right
    )
    return _shuffle_join(left, right, [*keys, "_slice"], how, num_partitions).drop(
        "_slice"
    )
